"""Small made-up texts for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def rows(texts, first_id=0, lang="en", source="s0"):
    return [(first_id + i, t, lang, source, None if t is None else len(t)) for i, t in enumerate(texts)]


def sentence(rng: random.Random, n: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def odd_texts() -> list:
    """Null, empty, blank, one word, tabs and line breaks, other scripts."""
    return [None, "", "   ", "one", "a\tb\r\nc\x0bd", "é è ü É", "\n\n", "x" * 5000]
