"""Finding and removing benchmark text in training documents.

The benchmark items form one generalised suffix automaton over words (runs of
ASCII letters and digits or characters beyond ASCII, A-Z in lower case).  A
document streams through it word by word; the automaton knows the length of
the longest item passage that ends at each word.  A window is ``window``
consecutive words of an item, or a whole item that has fewer words but not
none.  A document word is hit if an occurrence of any window covers it.

Items of more than ``MOST_WORDS`` words in all make several automata, each
small enough for every task, and the documents pass through one after another.
What is hit is judged and cut only when all have been asked, so results do not
depend on how the items are divided.

Null and blank texts have no words, so they are never hit, and such items
match nothing.  Repeated rows are judged alike, each for itself.  Items without
an id are reported under an empty id.  Further columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.llm.words import ALNUM_LOWER, Words, runs_of, slices, split_words
from shiftledger.session import checkpointed
from shiftledger.sources.tables import read_table

#: Item words in one automaton: about 100 MB in each task.
MOST_WORDS = 200_000


class ItemAutomaton:
    """Generalised suffix automaton of word sequences, with the items that each window belongs to."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int):
        self.window = window
        self.vocabulary = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        self.steps: list[dict[int, int]] = [{}]
        self.length = [0]
        self.link = [-1]
        coded = [(name, np.searchsorted(self.vocabulary, w).tolist()) for name, w in items if len(w)]
        for _, word_ids in coded:
            last = 0
            for word in word_ids:
                last = self._extend(last, word)
        self._find_windows(coded)

    def _state(self, length: int, link: int, steps: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.steps.append(steps)
        return len(self.steps) - 1

    def _split(self, state: int, word: int, target: int) -> int:
        """Give the passages of ``target`` no longer than those through ``state`` a state of their own."""
        twin = self._state(self.length[state] + 1, self.link[target], dict(self.steps[target]))
        self.link[target] = twin
        while state >= 0 and self.steps[state].get(word) == target:
            self.steps[state][word] = twin
            state = self.link[state]
        return twin

    def _extend(self, last: int, word: int) -> int:
        known = self.steps[last].get(word)
        if known is not None:
            exact = self.length[known] == self.length[last] + 1
            return known if exact else self._split(last, word, known)
        new = self._state(self.length[last] + 1, 0, {})
        state = last
        while state >= 0 and word not in self.steps[state]:
            self.steps[state][word] = new
            state = self.link[state]
        if state >= 0:
            target = self.steps[state][word]
            exact = self.length[target] == self.length[state] + 1
            self.link[new] = target if exact else self._split(state, word, target)
        return new

    def _find_windows(self, coded: list[tuple[str, list[int]]]) -> None:
        """For each state the windows that end there, as (length, state that stands for the window)."""
        short: set[int] = set()
        for _, word_ids in coded:
            if len(word_ids) < self.window:
                state = 0
                for word in word_ids:
                    state = self.steps[state][word]
                short.add(state)
        self.ending: list[tuple[tuple[int, int], ...]] = [()] * len(self.length)
        for state in sorted(range(1, len(self.length)), key=self.length.__getitem__):
            above, own = self.ending[self.link[state]], ()
            if self.length[self.link[state]] < self.window <= self.length[state]:
                own = ((self.window, state),)
            elif state in short:
                own = ((self.length[state], state),)
            self.ending[state] = above + own
        self.shortest = min((min(len(w), self.window) for _, w in coded), default=self.window)
        self.items: dict[int, set[str]] = {}
        for name, word_ids in coded:
            whole = len(word_ids) if len(word_ids) < self.window else self.window
            for _, size, window in self._walk(word_ids):
                if size == whole:
                    self.items.setdefault(window, set()).add(name)

    def _walk(self, word_ids: list[int]) -> Iterator[tuple[int, int, int]]:
        """Each window that occurs, as (place of its last word, length, its state)."""
        state = matched = 0
        for place, word in enumerate(word_ids):
            while state and word not in self.steps[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.steps[state]:
                state, matched = self.steps[state][word], matched + 1
                for size, window in self.ending[state]:
                    if size <= matched:
                        yield place, size, window

    def hits(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words are hit, and the items found in each row."""
        hit = np.zeros(len(words.starts) + 1, np.int64)
        found: dict[int, set[str]] = {}
        if not len(self.vocabulary) or not len(words.starts):
            return hit[:-1] > 0, found
        ids = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[ids] == words.hashes
        begins, ends = runs_of(known, words.rows)
        long = ends - begins >= self.shortest
        rows = np.searchsorted(words.rows, begins[long], side="right") - 1
        for begin, end, row in zip(begins[long].tolist(), ends[long].tolist(), rows.tolist()):
            for place, size, window in self._walk(ids[begin:end].tolist()):
                hit[begin + place + 1 - size] += 1
                hit[begin + place + 1] -= 1
                found.setdefault(row, set()).update(self.items.get(window, ()))
        return np.cumsum(hit)[:-1] > 0, found


def _automata(items: DataFrame, window: int) -> Iterator[ItemAutomaton]:
    """Read the items in blocks of bounded size and build an automaton of each."""
    held: list[tuple[str, np.ndarray]] = []
    size = 0
    for row in items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").toLocalIterator():
        words = split_words(pa.array([row[1]], pa.string()), ALNUM_LOWER).hashes
        if held and size + len(words) > MOST_WORDS:
            yield ItemAutomaton(held, window)
            held, size = [], 0
        held.append((row[0], words))
        size += len(words)
    yield ItemAutomaton(held, window)


def _report(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part.column("text"), ALNUM_LOWER)
                hit, found = automaton.hits(words)
                before = part.column("hit_words").to_pylist()
                names = part.column("item_ids").to_pylist()
                counts = np.zeros(len(part), np.int64)
                touched = np.flatnonzero(np.add.reduceat(np.append(hit, False), words.rows[:-1]) * (words.counts() > 0))
                for row in {*touched.tolist(), *(i for i, x in enumerate(before) if x)}:
                    own = hit[words.rows[row]:words.rows[row + 1]]
                    if before[row]:
                        own = own | np.unpackbits(np.frombuffer(before[row], np.uint8), count=len(own)).astype(bool)
                    before[row] = np.packbits(own).tobytes()
                    counts[row] = own.sum()
                    names[row] = sorted({*names[row], *found.get(row, ())})
                new = {"n_words": pa.array(words.counts(), pa.int64()), "n_hit": pa.array(counts),
                       "hit_words": pa.array(before, pa.binary()), "item_ids": pa.array(names, pa.list_(pa.string()))}
                yield pa.record_batch([new.get(c, part.column(c)) for c in part.schema.names], names=part.schema.names)

    return run


def _nothing_found() -> dict[str, Column]:
    return {"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "hit_words": F.lit(b""),
            "item_ids": F.array().cast("array<string>")}


def overlap(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Report benchmark text in documents: doc_id, text, n_words, n_hit, the hit words as a bitmap, and item_ids."""
    sc = docs.sparkSession.sparkContext
    out = docs.select("doc_id", F.col("text").cast("string").alias("text"),
                      *[x.alias(c) for c, x in _nothing_found().items()])
    for turn, automaton in enumerate(_automata(items, window)):
        out = (checkpointed(out) if turn else out).mapInArrow(
            _report(sc.broadcast(automaton)),
            "doc_id long, text string, n_words long, n_hit long, hit_words binary, item_ids array<string>")
    return out


def _without(words: Words, hit: np.ndarray) -> str:
    """The one text of ``words`` without the words hit and what stands between neighbouring ones."""
    begins, ends = runs_of(hit, words.rows)
    cuts = [0, *np.column_stack([words.starts[begins], words.ends[ends - 1]]).ravel().tolist(), len(words.data)]
    return b"".join(words.data[a:b].tobytes() for a, b in zip(cuts[::2], cuts[1::2])).decode()


def _clean(shared, most_coverage: float):
    def cleaned(automaton: ItemAutomaton, text: str) -> str | None:
        size = hits = 0
        while True:
            words = split_words(pa.array([text]), ALNUM_LOWER)
            hit, _ = automaton.hits(words)
            size, hits = size or len(hit), hits + int(hit.sum())
            if hits > most_coverage * size:
                return None
            if not hit.any():
                return text
            text = _without(words, hit)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                _, found = automaton.hits(split_words(part.column("text"), ALNUM_LOWER))
                at = part.schema.get_field_index("text")
                if found:
                    texts = part.column(at).to_pylist()
                    keep = np.ones(len(part), bool)
                    for row in found:
                        texts[row] = cleaned(automaton, texts[row])
                        keep[row] = texts[row] is not None
                    part = part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))
                    part = part.filter(pa.array(keep))
                yield part

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the words that ``hit_words`` marks."""
    for batch in batches:
        texts = []
        for text, bits in zip(batch.column("text").to_pylist(), batch.column("hit_words").to_pylist()):
            words = split_words(pa.array([text]), ALNUM_LOWER)
            texts.append(_without(words, np.unpackbits(np.frombuffer(bits, np.uint8), count=len(words.starts)).astype(bool)))
        at = batch.schema.get_field_index("text")
        yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))


def _clean_by_turns(docs: DataFrame, automata: list, most_coverage: float) -> DataFrame:
    """The same as ``_clean`` for several automata: each turn asks all of them, then cuts what any has hit."""
    names = docs.columns
    left = docs.toDF(*["text" if c == "text" else f"column_{i}" for i, c in enumerate(names)])
    columns = left.columns
    left = left.withColumn("n_cut", F.lit(0).cast("long"))
    done = None
    while True:
        left = left.select(*columns, "n_cut", *[x.alias(c) for c, x in _nothing_found().items()])
        for shared in automata:
            left = checkpointed(left.mapInArrow(_report(shared), left.schema))
        clean = left.where("n_hit = 0").select(columns)
        done = clean if done is None else done.union(clean)
        gone = F.col("n_cut") + F.col("n_hit")
        left = left.where((F.col("n_hit") > 0) & (gone <= most_coverage * (F.col("n_cut") + F.col("n_words")))) \
            .withColumn("n_cut", gone)
        if left.isEmpty():
            return done.toDF(*names)
        left = left.mapInArrow(_cut, left.schema)


def decontaminate(docs: DataFrame, items: DataFrame, window: int = 10, most_coverage: float = 0.5) -> DataFrame:
    """Cut every benchmark passage out of the texts; drop documents that mostly consist of such passages.

    A document goes if more than ``most_coverage`` of its words are hit.  Cutting
    repeats until the joined text holds no window either.  Columns stay as they are.
    """
    automata = [docs.sparkSession.sparkContext.broadcast(x) for x in _automata(items, window)]
    if len(automata) > 1:
        return _clean_by_turns(docs, automata, most_coverage)
    return docs.mapInArrow(_clean(automata[0], most_coverage), docs.schema)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, the words inside benchmark passages, and the items they come from."""
    found = overlap(read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("item_ids"), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
