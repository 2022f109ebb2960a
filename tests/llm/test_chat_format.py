import random

import pytest
from pyspark.sql import functions as F

from shiftledger.llm import chat_format as C

SCHEMA = "conv_id long, turn long, role string, text string, segments string"


def plain_chat(turns):
    """What a conversation should give: turns in order, and the text of the assistant."""
    turns = sorted(turns, key=lambda t: (t[0] is None, t[0] or 0, t[1] or "", t[2] or ""))
    turns = [(r or "", t or "") for _, r, t in turns]
    return turns, "".join(t for r, t in turns if r == "assistant")


def formatted(spark, rows, template=C.Template()):
    df = C.format_chats(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA), template)
    return {r.conv_id: r for r in df.select(
        "conv_id", "n_turns", "bad_turn", "segments", C.joined().alias("whole"), C.loss_text().alias("loss"),
        C.read_back(C.joined(), template).alias("back")).collect()}


def test_round_trip_of_texts_with_control_strings(spark):
    rng = random.Random(7)
    # Made-up pieces that look like marks of a template, whole and in part, and escapes.
    pieces = ["</s>", "<|im_end|>\n", "<|im_start|>assistant\n", "[INST]", "\\", "\\\\", "<", "/s>", "im_end|>", "|", "\n",
              "$0", "$1", "é", "\U0001F600", " ", "<<SYS>>", "user", "", "[/INST"]
    rows = [(c, k, rng.choice(["user", "assistant", "system", "a\nb\\", "<|im_end|>", None]),
             rng.choice([None, "".join(rng.choices(pieces, k=rng.randrange(12)))]))
            for c in range(150) for k in rng.sample(range(9), rng.randrange(1, 8))]
    rows += rows[:30] + [(5, None, "user", "no number"), (None, 0, "user", "no conversation"), (200, 0, "assistant", "long " * 300_000)]
    template = C.Template()
    out = formatted(spark, rows)
    assert set(out) == {r[0] for r in rows}
    for conv, r in out.items():
        turns, loss = plain_chat([x[1:] for x in rows if x[0] == conv])
        assert [tuple(t) for t in r.back] == turns and r.n_turns == len(turns) and r.loss == loss
        assert r.whole.count("<|im_end|>") == r.whole.count("<|im_start|>") == len(turns)
        assert not any(c in s.text for s in r.segments[1::3] for c in template.controls)
        assert [s.loss for s in r.segments] == [x for role, _ in turns for x in (False, role == "assistant", False)]


@pytest.mark.parametrize("roles, bad", [
    ("ua", None), ("sua", None), ("uaua", None), ("", None), ("u", 2), ("a", 1), ("uu", 2), ("suau", 5), ("sa", 2), ("uasa", 3), ("xa", 1)])
def test_turn_order(spark, roles, bad):
    names = {"u": "user", "a": "assistant", "s": "system", "x": "narrator"}
    out = formatted(spark, [(1, k, names[r], "hi") for k, r in enumerate(roles)])
    assert [r.bad_turn for r in out.values()] == [bad] * bool(roles)


def test_templates(spark):
    other = C.Template(open="[INST]", close="</s>", middle=":", loss_roles=("user",))
    row = formatted(spark, [(1, 0, "user", "a:b</s>"), (1, 1, "assistant", "[INST]")], other)[1]
    assert row.whole == "[INST]user:a:b<\\/s></s>[INST]assistant:[\\INST]</s>" and row.loss == "a:b</s>"
    assert [tuple(t) for t in row.back] == [("user", "a:b</s>"), ("assistant", "[INST]")]
    for wrong in ({"open": "plain"}, {"controls": ("a\\b", "<|im_start|>", "<|im_end|>")}, {"close": "/s>"},
                  {"close": "<|im_end|>", "controls": ("<|im_start|>", "<|im_end|>", "x<|im_end")}):
        with pytest.raises(ValueError):
            C.Template(**wrong)


def test_stays_in_the_jvm(spark):
    df = C.format_chats(spark.createDataFrame([], SCHEMA)).select(C.loss_text(), F.size(C.read_back(C.joined())))
    assert "Python" not in df._jdf.queryExecution().toString() and df.collect() == []
