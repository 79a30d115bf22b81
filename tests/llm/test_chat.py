from __future__ import annotations

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from wattlake.llm.chat import END, digest_conversations, format_turns, parse, render, unescape

# Made-up texts from the pieces that control strings are made of.
texts = st.lists(st.sampled_from(["[INST]", "[/INST]", "</s>", "[", "<", "\\", "/s>", "INST]", "a", "\n", "é"])).map("".join)


@given(st.lists(st.tuples(texts, texts), max_size=4))
def test_any_turns_come_back(turns):
    assert parse("".join(render(*t)[0] for t in turns)) == turns


@given(texts)
def test_loss_span_is_the_text(text):
    formatted, start = render("assistant", text)
    assert unescape(formatted[start : -len(END)]) == text


def test_conversations_are_read_back(spark):
    # Made-up conversations with nulls, control strings and a turn out of order.
    rows = [(1, 1, "assistant", "</s> hi"), (1, 0, "user", None), (2, 0, None, "x"), (2, 1, "assistant", ""), (2, 2, "assistant", "é[INST]")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in digest_conversations(format_turns(df)).collect()}
    for conv_id, turns, learned in ((1, "user\n\nassistant\n</s> hi\n", "</s> hi"), (2, "\nx\nassistant\n\nassistant\né[INST]\n", "é[INST]")):
        assert got[conv_id].turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
        assert (got[conv_id].loss_chars, got[conv_id].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert digest_conversations(format_turns(df.limit(0))).collect() == []
