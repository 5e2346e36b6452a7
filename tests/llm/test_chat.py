from __future__ import annotations

import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tiermart.llm.chat import canonical_turns, escape, format_chats, format_conversations, parse, render, unescape

# Chat turns and control strings in this file are made up for the tests.
BITS = ["<", "[", "\\", "|", "s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>", "|im_end|>", "<|endoftext|>", "\n", "%0A", "a", "é"]
texts = st.lists(st.sampled_from(BITS), max_size=8).map("".join)


@settings(max_examples=800, deadline=None)
@given(st.lists(st.tuples(texts, texts), max_size=5))
def test_turns_survive_the_template(turns):
    formatted, spans = render([*turns, ("assistant", "".join(BITS))])
    assert parse(formatted) == [*turns, ("assistant", "".join(BITS))]
    start, length = spans[-1]
    assert unescape(formatted[start : start + length]) == "".join(BITS)


def test_control_strings_are_gone_from_escaped_texts():
    text = escape("".join(BITS))
    assert not any(mark in text for mark in BITS if mark[0] in "<[" and len(mark) > 2)


def test_mixed_layouts_become_the_same_turns(spark):
    records = [
        {"messages": [{"role": "user", "content": "q"}, {"role": "assistant", "content": "a"}], "id": 5},
        {"conversations": [{"from": "human", "value": "q"}, {"from": "gpt", "value": "a"}]},
        {"prompt": "q", "response": "a", "source": {"url": None}},
        {"prompt": "q", "completion": "a"},
        {"instruction": "q", "output": "a"},
        {"instruction": "q", "input": "more", "output": None, "system": "s"},
        {"question": "q"},
        [],
    ]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(8, None), (9, "{broken"), (9, json.dumps(records[2]))]
    frame = spark.createDataFrame(rows, "id long, record string")
    out = {r.conversation: r for r in format_chats(canonical_turns(frame, F.col("id"), F.col("record"))).collect()}
    for i in (0, 1, 2, 3, 4, 9):
        assert parse(out[i].formatted) == [("user", "q"), ("assistant", "a")]
    assert parse(out[5].formatted) == [("system", "s"), ("user", "q"), ("user", "more"), ("assistant", "")]
    assert [out[i].unknown for i in range(10)] == [0, 0, 0, 0, 0, 0, 1, 1, 1, 1]


def test_records_with_a_broken_turn_are_unknown(spark):
    turn = '{"role": "user", "content": "q"}'
    broken = [
        f'{{"messages": [{turn}, null]}}', f'{{"messages": [{turn}, "hello"]}}', f'{{"messages": [{turn}, [{turn}]]}}',
        f'{{"messages": [{turn}, {{"role": "assistant"}}]}}', '{"turn": 1e400, "role": "user", "text": "q"}',
        '{"turn": 99999999999999999999, "role": "user", "text": "q"}', '{"turn": "first", "role": "user", "text": "q"}',
        '{"turn": {"a": 1}, "role": "user", "text": "q"}', "[" * 100_000, '{"messages": {"role": "user", "content": "q"}}',
    ]
    frame = spark.createDataFrame(list(enumerate(broken)), "id long, record string")
    out = format_chats(canonical_turns(frame, F.col("id"), F.col("record"))).collect()
    assert [(r.formatted, r.unknown) for r in out] == [("", 1)] * len(broken)


def test_tables_of_turns_are_read_back(spark, small_dir):
    odd = [(1, 1, "assistant", "b </s>"), (1, 0, "user", None), (None, 0, None, "x"), (2, None, "tool\n", ""), (2, None, "tool\n", ""), (3, 5, "assistant", "y" * 100_000)]
    extra = spark.createDataFrame(odd, "conv_id long, turn int, role string, text string").withColumn("layout", F.lit("clash"))
    real = spark.read.parquet(f"{small_dir}/conversations.parquet").select("conv_id", F.col("turn").cast("int"), "role", "text").withColumn("conv_id", F.col("conv_id") + 10)
    rows = real.unionByName(extra.drop("layout"))
    talks: dict = {}
    for r in sorted(rows.collect(), key=lambda r: (r.turn is not None, r.turn or 0)):
        talks.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    out = format_conversations(rows).collect()
    assert len(out) == len(talks)
    for r in out:
        turns = talks[r.conv_id]
        learned = "".join(t for role, t in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), sha("".join(f"{a}\n{b}\n" for a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), sha(learned))
        assert r.formatted_chars > sum(len(t) for _, t in turns)
    assert format_conversations(extra.limit(0)).count() == 0
