"""Round trips of formatted conversations and the choice of branches."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from panelspark.llm import chat

#: Made-up turns with control strings, backslashes and odd roles.
TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\|im_end|> <|im_end|>" + "\n<<|im_start|>user"),
    (1, 2, "a b\nc%", None), (1, 3, "assistant", "é[\\\\/INST]"), (1, 4, "assistant", ""), (2, None, None, "x"), (2, 1, "user", "\\"),
    (2, 1, "user", "\\"), (3, 0, "assistant", "<|im_start|>" * 3),
]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def check(conversations):
    rows = {r.conv_id: r for r in chat.conversation_digests(conversations).collect()}
    groups: dict = {}
    nulls_first = lambda v: (v is not None, v)
    for r in sorted(conversations.collect(), key=lambda r: tuple(map(nulls_first, (r.conv_id, r.turn, r.role, r.text)))):
        groups.setdefault(r.conv_id, []).append((r.role or "", r.text or ""))
    assert set(rows) == set(groups)
    for conv, turns in groups.items():
        r, learned = rows[conv], "".join(t for role, t in turns if role == "assistant")
        assert r.n_turns == len(turns) and r.turns_sha256 == digest("".join(f"{a}\n{b}\n" for a, b in turns))
        assert r.loss_chars == len(learned) and r.loss_sha256 == digest(learned)


def test_round_trip_of_odd_turns(spark):
    check(spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string"))


def test_round_trip_of_sample_tables(spark, odd_dir):
    check(spark.read.parquet(f"{odd_dir}/conversations.parquet"))


def test_no_control_string_survives_in_a_text(spark):
    texts = spark.createDataFrame([(t[3] or "",) for t in TURNS], "text string")
    for r in texts.select(chat.escape(F.col("text")).alias("e"), chat.unescape(chat.escape(F.col("text"))).alias("u"), "text").collect():
        assert r.u == r.text and not any(c in r.e for c in ("<|im_start|>", "<|im_end|>", "</s>", "[INST]", "[/INST]"))


def test_best_branches(spark):
    rows = [("t", 1, None, 1.0), ("t", 2, 1, 5.0), ("t", 3, 1, None), ("t", 4, 3, 2.0), ("t", 5, 3, 9.0), ("t", 6, 99, 50.0),
            ("c", 1, 2, 1.0), ("c", 2, 1, 1.0), ("c", 3, 1, 1.0), ("l", 0, None, 0.0), *[("l", i, i - 1, 0.0) for i in range(1, 70)]]
    messages = spark.createDataFrame(rows, "tree string, node long, parent long, score double")
    paths: dict = {}
    for r in chat.branches(messages, per_tree=2).collect():
        paths.setdefault((r.tree, r.leaf), []).append((-r.distance, r.node))
    assert {k: [n for _, n in sorted(v)] for k, v in paths.items()} == {
        ("t", 5): [1, 3, 5], ("t", 2): [1, 2], ("l", 69): list(range(70)),
    }
    assert chat.branches(messages.limit(0)).count() == 0
