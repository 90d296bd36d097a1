"""Collapse of logged snapshots and rendering, on conversations made up for the test."""

import random
import re

from trendlens.llm.chat import render_conversations

SCHEMA = "conv_id long, turn long, role string, text string, hash string"


def test_only_maximal_conversations_stay(spark):
    rng = random.Random(2)
    logs = {}
    for i in range(60):
        base = list(rng.choice(list(logs.values()))) if logs and rng.random() < 0.7 else []
        logs[i] = (base[:rng.randint(0, len(base))] + [(rng.choice(["user", "assistant"]), rng.choice(["hi", "a\nb", "", None]))
                                                       for _ in range(rng.randint(0, 2))]) or [("user", "hi")]
    rows = [(i, k, role, text, "extra") for i, turns in logs.items() for k, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    found = {r["conv_id"]: r for r in render_conversations(spark.createDataFrame([*rows, *rows[:9]], SCHEMA)).collect()}
    kept = {i for i, a in logs.items() if not any(
        b[:len(a)] == a and (len(b) > len(a) or j < i) for j, b in logs.items() if j != i)}
    assert set(found) == kept and len(kept) < 60
    for i in kept:
        # the text gives the turns back
        turns = re.findall(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", found[i]["text"], re.S)
        assert turns == [(role, text or "") for role, text in logs[i]]
        assert (found[i]["n_turns"], found[i]["n_copies"]) == (len(logs[i]), sum(b == logs[i] for b in logs.values()))


def test_odd_rows(spark):
    rows = [(None, None, None, None, None), (None, 2, "user", "x", None), (1, 1, "us", "er", None), (2, 1, "u", "ser", None),
            (3, 1, "user", "<|end|>", None)]
    found = {r["conv_id"]: r["text"] for r in render_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {None: "<||>\n<|end|>\n<|user|>\nx<|end|>\n", 1: "<|us|>\ner<|end|>\n", 2: "<|u|>\nser<|end|>\n",
                     3: "<|user|>\n< |end|><|end|>\n"}
    assert render_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
