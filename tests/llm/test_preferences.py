"""Preference pairs from small conversations made up for the test."""

from __future__ import annotations

from vigia.llm.preferences import format_preferences

SCHEMA = "conv_id long, turn long, role string, text string, prompt string"


def _table(spark, conversations):
    rows = [
        (conv, turn, role, text, "clash")
        for conv, turns in conversations.items()
        for turn, (role, text) in enumerate(turns)
    ]
    return spark.createDataFrame(rows * 2, SCHEMA)  # every turn is repeated


def test_common_turns_become_the_prompt(spark):
    question, answer = ("user", "Why?"), ("assistant", "Because.")
    chosen = {
        1: [question, answer, question, ("assistant", "Long answer.")],
        2: [question, answer],
        3: [question, answer],
        4: [(None, None), answer],
        5: [question],
        None: [question],
    }
    rejected = {
        1: [question, answer, question, ("assistant", "No."), ("user", "Hm."), answer],
        2: [question, answer],
        3: [question],
        4: [(None, None), ("assistant", "")],
        6: [question],
        None: [answer],
    }
    got = {r["conv_id"]: r for r in format_preferences(_table(spark, chosen), _table(spark, rejected)).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert [got[i]["prompt_turns"] for i in (1, 2, 3, 4)] == [3, 2, 1, 1]
    why, because = "<|user|>\nWhy?<|end|>\n", "<|assistant|>\nBecause.<|end|>\n"
    assert got[1]["prompt"] == why + because + why
    assert [tuple(x) for x in got[1]["chosen"]] == [("<|assistant|>\nLong answer.<|end|>\n", True)]
    assert [x["trained"] for x in got[1]["rejected"]] == [True, False, True]
    assert got[2]["chosen"] == got[2]["rejected"] == []
    assert [tuple(x) for x in got[3]["chosen"]] == [(because, True)] and got[3]["rejected"] == []
    assert got[4]["prompt"] == "<||>\n<|end|>\n"


def test_long_conversation_and_empty_table(spark):
    turns = [("user", str(i)) for i in range(3000)]
    table = _table(spark, {1: turns})
    row = format_preferences(table, _table(spark, {1: turns[:-1]})).first()
    assert row["prompt_turns"] == 2999 and len(row["chosen"]) == 1
    assert format_preferences(table.limit(0), table).count() == 0
