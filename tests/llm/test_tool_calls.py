"""Tool-call linking on small conversations made up for the test."""

from __future__ import annotations

import json

from visitspark.llm.tool_calls import canonical, fault, link_tool_calls

TOOLS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                 "properties": {"a": {"type": "integer"}, "b": {"type": "string"}, "c": {"enum": [1, "é"]}}}}
COLUMNS = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, position int"


def call(conv, turn, name, arguments, tool="add"):
    return conv, turn, "assistant", None, name, tool, arguments, 0


def answer(conv, turn, name, text):
    return conv, turn, "tool", text, name, None, None, 0


def test_status_order_and_json(spark):
    rows = [
        call(1, 1, "late", '{"b": "$early", "a": 1}'), call(1, 5, "early", '{"a":2}'), answer(1, 6, "early", "two"), answer(1, 7, "late", None),
        call(1, 8, "alone", '{"a": 3}'), answer(1, 9, "lost", "?"),
        call(2, 1, "early", '{"a": "1"}'), answer(2, 2, "early", "x"), call(2, 3, "text", "{a"), call(2, 4, "none", None),
        call(2, 5, "other", "{}", "who"), call(2, 6, "more", '{"a": 1, "d": 2}'), call(2, 7, "less", "{}"),
        call(3, 1, "p", '{"a": 1, "b": "$q"}'), call(3, 2, "q", '{"a": 1, "b": "$p"}'),
        call(4, 1, "r", '{"a": 1}'), call(4, 3, "r", '{"a": 2}'), answer(4, 2, "r", "first"), answer(4, 4, "r", "second"),
        (5, 1, "user", "hello", None, None, None, 0), (None, None, "assistant", None, "n", "add", '{"a": 1}', 0)]
    out = link_tool_calls(spark.createDataFrame(rows, COLUMNS), TOOLS).collect()
    state = {(r.conv_id, r.call_id): r.status for r in out}
    assert {k: v for k, v in state.items() if k[0] != 4} == {
        (1, "late"): "linked", (1, "early"): "linked", (1, "alone"): "no result", (1, "lost"): "no call",
        (2, "early"): "arguments.a is not of type integer", (2, "text"): "arguments are not JSON",
        (2, "none"): "arguments are not JSON", (2, "other"): "unknown tool", (2, "more"): "arguments has the unknown d",
        (2, "less"): "arguments lacks a", (3, "p"): "circular", (3, "q"): "circular", (None, "n"): "no result"}
    place = {(r.conv_id, r.call_id): (r.position, r.turn) for r in out}
    assert place[1, "late"] > place[1, "early"]
    twice = {json.loads(r.message)["arguments"]["a"]: json.loads(r.message)["result"] for r in out if r.conv_id == 4}
    assert twice == {1: "first", 2: "second"}
    assert next(r.message for r in out if r.call_id == "late") == '{"arguments":{"a":1,"b":"$early"},"id":"late","result":null,"tool":"add"}'


def test_long_chains_and_circles(spark):
    """Calls in a chain that cite later ones are ordered, and all calls of a circle are found, however long."""
    cite = lambda name: json.dumps({"a": 1, "b": f"${name}"})
    chain = [call(1, i, f"c{i}", cite(f"c{i + 1}")) for i in range(60)] + [call(1, 60, "c60", '{"a": 1}')]
    circle = [call(2, i, f"c{i}", cite(f"c{(i - 1) % 12}")) for i in range(12)]
    after = [call(2, 20, "follows", cite("c5")), call(2, 21, "free", '{"a": 1}'), call(3, 1, "self", cite("self"))]
    # Few rows a batch, so that chains go over several batches.
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        out = link_tool_calls(spark.createDataFrame(chain + circle + after, COLUMNS), TOOLS).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    state = {(r.conv_id, r.call_id): r.status for r in out}
    assert {k for k, v in state.items() if v == "circular"} == {(2, f"c{i}") for i in range(12)} | {(2, "follows"), (3, "self")}
    place = {r.call_id: r.position for r in out if r.conv_id == 1}
    assert len(place) == 61 and all(place[f"c{i}"] > place[f"c{i + 1}"] for i in range(60))


def test_empty_table(spark):
    assert link_tool_calls(spark.createDataFrame([], COLUMNS), TOOLS).count() == 0


def test_arguments_that_no_text_can_hold(spark):
    # Made-up arguments: half an emoji, as cut-off texts have it, and lists within lists.
    rows = [call(1, 1, "half", r'{"a": 1, "b": "\ud83d"}'), call(1, 2, "deep", "[" * 200_000), call(1, 3, "nested", "[" * 100_000 + "]" * 100_000),
            call(1, 4, "whole", r'{"a": 1, "b": "\ud83d\ude00"}'), answer(1, 5, "whole", "x")]
    out = {r.call_id: (r.status, json.loads(r.message)["arguments"]) for r in link_tool_calls(spark.createDataFrame(rows, COLUMNS), TOOLS).collect()}
    assert out["half"] == ("arguments hold half a character", rows[0][6]) and out["whole"] == ("linked", {"a": 1, "b": "\U0001f600"})
    assert out["deep"][0] == out["nested"][0] == "arguments are nested too deeply" and out["deep"][1] == rows[1][6]


def test_schema_faults():
    assert fault(None, {"type": ["string", "null"]}) == "" and fault(1, {"type": ["string", "null"]}) == "arguments is not of type string or null"
    assert fault({"a": True}, TOOLS["add"]) == "arguments.a is not of type integer"
    assert fault({"a": 1, "c": 2}, TOOLS["add"]) == "arguments.c is none of the values allowed"
    assert fault([1, "x"], {"type": "array", "items": {"type": "number"}}) == "arguments[1] is not of type number"
    assert canonical({"b": "é", "a": [1, None]}) == '{"a":[1,null],"b":"é"}'
