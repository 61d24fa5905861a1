"""Tool-call linking: conversations as canonical JSON with each call beside its result.

Calls and results are joined by identifier.  An argument ``"$id"`` cites the result of another call, so a
call comes after the calls that it cites.  Arguments are checked against the tool's schema.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitspark.session import materialize

CITED = r'"\$([^"\\]+)"'
KINDS = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys and no white space."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def fault(value: object, schema: dict, at: str = "arguments") -> str:
    """What is wrong with ``value`` by a JSON schema's type, enum, required, properties, additionalProperties and items."""
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(isinstance(value, KINDS[k]) and not (isinstance(value, bool) and k in ("integer", "number")) for k in kinds):
        return f"{at} is not of type {' or '.join(kinds)}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at} is none of the values allowed"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at} lacks {name}"
        for name, part in sorted(value.items()):
            if name not in known and not schema.get("additionalProperties", True):
                return f"{at} has the unknown {name}"
            if found := fault(part, known.get(name, {}), f"{at}.{name}"):
                return found
    if isinstance(value, list):
        return next(filter(None, (fault(x, schema.get("items", {}), f"{at}[{i}]") for i, x in enumerate(value))), "")
    return ""


def link_tool_calls(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """One row per tool call, with its place in the conversation and its canonical JSON.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool`` and ``arguments`` (JSON);
    calls have the role ``assistant`` and results the role ``tool``.  ``tools`` maps a tool's name to the schema of its
    arguments.  Returns ``conv_id``, ``call_id``, ``position``, ``turn``, ``status`` and ``message``; sorting a
    conversation by ``position``, ``turn`` and ``call_id`` puts every call after the calls that it cites.

    ``status`` is ``linked``, ``no result``, ``no call`` (a result alone), ``circular`` (calls that cite each other in a
    circle, or follow such calls) or what is wrong with the arguments.  Where an identifier is repeated within a
    conversation, its first call gets its first result, and so on.  Rows without an identifier or with
    another role are no part of a call.  Null arguments are faulty, and so are those that hold half a surrogate pair or are
    nested beyond what a JSON reader takes; their text is then kept as it is.  An empty table gives an empty result.
    """
    same = ["conv_id", "call_id", "nth"]
    nth = F.row_number().over(Window.partitionBy("conv_id", "call_id", "role").orderBy("turn", "text", "arguments"))
    given = materialize(messages.where("call_id IS NOT NULL AND role IN ('assistant', 'tool')").select(
        "conv_id", "call_id", nth.alias("nth"), "turn", "role", "text", "tool", "arguments"), "tool-messages")
    calls = given.where("role = 'assistant'").select(*same, "turn", "tool", "arguments", F.lit(True).alias("called"))
    results = given.where("role = 'tool'").select(*same, F.col("turn").alias("answered"), F.col("text").alias("result"))

    moved = _positions(calls)
    linked = (calls.join(results, same, "full").join(moved, ["conv_id", "call_id"], "left")
              .withColumn("turn", F.coalesce("turn", "answered"))
              .withColumn("position", F.coalesce("position", "turn"))
              .withColumn("circular", F.coalesce("circular", F.lit(False))))
    kinds = dict(linked.dtypes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            states, texts = [], []
            for r in batch.to_pylist():
                try:
                    arguments = json.loads(r["arguments"] or "")
                    canonical(arguments).encode()
                    wrong = fault(arguments, tools[r["tool"]]) if r["tool"] in tools else "unknown tool"
                except UnicodeEncodeError:
                    arguments, wrong = r["arguments"], "arguments hold half a character"
                except RecursionError:
                    arguments, wrong = r["arguments"], "arguments are nested too deeply"
                except ValueError:
                    arguments, wrong = r["arguments"], "arguments are not JSON"
                states.append("no call" if not r["called"] else "circular" if r["circular"] else wrong
                              or ("no result" if r["answered"] is None else "linked"))
                texts.append(canonical({"id": r["call_id"], "tool": r["tool"], "arguments": arguments, "result": r["result"]}))
            yield pa.record_batch([*[batch.column(c) for c in ("conv_id", "call_id", "position", "turn")],
                                   pa.array(states, pa.string()), pa.array(texts, pa.string())],
                                  names=["conv_id", "call_id", "position", "turn", "status", "message"])

    return linked.mapInArrow(write, f"conv_id {kinds['conv_id']}, call_id string, position {kinds['position']}, "
                                    f"turn {kinds['turn']}, status string, message string")


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Place the calls of each batch behind those that they cite, as far as these are in the batch and can be placed."""
    for batch in batches:
        calls = {(r["conv_id"], r["call_id"]): r | {"cites": set(r["cites"])} for r in batch.to_pylist()}
        citing = defaultdict(list)
        for r in calls.values():
            for cited in r["cites"]:
                citing[r["conv_id"], cited].append(r)
        ready = [r for r in calls.values() if not r["cites"]]
        for placed in ready:  # grows while it is read
            for r in citing[placed["conv_id"], placed["call_id"]]:
                r["position"] = max(r["position"], placed["position"] + 1)
                r["cites"].remove(placed["call_id"])
                if not r["cites"]:
                    ready.append(r)
        yield pa.RecordBatch.from_pylist([r | {"cites": list(r["cites"])} for r in calls.values()], batch.schema)


def _positions(calls: DataFrame) -> DataFrame:
    """(``conv_id``, ``call_id``, ``position``, ``circular``) of every call.

    In conversations where each call cites earlier ones only, calls stay at their turn.  In the others each round
    places the calls whose cited calls are all placed: within a batch of rows along whole chains, and between
    batches by a join.  When a round places none that others wait for, what is left is circular.
    """
    key = ["conv_id", "call_id"]
    at = materialize(calls.groupBy(*key).agg(F.max("turn").alias("position")), "positions")
    turns = at.select(*key, F.coalesce("position", F.lit(0)).alias("position"))
    cites = calls.select(*key, F.explode(F.regexp_extract_all("arguments", F.lit(CITED), F.lit(1))).alias("cited")).distinct()
    cites = cites.join(turns.select("conv_id", F.col("call_id").alias("cited"), F.col("position").alias("before")), ["conv_id", "cited"])
    cites = materialize(cites.join(turns, key), "citations")
    mixed = materialize(cites.where("before >= position").select("conv_id").distinct(), "out-of-order")
    if mixed.isEmpty():
        return at.withColumn("circular", F.lit(False))

    cited = cites.groupBy(*key).agg(F.collect_list("cited").alias("cites"))
    none = F.array().cast("array<string>")
    waiting = turns.join(mixed, "conv_id", "left_semi").join(cited, key, "left").select(*key, "position", F.coalesce("cites", none).alias("cites"))
    kinds = ", ".join(f"{c} {k}" for c, k in waiting.dtypes)
    found = []
    while True:
        tried = waiting.repartitionByRange("conv_id", "position", "call_id").sortWithinPartitions("conv_id", "position")
        tried = materialize(tried.mapInArrow(_place, kinds), "placed")
        placed, left = tried.where("size(cites) = 0"), tried.where("size(cites) > 0")
        found.append(placed.select(*key, F.col("position").alias("moved"), F.lit(False).alias("circular")))
        before = placed.select("conv_id", F.col("call_id").alias("cited"), (F.col("position") + 1).alias("least"))
        met = materialize(left.select(*key, F.explode("cites").alias("cited")).join(before, ["conv_id", "cited"])
                          .groupBy(*key).agg(F.max("least").alias("least"), F.collect_list("cited").alias("met")), "met")
        if met.isEmpty():
            found.append(left.select(*key, F.col("position").alias("moved"), F.lit(True).alias("circular")))
            break
        waiting = left.join(met, key, "left").select(
            *key, F.greatest("position", "least").alias("position"), F.array_except("cites", F.coalesce("met", none)).alias("cites"))
    return at.join(reduce(DataFrame.union, found), key, "left").select(
        *key, F.coalesce("moved", "position").alias("position"), F.coalesce("circular", F.lit(False)).alias("circular"))
