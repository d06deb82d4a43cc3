"""Tool calls of conversations, linked with their results, ordered, checked and serialised."""

from __future__ import annotations

import json
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.session import checkpoint_root

# {tool name: {argument name: (JSON type, required)}}
Schemas = dict[str, dict[str, tuple[str, bool]]]

_TYPES = {
    "string": str,
    "integer": int,
    "number": (int, float),
    "boolean": bool,
    "array": list,
    "object": dict,
}
REFERENCE = "$result"


def canonical(value: Any) -> str:
    """JSON with sorted keys, no spare white space and text unescaped; equal values give equal strings.

    Halves of characters, which no text can hold, stay escaped.
    """
    return _whole(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False))


def _whole(text: str) -> str:
    return text.encode("utf-8", "backslashreplace").decode()


def _examined(name: str | None, text: str | None, schemas: Schemas) -> tuple[str, list[str], list[str]]:
    """Canonical arguments, identifiers they use and problems; null and none if the text is not JSON or nested too deeply."""
    try:
        arguments = json.loads(text or "", parse_constant=_refused)
        used = sorted({_whole(one) for one in references(arguments)})
        return canonical(arguments), used, [_whole(one) for one in problems(name, arguments, schemas)]
    except (ValueError, RecursionError):
        return "null", [], problems(name, None, schemas)


def _refused(constant: str) -> None:
    raise ValueError(f"not JSON: {constant}")


def references(value: Any) -> list[str]:
    """Identifiers of the calls whose results an argument value uses, as {"$result": identifier}."""
    if isinstance(value, dict):
        if set(value) == {REFERENCE}:
            return [str(value[REFERENCE])]
        return [found for part in value.values() for found in references(part)]
    return [found for part in value for found in references(part)] if isinstance(value, list) else []


def problems(name: str | None, arguments: Any, schemas: Schemas) -> list[str]:
    """What is wrong with a call's arguments, in a fixed order; nothing if they fit the tool's schema."""
    if name not in schemas:
        return ["unknown tool"]
    if not isinstance(arguments, dict):
        return ["arguments are not a JSON object"]
    schema, found = schemas[name], []
    for key, (kind, required) in sorted(schema.items()):
        if key not in arguments:
            found += [f"missing {key}"] * required
        elif not references({"": arguments[key]}) and not _is(arguments[key], kind):
            found.append(f"{key} is not of type {kind}")
    return found + [f"unexpected {key}" for key in sorted(set(arguments) - set(schema))]


def _is(value: Any, kind: str) -> bool:
    return isinstance(value, _TYPES[kind]) and (kind == "boolean" or not isinstance(value, bool))


def linked_calls(calls: DataFrame, results: DataFrame, schemas: Schemas) -> DataFrame:
    """Every tool call with its result, its place in a dependency order and its canonical record.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON); ``results``
    has conv_id, turn, call_id and content.  Both are joined on conversation
    and identifier.  Columns: conv_id, call_id, call_turn, result_turn, level,
    n_results, status, problems, record.

    * status is ``answered``, ``unanswered``, ``early`` (the result stands
      before its call) or ``orphan`` (a result without a call).
    * level is 0 for calls that use no other result, else one more than the
      highest level they use; sorting by level, turn and identifier is a
      topological order.  It is null for calls that wait for each other and
      for orphans.
    * Arguments that are not JSON, or nested deeper than Python reads, count as
      null, which is one of the problems.
    * Of repeated calls or results with one identifier the earliest counts;
      n_results tells how many results there were.  Rows without conversation
      or identifier link with nothing.
    """
    checkpoint_root(calls.sparkSession)
    keys = ["conv_id", "call_id"]

    def examine(names: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for name, text in zip(names, texts):
            rows.append(_examined(name, text, schemas))
        return pd.DataFrame(rows, columns=["arguments", "uses", "problems"])

    first_call = F.min(F.struct("turn", "name", "arguments"))
    first_result = F.min(F.struct("turn", "content"))
    asked = calls.groupBy(*keys).agg(first_call.alias("_call"))
    examined = F.pandas_udf(examine, "arguments string, uses array<string>, problems array<string>")
    asked = asked.withColumn("_seen", examined("_call.name", "_call.arguments")).checkpoint()
    answered = results.groupBy(*keys).agg(first_result.alias("_result"), F.count(F.lit(1)).alias("n_results"))
    call_turn, result_turn = F.col("_call.turn"), F.col("_result.turn")
    status = (
        F.when(F.col("_call").isNull(), "orphan")
        .when(F.col("_result").isNull(), "unanswered")
        .when(result_turn < call_turn, "early")
        .otherwise("answered")
    )

    def record(frame: pd.DataFrame) -> pd.Series:
        rows = frame.itertuples(index=False)
        made = [
            f'{{"arguments":{row.arguments or "null"},"id":{canonical(row.call_id)},"name":{canonical(row.name)},"result":{canonical(row.content)}}}'
            for row in rows
        ]
        return pd.Series(made, dtype=object)

    fields = F.struct(
        "call_id", F.col("_call.name").alias("name"), F.col("_seen.arguments").alias("arguments"), F.col("_result.content").alias("content")
    )
    return (
        asked.join(answered, keys, "full_outer")
        .join(_levels(asked.select(*keys, F.col("_seen.uses").alias("uses"))), keys, "left")
        .select(
            *keys,
            call_turn.alias("call_turn"),
            result_turn.alias("result_turn"),
            "level",
            F.coalesce("n_results", F.lit(0)).alias("n_results"),
            status.alias("status"),
            F.coalesce("_seen.problems", F.array().cast("array<string>")).alias("problems"),
            F.pandas_udf(record, "string")(fields).alias("record"),
        )
    )


def _levels(calls: DataFrame) -> DataFrame:
    """Place the calls round by round: each round takes those that wait for no call still open."""
    keys = ["conv_id", "call_id"]
    known = calls.select("conv_id", F.col("call_id").alias("used"))
    waits = calls.select(*keys, F.explode("uses").alias("used")).join(known, ["conv_id", "used"], "left_semi")
    placed = calls.join(waits, keys, "left_anti").select(*keys, F.lit(0).alias("level"))
    waits = waits.checkpoint()
    latest, level = placed.checkpoint(), 0
    placed = latest
    while not waits.isEmpty() and not latest.isEmpty():
        level += 1
        done = latest.select("conv_id", F.col("call_id").alias("used"))
        still = waits.join(done, ["conv_id", "used"], "left_anti").checkpoint()
        latest = waits.select(*keys).distinct().join(still, keys, "left_anti").withColumn("level", F.lit(level)).checkpoint()
        placed, waits = placed.union(latest), still
    return placed
