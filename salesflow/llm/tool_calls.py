"""Linking tool calls of conversations to their results, in order, as canonical JSON.

Calls and results meet by conversation and call identifier. A call may build on the
result of another one, its parent; calls are ordered so that a parent comes first. The
place of a call in that order is its depth, found by letting every call point to the
parent of its parent, again and again, so a chain of n calls takes log2(n) rounds.

Each call becomes one row, so a very long conversation is not gathered anywhere.
"""

from __future__ import annotations

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesflow.session import stored

TYPES = {"string": str, "object": dict, "array": list, "boolean": bool, "null": type(None)}


def canonical(value: object) -> str:
    """JSON with sorted keys and no spaces; non-ASCII characters as they are."""
    return json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def schema_errors(value: object, schema: dict, path: str = "$") -> list[str]:
    """What in ``value`` breaks a JSON schema of type, enum, minimum, maximum, required,
    properties, additionalProperties and items."""
    kinds = schema.get("type") or []
    kinds = [kinds] if isinstance(kinds, str) else kinds
    number = isinstance(value, (int, float)) and not isinstance(value, bool)
    fits = {"number": number, "integer": number and (isinstance(value, int) or value.is_integer())}
    if kinds and not any(fits[k] if k in fits else isinstance(value, TYPES[k]) for k in kinds):
        return [f"{path}: not of type {' or '.join(kinds)}"]
    errors = []
    if "enum" in schema and value not in schema["enum"]:
        errors.append(f"{path}: not an allowed value")
    if number and value < schema.get("minimum", value) or number and value > schema.get("maximum", value):
        errors.append(f"{path}: out of range")
    if isinstance(value, dict):
        known = schema.get("properties", {})
        errors += [f"{path}.{k}: missing" for k in schema.get("required", []) if k not in value]
        for k in sorted(value):
            if k in known:
                errors += schema_errors(value[k], known[k], f"{path}.{k}")
            elif schema.get("additionalProperties") is False:
                errors.append(f"{path}.{k}: unknown")
    if isinstance(value, list) and "items" in schema:
        for i, item in enumerate(value):
            errors += schema_errors(item, schema["items"], f"{path}[{i}]")
    return errors


def checked_arguments(text: str | None, schema: dict) -> tuple[object, list[str]]:
    """The arguments in a JSON text and what is wrong with them.

    Text that is no JSON, that nests too deeply or whose escapes are no characters is
    returned as it is.
    """
    try:
        value = json.loads(text) if text is not None else None
        canonical(value).encode()
        return value, schema_errors(value, schema)
    except UnicodeEncodeError:
        return text, ["$: not Unicode"]
    except ValueError:
        return text, ["$: not JSON"]
    except RecursionError:
        return text, ["$: nested too deeply"]


def call_depths(calls: DataFrame) -> DataFrame:
    """``conv_id, call_id, depth``: how many calls a call builds on, one after another.

    ``calls`` has ``conv_id, call_id, parent_id``, one row per call. A parent that does
    not exist counts as none. Calls that lead into a circle have a null depth.
    """
    known = calls.select("conv_id", F.col("call_id").alias("up"), F.lit(1).alias("steps"))
    now = calls.select("conv_id", "call_id", F.col("parent_id").alias("wanted")).join(
        known.withColumnRenamed("up", "wanted"), ["conv_id", "wanted"], "left").select(
        "conv_id", "call_id", F.when(F.col("steps") == 1, F.col("wanted")).alias("up"), F.coalesce("steps", F.lit(0)).alias("steps"))
    now, open_before = stored(now, "call-parents"), -1
    while (still_open := now.where("up is not null").count()) not in (0, open_before):
        above = now.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next_up"), F.col("steps").alias("more"))
        now = stored(now.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "call_id", F.col("next_up").alias("up"), (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps")), "call-parents")
        open_before = still_open
    return now.select("conv_id", "call_id", F.when(F.col("up").isNull(), F.col("steps")).alias("depth"))


def _once(df: DataFrame, *values: str) -> DataFrame:
    """One row per call identifier: the earliest by turn."""
    return (df.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()).groupBy("conv_id", "call_id")
            .agg(F.min(F.struct("turn", *values)).alias("v")).select("conv_id", "call_id", *[f"v.{c}" for c in ("turn", *values)]))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Each call with its result as one JSON message, in an order that puts parents first.

    ``calls``: ``conv_id, call_id, turn, name, arguments`` (JSON text), ``parent_id``.
    ``results``: ``conv_id, call_id, turn, content``. ``schemas``: a JSON schema per tool.
    Returns ``conv_id, depth, turn, call_id, answered, errors, message``, sorted by the
    first four. ``errors`` lists what is wrong with the arguments, empty if nothing is.

    A repeated identifier counts once, with its earliest turn; rows without one are left
    out. A call without a result has a null result. Other columns are ignored.
    """
    def write(ids: pd.Series, names: pd.Series, arguments: pd.Series, parents: pd.Series, contents: pd.Series) -> pd.DataFrame:
        rows = []
        for call, name, text, parent, content in zip(ids, names, arguments, parents, contents):
            value, errors = checked_arguments(text, schemas.get(name, {}))
            if not errors and name not in schemas:
                errors = [f"unknown tool {name}"]
            rows.append((canonical({"arguments": value, "id": call, "name": name, "parent": parent, "result": content}), errors))
        return pd.DataFrame(rows, columns=["message", "errors"])

    written = F.pandas_udf(write, "message string, errors array<string>")
    calls = _once(calls, "name", "arguments", "parent_id")
    answers = _once(results, "content").select("conv_id", "call_id", "content", F.lit(True).alias("answered"))
    linked = calls.join(answers, ["conv_id", "call_id"], "left").join(call_depths(calls), ["conv_id", "call_id"])
    linked = linked.withColumn("written", written("call_id", "name", "arguments", "parent_id", "content"))
    return linked.select("conv_id", "depth", "turn", "call_id", F.coalesce("answered", F.lit(False)).alias("answered"),
                         "written.errors", "written.message").orderBy("conv_id", F.asc_nulls_last("depth"), "turn", "call_id")
