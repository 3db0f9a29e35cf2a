"""Chat formatting for tool use: calls linked with their results.

Calls and results meet by conversation and identifier, calls are ordered by
what they build on, arguments are checked against the tools' schemas, and
each exchange is written as canonical JSON (sorted keys, no spaces).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyjoin.llm.tables import settled

# What Spark calls the JSON types that a schema may ask for.
_TYPES = {"string": "STRING", "integer": "BIGINT", "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL"}


def steps(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) for calls with an ``after``, the call_id that they build on, or null.

    step is 0 for a call that builds on no known call and one more than its
    predecessor's otherwise, so sorting by it is a topological order.  Calls
    on or behind a cycle get null.  Distances double each round, so a chain
    of n calls takes log2(n) rounds.
    """
    known = calls.select("conv_id", F.col("call_id").alias("after"), F.lit(True).alias("known"))
    now = settled(calls.select("conv_id", "call_id", "after").join(known, ["conv_id", "after"], "left")
                  .select("conv_id", "call_id", F.when(F.col("known"), F.col("after")).alias("after"),
                          F.when(F.col("known"), 1).otherwise(0).alias("step")))
    total, covered = now.count(), 1
    while covered <= total and not now.where("after is not null").isEmpty():
        behind = now.select("conv_id", F.col("call_id").alias("after"), F.col("after").alias("next"), F.col("step").alias("more"))
        now = settled(now.join(behind, ["conv_id", "after"], "left")
                      .select("conv_id", "call_id", F.col("next").alias("after"), (F.col("step") + F.coalesce("more", F.lit(0))).alias("step")))
        covered *= 2
    return now.select("conv_id", "call_id", F.when(F.col("after").isNull(), F.col("step")).alias("step"))


def _faults(arguments: Column, parameters: Column) -> Column:
    """What is wrong with parsed arguments (map of variants), by parameter name."""
    kinds = F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair])

    def fault(p: Column) -> Column:
        value = arguments[p["parameter"]]
        kind = F.regexp_extract(F.schema_of_variant(value), r"^\w+", 0)
        return F.when(value.isNull() | (kind == "VOID"), F.when(p["required"], F.concat(F.lit("missing: "), p["parameter"]))) \
            .when(~F.array_contains(F.split(kinds[p["type"]], r"\|"), kind), F.concat(F.lit("not "), p["type"], F.lit(": "), p["parameter"]))

    names = F.transform(parameters, lambda p: p["parameter"])
    unknown = F.transform(F.array_except(F.map_keys(arguments), names), lambda name: F.concat(F.lit("unknown: "), name))
    return F.array_sort(F.concat(F.array_compact(F.transform(parameters, fault)), unknown))


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call or unclaimed result: conv_id, call_id, step, name, faults, json.

    ``calls`` has conv_id, call_id, name, arguments (JSON text) and after (a
    call_id or null), ``results`` has conv_id, call_id and content, and
    ``schemas`` one row per tool parameter: name, parameter, type, required;
    a null parameter declares a tool without any.  Rows without conv_id or
    call_id are left out.  Repeated rows count once; of different calls or
    results under one identifier the first in sort order is used and a fault
    is noted.  json holds the call and its result with sorted keys;
    arguments that are not a JSON object stay as text.  Empty tables give no
    rows.
    """
    key = ["conv_id", "call_id"]
    call = F.struct("name", "arguments", "after")
    made = calls.dropna(subset=key).groupBy(key).agg(F.min(call).alias("call"), (F.min(call) != F.max(call)).alias("calls_differ"))
    made = settled(made.select(*key, "call.*", F.coalesce("calls_differ", F.lit(False)).alias("calls_differ"), F.lit(True).alias("called")))
    given = results.dropna(subset=key).groupBy(key).agg(F.min("content").alias("content"), (F.min("content") != F.max("content")).alias("results_differ"),
                                                        F.lit(True).alias("answered"))
    parameter = F.struct("parameter", "type", F.coalesce("required", F.lit(False)).alias("required"))
    tools = schemas.groupBy("name").agg(F.array_sort(F.collect_set(F.when(F.col("parameter").isNotNull(), parameter))).alias("parameters"))

    rows = made.join(steps(made), key).join(tools, "name", "left").join(given, key, "full")
    parsed = F.try_parse_json("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    rows = rows.withColumn("parsed", F.when(is_object, parsed)) \
        .withColumn("values", F.try_variant_get("parsed", "$", "map<string,variant>"))
    general = F.array_compact(F.array(
        F.when(F.col("called").isNull(), "result without a call"),
        F.when(F.col("answered").isNull(), "no result"),
        F.when(F.col("called") & F.col("step").isNull(), "builds on itself"),
        F.when(F.col("called") & F.col("parameters").isNull(), "unknown tool"),
        F.when(F.col("called") & F.col("parsed").isNull(), "arguments are not an object"),
        F.when(F.col("calls_differ"), "different calls under one identifier"),
        F.when(F.col("results_differ"), "different results under one identifier")))
    faults = F.concat(general, F.coalesce(_faults(F.col("values"), F.col("parameters")), F.array().cast("array<string>")))
    quoted = lambda c: F.coalesce(F.regexp_extract(F.to_json(F.array(c)), r"(?s)^\[(.*)\]$", 1), F.lit("null"))
    text = F.concat(F.lit('{"arguments":'), F.coalesce(F.to_json("parsed"), quoted("arguments")), F.lit(',"id":'), quoted("call_id"),
                    F.lit(',"name":'), quoted("name"), F.lit(',"result":'), quoted("content"), F.lit("}"))
    return rows.select(*key, "step", "name", faults.alias("faults"), text.alias("json"))
