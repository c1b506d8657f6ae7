"""Link tool calls in chats to their results, order them, check their arguments, write them as JSON.

Every step is a DataFrame operation. Calls meet results by conversation and identifier. A
call may need the results of others; its step is one more than theirs, found by resolving
all calls whose needs are met, again and again, so there are as many passes as the longest
chain of needs is long. JSON is canonical: keys sorted, no white space.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.sources.storage import stage

CALL = ["conv_id", "call_id"]
SCHEMA_OF_PARAMETERS = "struct<properties: map<string, struct<type: string>>, required: array<string>>"


def call_steps(calls: DataFrame) -> DataFrame:
    """Topological step of every call from 0: ``conv_id, call_id, step``.

    ``calls`` has one row per identifier, with the identifiers it ``needs``. A need that no
    call has is ignored. Calls in a circle of needs, or behind one, are absent.
    """
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    needs = calls.select(*CALL, F.explode(F.array_distinct("needs")).alias("need")).join(known, ["conv_id", "need"])
    edges = stage(needs.withColumn("after", F.lit(None).cast("int")), "needs")
    ready = stage(calls.select(*CALL).join(edges, CALL, "left_anti").withColumn("step", F.lit(0)), "steps")
    steps = [ready]
    while not ready.isEmpty():
        met = ready.select("conv_id", F.col("call_id").alias("need"), "step")
        edges = stage(edges.join(met, ["conv_id", "need"], "left").select(
            *CALL, "need", F.coalesce("after", "step").alias("after")), "needs")
        ready = edges.groupBy(*CALL).agg((F.max("after") + 1).alias("step"), F.count_if(F.col("after").isNull()).alias("open"))
        ready = stage(ready.where("open = 0").select(*CALL, "step"), "steps")
        edges = edges.join(ready, CALL, "left_anti")
        steps.append(ready)
    return reduce(DataFrame.union, steps)


def _has_type(wanted: Column, found: Column) -> Column:
    """Whether a JSON value of Spark's variant type ``found`` is of the JSON Schema type ``wanted``."""
    whole = found.rlike(r"^(BIGINT|DECIMAL\(\d+,0\))$")
    return (F.when(wanted == "integer", whole).when(wanted == "number", found.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"))
            .when(wanted == "string", found == "STRING").when(wanted == "boolean", found == "BOOLEAN")
            .when(wanted == "array", found.startswith("ARRAY")).when(wanted == "object", found.startswith("OBJECT"))
            .when(wanted == "null", found == "VOID").otherwise(True))


def argument_problems(arguments: Column, parameters: Column) -> Column:
    """What is wrong with JSON arguments by a tool's JSON Schema: required ones missing, and wrong types."""
    schema = F.from_json(parameters, SCHEMA_OF_PARAMETERS)
    given = F.from_json(arguments, "map<string, variant>")
    required = F.coalesce(schema["required"], F.array().cast("array<string>"))
    missing = F.transform(F.array_except(required, F.map_keys(given)), lambda k: F.concat(F.lit("missing "), k))
    wrong = F.filter(F.map_entries(given), lambda e: ~F.coalesce(
        _has_type(F.try_element_at(schema["properties"], e["key"])["type"], F.schema_of_variant(e["value"])), F.lit(True)))
    wrong = F.transform(wrong, lambda e: F.concat(F.lit("wrong type "), e["key"]))
    is_object = F.schema_of_variant(F.try_parse_json(arguments)).startswith("OBJECT")
    return F.when(~F.coalesce(is_object, F.lit(False)), F.array(F.lit("arguments are no JSON object"))).otherwise(
        F.array_sort(F.concat(missing, wrong)))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per tool call: ``conv_id, call_id, turn, name, step, result_turn, problems, message``.

    ``calls`` has ``conv_id, turn, call_id, name, arguments`` (JSON) and ``needs`` (identifiers
    of calls whose results it uses), ``results`` has ``conv_id, turn, call_id, content``, and
    ``tools`` has ``name`` and ``parameters`` (JSON Schema). ``message`` is the call with its
    result as canonical JSON, ``problems`` is empty for a sound call.

    Of calls that repeat an identifier in a conversation the earliest counts, and so with
    results; equal rows count once. Calls without a conversation or identifier cannot be
    linked and only have that problem.
    """
    row = ["turn", "name", "arguments", "needs"]
    calls = stage(calls.select(*CALL, *row).distinct(), "calls")
    linkable = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    first = stage(calls.where(linkable).groupBy(*CALL).agg(F.min(F.struct(*row)).alias("first")), "first-calls")
    steps = call_steps(first.select(*CALL, "first.needs"))
    answers = results.groupBy(*CALL).agg(F.min(F.struct("turn", "content")).alias("answer"))
    tools = tools.groupBy("name").agg(F.min("parameters").alias("parameters"))
    linked = (first.join(steps, CALL, "left").join(answers, CALL, "left")
              .select(*CALL, "first.*", "step", "answer").join(tools, "name", "left"))
    content = F.col("answer.content")
    problems = F.concat(
        F.when(F.col("answer").isNull(), F.array(F.lit("no result")))
        .when(F.col("answer.turn") <= F.col("turn"), F.array(F.lit("result before call"))).otherwise(F.array()),
        F.when(F.col("step").isNull(), F.array(F.lit("circular needs"))).otherwise(F.array()),
        F.when(F.col("parameters").isNull(), F.array(F.lit("unknown tool")))
        .otherwise(argument_problems(F.col("arguments"), F.col("parameters"))))
    message = F.to_json(F.struct(
        F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), "name",
        F.coalesce(F.try_parse_json(content), content.cast("variant")).alias("result")))
    linked = linked.select(*CALL, "turn", "name", "step", F.col("answer.turn").alias("result_turn"),
                           problems.alias("problems"), message.alias("message"))
    rest = calls.join(first.select(*CALL, F.col("first").alias("counts")), CALL, "left").where(
        F.col("counts").isNull() | (F.struct(*row) != F.col("counts")))
    nothing = F.lit(None)
    return linked.union(rest.select(
        *CALL, "turn", "name", nothing.cast("int"), nothing.cast("long"),
        F.array(F.when(F.col("counts").isNull(), "no identifier").otherwise("repeated identifier")), nothing.cast("string")))
