"""Tool calls of conversations joined with their results, in an order that respects what each call needs.

A call may use the result of another by naming it as ``"$<call id>"`` in its
arguments, and then comes after it.  Arguments are checked against the
declared parameters of the tool, and all JSON is written in canonical form:
sorted keys, no white space.  All steps are DataFrame functions.

Call ids need to be unique only within a turn.  Where a conversation uses one
again, results and arguments that name it mean the latest call before them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonegap.sinks.tables import materialize

#: What ``schema_of_variant`` calls the values that fit each declared type.
JSON_TYPES = {
    "string": "STRING",
    "integer": "BIGINT",
    "number": "BIGINT|DOUBLE|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
}
CALLS = "tool_calls array<struct<id: string, name: string, arguments: variant>>"
RESULT = "tool_call_id string, content variant"
_KEYS = ["conv_id", "call_id"]


def read_calls(messages: DataFrame) -> DataFrame:
    """The tool calls in assistant messages, a row each with its ``turn``; calls alike in all columns count once."""
    found = messages.where("role = 'assistant'").withColumn("call", F.explode(F.from_json("text", CALLS)["tool_calls"]))
    return found.select(
        "conv_id", F.col("call.id").alias("call_id"), "turn", "call.name", F.to_json("call.arguments").alias("arguments")
    ).distinct()


def read_results(messages: DataFrame) -> DataFrame:
    """The results in tool messages, a row each; results alike in all columns count once."""
    parsed = messages.where("role = 'tool'").withColumn("answer", F.from_json("text", RESULT))
    return parsed.where("answer.tool_call_id is not null or answer.content is not null").select(
        "conv_id", F.col("answer.tool_call_id").alias("call_id"), F.col("turn").alias("result_turn"), F.to_json("answer.content").alias("result")
    ).distinct()


def _place(turn: str, missing: int) -> Column:
    return F.coalesce(F.col(turn).cast("long"), F.lit(missing).cast("long")).alias("at")


def _with_call_places(rows: DataFrame, calls: DataFrame) -> DataFrame:
    """``rows`` with ``before`` and ``after``: where the nearest calls with their ``call_id`` stand, seen from ``at``.

    A call at the same place counts as before.
    """
    known = calls.where("conv_id is not null and call_id is not null").select(*_KEYS, "at", F.col("at").alias("_call"), F.lit(False).alias("_row"))
    both = known.unionByName(rows.withColumn("_row", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy(*_KEYS).orderBy("at", "_row")
    before = F.last("_call", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
    after = F.first("_call", ignorenulls=True).over(order.rowsBetween(0, Window.unboundedFollowing))
    return both.withColumns({"before": before, "after": after}).where("_row").drop("_call", "_row")


def _node(call_id: str, at: str, alone: Column) -> Column:
    """What tells a call from others in its conversation; calls without an id differ by their arguments."""
    return F.struct(F.col(call_id).alias("id"), F.col(at).alias("at"), alone.cast("string").alias("alone"))


def _needs(calls: DataFrame) -> DataFrame:
    """The calls that each of ``calls`` names; one that names its own id means an earlier call, if there is any."""
    named = F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'"\$([^"]+)"'), F.lit(1)))
    pairs = calls.select("conv_id", "node", F.col("call_id").alias("own"), "at", F.explode(named).alias("call_id"))
    pairs = pairs.withColumn("at", F.when(F.col("own") == F.col("call_id"), F.col("at") - 1).otherwise(F.col("at")))
    found = _with_call_places(pairs, calls).withColumn("needed", F.coalesce("before", "after"))
    return found.select("conv_id", F.col("node").alias("call_id"), _node("call_id", "needed", F.lit(None)).alias("needed_id"))


def _with_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """``calls`` with the ``results`` that belong to them, and a row for each result without a call.

    Calls of one turn that share an id take its results in turn, and the last
    of them takes what is left, a row for each.
    """
    placed = _with_call_places(results.withColumn("at", _place("result_turn", (1 << 63) - 1)), calls).drop("at", "after")
    lists = placed.where("before is not null").groupBy(*_KEYS, F.col("before").alias("at")).agg(
        F.array_sort(F.collect_list(F.struct("result_turn", "result"))).alias("_results")
    )
    alike = Window.partitionBy(*_KEYS, "at")
    nth = F.row_number().over(alike.orderBy("name", "arguments"))
    numbered = calls.withColumns({"_nth": nth, "_last": F.count("*").over(alike) == nth})
    own = F.slice("_results", F.col("_nth"), F.when(F.col("_last"), F.lit((1 << 31) - 1)).otherwise(F.lit(1)))
    joined = numbered.join(lists, [*_KEYS, "at"], "left").withColumn("_result", F.explode_outer(own))
    linked = joined.select(*calls.columns, "_result.result_turn", "_result.result")
    return linked.unionByName(placed.where("before is null").drop("before"), allowMissingColumns=True)


def call_steps(calls: DataFrame, needs: DataFrame) -> DataFrame:
    """``calls`` (``conv_id``, ``call_id``) with ``step``: 0 without needs, else one more than the latest needed call.

    ``needs`` pairs a ``call_id`` with a ``needed_id``.  Needs of unknown calls
    don't count, and calls in a circle get no step.  Each pass takes the calls
    whose needs have all been placed, so there are as many passes as steps.
    """
    known = calls.select("conv_id", F.col("call_id").alias("needed_id")).distinct()
    open_needs = materialize(needs.join(known, ["conv_id", "needed_id"], "left_semi").distinct(), "call-needs")
    waiting = materialize(calls.select(*_KEYS).distinct(), "waiting-calls")
    placed, step = None, 0
    while True:
        split = waiting.join(open_needs.select(*_KEYS).distinct().withColumn("waits", F.lit(True)), _KEYS, "left")
        split = materialize(split, "call-steps")
        ready = split.where("waits is null").select(*_KEYS, F.lit(step).alias("step"))
        placed = ready if placed is None else placed.union(ready)
        waiting = split.where("waits").select(*_KEYS)
        if ready.isEmpty() or waiting.isEmpty():
            return placed
        done = ready.select("conv_id", F.col("call_id").alias("needed_id"))
        open_needs = materialize(open_needs.join(done, ["conv_id", "needed_id"], "left_anti"), "call-needs")
        step += 1


def with_errors(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """``calls`` with sorted ``errors`` of their arguments, an empty list for valid calls.

    ``tools`` has a row for each ``parameter`` of the tool ``name`` with its
    ``type`` and whether it is ``required``.  It must be small, as it goes to
    every task.  Text that refers to another call's result fits any type.
    """
    listed = tools.groupBy("name").agg(F.collect_list(F.struct("parameter", "type", "required")).alias("_parameters"))
    given = F.coalesce(F.expr("try_cast(try_parse_json(arguments) as map<string, variant>)"), F.expr("cast(map() as map<string, variant>)"))
    found = calls.join(F.broadcast(listed), "name", "left").withColumn("_given", given)
    kinds = "transform(map_entries(_given), x -> struct(x.key as key, schema_of_variant(x.value) as kind, to_json(x.value) as value))"
    checks = found.withColumn("_kinds", F.expr(kinds))
    patterns = F.create_map(*[F.lit(x) for kind, names in JSON_TYPES.items() for x in (kind, f"^({names})$")])

    def problem(parameter: Column) -> Column:
        value = F.get(F.filter("_kinds", lambda x: x["key"] == parameter["parameter"]), 0)
        wrong = ~F.regexp_like(value["kind"], patterns[parameter["type"]]) & ~value["value"].startswith('"$')
        return (
            F.when(value.isNull() & parameter["required"], F.concat(parameter["parameter"], F.lit(": missing")))
            .when(wrong, F.concat(parameter["parameter"], F.lit(": not "), parameter["type"]))
        )

    unknown = F.transform(
        F.filter("_kinds", lambda x: ~F.exists("_parameters", lambda p: p["parameter"] == x["key"])),
        lambda x: F.concat(x["key"], F.lit(": unknown")),
    )
    problems = F.concat(F.array_compact(F.transform("_parameters", problem)), unknown)
    errors = F.when(F.col("_parameters").isNull(), F.array(F.lit("unknown tool"))).otherwise(F.array_sort(problems))
    return checks.withColumn("errors", errors).drop("_parameters", "_given", "_kinds")


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every tool call of ``messages`` (``conv_id``, ``turn``, ``role``, ``text``) with its result, step and errors.

    ``record`` holds name, arguments and result as canonical JSON.  A call
    without a result has a null one, a call with several a row for each.  A
    call without an id has the error ``no id``; a result without a call before
    it has nulls for the call and the error ``no call``.  Messages that hold no
    calls or results, null and broken ones included, give no rows.
    """
    calls = read_calls(messages).withColumn("at", _place("turn", -(1 << 62)))
    calls = calls.withColumn("node", _node("call_id", "at", F.when(F.col("call_id").isNull(), F.col("arguments"))))
    calls = materialize(calls, "tool-calls")
    steps = call_steps(calls.select("conv_id", F.col("node").alias("call_id")), _needs(calls))
    ordered = with_errors(calls, tools).join(steps.withColumnRenamed("call_id", "node"), ["conv_id", "node"], "left")
    linked = _with_results(ordered, read_results(messages))
    record = F.to_json(
        F.struct(
            F.expr("try_parse_json(arguments)").alias("arguments"), "name", F.expr("try_parse_json(result)").alias("result")
        )
    )
    no_id = F.when(F.col("call_id").isNull(), F.array(F.lit("no id"))).otherwise(F.expr("cast(array() as array<string>)"))
    errors = F.coalesce(F.array_sort(F.concat("errors", no_id)), F.array(F.lit("no call")))
    return linked.select(*_KEYS, "step", "turn", "result_turn", errors.alias("errors"), record.alias("record"))
