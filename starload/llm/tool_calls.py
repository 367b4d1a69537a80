"""Linking tool calls in conversations to their results, as training messages.

Calls and results are joined by identifier, arguments are checked against the
tool's parameters, calls are put in an order in which every call follows those
whose results it uses, and each pair is written as canonical JSON. Everything
is Spark's own functions, and no conversation is gathered into one row, so a
very long one is spread like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.session import ensure_checkpoint_dir

KEY = ["conv_id", "call_id"]


def argument_errors(arguments: Column, parameters: Column) -> Column:
    """What is wrong with a call's arguments, in a fixed order; an empty array if nothing is.

    ``arguments`` is a variant. ``parameters`` is an array of structs ``name,
    type, required``; types are ``string``, ``integer``, ``number``,
    ``boolean``, ``object`` and ``array``. An argument may be JSON null only if
    it is not required.
    """
    given = F.when(F.schema_of_variant(arguments).startswith("OBJECT"), arguments.cast("map<string,variant>"))
    given = F.coalesce(given, F.create_map().cast("map<string,variant>"))

    def fault(p: Column) -> Column:
        kind = F.schema_of_variant(F.element_at(given, p["name"]))
        fits = (
            F.when(p["type"] == "string", kind == "STRING").when(p["type"] == "integer", kind == "BIGINT")
            .when(p["type"] == "number", kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")).when(p["type"] == "boolean", kind == "BOOLEAN")
            .when(p["type"] == "object", kind.startswith("OBJECT")).when(p["type"] == "array", kind.startswith("ARRAY"))
        )
        absent = kind.isNull() | (kind == "VOID")
        return (
            F.when(absent & p["required"], F.concat(F.lit("missing "), p["name"]))
            .when(~absent & ~F.coalesce(fits, F.lit(False)), F.concat(F.lit("wrong type "), p["name"]))
        )

    known = F.transform(parameters, lambda p: p["name"])
    surplus = F.transform(F.array_sort(F.array_except(F.map_keys(given), known)), lambda n: F.concat(F.lit("unknown "), n))
    return F.concat(F.filter(F.transform(parameters, fault), lambda e: e.isNotNull()), surplus)


def _place_when_ready(calls: DataFrame, edges: DataFrame) -> DataFrame:
    """``conv_id, call_id, later, ordered``: each call placed after all those of ``calls`` that it needs.

    What is in a circle, or needs a call that is, never gets ready and has
    ``ordered`` false.
    """
    waits = edges.join(calls.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_semi").checkpoint()
    missing = F.coalesce("missing", F.lit(0).cast("bigint"))
    calls = calls.join(waits.groupBy(*KEY).agg(F.count("*").alias("missing")), KEY, "left").select(
        *KEY, "at", missing.alias("missing"), (missing == 0).alias("ready")
    ).checkpoint()
    while not calls.where("ready").isEmpty():
        after = F.struct(F.col("at.place").alias("place"), (F.col("at.step") + 1).alias("step"))
        pushed = (
            waits.join(calls.where("ready").select("conv_id", F.col("call_id").alias("needed"), after.alias("after")), ["conv_id", "needed"])
            .groupBy(*KEY).agg(F.max("after").alias("after"), F.count("*").alias("met"))
        )
        calls = calls.join(pushed, KEY, "left").select(
            *KEY, F.greatest("at", "after").alias("at"), (F.col("missing") - F.coalesce("met", F.lit(0))).alias("missing"),
            F.coalesce(F.col("met") == F.col("missing"), F.lit(False)).alias("ready"),
        ).checkpoint()
    return calls.select(*KEY, F.col("at").alias("later"), (F.col("missing") == 0).alias("ordered"))


def order_calls(calls: DataFrame, max_rounds: int = 20) -> DataFrame:
    """``conv_id, call_id, place, step, ordered``: a topological order of each conversation's calls.

    Sorting by ``place, step`` puts every call after those it needs. A call
    that already comes later than all it needs keeps its own turn as place, so
    the rounds follow the longest chain of calls written in the wrong order,
    not the conversation's length. What has not settled after ``max_rounds``
    rounds is placed call by call, each once all it needs is placed. Calls that
    are then left need each other in a circle, or need one that does; they have
    ``ordered`` false. Calls needed but absent, and a call that needs itself,
    are ignored.
    """
    own = F.struct(F.col("turn").alias("place"), F.lit(0).alias("step"))
    nodes = calls.groupBy(*KEY).agg(F.min("turn").alias("turn")).select(*KEY, own.alias("at"))
    edges = (
        calls.select(*KEY, F.explode("needs").alias("needed")).where("needed IS NOT NULL AND needed != call_id").distinct()
        .join(nodes.select("conv_id", F.col("call_id").alias("needed")), ["conv_id", "needed"], "left_semi").checkpoint()
    )
    nodes = nodes.withColumn("moved", F.lit(True)).checkpoint()
    for _ in range(max_rounds):
        after = F.struct(F.col("at.place").alias("place"), (F.col("at.step") + 1).alias("step"))
        pushed = (
            edges.join(nodes.where("moved").select("conv_id", F.col("call_id").alias("needed"), after.alias("after")), ["conv_id", "needed"])
            .groupBy(*KEY).agg(F.max("after").alias("after"))
        )
        later = F.coalesce(F.col("after") > F.col("at"), F.lit(False))
        nodes = nodes.join(pushed, KEY, "left").select(
            *KEY, F.when(later, F.col("after")).otherwise(F.col("at")).alias("at"), later.alias("moved")
        ).checkpoint()
        if nodes.where("moved").isEmpty():
            break
    # What needs an unsettled call is unsettled too; this also goes all the way round a circle.
    stuck, known = nodes.where("moved").select(*KEY).checkpoint(), 0
    while (size := stuck.count()) > known:
        known = size
        led = edges.join(stuck.withColumnRenamed("call_id", "needed"), ["conv_id", "needed"], "left_semi").select(*KEY)
        stuck = stuck.unionByName(led).distinct().checkpoint()
    rest = _place_when_ready(nodes.select(*KEY, "at").join(stuck, KEY, "left_semi"), edges)
    return nodes.join(rest, KEY, "left").select(
        *KEY, F.coalesce("later", "at").alias("at"), F.coalesce("ordered", F.lit(True)).alias("ordered")
    ).select(*KEY, "at.place", "at.step", "ordered")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call: its place in the conversation, its faults and its JSON.

    ``calls`` has ``conv_id, call_id, turn, tool, arguments`` (JSON text) and
    ``needs``, an array of call ids. ``results`` has ``conv_id, call_id, turn,
    content``. ``tools`` has ``tool`` and ``parameters`` (see
    ``argument_errors``), one row per tool.

    Returns ``conv_id, call_id, turn, place, step, errors, valid, message``.
    ``errors`` may hold ``no identifier``, ``repeated identifier``, ``circular
    needs``, ``unknown tool``, ``malformed arguments``, ``no result`` and the
    faults of single arguments. Of several results for one call the first by
    turn and content counts. Rows whose identifier is null or repeated all
    stay, marked. ``message`` has sorted keys and no blanks; absent values are
    left out.
    """
    ensure_checkpoint_dir(calls.sparkSession)
    calls = calls.select(*KEY, "turn", "tool", "arguments", "needs")
    first = results.where("call_id IS NOT NULL").groupBy(*KEY).agg(F.min(F.struct("turn", "content")).alias("answer"))
    repeated = calls.groupBy(*KEY).agg(F.count("*").alias("uses"))
    order = order_calls(calls.where("conv_id IS NOT NULL AND call_id IS NOT NULL"))
    linked = (
        calls.drop("needs").join(first.join(repeated, KEY, "right"), KEY, "left").join(order, KEY, "left")
        .join(tools.select("tool", "parameters"), "tool", "left")
        .withColumn("parsed", F.try_parse_json("arguments"))
    )

    def when(condition: Column, said: str) -> Column:
        return F.when(condition, F.array(F.lit(said))).otherwise(F.array().cast("array<string>"))

    good = F.col("parsed").isNotNull() & F.coalesce(F.schema_of_variant("parsed").startswith("OBJECT"), F.lit(False))
    errors = F.concat(
        when(F.col("call_id").isNull(), "no identifier"), when(F.col("uses") > 1, "repeated identifier"),
        when(~F.col("ordered"), "circular needs"), when(F.col("parameters").isNull(), "unknown tool"), when(~good, "malformed arguments"),
        F.when(good & F.col("parameters").isNotNull(), argument_errors(F.col("parsed"), F.col("parameters"))).otherwise(F.array().cast("array<string>")),
        when(F.col("answer").isNull(), "no result"),
    )
    # Written in key order, and a variant writes its own keys sorted.
    message = F.to_json(F.struct(
        F.when(good, F.col("parsed")).alias("arguments"), F.col("call_id").alias("id"), F.col("answer.content").alias("result"), F.col("tool").alias("tool"),
    ))
    return linked.select(
        *KEY, "turn", F.coalesce("place", "turn").alias("place"), F.coalesce("step", F.lit(0)).alias("step"),
        errors.alias("errors"), message.alias("message"),
    ).withColumn("valid", F.size("errors") == 0)
