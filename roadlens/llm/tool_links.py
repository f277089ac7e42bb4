"""Tool calls of chats, linked with their results, put in order, validated and written as canonical JSON.

Calls and results are joined by conversation and call id.  A call may use the
result of another by naming it in its arguments, as ``{"$result": "call id"}``;
it then comes after that call.  Arguments are checked against the tool's
parameters.  Each call becomes one line of JSON with sorted keys and no spaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from roadlens.llm import tables

KEY = ["conv_id", "call_id"]

#: How a value's type, as Spark's variants name it, is called in a schema.
TYPES = {"STRING": "string", "BIGINT": "integer", "BOOLEAN": "boolean", "DOUBLE": "number", "DECIMAL": "number",
         "FLOAT": "number", "OBJECT": "object", "ARRAY": "array", "VOID": "null"}

USES = r'"\$result"\s*:\s*"([^"\\]+)"'


def link(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Each call with its result.

    Of calls that repeat an id in a conversation the first counts (least turn,
    then tool and arguments); likewise of results.  ``n_repeats`` says how many
    rows were beside them.  Calls without a result and results without a call
    stay, with nulls for what is missing.  Rows without a conversation or call
    id can't be linked and are left out.
    """

    def first(df: DataFrame, fields: list[str], repeats: str) -> DataFrame:
        named = df.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
        return named.groupBy(*KEY).agg(F.min(F.struct(*fields)).alias("_first"), (F.count(F.lit(1)) - 1).alias(repeats)).select(
            *KEY, "_first.*", repeats)

    called = first(calls, ["turn", "tool", "arguments"], "_calls")
    answered = first(results.withColumnRenamed("turn", "result_turn"), ["result_turn", "content"], "_results")
    repeats = F.coalesce("_calls", F.lit(0)) + F.coalesce("_results", F.lit(0))
    return called.join(answered.hint("shuffle_hash"), KEY, "full").withColumn("n_repeats", repeats).drop("_calls", "_results")


def put_in_order(linked: DataFrame) -> DataFrame:
    """Add ``step``: sorted by turn and step, every call follows those whose results it uses.

    Calls of one turn that use each other's results form layers: a call's step
    is one more than the greatest step of those it uses.  Results of earlier
    turns are there anyway.  Calls that wait for each other in a circle, or for
    such calls, get no step.  ``uses_later`` and ``uses_unknown`` mark calls
    that no order can satisfy: they name the result of a later turn, or of a
    call that the conversation doesn't have.  A call without a turn counts as
    earlier than all others.
    """
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-(1 << 63)))
    calls = linked.where("tool IS NOT NULL").select(*KEY, turn.alias("turn"), F.explode(F.array_distinct(
        F.regexp_extract_all("arguments", F.lit(USES), F.lit(1)))).alias("used"))
    place = linked.where("tool IS NOT NULL").select("conv_id", F.col("call_id").alias("used"), turn.alias("used_turn"))
    uses = tables.keep(calls.join(place, ["conv_id", "used"], "left"), "uses")
    faults = uses.where("used_turn IS NULL OR used_turn > turn").groupBy(*KEY).agg(
        F.coalesce(F.bool_or(F.col("used_turn") > F.col("turn")), F.lit(False)).alias("uses_later"),
        F.bool_or(F.col("used_turn").isNull()).alias("uses_unknown"))
    waits = uses.where("used_turn = turn").select(*KEY, "used")
    steps, step = waits.select(*KEY, F.lit(0).alias("step")).limit(0), 0
    while not waits.isEmpty():
        waiting = waits.select(*KEY).distinct()
        # What is used but doesn't wait itself is done in this step; who waits for nothing else follows.
        left = tables.keep(waits.join(waiting.withColumnRenamed("call_id", "used"), ["conv_id", "used"], "left_semi"), "waits")
        ready = waiting.join(left.select(*KEY).distinct(), KEY, "left_anti").withColumn("step", F.lit(step + 1))
        ready = tables.keep(ready, "steps")
        if ready.isEmpty():
            steps = steps.union(waiting.withColumn("step", F.lit(None).cast("int")))
            break
        steps, waits, step = steps.union(ready), left, step + 1
    found = steps.withColumn("_waits", F.lit(True)).join(faults, KEY, "full")
    return linked.join(found, KEY, "left").withColumns({
        "step": F.when(F.col("_waits"), F.col("step")).otherwise(0),
        "uses_later": F.coalesce("uses_later", F.lit(False)),
        "uses_unknown": F.coalesce("uses_unknown", F.lit(False)),
    }).drop("_waits")


def validate(linked: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``errors``, a sorted list of what is wrong with each call; it is empty for a valid one.

    ``schemas`` has a row for each parameter of a tool: ``tool``, ``parameter``,
    ``type`` and ``required``.  A reference to a result fits every type, and a
    whole number fits ``number``.
    """
    of_tool = schemas.groupBy("tool").agg(F.map_from_entries(F.collect_list(F.struct(
        "parameter", F.struct("type", "required")))).alias("_parameters"))
    rows = linked.join(of_tool, "tool", "left").withColumn("_parsed", F.try_parse_json("arguments"))
    rows = rows.withColumn("_given", F.when(F.schema_of_variant("_parsed").startswith("OBJECT"), F.expr("CAST(_parsed AS MAP<STRING, VARIANT>)")))
    kinds = F.create_map(*[F.lit(x) for pair in TYPES.items() for x in pair])

    def kind(value: Column) -> Column:
        return kinds[F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)]  # the outermost type

    rows = rows.withColumn("_kinds", F.transform_values("_given", lambda _, value: F.when(
        F.to_json(value).rlike(r'^\{"\$result":"[^"]*"\}$'), "result").otherwise(kind(value))))
    given = F.transform(F.map_keys("_kinds"), lambda name: F.when(
        F.col("_parameters")[name].isNull(), F.concat(F.lit("unknown parameter "), name)).when(
        ~F.col("_kinds")[name].isin("result") & (F.col("_kinds")[name] != F.col("_parameters")[name]["type"])
        & ~((F.col("_kinds")[name] == "integer") & (F.col("_parameters")[name]["type"] == "number")),
        F.concat(F.lit("wrong type of "), name)))
    missing = F.transform(F.map_entries("_parameters"), lambda p: F.when(
        p["value"]["required"] & ~F.map_contains_key("_kinds", p["key"]), F.concat(F.lit("missing parameter "), p["key"])))
    nothing = F.array().cast("array<string>")
    errors = (F.when(F.col("tool").isNull(), F.array(F.lit("result without a call")))
              .when(F.col("_parameters").isNull(), F.array(F.lit("unknown tool")))
              .when(F.col("_given").isNull(), F.array(F.lit("arguments are not a JSON object")))
              .otherwise(F.array_compact(F.concat(given, missing))))
    more = F.array_compact(F.array(
        F.when(F.col("content").isNull() & F.col("result_turn").isNull(), "call without a result"),
        F.when(F.col("result_turn") < F.col("turn"), "result before the call"),
        F.when(F.col("step").isNull(), "calls wait for each other"),
        F.when(F.col("uses_later"), "uses the result of a later turn"),
        F.when(F.col("uses_unknown"), "uses the result of an unknown call")))
    return rows.withColumn("errors", F.array_sort(F.concat(F.coalesce(errors, nothing), more))).drop(
        "_parameters", "_given", "_kinds")


def format_tool_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for each call: ``conv_id``, ``turn``, ``step``, ``call_id``, ``errors`` and ``json``.

    ``calls`` has ``conv_id``, ``turn``, ``call_id``, ``tool`` and ``arguments``
    (JSON text); ``results`` has ``conv_id``, ``turn``, ``call_id`` and
    ``content``; other columns don't matter.  Sorting by turn, step and call id
    gives a conversation's calls in a valid order.  No step of the work gathers
    a conversation in one place, however many calls it has.
    """
    rows = validate(put_in_order(tables.keep(link(calls, results), "linked")), schemas)
    arguments = F.coalesce("_parsed", F.expr("CAST(arguments AS VARIANT)"))
    line = F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"), F.col("content").alias("result"))
    return rows.select("conv_id", F.coalesce("turn", "result_turn").alias("turn"), "step", "call_id", "tool", "n_repeats",
                       "errors", F.to_json(line).alias("json"))
