"""Chats with tool calls as canonical JSON, one line per message.

Results of tools are linked with the calls they answer and moved behind them, the
arguments of each call are checked against the tool's parameters, and every message
is written with sorted keys and no needless space.  Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The start of Spark's name for each JSON type that a parameter can have.
JSON_TYPES = {"string": "STRING", "integer": "BIGINT", "number": "(BIGINT|DOUBLE|FLOAT|DECIMAL)",
              "boolean": "BOOLEAN", "array": "ARRAY", "object": "OBJECT"}


def arguments_fit(name: Column, arguments: Column, tools: Mapping[str, Mapping]) -> Column:
    """Whether a call's JSON arguments fit its tool's parameters.

    ``tools`` maps each tool to a JSON schema with ``properties`` (each with a ``type``)
    and ``required``.  Unknown tools, unknown or missing parameters, other types and text
    that is no JSON object do not fit.
    """
    given = F.from_json(F.when(F.try_parse_json(arguments).isNotNull(), arguments), "map<string,variant>")
    fits = F.lit(False)
    for tool, schema in tools.items():
        right = given.isNotNull()
        for parameter, rule in schema["properties"].items():
            value = F.element_at(given, F.lit(parameter))
            typed = F.schema_of_variant(value).rlike("^" + JSON_TYPES[rule["type"]])
            right = right & F.coalesce(typed, F.lit(parameter not in schema.get("required", ())))
        stray = F.array_except(F.map_keys(given), F.array(*map(F.lit, schema["properties"])).cast("array<string>"))
        fits = F.when(name == tool, F.coalesce(right & (F.size(stray) == 0), F.lit(False))).otherwise(fits)
    return fits


def format_chats(messages: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """(conv_id, place, role, status, json), a row per message; sorted by place they are the chat.

    ``messages`` has conv_id, turn, role, text, tool_calls (an array of structs id, name
    and arguments, or NULL) and tool_call_id, which names the call that a tool's message
    answers.  ``place`` puts each result behind its call, in the order of the calls, and
    keeps the turns otherwise.

    Status is ``ok``; ``invalid`` if a call's arguments do not fit its tool;
    ``unanswered`` if a call has no result; ``orphan`` for a result without a call.
    Orphans keep their turn.  If an id is called twice in a chat, the first call counts.
    """
    messages = messages.withColumn("role", F.coalesce("role", F.lit("")))
    calls = messages.select("conv_id", "turn", F.posexplode("tool_calls").alias("nth", "call")) \
        .where("call.id IS NOT NULL").groupBy("conv_id", F.col("call.id").alias("tool_call_id")) \
        .agg(F.min(F.struct("turn", "nth")).alias("asked"))

    results = messages.where("role = 'tool'").join(calls, ["conv_id", "tool_call_id"], "left").select(
        "conv_id", F.struct(F.coalesce("asked.turn", "turn").alias("turn"), F.coalesce("asked.nth", F.lit(-1)).alias("nth"),
                            F.col("turn").alias("own_turn")).alias("place"),
        "role", F.when(F.col("asked").isNull(), "orphan").otherwise("ok").alias("status"),
        F.to_json(F.struct(F.col("text").alias("content"), "role", "tool_call_id")).alias("json"))

    answered = calls.join(messages.where("role = 'tool'").select("conv_id", "tool_call_id"),
                          ["conv_id", "tool_call_id"], "left_semi") \
        .groupBy("conv_id", F.col("asked.turn").alias("turn")).agg(F.count(F.lit(1)).alias("answered"))
    fits = F.forall("tool_calls", lambda c: arguments_fit(c["name"], c["arguments"], tools))
    number = F.coalesce(F.greatest(F.size("tool_calls"), F.lit(0)), F.lit(0))
    # Arguments that are no JSON stay as text.
    written = F.transform("tool_calls", lambda c: F.struct(
        F.coalesce(F.try_parse_json(c["arguments"]), c["arguments"].cast("variant")).alias("arguments"),
        c["id"].alias("id"), c["name"].alias("name")))
    others = messages.where("role <> 'tool'").join(answered, ["conv_id", "turn"], "left").select(
        "conv_id", F.struct("turn", F.lit(-1).alias("nth"), F.col("turn").alias("own_turn")).alias("place"), "role",
        F.when(number == 0, "ok").when(~fits, "invalid")
        .when(F.coalesce("answered", F.lit(0)) < number, "unanswered").otherwise("ok").alias("status"),
        F.to_json(F.struct(F.col("text").alias("content"), "role", F.when(number > 0, written).alias("tool_calls"))).alias("json"))
    return others.unionByName(results)
