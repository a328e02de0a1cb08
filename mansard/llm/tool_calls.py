"""Format tool-use conversations: link calls to results, then order, validate and serialise them.

In the text of a turn, calls and results are JSON objects between tags:

    <tool_call>{"id": "a", "name": "search", "arguments": {"query": "rain"}}</tool_call>
    <tool_call>{"id": "b", "name": "sum_up", "arguments": {"text": "${a}"}}</tool_call>
    <tool_response>{"id": "a", "content": ["..."]}</tool_response>

``${a}`` in an argument is a placeholder for the result of call ``a``. Logs record results in
arrival order and a turn's calls in arbitrary order. Training data should be in dependency order and
use canonical JSON.

Only built-in expressions are used, and no step collects a conversation into a single task.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mansard.llm.expressions import let
from mansard.llm.tool_schemas import violations
from mansard.operators.dedup import first_per_key
from mansard.operators.ordering import with_position
from mansard.operators.skew import salted_join
from mansard.scratch import stage

# An unclosed element extends to the end of the turn.
_ELEMENT_PATTERN = r"(?s)<{0}>(.*?)(?:</{0}>|\z)"
_CALL = _ELEMENT_PATTERN.format("tool_call")
_RESULT = _ELEMENT_PATTERN.format("tool_response")
_PLACEHOLDER_PATTERN = r"\$\{([\w-]+)\}"
_CALL_KEY = ["conversation", "call_id"]


def link_tool_calls(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Explode rows of ``conv_id, turn, role, text`` into one row per message, call and result.

    ``tools`` maps each tool's name to the JSON Schema of its arguments. Calls are parsed from
    assistant turns and results from tool turns. The output has ``conv_id``, a contiguous zero-based
    ``position``, the logged ``turn``, ``kind``, ``call_id``, ``tool``, ``problems`` and the
    ``message`` as canonical JSON: keys sorted recursively, no extra whitespace, numbers without
    trailing zeros.

    The order is topological: turns as logged, each call after the calls it depends on, and each
    result directly after its call. An id links its first call to its first result. Invalid rows are
    kept; ``problems`` lists schema violations and any of ``malformed``, ``missing_id``,
    ``duplicate_id``, ``unknown_tool``, ``unanswered``, ``orphan``, ``cycle`` and
    ``unresolved_input`` (a placeholder for a call that is missing, unanswered or in a later turn).

    Input rows are deduplicated. Ties on turn number are broken by a content hash, and null numbers
    sort last. Rows with a null ``conv_id`` form one conversation. A null role becomes ``unknown``
    and null text becomes empty. Other columns are ignored; empty input produces no rows.
    """
    # Linking and ordering do not need the bodies, so those are shuffled only once, at the end.
    parsed = stage(
        _extract_events(turns, tools).withColumn(
            "event", F.monotonically_increasing_id()
        )
    )
    events = stage(
        first_per_key(parsed.drop("body"), ["conversation", "logged"], [F.asc("event")])
    )
    links = stage(_match_calls_to_results(events))
    linked = salted_join(events, links, _CALL_KEY, "left", spread_by=["logged"])
    linked = linked.join(
        _find_unresolved_calls(events, links), ["conversation", "logged"], "left"
    )

    is_call = F.col("kind") == "call"
    is_result = F.col("kind") == "result"
    is_matched_result = (
        is_result & (F.col("logged") == F.col("result")) & F.col("call").isNotNull()
    )
    first_occurrence = F.when(is_call, F.col("call.logged")).when(
        is_result, F.col("result")
    )
    problems = F.array(
        F.when(F.col("logged") != first_occurrence, "duplicate_id"),
        F.when(is_call & F.col("result").isNull(), "unanswered"),
        F.when(is_result & F.col("call").isNull(), "orphan"),
        F.when(F.col("unresolved"), "unresolved_input"),
    )
    validated = linked.select(
        "conversation",
        F.when(is_matched_result, F.col("call.place"))
        .otherwise(F.col("place"))
        .alias("place"),
        "turn",
        "kind",
        "call_id",
        F.when(is_matched_result, F.col("call.tool"))
        .otherwise(F.col("tool"))
        .alias("tool"),
        F.concat("problems", F.array_compact(problems)).alias("problems"),
        "role",
        "event",
    )
    numbered = _with_conversation_position(validated).join(
        parsed.select("event", "body"), "event"
    )
    return numbered.select(
        "conversation.conv_id",
        "position",
        "turn",
        "kind",
        "call_id",
        "tool",
        "problems",
        _canonical_message().alias("message"),
    )


def _extract_events(turns: DataFrame, tools: Mapping[str, Mapping]) -> DataFrame:
    """Explode turns into events with sort keys for log (``logged``) and output (``place``) order."""
    turns = turns.select("conv_id", "turn", "role", "text").fillna(
        {"role": "unknown", "text": ""}
    )
    pattern = F.when(F.col("role") == "assistant", _CALL).when(
        F.col("role") == "tool", _RESULT
    )
    pattern = pattern.otherwise("(?!)()")
    elements = F.transform(F.regexp_extract_all("text", pattern), _parse_element)
    parts = let(
        let(elements, _with_dependency_depths),
        lambda with_depths: _prepend_message_text(with_depths, pattern),
    )
    turn_key = F.struct(F.isnull("turn"), "turn", F.xxhash64("role", "text"))
    exploded = turns.select(
        # Wrap the id in a struct to make the join key null-safe.
        F.struct("conv_id").alias("conversation"),
        "turn",
        "role",
        turn_key.cast("struct<unnumbered: boolean, number: long, tie: long>").alias(
            "at"
        ),
        F.posexplode(parts).alias("index", "part"),
    )

    def build_sort_key(depth: Column) -> Column:
        return F.struct("at", depth.alias("depth"), "index")

    return exploded.select("*", "part.*").select(
        "conversation",
        "turn",
        "role",
        build_sort_key(F.lit(0)).alias("logged"),
        build_sort_key(F.coalesce("depth", F.lit(2**31 - 1))).alias("place"),
        "kind",
        "call_id",
        "tool",
        "body",
        "inputs",
        _turn_level_violations(tools).alias("problems"),
    )


def _parse_strict_json(text: Column) -> Column:
    """Parse exactly one JSON value, or return null. Spark's parser alone ignores trailing text."""
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))).try_cast(
        "array<variant>"
    )
    return let(wrapped, lambda values: F.when(F.array_size(values) == 1, values[0]))


def _parse_element(element: Column) -> Column:
    """Parse a call or result. ``body`` is canonical JSON; malformed text becomes a JSON string."""
    is_call = F.col("role") == "assistant"

    def build_part(fields: Column) -> Column:
        # Many APIs send the arguments as a JSON-encoded string.
        arguments = F.coalesce(
            _parse_strict_json(fields["arguments"].try_cast("string")),
            fields["arguments"],
        )
        body = (
            F.when(fields.isNull(), F.to_json(element.cast("variant")))
            .when(is_call, F.coalesce(F.to_json(arguments), F.lit("{}")))
            .otherwise(F.coalesce(F.to_json(fields["content"]), F.lit("null")))
        )
        return _part(
            kind=F.when(is_call, "call").otherwise("result"),
            body=body,
            call_id=fields["id"].try_cast("string"),
            tool=F.when(is_call, fields["name"].try_cast("string")),
            malformed=fields.isNull(),
        )

    return let(_parse_strict_json(element).try_cast("map<string, variant>"), build_part)


def _part(
    kind: Column, body: Column, call_id: Column, tool: Column, malformed: Column
) -> Column:
    def build_struct(body: Column) -> Column:
        arguments = F.when(kind == "call", body).otherwise("")
        inputs = F.regexp_extract_all(arguments, F.lit(_PLACEHOLDER_PATTERN))
        fields = {"kind": kind, "body": body, "call_id": call_id, "tool": tool}
        fields |= {
            "malformed": malformed,
            "inputs": F.array_distinct(inputs),
            "depth": F.lit(0),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    return let(body, build_struct)


def _with_dependency_depths(parts: Column) -> Column:
    """Set each call's ``depth`` in its turn's dependency graph; null in or downstream of a cycle.

    Runs Kahn's algorithm one layer at a time: a call is ready once none of its dependencies are
    pending.
    """

    def assign_layer(parts: Column, layer: Column) -> Column:
        def update_depths(pending_ids: Column) -> Column:
            def set_depth_if_ready(part: Column) -> Column:
                is_ready = part.depth.isNull() & ~F.arrays_overlap(
                    part.inputs, pending_ids
                )
                return F.when(is_ready, part.withField("depth", layer)).otherwise(part)

            return F.transform(parts, set_depth_if_ready)

        return let(
            F.array_compact(F.filter(parts, lambda p: p.depth.isNull()).call_id),
            update_depths,
        )

    def compute_depths(num_dependents: Column) -> Column:
        unassigned = F.transform(
            parts, lambda part: part.withField("depth", F.lit(None).cast("int"))
        )
        with_depths = F.aggregate(
            F.sequence(F.lit(0), num_dependents), unassigned, assign_layer
        )
        return F.when(num_dependents == 0, parts).otherwise(with_depths)

    return let(
        F.size(F.filter(parts, lambda part: F.size(part.inputs) > 0)), compute_depths
    )


def _prepend_message_text(parts: Column, pattern: Column) -> Column:
    """Prepend the untagged text as a message, unless it is blank and the turn has other parts."""
    null_string = F.lit(None).cast("string")
    untagged_text = F.btrim(
        F.regexp_replace("text", pattern, F.lit("")), F.lit(" \t\r\n")
    )

    def prepend(message_text: Column) -> Column:
        body = F.to_json(message_text.cast("variant"))
        message = _part(F.lit("message"), body, null_string, null_string, F.lit(False))
        skip_message = (F.size(parts) > 0) & (message_text == "")
        return F.when(skip_message, parts).otherwise(F.concat(F.array(message), parts))

    return let(
        F.when(F.size(parts) > 0, untagged_text).otherwise(F.col("text")), prepend
    )


def _turn_level_violations(tools: Mapping[str, Mapping]) -> Column:
    """Return the violations of a call or result that can be detected from its turn alone."""

    def validate_arguments(arguments: Column) -> Column:
        checks = (
            F.when(F.col("tool") == name, violations(arguments, schema))
            for name, schema in tools.items()
        )
        return F.coalesce(*checks, F.array(F.lit("unknown_tool")))

    no_violations = F.array().cast("array<string>")
    structural_violations = F.array(
        F.when(F.col("call_id").isNull(), "missing_id"),
        F.when(F.col("depth").isNull(), "cycle"),
    )
    schema_violations = F.when(
        F.col("kind") == "call", let(F.try_parse_json("body"), validate_arguments)
    )
    return (
        F.when(F.col("kind") == "message", no_violations)
        .when(F.col("malformed"), F.array(F.lit("malformed")))
        .otherwise(
            F.concat(
                F.array_compact(structural_violations),
                F.coalesce(schema_violations, no_violations),
            )
        )
    )


def _match_calls_to_results(events: DataFrame) -> DataFrame:
    """Return each call id's first ``call`` and the log position of its first ``result``.

    Both sides are aggregated to one row per join key, so a reused id cannot cause the join to fan
    out.
    """

    def first_per_call_id(kind: str, value: Column) -> DataFrame:
        keyed_events = events.filter(
            (F.col("kind") == kind) & F.col("call_id").isNotNull()
        )
        return keyed_events.groupBy(_CALL_KEY).agg(F.min(value).alias(kind))

    calls = first_per_call_id("call", F.struct("logged", "place", "tool"))
    return calls.join(
        first_per_call_id("result", F.col("logged")).hint("shuffle_hash"),
        _CALL_KEY,
        "full",
    )


def _find_unresolved_calls(events: DataFrame, links: DataFrame) -> DataFrame:
    """Return the calls that depend on a call that is missing, unanswered or in a later turn."""
    references = events.select(
        "conversation", "logged", F.explode("inputs").alias("call_id")
    )
    dependencies = salted_join(
        references, links, _CALL_KEY, "left", spread_by=["logged"]
    )
    is_resolved = F.col("result").isNotNull() & (
        F.col("call.logged.at") <= F.col("logged.at")
    )
    unresolved = dependencies.filter(~F.coalesce(is_resolved, F.lit(False)))
    return unresolved.select(
        "conversation", "logged", F.lit(True).alias("unresolved")
    ).distinct()


def _with_conversation_position(events: DataFrame) -> DataFrame:
    """Add ``position`` within the conversation. A result follows the call with its ``place``."""
    sort_keys = [F.col("conversation"), F.col("place"), F.col("kind") == "result"]
    ranked = with_position(stage(events), sort_keys, "rank")
    first_ranks = ranked.groupBy("conversation").agg(F.min("rank").alias("first"))
    joined = salted_join(ranked, first_ranks, ["conversation"], spread_by=["rank"])
    return joined.withColumn("position", F.col("rank") - F.col("first"))


def _canonical_message() -> Column:
    """Serialise the message as JSON with sorted keys. ``body`` is already canonical."""

    def json_encode(col_name: str) -> Column:
        return F.coalesce(F.to_json(F.col(col_name).cast("variant")), F.lit("null"))

    call_template = (
        '{"role":"assistant","tool_calls":[{"arguments":%s,"id":%s,"name":%s}]}'
    )
    result_template = '{"content":%s,"name":%s,"role":"tool","tool_call_id":%s}'
    kind = F.col("kind")
    call_id = json_encode("call_id")
    tool = json_encode("tool")
    return (
        F.when(kind == "call", F.format_string(call_template, "body", call_id, tool))
        .when(kind == "result", F.format_string(result_template, "body", tool, call_id))
        .otherwise(
            F.format_string('{"content":%s,"role":%s}', "body", json_encode("role"))
        )
    )
