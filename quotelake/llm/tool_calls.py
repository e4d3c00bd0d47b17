"""Format conversations with tool calls as canonical JSON, using only DataFrame functions.

A message has ``conv_id``, ``turn``, ``role`` and ``text``. It may have ``tool_calls``, each with an
``id``, a tool ``name``, JSON ``arguments`` and the ids that it ``depends_on``. A message with the
role ``tool`` is the result of the call referenced by its ``tool_call_id``.

A formatted conversation is a flat list of items: each message in turn order, then its calls in
topological order, each immediately followed by its result, wherever that was logged. A call may
only depend on calls in the same or an earlier message, so the whole list is topologically sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    floor,
    inline,
    isnotnull,
    isnull,
    lit,
    parse_json,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from quotelake.llm.json_checks import canonical_json, find_schema_violations
from quotelake.llm.prefix_sums import with_exclusive_prefix_sum
from quotelake.operators.joins import join_dimension
from quotelake.operators.ranking import assign_range_partitions
from quotelake.operators.shaping import union_by_name
from quotelake.workspace import materialize, materialize_with_count

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, tool_call_id string, tool_calls "
    "array<struct<id: string, name: string, arguments: string, depends_on: array<string>>>"
)


def format_conversations(
    messages: DataFrame, tools: DataFrame, max_messages: int = 256
) -> DataFrame:
    """Return one ``json`` record per conversation, with ``n_items``, ``n_calls`` and ``problems``.

    ``tools`` has each tool's ``name`` and the JSON Schema of its ``parameters``. Invalid data is
    flagged, not dropped: a record is ``valid`` if its sorted problem list is empty. The codes are:

    - ``missing_result``, ``orphan_result``, and ``duplicate_id`` or ``duplicate_result`` for all
      but the first call or result with a given id. A null id never matches;
    - ``cyclic_dependency`` and ``unknown_dependency``;
    - ``unknown_tool``, ``malformed_arguments`` (the arguments are kept as a string), and any codes
      from :func:`find_schema_violations`;
    - ``missing_turn`` (the message sorts last) and ``missing_role``.

    A conversation longer than ``max_messages`` is split into records numbered by ``part``; a result
    stays with its call. Identical rows are deduplicated. Distinct messages with the same turn are
    all kept, ordered by hash. Null text becomes empty, null arguments become ``{}``, and rows with
    a null ``conv_id`` form one conversation. Missing columns are null; extra columns are ignored.
    """
    positioned = _split_conversations(_assign_positions(messages), max_messages)
    is_result = col("role").eqNullSafe("tool")
    calls = materialize(_validate_calls(_topologically_sort_calls(positioned), tools))
    results = positioned.filter(is_result).withColumnRenamed("tool_call_id", "id")
    matches = materialize(_match_calls_to_results(calls, results))
    items = union_by_name(
        [
            _build_message_items(positioned.filter(~is_result)),
            _build_call_items(calls, matches),
            _build_result_items(results, matches),
            _find_unknown_dependencies(calls, matches),
        ]
    )
    item = when(isnotnull("json"), struct("place", "json"))
    records = items.groupBy("conversation", "part").agg(
        sort_array(collect_set(item)).alias("items"),
        sort_array(array_distinct(flatten(collect_set("problems")))).alias("problems"),
    )
    call_steps = F.filter("items.place.step", lambda step: step % 2 == 1)
    json = concat(lit('{"items":['), concat_ws(",", "items.json"), lit("]}"))
    return records.select(
        "conversation.conv_id",
        "part",
        size("items").alias("n_items"),
        size(call_steps).alias("n_calls"),
        (size("problems") == 0).alias("valid"),
        "problems",
        json.alias("json"),
    )


def _assign_positions(messages: DataFrame) -> DataFrame:
    """Add the ``place`` sort key, whose ``step`` field orders a message's calls and results."""
    schema = StructType.fromDDL(MESSAGES_SCHEMA)
    position = struct(
        isnull("turn").alias("last"),
        "turn",
        xxhash64("role", "text", "tool_call_id", "tool_calls").alias("content"),
        lit(0).alias("step"),
    )
    problems = _collect_problems(
        missing_turn=isnull("turn"), missing_role=isnull("role")
    )
    # Wrap the id in a struct to make joins on it null-safe.
    new_columns = {
        "conversation": struct("conv_id"),
        "place": position,
        "faults": problems,
    }
    return messages.to(schema).withColumns(new_columns)


def _split_conversations(messages: DataFrame, max_messages: int) -> DataFrame:
    """Add each message's ``part``. Only messages in oversized conversations need to be numbered."""
    key = ["conversation", "place"]
    sizes = messages.groupBy("conversation").count()
    oversized, n_oversized = materialize_with_count(
        sizes.filter(col("count") > max_messages)
    )
    if not n_oversized:
        return messages.withColumn("part", lit(0).cast("long"))
    positions = (
        join_dimension(messages, oversized, ["conversation"], "left_semi")
        .select(*key)
        .distinct()
    )
    numbered = with_exclusive_prefix_sum(
        assign_range_partitions(positions, key), ["conversation"], ["place"], lit(1)
    )
    parts = numbered.select(*key, floor(col("before") / max_messages).alias("part"))
    return join_dimension(
        messages, materialize(parts.filter("part > 0")), key, "left"
    ).fillna({"part": 0})


def _topologically_sort_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with odd ``place.step`` values assigned in topological order.

    Uses Kahn's algorithm, one layer at a time. Each pass removes the ids resolved by the previous
    pass (``freed``) from the pending dependencies, then appends the unblocked calls in their
    original order. Calls that remain blocked by a cycle come last.
    """

    def get_call_ids(calls: Column) -> Column:
        return transform(calls, lambda call: call["id"])

    def build_node(call: Column) -> Column:
        local_deps = array_compact(array_intersect("listed_ids", call["depends_on"]))
        return struct(call.alias("call"), coalesce(local_deps, array()).alias("waits"))

    def process_layer(state: Column, _: Column) -> Column:
        def remove_resolved_deps(node: Column) -> Column:
            return node.withField("waits", array_except(node["waits"], state["freed"]))

        def build_next_state(remaining: Column) -> Column:
            layer = F.filter(remaining, lambda node: size(node["waits"]) == 0)["call"]
            blocked = F.filter(remaining, lambda node: size(node["waits"]) > 0)
            return struct(
                concat(state["ready"], layer).alias("ready"),
                blocked.alias("left"),
                array_except(get_call_ids(layer), get_call_ids(blocked["call"])).alias(
                    "freed"
                ),
            )

        # Bind the array to a lambda argument so it is evaluated once instead of at each use.
        return transform(
            array(transform(state["left"], remove_resolved_deps)), build_next_state
        )[0]

    def assign_steps(state: Column) -> Column:
        return transform(
            concat(state["ready"], state["left"]["call"]),
            lambda call, rank: struct(
                col("place").withField("step", 2 * rank + 1).alias("place"),
                call["id"].alias("id"),
                call["name"].alias("name"),
                coalesce(call["arguments"], lit("{}")).alias("arguments"),
                (rank >= size(state["ready"])).alias("cyclic"),
                array_except(call["depends_on"], "listed_ids").alias("earlier_ids"),
            ),
        )

    tool_calls = col("tool_calls")
    initial_state = struct(
        F.slice(tool_calls, 1, 0).alias("ready"),
        transform(tool_calls, build_node).alias("left"),
        F.slice("listed_ids", 1, 0).alias("freed"),
    )
    sorted_calls = aggregate(tool_calls, initial_state, process_layer, assign_steps)
    # Rows from duplicate messages are deduplicated in the final aggregation, saving a shuffle here.
    with_calls = messages.filter(size(tool_calls) > 0).withColumn(
        "listed_ids", get_call_ids(tool_calls)
    )
    return with_calls.select("conversation", "part", inline(sorted_calls))


def _validate_calls(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """Add each call's ``json`` and the problems (``faults``) detectable from its message alone.

    A tool without a valid schema accepts any arguments. If a tool has several schemas, the
    lexicographically smallest is used.
    """
    schema = coalesce(F.min(canonical_json(col("parameters"))), lit("{}")).alias(
        "schema"
    )
    calls = join_dimension(
        calls, materialize(tools.groupBy("name").agg(schema)), ["name"], "left"
    )
    calls = calls.withColumn("canonical", canonical_json(col("arguments")))
    problems = _collect_problems(
        cyclic_dependency=col("cyclic"),
        unknown_tool=isnull("schema"),
        malformed_arguments=isnull("canonical"),
    )
    violations = find_schema_violations(col("canonical"), col("schema"))
    violations = coalesce(when(isnotnull("canonical"), violations), array())
    arguments = coalesce(parse_json("canonical"), col("arguments").cast("variant"))
    json = _serialize_item(
        "tool_call", arguments=arguments, call_id=col("id"), name=col("name")
    )
    new_columns = {"json": json, "faults": concat(problems, violations)}
    return calls.withColumns(new_columns).drop(
        "name", "arguments", "canonical", "schema", "cyclic"
    )


def _match_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Return the first call and first result for each call id, using a one-to-one hash join."""
    join_key = ["conversation", "id"]
    first_calls = calls.groupBy(*join_key).agg(
        F.min(struct("place", "part")).alias("call")
    )
    first_results = results.groupBy(*join_key).agg(F.min("place").alias("result"))
    return first_calls.join(first_results.hint("shuffle_hash"), join_key, "left")


def _build_message_items(messages: DataFrame) -> DataFrame:
    json = _serialize_item(
        "message", content=coalesce("text", lit("")), role=col("role")
    )
    return _items(messages.withColumn("json", json))


def _build_call_items(calls: DataFrame, matches: DataFrame) -> DataFrame:
    joined = join_dimension(calls, matches, ["conversation", "id"], "left")
    is_duplicate = col("place") != col("call.place")
    return _items(joined, duplicate_id=is_duplicate, missing_result=isnull("result"))


def _build_result_items(results: DataFrame, matches: DataFrame) -> DataFrame:
    """Position each call's first result right after it. Other results keep their position."""
    joined = join_dimension(results, matches, ["conversation", "id"], "left")
    is_first = col("place") == col("result")
    call_pos = col("call.place")
    new_columns = {
        "moves": is_first,
        "part": when(is_first, col("call.part")).otherwise(col("part")),
        "place": when(
            is_first, call_pos.withField("step", call_pos["step"] + 1)
        ).otherwise(col("place")),
        "json": _serialize_item(
            "tool_result", call_id=col("id"), content=coalesce("text", lit(""))
        ),
    }
    checks = {"orphan_result": isnull("call"), "duplicate_result": ~col("moves")}
    return _items(joined.withColumns(new_columns), **checks)


def _find_unknown_dependencies(calls: DataFrame, matches: DataFrame) -> DataFrame:
    """Return a problem-only row for each dependency not found in the same or an earlier message."""
    dependencies = calls.select(
        "conversation", "part", "place", explode("earlier_ids").alias("id")
    )
    is_earlier = col("call.place") < col("place")
    unresolved = join_dimension(
        dependencies, matches, ["conversation", "id"], "left_anti", is_earlier
    )
    return unresolved.select(
        "conversation", "part", lit(["unknown_dependency"]).alias("problems")
    )


def _items(rows: DataFrame, **checks: Column) -> DataFrame:
    all_problems = concat("faults", _collect_problems(**checks)).alias("problems")
    return rows.select("conversation", "part", "place", "json", all_problems)


def _collect_problems(**checks: Column) -> Column:
    return array_compact(
        array(*[when(condition, name) for name, condition in checks.items()])
    )


def _serialize_item(item_type: str, **fields: Column) -> Column:
    fields["type"] = lit(item_type)
    item = struct(*[fields[name].alias(name) for name in sorted(fields)])
    return to_json(item, {"ignoreNullFields": "false"})
