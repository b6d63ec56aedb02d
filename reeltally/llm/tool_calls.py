"""Format conversations with tool calls as canonical JSON.

Logs list parallel calls in arbitrary order and results in arrival order. Training data should show each call
after the results that its arguments reference, as in ``{"city": "${call_1}"}``, and each result right after its
call. Calls and results are therefore hash-joined by ID, sorted topologically, and validated against the tool
schemas. Invalid items are kept and labelled with a problem rather than dropped.

Everything runs in the JVM. No step collects more than one part of a conversation, so conversations can be any length.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_size,
    arrays_overlap,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    format_string,
    inline,
    isnotnull,
    isnull,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
    to_json,
    transform,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from reeltally.llm.columns import bind_once
from reeltally.llm.json_values import (
    parse_json_strict,
    estimate_schema_depth,
    find_schema_violations,
)
from reeltally.operators.ranking import with_row_number
from reeltally.sources.scratch import materialize

MESSAGES_SCHEMA = (
    "conv_id BIGINT, turn BIGINT, role STRING, text STRING, "
    "tool_calls ARRAY<STRUCT<id: STRING, name: STRING, arguments: STRING>>, tool_call_id STRING"
)
ITEMS_PER_PART = 256

_REFERENCE_PATTERN = r"\$\{([^{}]+)\}"
_ITEM_KEY = ["conversation", "place", "step"]
_UNSCHEDULED_WAVE = 2**31 - 1
_TEXT, _CALL, _RESULT = range(3)


def build_conversation_items(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Return one row per text, call and result: ``conv_id``, 1-based ``position``, ``type``, ``json`` and ``problems``.

    ``messages`` follows ``MESSAGES_SCHEMA``; the last two columns are optional. A message with the role ``tool``
    is the result of the call ``tool_call_id``. ``tools`` has ``name`` and a JSON Schema in ``parameters``.

    Messages are ordered by ``turn``, nulls first, with ties broken by a content hash. A message's text comes first,
    then its calls in waves (topological levels), each wave followed by its results. Calls in a wave depend only on
    earlier waves. When calls or results share an ID, the first is linked. The problem labels are:

    - for a call: ``missing_id``, ``duplicate_id``, ``unanswered``, ``unknown_tool``, ``invalid_json``, any schema
      violations, ``cycle`` if it is in or depends on a reference cycle (it then sorts last), and ``unresolved`` if
      it references a call that is unknown, unanswered or made in a later message;
    - for a result, which then keeps its logged position: ``orphan`` and ``duplicate_result``.

    Rows are deduplicated, and rows with a null ``conv_id`` form one conversation. Nulls are written as JSON nulls,
    except that a message with calls and no text has no text item. Null or blank arguments become ``{}``, and invalid
    ones are kept as a string. If a tool has several schemas, the maximum is used. An invalid schema accepts anything.
    """
    numbered = _with_item_positions(
        _build_linked_items(_with_message_keys(messages), tools)
    )
    return numbered.select(
        "conversation.conv_id", "position", "type", "json", "problems"
    )


def format_conversations(
    messages: DataFrame, tools: DataFrame, items_per_part: int = ITEMS_PER_PART
) -> DataFrame:
    """Serialise conversation items as JSON documents ``{"conv_id":...,"items":[...],"part":...}`` with sorted keys.

    Returns ``conv_id``, ``part``, ``json``, ``n_items``, ``n_calls`` and the distinct ``problems``. A conversation
    with more than ``items_per_part`` items is split into parts, numbered from 0. Empty input produces no rows.
    See ``build_conversation_items`` for item ordering and problem labels.

    Message text is shuffled once. Item positions are computed only for long conversations, using just the item keys.
    """
    messages = _with_message_keys(messages)
    items = _build_linked_items(messages, tools)
    max_items = F.sum(1 + coalesce(array_size("tool_calls"), lit(0))).alias(
        "most_items"
    )
    long_conversations = materialize(
        messages.groupBy("conversation")
        .agg(max_items)
        .filter(col("most_items") > items_per_part)
    )
    positions = _with_item_positions(
        items.select(_ITEM_KEY).join(long_conversations, "conversation", "left_semi")
    )
    overflow_parts = positions.selectExpr(
        *_ITEM_KEY, f"(position - 1) DIV {items_per_part:d} AS part"
    ).filter("part > 0")

    items_with_part = items.join(materialize(overflow_parts), _ITEM_KEY, "left").fillna(
        {"part": 0}
    )
    sorted_items = sort_array(
        collect_set(struct("place", "step", "type", "json", "problems"))
    )
    parts = (
        items_with_part.groupBy("conversation", "part")
        .agg(sorted_items.alias("items"))
        .selectExpr(
            "conversation.conv_id",
            "part",
            "array_join(items.json, ',') AS json",
            "bigint(size(items)) AS n_items",
            "bigint(size(filter(items.type, type -> type = 'tool_call'))) AS n_calls",
            "sort_array(array_distinct(flatten(items.problems))) AS problems",
        )
    )
    return parts.withColumn(
        "json",
        format_string(
            '{"conv_id":%s,"items":[%s],"part":%s}', "conv_id", "json", "part"
        ),
    )


def _with_message_keys(messages: DataFrame) -> DataFrame:
    """Add the ``conversation`` and ``message`` structs, which serve as null-safe join and sort keys."""
    typed_columns = [
        (col(field.name) if field.name in messages.columns else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in StructType.fromDDL(MESSAGES_SCHEMA)
    ]
    typed_messages = messages.select(typed_columns)
    content_hash = xxhash64(
        to_json(struct("role", "text", "tool_calls", "tool_call_id"))
    ).alias("contents")
    return typed_messages.withColumns(
        {"conversation": struct("conv_id"), "message": struct("turn", content_hash)}
    )


def _build_linked_items(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Build all items, with ``_ITEM_KEY`` as their identity and sort key. Duplicate messages may yield duplicate items."""
    calls = materialize(_explode_calls(messages).distinct())
    results = messages.filter("role = 'tool'").selectExpr(
        "conversation", "message", "tool_call_id AS id", "text"
    )
    links = materialize(_link_calls_to_results(calls, results))
    return (
        _build_text_items(messages)
        .union(_build_call_items(calls, links, tools))
        .union(_build_result_items(results, links))
    )


def _with_item_positions(items: DataFrame) -> DataFrame:
    return with_row_number(
        materialize(items.distinct()),
        ["place", "step"],
        ["conversation"],
        "position",
        few_groups=False,
    )


def _explode_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call, with its dependency IDs (``needs``), message and wave (``place``) and list index (``rank``)."""

    def build_call_struct(call: Column, rank: Column) -> Column:
        dependency_ids = array_distinct(
            regexp_extract_all(
                coalesce(call["arguments"], lit("")), lit(_REFERENCE_PATTERN)
            )
        )
        fields = (call[name].alias(name) for name in ("id", "name", "arguments"))
        return struct(
            *fields,
            rank.alias("rank"),
            dependency_ids.alias("needs"),
            lit(_UNSCHEDULED_WAVE).alias("wave"),
        )

    calls = messages.select(
        "conversation",
        "message",
        inline(
            bind_once(
                transform("tool_calls", build_call_struct), _assign_topological_waves
            )
        ),
    )
    return calls.withColumn("place", struct("message", "wave")).drop("message", "wave")


def _assign_topological_waves(calls: Column) -> Column:
    """Run Kahn's algorithm on the calls of one message. Calls that never become ready keep ``_UNSCHEDULED_WAVE``."""

    def schedule_wave(state: Column, wave: Column) -> Column:
        def schedule_ready_calls(pending_ids: Column) -> Column:
            def schedule_if_ready(call: Column) -> Column:
                is_ready = (call["wave"] == _UNSCHEDULED_WAVE) & ~arrays_overlap(
                    call["needs"], pending_ids
                )
                return when(is_ready, call.withField("wave", wave)).otherwise(call)

            return transform(state, schedule_if_ready)

        can_progress = (wave == 0) | array_contains(state["wave"], wave - 1)
        pending_ids = array_compact(
            F.filter(state, lambda call: call["wave"] == _UNSCHEDULED_WAVE)["id"]
        )
        return when(
            can_progress, bind_once(pending_ids, schedule_ready_calls)
        ).otherwise(state)

    return aggregate(transform(calls, lambda _, wave: wave), calls, schedule_wave)


def _link_calls_to_results(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Join each ID's first call to its first result. Aggregating both sides first avoids join fan-out on reused IDs."""
    join_keys = ["conversation", "id"]
    first_calls = (
        calls.filter("id IS NOT NULL")
        .groupBy(join_keys)
        .agg(F.min(struct("place", "rank")).alias("call"))
    )
    first_results = results.groupBy(join_keys).agg(F.min("message").alias("answer"))
    return first_calls.join(first_results.hint("shuffle_hash"), join_keys, "left")


def _build_text_items(messages: DataFrame) -> DataFrame:
    has_only_calls = (coalesce(array_size("tool_calls"), lit(0)) > 0) & (
        coalesce("text", lit("")) == ""
    )
    text_messages = messages.filter(~col("role").eqNullSafe("tool") & ~has_only_calls)
    return _build_items(
        text_messages,
        "message",
        _message_sort_key(),
        _step_sort_key(_TEXT),
        content=col("text"),
        role=col("role"),
    )


def _parse_tool_schemas(tools: DataFrame) -> DataFrame:
    """Compute each tool's parsed ``schema`` and non-null ``depth`` once, to avoid recomputing them per call."""
    raw_schemas = materialize(
        tools.groupBy("name").agg(
            F.max(coalesce("parameters", lit("{}"))).alias("parameters")
        )
    )
    schema = parse_json_strict(col("parameters"))
    return raw_schemas.select(
        "name", schema.alias("schema"), estimate_schema_depth(schema).alias("depth")
    )


def _build_call_items(
    calls: DataFrame, links: DataFrame, tools: DataFrame
) -> DataFrame:
    call_key = ["conversation", "place", "rank"]
    dependencies = calls.select(*call_key, explode("needs").alias("id")).join(
        links, ["conversation", "id"], "left"
    )
    unresolved = (
        dependencies.filter("answer IS NULL OR call.place.message > place.message")
        .select(call_key)
        .distinct()
    )
    arguments = when(trim("arguments") != "", col("arguments")).otherwise("{}")
    linked_calls = (
        calls.join(links, ["conversation", "id"], "left")
        .join(unresolved.withColumn("unresolved", lit(True)), call_key, "left")
        .join(_parse_tool_schemas(tools), "name", "left")
        .withColumn("parsed", parse_json_strict(arguments))
    )

    is_first = col("call") == struct("place", "rank")
    problems = _collect_problem_labels(
        missing_id=isnull("id"),
        duplicate_id=~is_first,
        unanswered=is_first & isnull("answer"),
        cycle=col("place.wave") == _UNSCHEDULED_WAVE,
        unresolved=col("unresolved"),
        unknown_tool=isnull("depth"),
        invalid_json=isnull("parsed"),
    )
    violations = find_schema_violations(col("parsed"), col("schema"), col("depth"))
    return _build_items(
        linked_calls,
        "tool_call",
        col("place"),
        _step_sort_key(_CALL, col("rank")),
        concat(
            problems,
            when(isnotnull("parsed") & isnotnull("schema"), violations).otherwise(
                array()
            ),
        ),
        arguments=coalesce("parsed", col("arguments").cast("variant")),
        id=col("id"),
        name=col("name"),
    )


def _build_result_items(results: DataFrame, links: DataFrame) -> DataFrame:
    is_linked_result = col("answer") == col("message")
    return _build_items(
        results.join(links, ["conversation", "id"], "left"),
        "tool_result",
        when(is_linked_result, col("call.place")).otherwise(_message_sort_key()),
        when(is_linked_result, _step_sort_key(_RESULT, col("call.rank"))).otherwise(
            _step_sort_key(_TEXT)
        ),
        _collect_problem_labels(
            orphan=isnull("call"), duplicate_result=~is_linked_result
        ),
        content=col("text"),
        id=col("id"),
    )


def _build_items(
    df: DataFrame,
    item_type: str,
    place: Column,
    step: Column,
    problems: Column | None = None,
    **fields: Column,
) -> DataFrame:
    fields["type"] = lit(item_type)
    json = to_json(
        struct(*(fields[name].alias(name) for name in sorted(fields))),
        {"ignoreNullFields": "false"},
    )
    items = df.select(
        "conversation",
        place,
        step,
        lit(item_type),
        json,
        _collect_problem_labels() if problems is None else problems,
    )
    return items.toDF("conversation", "place", "step", "type", "json", "problems")


def _message_sort_key() -> Column:
    return struct("message", lit(0).alias("wave"))


def _step_sort_key(phase: int, rank: Column | int = 0) -> Column:
    """Return the sort key for items within a wave."""
    return struct(lit(phase).alias("phase"), lit(rank).alias("rank"))


def _collect_problem_labels(**conditions: Column) -> Column:
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    return array_compact(labels.cast("array<string>"))
