"""The repeat guard: the legacy deduplication rule used to load older quarterly tables.

For each area and period, the guard processes responses in arrival order and tracks only the last accepted
week of each title. An entry that repeats that week is dropped along with the rest of its response. A week
redelivered after a newer one is therefore double-counted; new loads should use ``select_first_arrivals``.

The rule is sequential, so each area's history is split into chunks (the ``stretch`` column) with a bounded
number of responses, which are replayed in parallel. Almost every history fits in one chunk. In longer ones,
each chunk starts from the state produced so far by earlier chunks and is replayed only if that state changes.
Each iteration finalizes at least one more chunk, so the result matches sequential processing exactly. In
practice incorrect state is soon overwritten, and hundreds of chunks converge in about six iterations, each
smaller than the last.
"""

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    last,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from reeltally.functions.numbers import sum_or_zero, totals_of
from reeltally.operators.arrivals import (
    ARRIVAL_ORDER,
    CHART_ENTRY_KEY,
    deduplicate_responses,
)
from reeltally.operators.combine import union_by_name
from reeltally.operators.ranking import with_row_number
from reeltally.operators.totals import SUM_COLUMNS
from reeltally.session import register_pickle_by_value
from reeltally.sources.charts import parse_chart_responses, good_entries
from reeltally.sources.parquet import publish
from reeltally.sources.schemas import MEASURES
from reeltally.sources.scratch import (
    broadcast_if_small,
    checkpoint,
    new_scratch_path,
    materialize,
)

register_pickle_by_value(__name__)

RESPONSES_PER_CHUNK = 10_000

_HISTORY_KEY = ["area_id", "period"]
_CHUNK_KEY = [*_HISTORY_KEY, "stretch"]
_STATE_COLUMNS = [*_CHUNK_KEY, "title", "show_range"]


def filter_accepted_entries(
    entries: DataFrame,
    responses: DataFrame,
    responses_per_chunk: int = RESPONSES_PER_CHUNK,
) -> DataFrame:
    """Return the entries accepted by the repeat guard.

    ``entries`` must be the output of ``extract_response_entries(responses)``. Only the key columns of
    ``responses`` are read, so history lengths are computed without parsing any payloads.
    """
    response_keys = responses.select(*_HISTORY_KEY, "batch_seq").distinct()
    history_lengths = response_keys.groupBy(*_HISTORY_KEY).count()
    long_histories = broadcast_if_small(
        history_lengths.filter(col("count") > responses_per_chunk)
    )
    if long_histories.isEmpty():
        return _replay_chunks(entries.withColumn("stretch", lit(0))).drop("stretch")

    numbered = with_row_number(
        response_keys.join(long_histories, _HISTORY_KEY, "left_semi"),
        ["batch_seq"],
        _HISTORY_KEY,
    )
    chunk_ids = numbered.select(
        "batch_seq", ceil(col("pos") / responses_per_chunk).alias("stretch")
    )
    entries = materialize(
        entries.join(chunk_ids, "batch_seq", "left").fillna({"stretch": 0})
    )
    return union_by_name(
        [
            _replay_chunks(entries.filter("stretch = 0")),
            _replay_until_converged(entries.filter("stretch > 0")),
        ]
    ).drop("stretch")


def extract_response_entries(responses: DataFrame) -> DataFrame:
    """Deduplicate and parse responses into valid entries for the guard. ``responses`` must include ``period``."""
    entries = good_entries(parse_chart_responses(deduplicate_responses(responses)))
    return entries.select(
        *_HISTORY_KEY,
        *ARRIVAL_ORDER,
        "show_range",
        "week_start",
        "title",
        "item_id",
        *MEASURES,
    )


def find_guard_discrepancies(entries: DataFrame, accepted: DataFrame) -> DataFrame:
    """Return the area, week and title keys for which the guard's result differs from counting only the first arrival.

    Each measure is reported as ``counted_<measure>`` and ``first_<measure>``. As in the totals, the counted
    cumulative audience is the last accepted value, and the other three measures are sums.
    """
    flagged = union_by_name(
        [
            entries.withColumn("accepted", lit(False)),
            accepted.withColumn("accepted", lit(True)),
        ]
    )
    arrival_key = struct(*ARRIVAL_ORDER)
    counted_exprs = {
        name: sum_or_zero(f"IF(accepted, {name}, 0)") for name in SUM_COLUMNS
    }
    counted_exprs["audience_cum"] = max_by(
        "audience_cum", when(col("accepted"), arrival_key)
    )
    agg_exprs = [
        expr.alias(f"{prefix}_{name}")
        for name in MEASURES
        for prefix, expr in (
            ("counted", counted_exprs[name]),
            ("first", min_by(name, arrival_key)),
        )
    ]
    compared = flagged.groupBy(*CHART_ENTRY_KEY).agg(
        count_if("accepted").alias("times_counted"), *agg_exprs
    )
    has_mismatch = " OR ".join(f"counted_{name} <> first_{name}" for name in MEASURES)
    return compared.filter(f"times_counted <> 1 OR {has_mismatch}")


def aggregate_accepted_entries(accepted: DataFrame) -> DataFrame:
    """Aggregate totals per area, period and title, choosing first and last values by arrival order only."""
    last_entry = F.max(struct(*ARRIVAL_ORDER, "audience_cum", "show_range"))
    totals = accepted.groupBy(*_HISTORY_KEY, "title").agg(
        min_by("item_id", struct(*ARRIVAL_ORDER)).alias("item_id"),
        last_entry.alias("last"),
        *totals_of(*SUM_COLUMNS),
    )
    return totals.select(
        *_HISTORY_KEY,
        "title",
        "item_id",
        "audience",
        "last.audience_cum",
        "sales",
        "screens",
        "last.show_range",
    )


def _replay_until_converged(entries: DataFrame) -> DataFrame:
    """Replay multi-chunk histories until state converges, returning the entries each chunk's last replay accepted."""
    spark = entries.sparkSession
    scratch_path = new_scratch_path(spark, "replays")
    entry_keys = checkpoint(entries.select(_STATE_COLUMNS).distinct())
    last_accepted_week = max_by("show_range", struct(*ARRIVAL_ORDER)).alias("left_week")
    start_state = entry_keys.limit(0)
    pending = entries
    retained_states = []
    for iteration in count():
        accepted = publish(
            _replay_chunks(pending), f"{scratch_path}/replay={iteration}"
        ).withColumn("replay", lit(iteration))
        end_state = checkpoint(
            union_by_name(
                [
                    *retained_states,
                    accepted.groupBy(*_CHUNK_KEY, "replay", "title").agg(
                        last_accepted_week
                    ),
                ]
            )
        )
        new_start_state = checkpoint(_compute_inherited_state(entry_keys, end_state))
        state_diff = (
            start_state.union(new_start_state)
            .groupBy(*_STATE_COLUMNS)
            .count()
            .filter("count = 1")
        )
        stale_chunks = materialize(state_diff.select(_CHUNK_KEY).distinct())
        if stale_chunks.isEmpty():
            all_replays = spark.read.schema(accepted.schema).parquet(scratch_path)
            latest_replays = end_state.select(*_CHUNK_KEY, "replay").distinct()
            return all_replays.join(
                latest_replays, latest_replays.columns, "left_semi"
            ).select(entries.columns)
        start_state = new_start_state
        retained_states = [end_state.join(stale_chunks, _CHUNK_KEY, "left_anti")]
        pending = union_by_name([entries, start_state]).join(
            stale_chunks, _CHUNK_KEY, "left_semi"
        )


def _compute_inherited_state(entry_keys: DataFrame, end_state: DataFrame) -> DataFrame:
    """Compute each chunk's starting state, keeping only the rows that could reject one of its entries."""
    title_window = Window.partitionBy(*_HISTORY_KEY, "title").orderBy("stretch")
    inherited_week = last("left_week", ignorenulls=True).over(
        title_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = union_by_name([entry_keys, end_state]).withColumn(
        "inherited", inherited_week
    )
    return forward_filled.filter("show_range = inherited").select(_STATE_COLUMNS)


def _replay_chunks(df: DataFrame) -> DataFrame:
    """Apply the guard to each chunk. Rows with a null ``batch_seq`` hold its starting state and sort first."""
    sorted_df = df.repartition(*_CHUNK_KEY).sortWithinPartitions(
        *_CHUNK_KEY, *ARRIVAL_ORDER
    )
    return sorted_df.mapInArrow(_filter_accepted_batches, df.schema)


def _filter_accepted_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    current_chunk_key = skipped_batch_seq = None
    last_week_by_title: dict[str, str] = {}
    for batch in batches:
        chunk_keys = zip(*(batch[name].to_pylist() for name in _CHUNK_KEY))
        fields = (
            batch[name].to_pylist() for name in ("batch_seq", "title", "show_range")
        )
        accepted_indices = []
        for index, (chunk_key, batch_seq, title, week) in enumerate(
            zip(chunk_keys, *fields)
        ):
            if chunk_key != current_chunk_key:
                current_chunk_key = chunk_key
                last_week_by_title = {}
            if batch_seq is None:
                last_week_by_title[title] = week
            elif (
                batch_seq == skipped_batch_seq or last_week_by_title.get(title) == week
            ):
                skipped_batch_seq = batch_seq
            else:
                last_week_by_title[title] = week
                accepted_indices.append(index)
        yield batch.take(pa.array(accepted_indices, pa.int32()))
