"""Jobs that load the feed into weekly and quarterly tables.

A week belongs to the quarter of its Thursday. Entries are deduplicated by week, area and title, keeping the first.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from reeltally.functions.dates import period_of_date, get_week_start_bounds
from reeltally.operators import repeat_guard
from reeltally.operators.arrivals import (
    ARRIVAL_ORDER,
    CHART_ENTRY_KEY,
    select_first_arrivals,
    split_by_batch_range,
    filter_valid_entries,
)
from reeltally.operators.totals import (
    TOTALS_COLUMNS,
    compute_period_totals,
    with_merge_action,
)
from reeltally.session import run_concurrently
from reeltally.sources import inputs
from reeltally.sources.charts import (
    ENTRY_COLUMNS,
    parse_chart_responses,
    get_chart_rejects,
    good_entries,
)
from reeltally.sources.parquet import PartitionedTable, publish, publish_by_period
from reeltally.sources.schemas import MEASURES, STORED_TOTALS
from reeltally.sources.scratch import materialize, resolve_output_dir
from reeltally.stores.totals import ResponseTotalsStore, TotalsStore


def load_quarter_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load chart responses into a table of totals per quarter and title.

    The table is written to ``<out_dir>/totals``. Invalid input goes to ``<out_dir>/quarantine`` and never fails
    the load. Partitions for the quarters in the input are overwritten, so the job is idempotent. To add weeks to
    a quarter incrementally, use ``upsert_chart_responses`` instead.
    """
    out_dir = resolve_output_dir(spark, out_dir)
    parsed_rows = parse_chart_responses(
        inputs.chart_payloads(spark, data_dir, spread=True)
    )
    parsed_rows = materialize(parsed_rows.select(*ENTRY_COLUMNS, "reason", "raw_text"))
    write_tasks = [
        partial(
            publish_by_period,
            compute_period_totals(good_entries(parsed_rows)).select(TOTALS_COLUMNS),
            f"{out_dir}/totals",
        ),
        partial(publish, get_chart_rejects(parsed_rows), f"{out_dir}/quarantine"),
    ]
    totals, _ = run_concurrently(spark, lambda task: task(), write_tasks)
    return totals


def load_in_arrival_order(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load chart responses with the last-week repeat guard, to reproduce tables that were loaded that way.

    Totals are aggregated per area, and each response is assigned to the quarter of its request date. The
    result is written to ``<out_dir>/area_totals``.
    """
    responses = inputs.chart_payloads(spark, data_dir).withColumn(
        "period", period_of_date("request_date")
    )
    entries = repeat_guard.extract_response_entries(responses)
    totals = repeat_guard.aggregate_accepted_entries(
        repeat_guard.filter_accepted_entries(entries, responses)
    )
    return publish_by_period(
        totals, f"{resolve_output_dir(spark, out_dir)}/area_totals"
    )


def merge_quarter_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert chart entries into the stored quarterly totals: insert new titles and add to existing ones.

    The store in ``out_dir`` is seeded from the stored totals, and ``action`` is relative to that seed.
    Periods without entries are not rewritten, and merging the same batches again is a no-op.
    """
    store = TotalsStore(spark, resolve_output_dir(spark, out_dir))
    store.seed(inputs.stored_totals(spark, data_dir))
    store.load(inputs.chart_entries(spark, data_dir))
    return with_merge_action(store.read())


def upsert_chart_responses(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, instalments: int = 2
) -> DataFrame:
    """Upsert chart responses into existing quarterly totals without double-counting any week.

    The store in ``out_dir`` is seeded from the stored totals, and its table is ``<out_dir>/totals``. Responses are
    applied in ``instalments`` runs over ascending ``batch_seq`` ranges, so a failure rolls back at most one run.
    Rejects accumulate in ``<out_dir>/quarantine``. Reprocessing a response is a no-op.
    """
    store = ResponseTotalsStore(spark, resolve_output_dir(spark, out_dir))
    if store.totals.begin() == 0:
        store.seed(inputs.stored_totals(spark, data_dir))
    for responses in split_by_batch_range(
        inputs.chart_payloads(spark, data_dir, spread=True), instalments
    ):
        store.load_responses(responses)
    return store.read().select(TOTALS_COLUMNS)


def resume_quarter_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    through: int | None = None,
) -> DataFrame:
    """Incrementally load unprocessed batches into the store in ``out_dir``, up to ``batch_seq`` ``through``.

    If the previous run was interrupted, rerunning the job completes it.
    """
    store = TotalsStore(spark, resolve_output_dir(spark, out_dir))
    store.load_next(inputs.chart_entries(spark, data_dir), through)
    return store.read().select(TOTALS_COLUMNS)


def reload_one_quarter(
    spark: SparkSession,
    data_dir: str,
    period: int = 20192,
    table_dir: str | None = None,
) -> DataFrame:
    """Recompute one quarter's totals from the feed and overwrite only that partition of a stored table.

    If ``table_dir`` has no table yet, it is seeded from the stored totals. Do not run this on a store's
    totals table, which must stay consistent with the entries that the store has counted.
    """
    entries = inputs.chart_entries(spark, data_dir).filter(
        col("week_start").between(*get_week_start_bounds(period))
    )
    table = PartitionedTable(spark, resolve_output_dir(spark, table_dir), STORED_TOTALS)
    if not table.has_partition():
        table.replace_partitions(inputs.stored_totals(spark, data_dir))
    totals = compute_period_totals(entries).select(TOTALS_COLUMNS)
    # Dynamic partition overwrite keeps the old data until the write completes, but cannot clear a partition.
    if filter_valid_entries(entries, "title").isEmpty():
        table.replace_partition(period, totals)
    else:
        table.replace_partitions(totals)
    return table.read().select(TOTALS_COLUMNS)


def drop_repeated_weeks(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate weekly entries, keeping the first arrival, and write them to ``<out_dir>/weekly``."""
    weekly_entries = select_first_arrivals(
        inputs.chart_entries(spark, data_dir)
    ).select(
        *CHART_ENTRY_KEY, "period", *ARRIVAL_ORDER, "item_id", "open_date", *MEASURES
    )
    return publish_by_period(
        weekly_entries, f"{resolve_output_dir(spark, out_dir)}/weekly"
    )
