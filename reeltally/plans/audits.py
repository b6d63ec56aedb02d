"""Data quality jobs that check the feed for consistency and reconcile it with the stored totals."""

from pyspark.sql import DataFrame, SparkSession

from reeltally.functions.dates import period_of_date
from reeltally.operators import audits, combine, identity, repeat_guard
from reeltally.sources import inputs
from reeltally.sources.scratch import materialize

_ENTRY_COLUMNS = [
    "batch_seq",
    "entry_pos",
    "period",
    "title",
    "area_id",
    "week_start",
    "audience",
]


def returning_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose quarter and title exist in the stored totals. A load would add these to existing rows."""
    entries = inputs.chart_entries(spark, data_dir)
    totals = inputs.stored_totals(spark, data_dir)
    return combine.filter_existing_entries(entries, totals).select(_ENTRY_COLUMNS)


def new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entries whose quarter and title are missing from the stored totals. A load would insert these."""
    entries = inputs.chart_entries(spark, data_dir)
    totals = inputs.stored_totals(spark, data_dir)
    return combine.filter_new_entries(entries, totals).select(_ENTRY_COLUMNS)


def merge_on_shared_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the stored totals with the distinct films in the feed on title and release date."""
    stored_totals = inputs.stored_totals(spark, data_dir).select(
        "title", "open_date", "period", "audience"
    )
    films = (
        inputs.chart_entries(spark, data_dir)
        .select("title", "open_date", "item_id")
        .distinct()
    )
    return combine.natural_outer_join(stored_totals, materialize(films))


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each quarter's input rows by outcome: exact duplicate, invalid, kept or redelivered.

    Rows with a null week are reported under period 0.
    """
    return audits.reconcile_load(inputs.chart_entries(spark, data_dir))


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weekly entries that were redelivered with conflicting measures. A load ignores these redeliveries."""
    return audits.find_redelivery_conflicts(inputs.chart_entries(spark, data_dir))


def shared_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that map to multiple films in a quarter, whose totals would be merged into one row."""
    return audits.find_ambiguous_titles(inputs.chart_entries(spark, data_dir))


def title_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored titles that differ only in case or leading and trailing spaces, splitting a film's audience.

    A database whose collation ignores these differences would merge them.
    """
    return audits.find_title_variants(inputs.stored_totals(spark, data_dir))


def repeat_guard_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the weeks that the last-week repeat guard drops, double-counts or loads from a revised response.

    These explain why a table loaded in arrival order differs from a full reload of the same responses.
    """
    responses = inputs.chart_payloads(spark, data_dir).withColumn(
        "period", period_of_date("request_date")
    )
    entries = materialize(repeat_guard.extract_response_entries(responses))
    return repeat_guard.find_guard_discrepancies(
        entries, repeat_guard.filter_accepted_entries(entries, responses)
    )


def film_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group film IDs into connected components linked by shared titles, directly or transitively through renames.

    Totals by title and totals by ID can only be reconciled within such a group.
    """
    film_records = combine.union_by_name(
        [inputs.chart_entries(spark, data_dir), inputs.stored_totals(spark, data_dir)]
    )
    return identity.resolve_film_identities(film_records)
