"""Jobs that parse and validate landed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from reeltally.operators.arrivals import deduplicate_responses
from reeltally.operators.audits import find_rejected_details
from reeltally.sources import charts, details, inputs
from reeltally.sources.landing import LandingFolder
from reeltally.sources.parquet import publish
from reeltally.sources.schemas import CHART_PAYLOADS
from reeltally.sources.scratch import materialize, resolve_output_dir


def scan_weekly_charts(spark: SparkSession, landing: LandingFolder) -> DataFrame:
    """Parse the chart responses in a landing folder into one typed row per valid entry.

    Duplicate responses are dropped. Redeliveries with a different ``batch_seq`` are kept.
    """
    responses = deduplicate_responses(landing.read(spark, CHART_PAYLOADS))
    return charts.good_entries(charts.parse_chart_responses(responses)).select(
        charts.ENTRY_COLUMNS
    )


def cap_chart_entries(spark: SparkSession, data_dir: str, n: int = 17) -> DataFrame:
    """Return the first ``n`` entries of each chart response, as delivered.

    The default matches the per-chart entry limit of legacy loads.
    """
    return charts.get_first_n_entries(
        deduplicate_responses(inputs.chart_payloads(spark, data_dir)), n
    )


def rejected_chart_input(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report failed or malformed chart responses and entries that fail type conversion, each with a reason.

    ``entry_pos`` is 0 for response-level rejects. Rejects are written to ``<out_dir>/quarantine`` with their raw text.
    """
    rejects = charts.get_chart_rejects(
        charts.parse_chart_responses(
            inputs.chart_payloads(spark, data_dir, spread=True)
        )
    )
    return publish(rejects, f"{resolve_output_dir(spark, out_dir)}/quarantine").drop(
        "raw_text"
    )


def scan_film_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse film detail responses and return the latest genre list for each film."""
    return details.get_latest_genres(
        inputs.detail_payloads(spark, data_dir, spread=True)
    )


def rejected_detail_payloads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Report invalid detail responses, flagging whether a valid response exists for the same film.

    Rejects are written to ``<out_dir>/detail_quarantine`` with their response bodies.
    """
    parsed_responses = details.parse_detail_responses(
        inputs.detail_payloads(spark, data_dir, spread=True)
    )
    rejected_body = when(isnotnull("reason"), col("body")).alias("body")
    validation_results = materialize(
        parsed_responses.select("fetch_seq", "item_id", "reason", rejected_body)
    )
    quarantine_path = f"{resolve_output_dir(spark, out_dir)}/detail_quarantine"
    return publish(find_rejected_details(validation_results), quarantine_path).drop(
        "body"
    )
