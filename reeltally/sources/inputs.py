"""Readers for the five input tables. Each is a Parquet file or directory at ``<data_dir>/<name>.parquet``.

Jobs that parse responses directly after the scan pass ``spread=True`` to repartition small inputs across all cores.
"""

from pyspark.sql import DataFrame, SparkSession

from reeltally.sources import schemas


def chart_payloads(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the raw weekly chart responses. Rows with the same ``batch_seq`` are duplicates."""
    responses_df = spark.read.schema(schemas.CHART_PAYLOADS).parquet(
        f"{data_dir}/chart_payloads.parquet"
    )
    return _repartition_if_small(responses_df) if spread else responses_df


def chart_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed chart entries. Rows with the same ``batch_seq`` and ``entry_pos`` are duplicates."""
    return spark.read.schema(schemas.CHART_ENTRIES).parquet(
        f"{data_dir}/chart_entries.parquet"
    )


def detail_payloads(
    spark: SparkSession, data_dir: str, spread: bool = False
) -> DataFrame:
    """Read the raw film detail responses. Rows with the same ``fetch_seq`` are duplicates."""
    responses_df = spark.read.schema(schemas.DETAIL_PAYLOADS).parquet(
        f"{data_dir}/detail_payloads.parquet"
    )
    return _repartition_if_small(responses_df) if spread else responses_df


def film_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored genre lists, one row per film code."""
    return spark.read.schema(schemas.FILM_CATALOG).parquet(
        f"{data_dir}/film_catalog.parquet"
    )


def stored_totals(
    spark: SparkSession, data_dir: str, totals_dir: str | None = None
) -> DataFrame:
    """Read the quarterly totals from previous loads, one row per period and title.

    The table may be partitioned by period. To read the output of a load or a totals stream instead, pass that
    job's ``out_dir`` as ``totals_dir``.
    """
    path = f"{totals_dir}/totals" if totals_dir else f"{data_dir}/stored_totals.parquet"
    totals_df = spark.read.schema(schemas.STORED_TOTALS).parquet(path)
    return totals_df.selectExpr("period", "* EXCEPT (period)")


def _repartition_if_small(responses_df: DataFrame) -> DataFrame:
    """Repartition responses across all cores if there are too few input splits to use half of them.

    JSON compresses about tenfold in Parquet, so even a few splits can be expensive to parse. Larger tables
    already have enough splits and are returned unchanged.
    """
    num_cores = responses_df.sparkSession.sparkContext.defaultParallelism
    return (
        responses_df.repartition(num_cores)
        if 2 * responses_df.rdd.getNumPartitions() < num_cores
        else responses_df
    )
