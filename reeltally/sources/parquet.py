"""Parquet outputs: reports that are overwritten in full, and tables that are overwritten by partition."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reeltally.session import run_concurrently
from reeltally.sources.files import SharedFolder
from reeltally.sources.schemas import empty_dataframe
from reeltally.sources.scratch import checkpoint


def publish(rows: DataFrame, path: str, split_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite ``path`` with ``rows``, partitioned by ``split_by``, and read the result back."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        *split_by
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def publish_by_period(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the period partitions present in ``rows`` and read the whole table back."""
    table = PartitionedTable(rows.sparkSession, path, rows.schema)
    table.replace_partitions(rows)
    return table.read().select(rows.columns)


def write_period_tables(matrix_df: DataFrame, prefix: str) -> list[str]:
    """Write each matrix row to the table ``<prefix><period>``, dropping its null columns, and return the paths."""
    matrix_df = checkpoint(matrix_df)

    def write_period(row: Row) -> str:
        path = f"{prefix}{row.period}"
        null_cols = [name for name, value in row.asDict().items() if value is None]
        matrix_df.filter(col("period") == row.period).drop(*null_cols).write.mode(
            "overwrite"
        ).parquet(path)
        return path

    # The matrix has only one row per quarter, so it is safe to collect.
    return run_concurrently(matrix_df.sparkSession, write_period, matrix_df.collect())


def union_period_tables(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read per-period tables into one matrix, merging their schemas by column name."""
    if not paths:
        return empty_dataframe(spark, "period INT")
    return spark.read.option("mergeSchema", True).parquet(*paths)


@dataclass(frozen=True)
class PartitionedTable:
    """A plain Parquet table with Hive-style partitioning on a single column."""

    spark: SparkSession
    path: str
    schema: StructType | str
    partition_by: str = "period"

    def read(self, partitions: Iterable[int] | None = None) -> DataFrame:
        """Read the whole table or only the given partitions. A table that was never written reads as empty."""
        if not self.has_partition():
            return empty_dataframe(self.spark, self.schema)
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return (
            rows
            if partitions is None
            else rows.filter(col(self.partition_by).isin(list(partitions)))
        )

    def has_partition(self, partition: int | str = "*") -> bool:
        """Return whether the given partition, or by default any partition, exists."""
        return (
            SharedFolder(self.spark, self.path).count(
                f"{self.partition_by}={partition}"
            )
            > 0
        )

    def size(self, partitions: Iterable[int]) -> int:
        """Return the total size of the given partitions in bytes."""
        table_dir = SharedFolder(self.spark, self.path)
        return sum(
            table_dir.size(f"{self.partition_by}={partition}")
            for partition in partitions
        )

    def replace_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving the files of other partitions untouched."""
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self.partition_by).parquet(self.path)

    def swap_in(
        self, name: str, staging_dir: SharedFolder, backup_dir: SharedFolder
    ) -> None:
        """Move a partition from ``staging_dir`` into the table, first moving any existing version to ``backup_dir``."""
        table_dir = SharedFolder(self.spark, self.path)
        if table_dir.count(name):
            table_dir.move(name, backup_dir)
        staging_dir.move(name, table_dir)

    def replace_partition(
        self, partition: int, rows: DataFrame, split_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite one partition with ``rows``, even if ``rows`` is empty, and read it back."""
        return publish(
            rows.drop(self.partition_by),
            f"{self.path}/{self.partition_by}={partition:d}",
            split_by,
        )
