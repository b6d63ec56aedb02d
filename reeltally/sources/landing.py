"""Landing directories, where a fetcher writes responses or entries as files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Response bodies may be malformed, but the fetcher writes the envelope itself, so a corrupt record must fail the read.
_READ_OPTIONS = {"mode": "FAILFAST"}


@dataclass(frozen=True)
class LandingFolder:
    """A directory of JSON Lines or Parquet files. If set, ``files_per_batch`` limits the files per micro-batch."""

    path: str
    file_format: str = "json"
    files_per_batch: int | None = None

    def land(self, df: DataFrame) -> None:
        """Append rows as new files."""
        writer = df.write.mode("append").option(
            "timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
        )
        writer.save(self.path, self.file_format)

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read all current files as a batch DataFrame."""
        return spark.read.load(self.path, self.file_format, schema, **_READ_OPTIONS)

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the files as a streaming DataFrame, oldest first."""
        reader = spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.load(self.path, self.file_format, schema, **_READ_OPTIONS)
