"""Corpus table schemas and helpers for reading tables and locating tokenizer files."""

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<table_name>.parquet``.

    The table is expected to have at least the columns listed in ``SCHEMAS``.
    """
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of ``filename`` in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(directory, filename)
