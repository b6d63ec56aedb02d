"""Helpers for building small test corpora. All texts here are synthetic."""

from collections.abc import Sequence
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from reeltally.llm.tables import SCHEMAS
from tests.support import make_arrow_table, make_df, sample_dir, values

# Column names that the operators use internally.
CLASHING_COLUMN_NAMES = """
    key cut document line line_hash site sites content score spans start end kind owner repository fingerprint root
    component_id tokens window template values place item_id n_tokens token_ids pos tie_breaker quality features
    cell own message conversation id name position type json rank
""".split()


def make_document(
    doc_id: int | None, text: str | None, source: str | None = "site"
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "en",
        "source": source,
        "n_chars": len(text or ""),
    }


def make_numbered_documents(texts: Sequence[str | None]) -> list[dict]:
    return [make_document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_documents_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Build a documents DataFrame with extra columns whose names clash with the operators' internal columns."""
    return with_clashing_columns(make_df(spark, rows, SCHEMAS["documents"]))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = [
        f"'extra' AS `{name}`"
        for name in CLASHING_COLUMN_NAMES
        if name not in df.columns
    ]
    return df.selectExpr("*", *extra_columns).coalesce(2)


def extra_columns_unchanged(df: DataFrame) -> bool:
    return set(values(df, *CLASHING_COLUMN_NAMES)) == {
        ("extra",) * len(CLASHING_COLUMN_NAMES)
    }


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{sample_dir(scale)}/{table}.parquet").to_pylist()


def write_corpus(folder: Path, **tables: list[dict]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def has_efficient_jvm_plan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not any(
        operator in plan
        for operator in ("Python", "Pandas", "InArrow", "Cartesian", "NestedLoop")
    )
