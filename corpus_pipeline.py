"""Corpus preprocessing pipeline: quality filtering, boilerplate removal, deduplication, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the data
directory, which also contains the ``labels`` and ``benchmark`` tables. All stages but the last preserve the columns
of ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from reeltally.llm.byte_bpe import BytePairCodec, encode_documents
from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.line_dedup import remove_boilerplate
from reeltally.llm.quality import filter_quality_documents
from reeltally.llm.queries import BYTE_RANKS_FILE, fit_on_training_split
from reeltally.llm.simhash import drop_near_duplicates
from reeltally.llm.tables import read_table, resolve_tokenizer_path
from reeltally.sources.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality classifier."""
    return filter_quality_documents(docs, fit_on_training_split(docs, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources and update ``n_chars``. Duplicate documents are left to the next stage."""
    cleaned_df = remove_boilerplate(docs, spare_copies=True, count_as=None)
    return cleaned_df.withColumn("n_chars", length("text").cast("bigint"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the one with the smallest id in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``n_tokens`` and the packed ``token_ids``."""
    return encode_documents(
        docs, BytePairCodec.from_file(resolve_tokenizer_path(BYTE_RANKS_FILE))
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
