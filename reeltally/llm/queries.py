"""Queries that run the LLM data operators on the full tables of a data directory with production settings.

For operators with large outputs, the query returns counts and digests that can be used to compare runs.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    crc32,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from reeltally.llm import personal_data, quality, secret_scan
from reeltally.llm.byte_bpe import BytePairCodec, encode_documents
from reeltally.llm.columns import text_or_empty
from reeltally.llm.crf import LinearChainCRF
from reeltally.llm.decontamination import find_benchmark_matches
from reeltally.llm.line_dedup import remove_boilerplate
from reeltally.llm.simhash import fingerprint_to_hex, find_near_duplicate_groups
from reeltally.llm.tables import read_table, resolve_tokenizer_path
from reeltally.llm.token_files import read_token_files, write_token_files
from reeltally.llm.tokenizing import TokenizerSpec
from reeltally.llm.top_k import quantise, find_top_inner_products
from reeltally.sources.scratch import resolve_output_dir

BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def byte_pair_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through byte-level BPE and return digests of the token ids and decoded bytes."""
    codec = BytePairCodec.from_file(
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return encode_documents(
        read_table(spark, data_dir, "documents"), codec, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_contents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, length and checksum."""
    output_dir = resolve_output_dir(spark, out_dir)
    tokenizer = TokenizerSpec.from_file(
        resolve_tokenizer_path(WORD_TOKENIZER_FILE, tokenizer_dir),
        remembered_words=1_500_000,
    )
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer,
        END_OF_DOCUMENT_ID,
    )
    tokens_df = read_token_files(spark, output_dir)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def secrets_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document and count those classified as ``live`` or ``example``.

    Each source is treated as an owner and each document as a repository.
    """
    documents_df = read_table(spark, data_dir, "documents")
    findings_df = secret_scan.scan_secrets(
        documents_df, repository="doc_id", owner="source"
    )
    kinds = [rule.kind for rule in secret_scan.RULES]
    span = struct(
        "start",
        array_position(lit(kinds), col("kind")),
        "kind",
        "end",
        "speculative",
        "verdict",
    )
    doc_findings_df = findings_df.groupBy("doc_id").agg(
        sort_array(collect_set(span)).alias("spans")
    )
    spans_df = _left_join_to_documents(documents_df, doc_findings_df).withColumn(
        "spans", coalesce("spans", array())
    )
    return spans_df.select(
        "doc_id",
        *_summarise_spans(
            [rule.kind for rule in secret_scan.RULES if not rule.speculative],
            added="speculative",
        ),
        *(
            _count_spans(col("spans"), "verdict", verdict)
            for verdict in ("live", "example")
        ),
    )


def personal_data_per_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones."""
    spans_df = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return spans_df.select(
        "doc_id", *_summarise_spans(personal_data.PII_KINDS, added="disguised")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", fingerprint_to_hex("fingerprint"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return the top ``k`` neighbours by inner product for each embedding whose id is divisible by ``query_every``."""
    vectors_df = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantise("embedding").alias("vector")
    )
    return find_top_inner_products(
        vectors_df.filter(col("vec_id") % query_every == 0), vectors_df, k
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the labels of the ``held_out`` third."""
    documents_df = read_table(spark, data_dir, "documents")
    score = quality.quality_score(
        text_or_empty(), fit_on_training_split(documents_df, data_dir)
    )
    scored_df = documents_df.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def fit_on_training_split(documents_df: DataFrame, data_dir: str) -> LinearChainCRF:
    """Fit a quality model on the labels in ``data_dir``, holding out a third of them for evaluation."""
    labels_df = read_table(documents_df.sparkSession, data_dir, "labels")
    return quality.fit_quality_model(documents_df, labels_df.filter(~_is_held_out()))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and item with the most matched tokens."""
    documents_df = read_table(spark, data_dir, "documents")
    matches_df = find_benchmark_matches(
        documents_df, read_table(spark, data_dir, "benchmark")
    )
    contaminated_df = matches_df.groupBy("doc_id").agg(
        lit(True).alias("contaminated"),
        count("*").alias("n_items"),
        F.min(struct(-col("matched_tokens"), "item_id"))["item_id"].alias("item_id"),
        F.max("matched_tokens").alias("matched_tokens"),
        bool_or("reparameterised").alias("reparameterised"),
    )
    defaults = {
        "contaminated": False,
        "n_items": 0,
        "matched_tokens": 0,
        "reparameterised": False,
    }
    return _left_join_to_documents(documents_df, contaminated_df).fillna(defaults)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources and return each document's cleaned text and number of removed lines."""
    documents_df = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source"
    )
    return remove_boilerplate(documents_df).select("doc_id", "text", "lines_removed")


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)


def _left_join_to_documents(
    documents_df: DataFrame, results_df: DataFrame
) -> DataFrame:
    """Return one row per row of ``documents_df``, with nulls where ``results_df`` has no matching ``doc_id``."""
    results_df = results_df.withColumnRenamed("doc_id", "found_in")
    return (
        documents_df.select("doc_id")
        .join(results_df, expr("doc_id <=> found_in"), "left")
        .drop("found_in")
    )


def _summarise_spans(kinds: Sequence[str], added: str) -> list[Column]:
    """Return per-kind counts and a digest of the base ``spans``, plus a string listing all spans.

    ``added`` names the boolean field that flags spans found by something other than the base patterns.
    """

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_spans = F.filter("spans", lambda span: ~span[added])
    counts = [_count_spans(base_spans, "kind", kind) for kind in kinds]
    return [
        *counts,
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    ]


def _count_spans(spans: Column, field: str, value: str) -> Column:
    return (
        size(F.filter(spans, lambda span: span[field] == value))
        .cast("bigint")
        .alias(f"n_{value}")
    )
