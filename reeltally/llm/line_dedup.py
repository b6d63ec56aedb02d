"""Remove boilerplate lines that appear on many different sites.

Raw line frequency is a poor signal, since one site may repeat its own heading a million times. Boilerplate is
identified by distinct site count instead. Each task builds a HyperLogLog sketch of the sites per line hash, and
the aggregation merges them, so even the most frequent line costs one small sketch per task. Exact counts are
computed only for estimates too close to the threshold to trust. Everything runs in the JVM, and only hashes are
aggregated.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    transform,
    unhex,
    when,
    xxhash64,
)

from reeltally.llm.columns import document_key, with_document_key, bind_once
from reeltally.sources.scratch import materialize

MIN_SITES = 5
SKETCH_BITS = 12

# Estimates within this many standard errors of the threshold are recounted exactly.
_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    spare_copies: bool = False,
    count_as: str | None = "lines_removed",
) -> DataFrame:
    """Remove lines found on at least ``min_sites`` sites, recording the number removed in the ``count_as`` column.

    Text is split on line feeds, and lines are compared after trimming spaces, tabs and carriage returns. Blank
    lines are always kept, and retained lines keep their order and content. Null sites count as one unknown site.

    Every input row is returned with its other columns, including rows with null or duplicate ids. Null text stays
    null, and an existing ``count_as`` column is overwritten. Text consisting only of boilerplate becomes blank.
    That would erase every copy of a widely duplicated article, so ``spare_copies`` leaves such texts unchanged
    for document-level deduplication.
    """
    lines = materialize(_explode_lines(documents, site))
    boilerplate = _find_cross_site_lines(lines, min_sites, sketch_bits)
    lines_to_remove = (
        lines.join(boilerplate, "line_hash", "left_semi")
        .groupBy("key")
        .agg(collect_set("line").alias("cut"))
    )

    joined = with_document_key(documents).join(lines_to_remove, "key", "left")
    text = col("document.text")
    removed_indices = col("cut")
    remaining_text = when(
        removed_indices.isNotNull(), _remove_lines(text, removed_indices)
    )
    if spare_copies:
        remaining_text = bind_once(
            remaining_text,
            lambda remaining: when(remaining.rlike(r"[^ \t\r\n]"), remaining),
        )
    removed_count = (
        when(isnotnull("rest"), size(removed_indices)).otherwise(0).cast("bigint")
    )
    cleaned = col("document").withField("text", coalesce("rest", text))
    if count_as:
        cleaned = cleaned.withField(count_as, removed_count)
    return (
        joined.withColumn("rest", remaining_text)
        .select(cleaned.alias("document"))
        .select("document.*")
    )


def find_boilerplate_lines(
    documents: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
) -> DataFrame:
    """Return the lines ``remove_boilerplate`` removes: ``line_hash`` (MD5), ``sites`` count and whether it is ``exact``."""
    return _find_cross_site_lines(
        materialize(_explode_lines(documents, site)), min_sites, sketch_bits
    )


def _explode_lines(documents: DataFrame, site: Column | str) -> DataFrame:
    texts = documents.select(document_key(), site, "text").toDF("key", "site", "text")
    lines = texts.select(
        "key", "site", posexplode(split("text", "\n")).alias("line", "content")
    )
    trimmed = btrim("content", lit(" \t\r"))
    return lines.filter(trimmed != "").select(
        "key", "site", "line", unhex(md5(trimmed)).alias("line_hash")
    )


def _find_cross_site_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int
) -> DataFrame:
    margin = math.ceil(
        min_sites * _MARGIN_STANDARD_ERRORS * 1.04 / math.sqrt(2**sketch_bits)
    )
    estimate = hll_sketch_estimate(hll_sketch_agg(xxhash64("site"), sketch_bits))
    site_counts = lines.groupBy("line_hash").agg(estimate.alias("sites"))
    candidates = materialize(site_counts.filter(col("sites") >= min_sites - margin))

    is_above_margin = col("sites") > min_sites + margin
    borderline_lines = lines.join(
        candidates.filter(~is_above_margin), "line_hash", "left_semi"
    ).select("line_hash", "site")
    exact_counts = (
        borderline_lines.distinct()
        .groupBy("line_hash")
        .agg(count("*").alias("sites"), lit(True).alias("exact"))
    )
    approx_counts = candidates.filter(is_above_margin).withColumn("exact", lit(False))
    return materialize(
        approx_counts.unionByName(exact_counts.filter(col("sites") >= min_sites))
    )


def _remove_lines(text: Column, removed_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return bind_once(split(text, "\n"), join_remaining_lines)
