"""Detect credentials and distinguish likely live secrets from examples by their owner and repository counts.

A tutorial key appears under many owners, whereas a leaked key appears under a single owner, possibly in many of
that owner's repositories. Candidates are therefore hashed, the distinct repositories and owners of each hash are
counted across the corpus, and the counts are joined back. Only hashes and offsets are shuffled or stored, never
plaintext credentials. Everything runs in the JVM.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    count,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    when,
    zip_with,
)

from reeltally.llm.columns import bind_once, prefix_sums, text_or_empty
from reeltally.operators.skew import skew_aware_join
from reeltally.sources.scratch import materialize


class SecretRule(NamedTuple):
    """A regex rule for detecting one kind of secret.

    Matches are leftmost and non-overlapping. A match whose ``value_group`` is shorter than ``min_length`` is
    dropped without rescanning its text. A ``speculative`` rule has a high false positive rate, so it only
    reports findings classified as ``live``.
    """

    kind: str
    pattern: str
    min_length: int
    value_group: int = 0
    speculative: bool = False


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
# Publicly documented API token prefixes.
_TOKEN_PREFIXES = (
    "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|ASIA|npm_|hf_"
)
_MIXED_CASE_AND_DIGITS = r"(?=[A-Za-z]*+[0-9])(?=[a-z0-9]*+[A-Z])(?=[A-Z0-9]*+[a-z])"

RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, 12, value_group=2),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", 18),
    SecretRule("hex", "[0-9a-f]{16,}", 16),
    SecretRule(
        "prefixed",
        rf"(?<![\w-])(?:{_TOKEN_PREFIXES})(?=[A-Za-z_-]*+[0-9])[\w-]{{16,}}",
        20,
        speculative=True,
    ),
    SecretRule(
        "url", r"://[^\s:/@]{1,128}:([^\s/@]++)@", 8, value_group=1, speculative=True
    ),
    SecretRule("bearer", r"Bearer ([\w.~+/=-]++)", 20, value_group=1, speculative=True),
    SecretRule(
        "opaque",
        rf"(?<![\w+/-])(?=[A-Za-z0-9]{{24}}){_MIXED_CASE_AND_DIGITS}[\w+/-]++=*",
        24,
        speculative=True,
    ),
)

_PLACEHOLDER_PATTERN = "(?i)example|sample|dummy|placeholder|change_?me|your[_-]|redacted|xxxxx|123456|abcdefg"
_MIN_DISTINCT_CHARACTERS = 6


def scan_secrets(
    documents_df: DataFrame,
    repository: Column | str,
    owner: Column | str,
    min_example_owners: int = 3,
    min_example_repositories: int = 10,
    rules: Sequence[SecretRule] = RULES,
) -> DataFrame:
    """Scan documents for secrets and return one row per finding.

    The columns are ``doc_id``, ``kind``, ``start`` and ``end`` (in code points), ``speculative``, ``value_sha256``,
    the number of ``repositories`` and ``owners`` that contain the value, and a ``verdict``:

    - ``example``: found under at least ``min_example_owners`` owners, or under multiple owners in at least
      ``min_example_repositories`` repositories.
    - ``placeholder``: not widely copied, but looks like ``changeme`` or has very few distinct characters.
    - ``live``: found under a single owner.
    - ``shared``: found under multiple owners but below the example thresholds, e.g. after a fork.

    Repository names are scoped to their owner. Null counts as a single unknown owner or repository, and a null
    ``doc_id`` is preserved. Null or empty text has no findings. Duplicate rows produce duplicate findings but do
    not affect the counts.
    """
    texts_df = documents_df.select("doc_id", text_or_empty(), repository, owner).toDF(
        "doc_id", "text", "repository", "owner"
    )
    exploded_matches = inline(
        concat(*(_candidates(col("text"), rule) for rule in rules))
    )
    candidates_df = materialize(
        texts_df.select("doc_id", "repository", "owner", exploded_matches)
    )

    owner_count = col("owners")
    repository_count = col("repositories")
    verdict = (
        when(
            (owner_count >= min_example_owners)
            | (owner_count > 1) & (repository_count >= min_example_repositories),
            "example",
        )
        .when(col("placeholder"), "placeholder")
        .when(owner_count == 1, "live")
        .otherwise("shared")
    )
    classified_df = skew_aware_join(
        candidates_df, _count_repositories_and_owners(candidates_df), ["value_sha256"]
    ).withColumn("verdict", verdict)
    return classified_df.filter("NOT speculative OR verdict = 'live'").select(
        "doc_id",
        "kind",
        "start",
        "end",
        "speculative",
        "value_sha256",
        "repositories",
        "owners",
        "verdict",
    )


def _count_repositories_and_owners(candidates_df: DataFrame) -> DataFrame:
    """Compute exact distinct counts per hash in three steps, each partially aggregated before its shuffle."""
    occurrences_df = candidates_df.select(
        "value_sha256", "owner", "repository"
    ).distinct()
    per_owner_df = occurrences_df.groupBy("value_sha256", "owner").count()
    return per_owner_df.groupBy("value_sha256").agg(
        F.sum("count").alias("repositories"), count("*").alias("owners")
    )


def _candidates(text: Column, rule: SecretRule) -> Column:
    """Return an array of the rule's matches, with offsets computed from prefix sums of the gap and match lengths."""
    pattern = lit(rule.pattern)

    def build_candidate(match: Column, end: Column) -> Column:
        return bind_once(
            (
                regexp_extract(match, rule.pattern, rule.value_group)
                if rule.value_group
                else match
            ),
            lambda value: when(
                length(value) >= rule.min_length,
                struct(
                    lit(rule.kind).alias("kind"),
                    (end - length(match)).alias("start"),
                    end.alias("end"),
                    lit(rule.speculative).alias("speculative"),
                    sha2(value, 256).alias("value_sha256"),
                    _is_placeholder(value).alias("placeholder"),
                ),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        end_offsets = prefix_sums(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match))
        )
        return when(
            size(matches) > 0,
            array_compact(zip_with(matches, end_offsets, build_candidate)),
        ).otherwise(array())

    return bind_once(regexp_extract_all(text, pattern, 0), locate_matches)


def _is_placeholder(value: Column) -> Column:
    return value.rlike(_PLACEHOLDER_PATTERN) | (
        size(array_distinct(split(value, ""))) < _MIN_DISTINCT_CHARACTERS
    )
