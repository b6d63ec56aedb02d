"""Detect benchmark questions in documents, including variants with different numbers, names and units.

Both sides are normalised to templates: "Mia walks 3 km" and "Tom walks 12 miles" both become
``<name> walks <number> <unit>``. Sliding windows of template tokens are joined on their hash. Windows that match at
the same offset form an *alignment*, which counts only if its slots are filled consistently: where the question says
"Mia" twice, the document must not say "Tom" and then "Ann".

Everything runs in the JVM. Benchmark windows are broadcast if they fit within a size limit, so only matches are
shuffled. Above that limit the join shuffles both sides. A passage shared by many items, such as an instruction or
a question template, is indexed once to avoid joining a document to every one of those items.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_distinct,
    explode,
    flatten,
    get,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reeltally.llm.columns import (
    document_key,
    with_document_key,
    bind_once,
    text_or_empty,
)
from reeltally.operators.skew import skew_aware_join
from reeltally.sources.scratch import materialize

WINDOW_TOKENS = 8
MIN_MATCHED_TOKENS = 13
MIN_CONSISTENCY = 0.8
COMMON_WINDOW_MIN_ITEMS = 32

_NUMBER = "<number>"
_UNIT = "<unit>"
_NAME = "<name>"
# Windows with fewer non-placeholder words, such as a row of numbers, are too generic to indicate contamination.
_MIN_PLAIN_WORDS = 3
_MAX_BROADCAST_BYTES = 128 << 20
_WINDOW_ROW_BYTES = 160
_DOCUMENT_WINDOW_COLUMNS = ("doc_id", "place", "window", "values")

_TOKEN_PATTERN = r"[\p{L}\p{M}]++|\p{N}++(?:[.,]\p{N}++)*+|[%°\p{Sc}]"
# English number words.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Symbols count as units in any position; words count as units only after a number.
_UNIT_SYMBOLS = "% ° $ € £ ¥ ₩ ₹".split()
_UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeter centimeters
    inch inches ft foot feet yard yards mi mile miles mph kph
    mg g kg gram grams kilogram kilograms ton tons tonne tonnes oz ounce ounces lb lbs pound pounds
    ml l liter liters litre litres cup cups pint pints gallon gallons
    ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen usd eur gbp percent degree degrees
""".split()


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window_tokens: int = WINDOW_TOKENS,
    min_matched_tokens: int = MIN_MATCHED_TOKENS,
    min_consistency: float = MIN_CONSISTENCY,
    many_items: int = COMMON_WINDOW_MIN_ITEMS,
) -> DataFrame:
    """Return one row per matching ``doc_id`` and benchmark ``item_id``, with ``matched_tokens``, ``item_tokens``
    and whether the question was ``reparameterised``.

    A document matches an item if consistent alignments cover ``min_matched_tokens`` of the item's tokens, or all
    matchable tokens of a shorter item. An alignment's consistency is the number of distinct slot values, on the
    side that has fewer, divided by the number of distinct value pairs: 1 for a one-to-one substitution.

    Punctuation and whitespace are ignored, and upper-, lower- and title-case copies also match. An item shorter
    than a window is matched in full. Null or empty texts, and items with fewer than three non-placeholder words,
    never match. Duplicate rows do not affect the result. Documents with the same id, or a null id, are grouped
    together, and items with identical text are reported under their smallest id. Likewise, if a document matches
    only a passage shared by ``many_items`` or more items, it is reported under the smallest id among the items
    that share the passage with the same layout.
    """
    benchmark_windows = materialize(
        _flag_common_windows(
            _build_benchmark_windows(benchmark, window_tokens), many_items
        )
    )
    if benchmark_windows.filter("common").isEmpty():
        window_matches = _match_windows(documents, benchmark_windows)
    else:
        window_matches = _match_windows_via_representatives(
            documents, benchmark_windows, min_matched_tokens
        )

    alignments = _aggregate_alignments(window_matches).filter(
        col("consistency") >= min_consistency
    )
    matches = (
        alignments.withColumn("covered", explode("covered"))
        .groupBy("doc_id", "item_id", "item_tokens")
        .agg(
            count_distinct("covered").alias("matched_tokens"),
            F.min("matchable").alias("matchable"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )
    return matches.filter(
        col("matched_tokens") >= least("matchable", lit(min_matched_tokens))
    ).select("doc_id", "item_id", "matched_tokens", "item_tokens", "reparameterised")


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, **thresholds: float
) -> DataFrame:
    """Drop rows whose text matches the benchmark according to ``find_benchmark_matches``, preserving all columns.

    A clean row is kept even if its id is null or shared with a contaminated row. Duplicate rows are kept or
    dropped together.
    """
    texts = documents.select(document_key().alias("doc_id"), "text")
    contaminated_keys = materialize(
        find_benchmark_matches(texts, benchmark, **thresholds).selectExpr(
            "doc_id AS key"
        )
    )
    return (
        with_document_key(documents)
        .join(contaminated_keys, "key", "left_anti")
        .select("document.*")
    )


def template(text: Column) -> Column:
    """Tokenise and lowercase the text, replacing numbers, units and names with typed placeholders.

    A name is any capitalised word that is not between two other capitalised words, as it would be in a headline.
    """
    return bind_once(_tokens(text), _canonicalise_tokens)


def _tokens(text: Column) -> Column:
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _canonicalise_tokens(tokens: Column, hashed: bool = False) -> Column:
    def is_number(token: Column) -> Column:
        return token.rlike(r"^\p{N}") | lower(token).isin(_NUMBER_WORDS)

    def canonicalise(token: Column, index: Column) -> Column:
        word = lower(token)
        prev_token = get(tokens, index - 1)
        next_token = get(tokens, index + 1)
        in_headline = concat_ws(" ", prev_token, next_token).rlike(r"^\p{Lu}\S* \p{Lu}")
        # Uppercasing turns "ß" into "SS", and lowercasing does not restore it.
        casefolded = replace(word, lit("ß"), lit("ss"))
        canonical_token = (
            # Fast path: handles most words without evaluating a regex.
            when(
                token.between("a", "zz") & ~word.isin(_NUMBER_WORDS + _UNIT_WORDS),
                casefolded,
            )
            .when(is_number(token), _NUMBER)
            .when(
                token.isin(_UNIT_SYMBOLS)
                | word.isin(_UNIT_WORDS) & is_number(prev_token),
                _UNIT,
            )
            .when(token.rlike(r"^\p{Lu}\p{Ll}") & ~in_headline, _NAME)
            .otherwise(casefolded)
        )
        return xxhash64(canonical_token) if hashed else canonical_token

    return transform(tokens, canonicalise)


def _explode_windows(df: DataFrame, widths: Column) -> DataFrame:
    """Explode ``tokens`` into sliding windows with a position (``place``), template hash (``window``) and ``values``."""
    with_hashes = df.withColumn(
        "codes",
        explode(
            array(
                bind_once(
                    col("tokens"),
                    lambda tokens: _canonicalise_tokens(tokens, hashed=True),
                )
            )
        ),
    )
    with_widths = with_hashes.withColumn("width", explode(widths)).filter(
        "width BETWEEN 1 AND size(codes)"
    )
    return with_widths.selectExpr(
        "*", "explode(sequence(1, size(codes) - width + 1)) AS place"
    ).selectExpr(
        "*",
        "xxhash64(slice(codes, place, width)) AS window",
        "slice(tokens, place, width) AS values",
    )


def _build_benchmark_windows(benchmark: DataFrame, window_tokens: int) -> DataFrame:
    """Build each item's windows. ``slots`` holds the item's value at placeholder positions and null elsewhere.

    Names cannot be detected in all-uppercase or all-lowercase copies, so each item is also indexed as a
    lowercase variant (``spelling``).
    """
    unique_items = benchmark.groupBy("text").agg(F.min("item_id").alias("item_id"))
    case_variants = posexplode(
        array_distinct(array(text_or_empty(), lower(text_or_empty())))
    ).alias("spelling", "text")
    items = unique_items.withColumn("item", xxhash64("text")).select(
        "item_id", "item", case_variants
    )
    tokens = items.select(
        "item_id", "item", "spelling", _tokens(col("text")).alias("tokens")
    )
    templates = tokens.withColumn(
        "template", explode(array(bind_once(col("tokens"), _canonicalise_tokens)))
    )
    windows = (
        _explode_windows(templates, array(least(size("tokens"), lit(window_tokens))))
        .withColumn("shape", F.slice("template", "place", "width"))
        .filter(
            f"size(filter(shape, token -> NOT startswith(token, '<'))) >= {_MIN_PLAIN_WORDS}"
        )
        .selectExpr(
            "window",
            "item_id",
            "item",
            "spelling",
            "bigint(size(template)) AS item_tokens",
            "place AS item_place",
            "zip_with(shape, values, (token, value) -> IF(startswith(token, '<'), lower(value), NULL)) AS slots",
        )
    )
    # Count each window's tokens only up to the start of the next window, so overlaps are counted once.
    partition_clause = "PARTITION BY item, spelling"
    added_tokens_expr = f"least(size(slots), lead(item_place) OVER ({partition_clause} ORDER BY item_place) - item_place) AS added"
    return windows.selectExpr("*", added_tokens_expr).selectExpr(
        "* EXCEPT (added)", f"sum(added) OVER ({partition_clause}) AS matchable"
    )


def _flag_common_windows(benchmark_windows: DataFrame, many_items: int) -> DataFrame:
    """Add a ``common`` flag that is true for windows shared by at least ``many_items`` items."""
    common_flags = benchmark_windows.groupBy("window").agg(
        (count_distinct("item") >= many_items).alias("common")
    )
    return skew_aware_join(benchmark_windows, common_flags, ["window"])


def _match_windows(documents: DataFrame, window_index: DataFrame) -> DataFrame:
    """Join document windows to the materialized benchmark windows on their template hash."""
    row_bytes = _WINDOW_ROW_BYTES + octet_length(array_join("slots", ""))
    widths, index_bytes = window_index.agg(
        collect_set(size("slots")), coalesce(F.sum(row_bytes), lit(0))
    ).first()
    tokens = documents.select("doc_id", _tokens(text_or_empty()).alias("tokens"))
    windows = _explode_windows(tokens, lit(sorted(widths) or [0])).select(
        *_DOCUMENT_WINDOW_COLUMNS
    )
    return windows.join(
        (
            broadcast(window_index)
            if index_bytes <= _MAX_BROADCAST_BYTES
            else window_index
        ),
        "window",
    )


def _match_windows_via_representatives(
    documents: DataFrame, benchmark_windows: DataFrame, min_matched_tokens: int
) -> DataFrame:
    """Like ``_match_windows``, but attribute common windows to an item only if one of its rare windows also matches."""
    common_windows = benchmark_windows.filter("common")
    window_index = materialize(
        benchmark_windows.filter("NOT common").unionByName(
            _select_representative_windows(common_windows, min_matched_tokens)
        )
    )
    window_matches = materialize(
        _match_windows(documents, window_index).withColumn("document", struct("doc_id"))
    )
    candidate_pairs = (
        window_matches.filter("NOT common").select("document", "item").distinct()
    )
    common_matches = (
        window_matches.filter("common")
        .select("document", *_DOCUMENT_WINDOW_COLUMNS)
        .distinct()
    )
    return window_matches.unionByName(
        candidate_pairs.join(common_windows, "item").join(
            common_matches, ["document", "window"]
        )
    )


def _select_representative_windows(
    common_windows: DataFrame, min_matched_tokens: int
) -> DataFrame:
    """Keep the common windows of one item per group with the same window layout and pattern of repeated slot values.

    A document that matches only these windows gets the same result for every item in the group. Representative
    windows get negative ``spelling`` values so that they are aligned separately from the rest of their item.
    """
    required_tokens = least("matchable", lit(min_matched_tokens))
    window = struct(
        "item_place",
        xxhash64("spelling", "window", required_tokens).alias("kind"),
        "slots",
    )
    items = common_windows.groupBy("item_id", "item").agg(
        sort_array(collect_list(window)).alias("windows")
    )
    relative_positions = bind_once(
        col("windows.item_place"),
        lambda positions: transform(positions, lambda pos: pos - positions[0]),
    )
    slot_pattern = bind_once(
        flatten("windows.slots"),
        lambda slots: transform(slots, lambda v: array_position(slots, v)),
    )
    layout_groups = items.groupBy(
        xxhash64("windows.kind", relative_positions, slot_pattern).alias("layout")
    )
    representatives = layout_groups.agg(
        F.min(struct("item_id", "item"))["item"].alias("item")
    )
    return common_windows.join(representatives, "item", "left_semi").withColumn(
        "spelling", -1 - col("spelling")
    )


def _aggregate_alignments(window_matches: DataFrame) -> DataFrame:
    """Group matches by alignment and compute slot consistency. Group size is bounded by the item's window count."""
    with_slot_pairs = window_matches.selectExpr(
        "*",
        "place - item_place AS offset",
        "sequence(item_place, item_place + size(slots) - 1) AS covered",
        """filter(
            zip_with(slots, values, (asked, found) -> named_struct('asked', asked, 'found', lower(found))),
            pair -> pair.asked IS NOT NULL
        ) AS pairs""",
    )
    alignments = with_slot_pairs.groupBy(
        "doc_id", "item_id", "item", "spelling", "item_tokens", "matchable", "offset"
    ).agg(
        *(
            array_distinct(flatten(collect_set(name))).alias(name)
            for name in ("covered", "pairs")
        )
    )
    min_distinct_expr = (
        "least(size(array_distinct(pairs.asked)), size(array_distinct(pairs.found)))"
    )
    return alignments.selectExpr(
        "* EXCEPT (pairs)",
        f"coalesce(try_divide({min_distinct_expr}, size(pairs)), 1) AS consistency",
        "exists(pairs, pair -> pair.asked <> pair.found) AS reparameterised",
    )
