"""Parse weekly chart responses into typed entries and rejected records."""

from pyspark.sql import DataFrame

from reeltally.functions.parsing import strict_date, strict_integer, week_bounds
from reeltally.sources.documents import decode, raw_elements_sql
from reeltally.sources.schemas import CHART_DOCUMENT, MEASURES

ENTRY_COLUMNS = [
    "batch_seq",
    "entry_pos",
    "area_id",
    "week_start",
    "week_end",
    "item_id",
    "title",
    "open_date",
    *MEASURES,
]
RESPONSE_LEVEL_POS = 0

_WEEK_LABEL = "document.boxOfficeResult.showRange"
_TYPED_ENTRY = f"""struct(
    entry.movieCd AS item_id,
    entry.movieNm AS title,
    {strict_date("entry.openDt")} AS open_date,
    {strict_integer("entry.audiCnt")} AS audience,
    {strict_integer("entry.audiAcc")} AS audience_cum,
    {strict_integer("entry.salesAmt")} AS sales,
    {strict_integer("entry.scrnCnt")} AS screens
)"""
_ENTRY_REJECT_REASON = f"""CASE
    WHEN entry.item_id IS NULL OR entry.title IS NULL THEN 'no_film'
    WHEN {" OR ".join(f"entry.{name} IS NULL" for name in MEASURES)} THEN 'bad_measure'
END"""


def parse_chart_responses(responses_df: DataFrame) -> DataFrame:
    """Validate and flatten responses in one pass, without a shuffle.

    An accepted response produces one row per entry, numbered from 1 in ``entry_pos``. A rejected or empty
    response produces a single row at ``RESPONSE_LEVEL_POS``. ``reason`` is null for valid rows. Otherwise it is
    the first of these that applies, with the offending text in ``raw_text``:

    * for a response: ``bad_status``, ``bad_json``, ``no_list`` or ``bad_week``;
    * for an entry: ``no_film`` (missing code or title) or ``bad_measure``.

    An unparseable release date becomes null instead of rejecting the entry, so the week's measures are kept.
    """
    week_start, week_end = week_bounds(_WEEK_LABEL)
    charts_df = decode(responses_df, CHART_DOCUMENT).selectExpr(
        "*",
        f"{week_start} AS week_start",
        f"{week_end} AS week_end",
        f"transform(elements, entry -> {_TYPED_ENTRY}) AS entries",
    )
    validated_df = charts_df.selectExpr(
        "*",
        """CASE
            WHEN failure IS NOT NULL THEN failure
            WHEN entries IS NULL THEN 'no_list'
            WHEN week_start IS NULL OR week_end IS NULL THEN 'bad_week'
        END AS rejection""",
        f"""IF(exists(entries, entry -> {_ENTRY_REJECT_REASON} IS NOT NULL), {raw_elements_sql(CHART_DOCUMENT)}, NULL)
            AS raw_entries""",
    )
    exploded_df = validated_df.selectExpr(
        "*", "posexplode_outer(IF(rejection IS NULL, entries, NULL)) AS (index, entry)"
    )
    return exploded_df.selectExpr(
        *(name for name in responses_df.columns if name != "body"),
        f"coalesce(index + 1, {RESPONSE_LEVEL_POS}) AS entry_pos",
        f"{_WEEK_LABEL} AS show_range",
        "week_start",
        "week_end",
        "entry.*",
        f"IF(index IS NULL, rejection, {_ENTRY_REJECT_REASON}) AS reason",
        f"""CASE
            WHEN rejection IS NOT NULL THEN body
            WHEN {_ENTRY_REJECT_REASON} IS NOT NULL THEN get(raw_entries, index)
        END AS raw_text""",
    )


def good_entries(parsed_df: DataFrame) -> DataFrame:
    """Return the valid entries, excluding rejects and response-level rows."""
    return parsed_df.filter(
        f"reason IS NULL AND entry_pos <> {RESPONSE_LEVEL_POS}"
    ).drop("reason", "raw_text")


def get_chart_rejects(parsed_df: DataFrame) -> DataFrame:
    """Return the distinct rejected responses and entries, with their reason and raw text."""
    rejects_df = parsed_df.filter("reason IS NOT NULL")
    return rejects_df.select(
        "batch_seq", "entry_pos", "area_id", "reason", "raw_text"
    ).distinct()


def get_first_n_entries(responses_df: DataFrame, n: int) -> DataFrame:
    """Return the first ``n`` raw, unvalidated entries of each response that has an entry list."""
    charts_df = decode(responses_df, CHART_DOCUMENT)
    return charts_df.selectExpr(
        "*", f"posexplode(slice(elements, 1, {n:d})) AS (index, entry)"
    ).selectExpr(
        "batch_seq",
        "index + 1 AS entry_pos",
        f"{_WEEK_LABEL} AS show_range",
        "entry.movieCd AS item_id",
        "entry.movieNm AS title",
    )
