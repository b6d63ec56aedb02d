"""Common table expressions and SQL fragments shared by the DuckDB queries of several jobs."""

PERIOD = "CAST(year(week_start + 3) * 10 + quarter(week_start + 3) AS INT)"

MEASURE_SUMS = """
    CAST(coalesce(sum(audience), 0) AS BIGINT) AS audience,
    CAST(coalesce(sum(sales), 0) AS BIGINT) AS sales,
    CAST(coalesce(sum(screens), 0) AS BIGINT) AS screens
"""

IS_FIRST_DELIVERY = "row_number() OVER (PARTITION BY area_id, week_start, title ORDER BY batch_seq, entry_pos) = 1"

WEEKLY = f"""
weekly AS (
    SELECT *, {PERIOD} AS period
    FROM chart_entries
    WHERE week_start IS NOT NULL AND title IS NOT NULL
    QUALIFY {IS_FIRST_DELIVERY}
)"""

TOTALS = f"""
totals AS (
    SELECT period, title, item_id, open_date, audience, audience_cum, sales, screens, last_week
    FROM (
        SELECT period, title, {MEASURE_SUMS}, max(week_start) AS last_week,
            first(item_id ORDER BY week_start, batch_seq, entry_pos) AS item_id,
            first(open_date ORDER BY week_start, batch_seq, entry_pos) AS open_date,
            last(audience_cum ORDER BY week_start, batch_seq, entry_pos) AS audience_cum
        FROM weekly
        GROUP BY period, title
    )
)"""

RANKED = """
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY period ORDER BY audience DESC, item_id, title) AS pos
    FROM stored_totals
)"""

AREA_RANKED = f"""
area_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY area_id, period ORDER BY audience DESC, title) AS pos
    FROM (SELECT area_id, period, title, {MEASURE_SUMS}, count(*) AS weeks FROM weekly GROUP BY ALL)
)"""

CATALOG_GENRES = """
film_genres AS (
    SELECT * FROM (SELECT item_id, unnest(genres) AS genre FROM film_catalog) WHERE genre IS NOT NULL
)"""


def _parse_integer_sql(field: str) -> str:
    text_expr = f"(entry ->> '$.{field}')"
    return f"CASE WHEN regexp_full_match({text_expr}, ' *[+-]?[0-9]+ *') THEN TRY_CAST({text_expr} AS BIGINT) END"


CHART_RESPONSES = f"""
chart_documents AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM chart_payloads
),
chart_fields AS (
    SELECT *,
        document ->> '$.boxOfficeResult.showRange' AS show_range,
        json_extract(document, '$.boxOfficeResult.weeklyBoxOfficeList[*]') AS entries,
        CAST(try_strptime(left(show_range, 8), '%Y%m%d') AS DATE) AS week_start,
        CAST(try_strptime(right(show_range, 8), '%Y%m%d') AS DATE) AS week_end
    FROM chart_documents
),
responses AS (
    SELECT batch_seq, area_id, request_date, show_range, week_start, week_end, entries,
        CASE
            WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document, '$.boxOfficeResult.weeklyBoxOfficeList') IS DISTINCT FROM 'ARRAY'
                THEN 'no_list'
            WHEN week_start IS NULL OR week_end IS NULL
                OR NOT regexp_full_match(show_range, '[0-9]{{8}}~[0-9]{{8}}') THEN 'bad_week'
        END AS failure
    FROM chart_fields
),
listed AS (
    SELECT * EXCLUDE (entry),
        entry ->> '$.movieCd' AS item_id,
        entry ->> '$.movieNm' AS title,
        CASE WHEN regexp_full_match(entry ->> '$.openDt', '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_CAST(entry ->> '$.openDt' AS DATE) END AS open_date,
        {_parse_integer_sql("audiCnt")} AS audience,
        {_parse_integer_sql("audiAcc")} AS audience_cum,
        {_parse_integer_sql("salesAmt")} AS sales,
        {_parse_integer_sql("scrnCnt")} AS screens,
        CASE
            WHEN item_id IS NULL OR title IS NULL THEN 'no_film'
            WHEN audience IS NULL OR audience_cum IS NULL OR sales IS NULL OR screens IS NULL
                THEN 'bad_measure'
        END AS fault
    FROM (
        SELECT * EXCLUDE (entries),
            unnest(entries) AS entry, CAST(generate_subscripts(entries, 1) AS INT) AS entry_pos
        FROM responses
    )
),
good AS (SELECT *, {PERIOD} AS period FROM listed WHERE failure IS NULL AND fault IS NULL)"""

WEEKLY_FROM_RESPONSES = (
    f"{CHART_RESPONSES}, weekly AS (SELECT * FROM good QUALIFY {IS_FIRST_DELIVERY})"
)

DETAIL_RESPONSES = """
answers AS (
    SELECT fetch_seq, item_id,
        [name FOR name IN json_extract_string(document, '$.movieInfoResult.movieInfo.genres[*].genreNm')
            IF name IS NOT NULL] AS genres,
        CASE
            WHEN status IS DISTINCT FROM 200 THEN 'bad_status'
            WHEN document IS NULL THEN 'bad_json'
            WHEN json_type(document, '$.movieInfoResult.movieInfo.genres') IS DISTINCT FROM 'ARRAY'
                THEN 'no_genres'
        END AS reason
    FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body END AS document FROM detail_payloads)
),
newest_answers AS (
    SELECT item_id, max(fetch_seq) AS fetch_seq, last(genres ORDER BY fetch_seq) AS genres,
        count(*) AS answers
    FROM answers
    WHERE reason IS NULL
    GROUP BY item_id
)"""
