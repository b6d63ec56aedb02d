"""DuckDB SQL equivalents of the jobs in ``requests``."""

from reeltally.plans.shared_sql import CHART_RESPONSES, DETAIL_RESPONSES

_CALENDAR_CTE = """
calendar AS (
    SELECT CAST(moment AS DATE) AS request_date
    FROM generate_series(DATE '2019-01-01', DATE '2019-09-30', INTERVAL 1 DAY) days(moment)
    WHERE day(moment) IN (1, 8, 15, 22, 29) AND moment <> last_day(moment)
)"""

CHART_REQUEST_PLAN = f"""
WITH {_CALENDAR_CTE},
needed AS (
    SELECT area_id, request_date, CAST(date_trunc('week', request_date) AS DATE) AS week_start
    FROM (
        SELECT area_id, unnest((SELECT list(request_date) FROM calendar)) AS request_date
        FROM (SELECT area_id FROM chart_payloads UNION SELECT area_id FROM chart_entries)
    )
)
SELECT area_id, request_date, strftime(request_date, '%Y%m%d') AS date_key, week_start,
    request_date > min(request_date) OVER (PARTITION BY week_start) AS repeats_week,
    EXISTS (
        SELECT 1 FROM chart_payloads p
        WHERE p.area_id = needed.area_id AND p.request_date = needed.request_date AND p.status = 200
    ) OR EXISTS (
        SELECT 1 FROM chart_entries e WHERE e.area_id = needed.area_id AND e.week_start = needed.week_start
    ) AS answered
FROM needed
"""

SAMPLED_WEEKS = f"""
WITH {_CALENDAR_CTE}
SELECT batch_seq, entry_pos, area_id, week_start, title, audience,
    CAST(count(DISTINCT request_date) AS INT) AS requests, strftime(min(request_date), '%Y%m%d') AS date_key
FROM chart_entries JOIN calendar ON request_date BETWEEN week_start AND week_start + 6
GROUP BY ALL
"""

MISSING_WEEKS = f"""
WITH {CHART_RESPONSES},
charts AS (
    SELECT area_id, date_trunc('week', week_start) AS monday FROM good
    UNION
    SELECT area_id, date_trunc('week', week_start) FROM chart_entries WHERE title IS NOT NULL
),
due AS (
    SELECT * FROM charts
    UNION SELECT area_id, date_trunc('week', request_date) FROM chart_payloads
    UNION SELECT area_id, date_trunc('week', week_start) FROM chart_entries
),
absent AS (
    SELECT area_id, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY)) AS monday
    FROM due
    GROUP BY area_id
    EXCEPT
    SELECT * FROM charts
)
SELECT area_id, CAST(min(monday) AS DATE) AS first_week, CAST(max(monday) AS DATE) AS last_week,
    count(*) AS weeks
FROM (
    SELECT *, monday - INTERVAL 7 DAY * row_number() OVER (PARTITION BY area_id ORDER BY monday) AS span
    FROM absent
)
GROUP BY area_id, span
"""

DETAIL_FETCH_PLAN = f"""
WITH {DETAIL_RESPONSES}
SELECT *, (call_no + 2999) // 3000 AS day_no
FROM (
    SELECT item_id, fetch_seq AS last_good_seq,
        row_number() OVER (ORDER BY fetch_seq NULLS FIRST, item_id) AS call_no
    FROM (SELECT DISTINCT item_id FROM stored_totals) LEFT JOIN newest_answers USING (item_id)
)
"""
