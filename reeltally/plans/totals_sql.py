"""DuckDB SQL equivalents of the jobs in ``totals``."""

from reeltally.plans.shared_sql import (
    CHART_RESPONSES,
    IS_FIRST_DELIVERY,
    PERIOD,
    MEASURE_SUMS,
    TOTALS,
    WEEKLY,
)

SCAN_STORED_QUARTERS = """
SELECT period, title AS film_title, format('{} Q{}', period // 10, period % 10) AS period_label,
    open_date AS release_date, audience AS admissions
FROM stored_totals
WHERE period IN (20191, 20192, 20193)
"""

LOOKUP_TITLE = "SELECT * FROM stored_totals WHERE title = 'Velomira''s Paper Comet'"

QUARTER_TOTALS_BY_CODE = f"""
WITH kept AS (
    SELECT *, {PERIOD} AS period
    FROM chart_entries
    WHERE week_start IS NOT NULL AND item_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY area_id, week_start, item_id ORDER BY batch_seq, entry_pos) = 1
)
SELECT period, item_id, title, open_date, audience, audience_cum, sales, screens, first_week, last_week
FROM (
    SELECT period, item_id, {MEASURE_SUMS}, min(week_start) AS first_week, max(week_start) AS last_week,
        first(title ORDER BY week_start, batch_seq, entry_pos) AS title,
        first(open_date ORDER BY week_start, batch_seq, entry_pos) AS open_date,
        last(audience_cum ORDER BY week_start, batch_seq, entry_pos) AS audience_cum
    FROM kept
    GROUP BY period, item_id
)
"""

COMBINED_QUARTER_TOTALS = f"""
WITH {CHART_RESPONSES},
weekly AS (
    SELECT *
    FROM (SELECT * FROM good UNION ALL BY NAME SELECT *, {PERIOD} AS period FROM chart_entries)
    WHERE week_start IS NOT NULL AND title IS NOT NULL
    QUALIFY {IS_FIRST_DELIVERY}
),
{TOTALS}
SELECT * FROM totals
"""

RUNNING_QUARTER_TOTALS = f"""
WITH {WEEKLY}, weeks AS (SELECT title, week_start, period, {MEASURE_SUMS} FROM weekly GROUP BY ALL)
SELECT title, week_start, period, audience AS week_audience,
    CAST(sum(audience) OVER so_far AS BIGINT) AS audience,
    CAST(sum(sales) OVER so_far AS BIGINT) AS sales,
    CAST(sum(screens) OVER so_far AS BIGINT) AS screens
FROM weeks
WINDOW so_far AS (PARTITION BY title, period ORDER BY week_start)
"""
