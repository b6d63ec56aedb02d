"""DuckDB reference queries for the jobs in ``rankings``."""

from reeltally.plans.shared_sql import (
    AREA_RANKED,
    RANKED,
    MEASURE_SUMS,
    TOTALS,
    WEEKLY,
    WEEKLY_FROM_RESPONSES,
)

_AUDIENCE = "audience, format('{:,}', audience) AS audience_text"

_PREVIOUS_PERIODS_CTE = """
steps AS (
    SELECT period, lag(period) OVER (ORDER BY period) AS previous_period
    FROM (SELECT DISTINCT period FROM stored_totals)
)"""

TOP_TEN_OF_TOTALS = f"""
SELECT period, CAST(row_number() OVER (PARTITION BY period ORDER BY audience DESC, title) AS INT) AS pos,
    title, {_AUDIENCE}
FROM totals
QUALIFY pos <= 10
"""

QUARTER_LEADERBOARD = f"""
WITH {RANKED}
SELECT period, CAST(pos AS INT) AS pos, title, open_date, {_AUDIENCE} FROM ranked WHERE pos <= 10
"""

POOLED_RANKING = """
SELECT row_number() OVER (ORDER BY audience DESC, title, open_date NULLS LAST) AS pos,
    title, open_date, audience, count(*) AS periods
FROM stored_totals
GROUP BY title, open_date, audience
"""

POOLED_LEADERBOARD = f"""
SELECT CAST(pos AS INT) AS pos, title, open_date, {_AUDIENCE} FROM ({POOLED_RANKING}) WHERE pos <= 10
"""

SUMMED_LEADERBOARD = f"""
SELECT CAST(row_number() OVER (ORDER BY audience DESC, title) AS INT) AS pos, title, open_date, {_AUDIENCE}
FROM (SELECT title, first(open_date ORDER BY period) AS open_date, {MEASURE_SUMS} FROM stored_totals GROUP BY title)
QUALIFY pos <= 10
"""

RANK_POSITIONS = (
    f"WITH {RANKED} SELECT period, title, item_id, audience, pos FROM ranked"
)

ALIGN_BY_POSITION = f"""
WITH {RANKED}, {_PREVIOUS_PERIODS_CTE},
places AS (
    SELECT DISTINCT steps.period, pos, previous_period
    FROM steps JOIN ranked ON ranked.period IN (steps.period, previous_period)
    WHERE previous_period IS NOT NULL
)
SELECT places.*, now.title, now.audience, was.title AS previous_title, was.audience AS previous_audience
FROM places
LEFT JOIN ranked now ON now.period = places.period AND now.pos = places.pos
LEFT JOIN ranked was ON was.period = places.previous_period AND was.pos = places.pos
"""

LEADERBOARD_MOVES = f"""
WITH {RANKED}, {_PREVIOUS_PERIODS_CTE}
SELECT now.period, CAST(now.pos AS INT) AS pos, now.title, now.audience,
    was.pos AS previous_pos, was.audience AS previous_audience
FROM ranked now
JOIN steps ON steps.period = now.period
LEFT JOIN ranked was ON was.period = steps.previous_period AND was.title = now.title
WHERE now.pos <= 10
"""

PAYLOADS_TO_LEADERBOARD = f"WITH {WEEKLY_FROM_RESPONSES}, {TOTALS} {TOP_TEN_OF_TOTALS}"

AREA_LEADERBOARD = f"""
WITH {WEEKLY}, {AREA_RANKED}
SELECT area_id, period, CAST(pos AS INT) AS pos, title, audience, weeks FROM area_ranked WHERE pos <= 10
"""

WEEKLY_LEADERBOARD = f"""
WITH {WEEKLY}
SELECT week_start,
    CAST(row_number() OVER (PARTITION BY week_start ORDER BY audience DESC, title) AS INT) AS pos,
    title, audience, sales, screens, areas
FROM (SELECT week_start, title, {MEASURE_SUMS}, count(*) AS areas FROM weekly GROUP BY week_start, title)
QUALIFY pos <= 10
"""

TITLE_CHART_HISTORY = f"""
WITH {WEEKLY},
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY audience DESC, title) AS pos,
        week_start - lag(week_start) OVER (PARTITION BY title ORDER BY week_start) AS days_since
    FROM (SELECT week_start, title, {MEASURE_SUMS} FROM weekly GROUP BY ALL)
),
runs AS (
    SELECT *, count(*) FILTER (days_since <> 7) OVER (PARTITION BY title ORDER BY week_start) AS run FROM ranked
)
SELECT title, min(week_start) AS first_week, max(week_start) AS last_week, count(*) AS weeks,
    max(run_weeks) AS longest_run, CAST(sum(audience) AS BIGINT) AS audience,
    first(audience ORDER BY week_start) AS opening_audience, min(pos) AS best_pos,
    first(week_start ORDER BY pos, week_start) AS best_week, count(*) FILTER (pos <= 10) AS top_ten_weeks
FROM (SELECT *, count(*) OVER (PARTITION BY title, run) AS run_weeks FROM runs)
GROUP BY title
"""
