"""DuckDB reference queries for the jobs in ``loads``."""

from reeltally.plans.shared_sql import TOTALS, WEEKLY, WEEKLY_FROM_RESPONSES

LOAD_QUARTER_TOTALS = f"WITH {WEEKLY_FROM_RESPONSES}, {TOTALS} SELECT * FROM totals"

RESUME_QUARTER_LOAD = f"WITH {WEEKLY}, {TOTALS} SELECT * FROM totals"

_MERGED = """
SELECT period, title,
    CASE WHEN s.title IS NULL THEN t.item_id ELSE s.item_id END AS item_id,
    CASE WHEN s.title IS NULL THEN t.open_date ELSE s.open_date END AS open_date,
    coalesce(s.audience, 0) + coalesce(t.audience, 0) AS audience,
    CASE WHEN t.title IS NULL OR s.last_week > t.last_week THEN s.audience_cum ELSE t.audience_cum END
        AS audience_cum,
    coalesce(s.sales, 0) + coalesce(t.sales, 0) AS sales,
    coalesce(s.screens, 0) + coalesce(t.screens, 0) AS screens,
    greatest(s.last_week, t.last_week) AS last_week,
    CASE WHEN s.title IS NULL THEN 'inserted' WHEN t.title IS NULL THEN 'unchanged' ELSE 'updated' END
        AS action
FROM stored_totals s FULL JOIN totals t USING (period, title)
"""

MERGE_QUARTER_TOTALS = f"WITH {WEEKLY}, {TOTALS} {_MERGED}"

UPSERT_CHART_RESPONSES = (
    f"WITH {WEEKLY_FROM_RESPONSES}, {TOTALS} SELECT * EXCLUDE (action) FROM ({_MERGED})"
)

RELOAD_ONE_QUARTER = f"""
WITH {WEEKLY}, {TOTALS}
SELECT * FROM stored_totals WHERE period <> 20192
UNION ALL
SELECT * FROM totals WHERE period = 20192
"""

DROP_REPEATED_WEEKS = f"""
WITH {WEEKLY}
SELECT area_id, week_start, title, period, batch_seq, entry_pos, item_id, open_date,
    audience, audience_cum, sales, screens
FROM weekly
"""
