"""DuckDB reference queries for the jobs in ``audits``."""

from reeltally.plans.shared_sql import IS_FIRST_DELIVERY, PERIOD

_DISTINCT_ENTRIES = f"""
SELECT DISTINCT batch_seq, entry_pos, {PERIOD} AS period, title, area_id, week_start, audience
FROM chart_entries
WHERE week_start IS NOT NULL AND title IS NOT NULL
"""

RETURNING_ENTRIES = (
    f"SELECT * FROM ({_DISTINCT_ENTRIES}) SEMI JOIN stored_totals USING (period, title)"
)

NEW_ENTRIES = (
    f"SELECT * FROM ({_DISTINCT_ENTRIES}) ANTI JOIN stored_totals USING (period, title)"
)

MERGE_ON_SHARED_COLUMNS = """
SELECT coalesce(s.title, f.title) AS title, coalesce(s.open_date, f.open_date) AS open_date,
    s.period, s.audience, f.item_id,
    CASE WHEN s.period IS NULL THEN 'right' WHEN f.in_feed THEN 'both' ELSE 'left' END AS side
FROM stored_totals s
FULL JOIN (SELECT DISTINCT title, open_date, item_id, true AS in_feed FROM chart_entries) f
    ON s.title IS NOT DISTINCT FROM f.title AND s.open_date IS NOT DISTINCT FROM f.open_date
"""

LOAD_RECONCILIATION = f"""
WITH fates AS (
    SELECT coalesce({PERIOD}, 0) AS period, audience, landings,
        CASE
            WHEN week_start IS NULL OR title IS NULL THEN 'unusable'
            WHEN {IS_FIRST_DELIVERY} THEN 'kept'
            ELSE 'redelivered'
        END AS fate
    FROM (SELECT *, count(*) AS landings FROM chart_entries GROUP BY ALL)
)
SELECT period,
    CAST(sum(landings) AS BIGINT) AS delivered,
    CAST(sum(landings - 1) AS BIGINT) AS copies,
    count(*) FILTER (fate = 'unusable') AS unusable,
    count(*) FILTER (fate = 'kept') AS kept,
    count(*) FILTER (fate = 'redelivered') AS redelivered,
    CAST(coalesce(sum(audience) FILTER (fate = 'kept'), 0) AS BIGINT) AS kept_audience,
    CAST(coalesce(sum(audience) FILTER (fate = 'redelivered'), 0) AS BIGINT) AS redelivered_audience
FROM fates
GROUP BY period
"""

REDELIVERY_CONFLICTS = """
SELECT area_id, week_start, title, count(*) AS entries,
    count(DISTINCT [audience, sales, screens]) AS versions,
    min(batch_seq) AS first_batch, first(audience ORDER BY batch_seq, entry_pos) AS first_audience,
    max(batch_seq) AS last_batch, last(audience ORDER BY batch_seq, entry_pos) AS last_audience
FROM (SELECT DISTINCT * FROM chart_entries WHERE week_start IS NOT NULL AND title IS NOT NULL)
GROUP BY area_id, week_start, title
HAVING versions > 1
"""

SHARED_TITLES = f"""
SELECT {PERIOD} AS period, title,
    count(DISTINCT item_id) AS films, list_sort(list(DISTINCT item_id)) AS item_ids
FROM chart_entries
WHERE week_start IS NOT NULL AND title IS NOT NULL AND item_id IS NOT NULL
GROUP BY period, title
HAVING films > 1
"""

FILM_IDENTITY_GROUPS = """
WITH RECURSIVE pairs AS (
    SELECT *
    FROM (SELECT item_id, title FROM chart_entries UNION SELECT item_id, title FROM stored_totals)
    WHERE item_id IS NOT NULL AND title IS NOT NULL
),
members(item_id, group_id) USING KEY (item_id) AS (
    SELECT DISTINCT item_id, item_id FROM pairs
    UNION ALL
    SELECT pairs.item_id, min(offered)
    FROM (SELECT title, min(group_id) AS offered FROM members JOIN pairs USING (item_id) GROUP BY title)
    JOIN pairs USING (title)
    JOIN recurring.members so_far ON so_far.item_id = pairs.item_id
    WHERE offered < so_far.group_id
    GROUP BY pairs.item_id
),
sizes AS (
    SELECT group_id, count(DISTINCT item_id) AS codes, count(DISTINCT title) AS titles
    FROM members JOIN pairs USING (item_id)
    GROUP BY group_id
)
SELECT item_id, group_id, codes, titles FROM members JOIN sizes USING (group_id)
"""

TITLE_SPELLINGS = """
SELECT period, title, item_id, audience, lower(trim(title, ' ')) AS folded_title,
    count(*) OVER namesakes AS spellings,
    CAST(sum(audience) OVER namesakes AS BIGINT) AS combined_audience
FROM stored_totals
WINDOW namesakes AS (PARTITION BY period, folded_title)
QUALIFY spellings > 1
"""
