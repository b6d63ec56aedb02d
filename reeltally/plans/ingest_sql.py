"""DuckDB reference queries for the jobs in ``ingest``."""

from reeltally.plans.shared_sql import CHART_RESPONSES, DETAIL_RESPONSES

CAP_CHART_ENTRIES = f"""
WITH {CHART_RESPONSES}
SELECT batch_seq, entry_pos, show_range, item_id, title
FROM listed
WHERE entry_pos <= 17 AND (failure IS NULL OR failure = 'bad_week')
"""

REJECTED_CHART_INPUT = f"""
WITH {CHART_RESPONSES}
SELECT batch_seq, 0 AS entry_pos, area_id, failure AS reason FROM responses WHERE failure IS NOT NULL
UNION ALL
SELECT batch_seq, entry_pos, area_id, fault FROM listed WHERE failure IS NULL AND fault IS NOT NULL
"""

SCAN_FILM_DETAILS = (
    f"WITH {DETAIL_RESPONSES} SELECT item_id, fetch_seq, genres FROM newest_answers"
)

REJECTED_DETAIL_PAYLOADS = f"""
WITH {DETAIL_RESPONSES}
SELECT fetch_seq, item_id, reason, item_id IN (SELECT item_id FROM newest_answers) AS covered
FROM answers
WHERE reason IS NOT NULL
"""
