"""DuckDB reference queries that produce the expected results for the refresh job tests by full rebuild."""

from regulars.plans.cohorts_sql import ADOPTION_SCORES
from regulars.plans.features_sql import USER_FEATURES

# Union of the historical sessions and the deduplicated session feed.
FULL_SESSION_LOG = """
SELECT ts, user_id, visited FROM engagement
UNION ALL
SELECT ts, user_id, visited FROM (SELECT DISTINCT * FROM engagement_feed)"""

UPSERT_USERS = """
SELECT * FROM users ANTI JOIN user_updates USING (user_id)
UNION ALL
SELECT * EXCLUDE (update_id, updated_at, is_deleted)
FROM (SELECT DISTINCT ON (user_id) * FROM user_updates ORDER BY updated_at DESC, update_id DESC)
WHERE is_deleted IS NOT TRUE"""

REFRESH_USER_FEATURES = f"""
WITH current_users AS ({UPSERT_USERS}), whole_log AS ({FULL_SESSION_LOG})
SELECT * FROM (WITH users AS (FROM current_users), engagement AS (FROM whole_log) {USER_FEATURES})"""

REFRESH_SEGMENTS = f"""
WITH whole_log AS ({FULL_SESSION_LOG}), before AS ({ADOPTION_SCORES}
), after AS (
    WITH engagement AS (FROM whole_log) SELECT * FROM ({ADOPTION_SCORES})
)
SELECT user_id, coalesce(before.segment, 'none') AS old_segment, after.segment AS new_segment
FROM after LEFT JOIN before USING (user_id) WHERE before.segment IS DISTINCT FROM after.segment"""

BACKFILL_DAILY_TOTALS = """
WITH visits AS (
    SELECT ts, user_id, visited, true AS was_stored FROM engagement
    UNION ALL
    SELECT ts, user_id, visited, false FROM (SELECT DISTINCT * FROM engagement_feed)
)
SELECT ts::DATE AS day, coalesce(sum(visited) FILTER (was_stored), 0)::BIGINT AS visits_before,
       count(DISTINCT user_id) FILTER (was_stored) AS users_before, sum(visited)::BIGINT AS visits_after,
       count(DISTINCT user_id) AS users_after
FROM visits WHERE user_id IS NOT NULL AND visited > 0 GROUP BY day HAVING NOT bool_and(was_stored)"""
