"""DuckDB batch reference queries used by the tests to verify the final results of the streaming jobs."""

from regulars.plans.cohorts_sql import VISIT_DAYS_CTE
from regulars.plans.sessions_sql import VISIT_STATS

STREAM_LAND_SESSIONS = (
    "SELECT DISTINCT * FROM engagement_feed WHERE user_id IS NOT NULL"
)

STREAM_VISIT_STATS = f"""
SELECT user_id, n_sessions, n_visits, last_ts, if(n_visits <= 1, 999, mean_gap_hours) AS intersession_mu
FROM ({VISIT_STATS})"""

STREAM_DAILY_ACTIVITY = f"""
SELECT ts::DATE AS day, coalesce(creation_source, 'unknown') AS source, count(*) AS n_sessions,
       sum(visited)::BIGINT AS n_visits, count(DISTINCT user_id) AS n_users
FROM ({STREAM_LAND_SESSIONS}) LEFT JOIN users USING (user_id) WHERE visited > 0 GROUP BY ALL"""

STREAM_ADOPTION_EVENTS = f"""WITH {VISIT_DAYS_CTE}, triples AS (
    SELECT *, lag(day, 2) OVER (PARTITION BY user_id ORDER BY day) AS window_start FROM visit_days
)
SELECT user_id, min(day) AS adopted_on, min(window_start) AS window_start
FROM triples WHERE day - window_start <= 7 GROUP BY user_id"""

STREAM_INACTIVITY_ALERTS = f"""WITH {VISIT_DAYS_CTE}, silences AS (
    SELECT user_id, day AS last_visit_on, day + 14 AS alert_on,
           lead(day) OVER (PARTITION BY user_id ORDER BY day) AS returned_on
    FROM visit_days
)
SELECT silences.* FROM silences JOIN users USING (user_id)
WHERE (returned_on IS NULL OR returned_on > alert_on) AND alert_on < (SELECT max(ts)::DATE FROM engagement)
  AND (creation_time IS NULL OR alert_on - creation_time::DATE >= 30)"""

STREAM_SIGNUP_ACTIVATION = """
SELECT update_id, s.user_id, creation_time, count(DISTINCT record_id) AS n_sessions, min(ts) AS first_visit_ts
FROM user_updates s
LEFT JOIN engagement_feed v
  ON v.user_id = s.user_id AND visited > 0 AND ts >= creation_time AND ts < creation_time + INTERVAL 168 HOUR
WHERE updated_at = creation_time AND is_deleted IS NOT TRUE GROUP BY ALL"""

STREAM_ACTION_SESSIONS = """
WITH times AS (
    SELECT user_id, ts, count(DISTINCT action_id) AS n, lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS before
    FROM product_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY user_id, ts
), spells AS (
    SELECT *, max(ts) FILTER (before IS NULL OR ts > before + INTERVAL 30 MINUTE)
                  OVER (PARTITION BY user_id ORDER BY ts) AS start_ts
    FROM times
)
SELECT user_id, start_ts, max(ts) AS end_ts, sum(n)::BIGINT AS n_actions FROM spells GROUP BY ALL"""
