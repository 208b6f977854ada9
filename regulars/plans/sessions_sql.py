"""DuckDB reference queries used by the tests to verify the session jobs."""

SESSION_GAPS = """
SELECT user_id, row_number() OVER in_order AS seq, ts, visited,
       coalesce(date_diff('hour', date_trunc('hour', lag(ts) OVER in_order), date_trunc('hour', ts)), 0)
           AS gap_hours,
       coalesce(ts::DATE - (lag(ts) OVER in_order)::DATE, 0)::INT AS gap_days
FROM engagement WHERE user_id IS NOT NULL
WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, visited NULLS FIRST)"""

VISIT_STATS = f"""
SELECT user_id, count(*) AS n_sessions, coalesce(sum(visited), 0)::BIGINT AS n_visits,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(gap_hours)::DOUBLE / count(*) AS mean_gap_hours
FROM ({SESSION_GAPS}) GROUP BY user_id"""

DAILY_VISITS = """
SELECT user_id, ts::DATE AS visit_date, min(ts) AS first_ts, count(*) AS n_sessions,
       sum(visited)::BIGINT AS n_visits
FROM engagement WHERE user_id IS NOT NULL AND visited > 0 GROUP BY ALL"""

PER_USER_MAP = """
WITH RECURSIVE visits AS (
    SELECT user_id, ts FROM engagement WHERE user_id IS NOT NULL AND visited > 0
), successors AS MATERIALIZED (
    SELECT DISTINCT v.user_id, v.ts AS start_ts, later.ts AS next_start
    FROM visits v ASOF JOIN visits later ON v.user_id = later.user_id AND v.ts + INTERVAL 24 HOUR <= later.ts
), starts AS (
    SELECT user_id, 1 AS period_no, min(ts) AS start_ts FROM visits GROUP BY user_id
    UNION ALL
    SELECT user_id, period_no + 1, next_start FROM starts JOIN successors USING (user_id, start_ts)
)
SELECT v.user_id, period_no, start_ts, max(ts) AS end_ts, count(*) AS n_sessions
FROM visits v ASOF JOIN starts s ON v.user_id = s.user_id AND v.ts >= s.start_ts GROUP BY ALL"""

PER_USER_REDUCE = """
WITH days AS (
    SELECT DISTINCT user_id, ts::DATE AS day FROM engagement WHERE visited > 0
), streaks AS (
    SELECT user_id, count(*) AS length
    FROM (SELECT user_id, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INT AS run FROM days)
    GROUP BY user_id, run
)
SELECT user_id, coalesce(max(length), 0)::INT AS longest_streak
FROM (SELECT DISTINCT user_id FROM engagement WHERE user_id IS NOT NULL) LEFT JOIN streaks USING (user_id)
GROUP BY user_id"""
