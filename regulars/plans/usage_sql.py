"""DuckDB reference queries used by the tests to verify the usage jobs."""

from regulars.plans.cohorts_sql import SCORED_CTES, SEGMENTED_USERS, VISIT_DAYS_CTE
from regulars.plans.features_sql import ASCII_CASES

_NAMED_ACTIONS_CTE = f"""
named AS (
    SELECT user_id, ts, translate(trim(action_name, ' '), {ASCII_CASES}) AS action_name
    FROM product_actions WHERE user_id IS NOT NULL AND ts IS NOT NULL
)"""

WEEKLY_RETENTION = f"""WITH {VISIT_DAYS_CTE}, members AS (
    SELECT user_id, date_trunc('week', min(day))::DATE AS cohort_week FROM visit_days GROUP BY user_id
), cohorts AS (
    SELECT cohort_week, count(*) AS cohort_size FROM members GROUP BY cohort_week
)
SELECT cohort_week, ((day - cohort_week) // 7)::INT AS weeks_since, cohort_size,
       count(DISTINCT user_id) AS n_active, 100 * n_active / cohort_size AS retention_percent
FROM visit_days JOIN members USING (user_id) JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_size"""

ROLLING_ACTIVE_USERS = f"""WITH {VISIT_DAYS_CTE}, calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM visit_days
), recent AS (
    SELECT day + ago::INT AS day, user_id, min(ago) AS latest, count(*) FILTER (ago <= 7) AS n_dates
    FROM (SELECT *, unnest(range(28)) AS ago FROM visit_days) GROUP BY 1, 2
)
SELECT day, count(*) FILTER (latest = 0) AS active_1d, count(*) FILTER (latest < 7) AS active_7d,
       count(user_id) AS active_28d, count(*) FILTER (n_dates >= 3) AS at_pace
FROM calendar LEFT JOIN recent USING (day) GROUP BY day"""

SILENCE_RETURN_RATES = f"""WITH {VISIT_DAYS_CTE}, silences AS (
    SELECT user_id, lead(day) OVER (PARTITION BY user_id ORDER BY day) AS returned_on,
           coalesce(returned_on, (SELECT max(ts)::DATE FROM engagement)) - day AS length
    FROM visit_days
)
SELECT min_days, count(user_id) AS n_silences, count(DISTINCT user_id) AS n_users,
       count(returned_on) AS n_returned, 100 * n_returned / nullif(n_silences, 0) AS return_percent
FROM (SELECT unnest([7, 14, 30, 60, 90]) AS min_days) LEFT JOIN silences ON length >= min_days
GROUP BY min_days"""

WEEKDAY_USAGE = f"""WITH {SCORED_CTES}, counts AS (
    SELECT segment, isodow(ts)::INT AS weekday, hour(ts)::INT AS hour, count(*) AS n_sessions,
           count(DISTINCT user_id) AS n_users
    FROM engagement JOIN scored USING (user_id) WHERE visited > 0 GROUP BY ALL
)
SELECT *, 100 * n_sessions / sum(n_sessions) OVER (PARTITION BY segment) AS percent FROM counts"""

REENGAGEMENT_LIST = f"""
WITH latest AS (
    SELECT user_id, max(ts)::DATE AS last_day, (max(max(ts)) OVER ())::DATE AS today
    FROM engagement GROUP BY user_id
)
SELECT user_id, email, s.opted_in_to_mailing_list = 1 AS may_email, segment,
       CASE WHEN n_visits <= 1 THEN 'single_visit' WHEN intersession_mu > 168 THEN 'long_gaps' END AS reason,
       n_visits, intersession_mu, (today - last_day)::INT AS days_silent
FROM ({SEGMENTED_USERS}) s JOIN users USING (user_id) JOIN latest USING (user_id)
WHERE segment IN ('sporadic', 'low') AND reason IS NOT NULL
  AND (creation_time IS NULL OR today - creation_time::DATE >= 30)"""

USAGE_FUNNEL = f"""WITH RECURSIVE {SCORED_CTES}, {_NAMED_ACTIONS_CTE}, steps (step, action_name) AS (
    VALUES (1, 'open_workspace'), (2, 'create_project'), (3, 'create_task'), (4, 'assign_task'),
           (5, 'complete_task')
), taken AS (
    SELECT user_id, step, ts FROM named JOIN steps USING (action_name)
), reached AS (
    SELECT user_id, step, min(ts) AS ts FROM taken WHERE step = 1 GROUP BY ALL
    UNION ALL
    SELECT t.user_id, t.step, min(t.ts)
    FROM reached r JOIN taken t ON t.user_id = r.user_id AND t.step = r.step + 1 AND t.ts > r.ts GROUP BY ALL
), counts AS (
    SELECT coalesce(segment, 'none') AS segment, step, count(*) AS n
    FROM reached LEFT JOIN scored USING (user_id) GROUP BY ALL
)
SELECT segment, step, action_name, coalesce(n, 0) AS n_users, 100 * n_users / n_started AS percent
FROM (SELECT segment, n AS n_started, unnest([1, 2, 3, 4, 5]) AS step FROM counts WHERE counts.step = 1)
JOIN steps USING (step) LEFT JOIN counts USING (segment, step)"""

ACTION_ADOPTION_LIFT = f"""WITH {SCORED_CTES}, {_NAMED_ACTIONS_CTE}, population AS (
    SELECT user_id, creation_time, adopted, count(*) OVER () AS all_users,
           count(*) FILTER (adopted) OVER () AS all_adopted
    FROM users JOIN scored USING (user_id) WHERE creation_time IS NOT NULL
)
SELECT action_name, count(DISTINCT user_id) AS n_users, count(DISTINCT user_id) FILTER (adopted) AS n_adopted,
       100 * n_adopted / n_users AS percent_with,
       100 * (all_adopted - n_adopted) / nullif(all_users - n_users, 0) AS percent_without,
       percent_with / nullif(percent_without, 0) AS lift
FROM named JOIN population USING (user_id)
WHERE action_name <> '' AND ts >= creation_time AND ts < creation_time + INTERVAL 168 HOUR
GROUP BY action_name, all_users, all_adopted"""

SESSION_ACTIONS = """
SELECT action_id, a.user_id, a.ts, max(e.ts) AS session_ts,
       (epoch_us(a.ts) - epoch_us(max(e.ts))) // 1000000 AS seconds_in
FROM product_actions a
LEFT JOIN engagement e ON e.user_id = a.user_id AND e.ts BETWEEN a.ts - INTERVAL 12 HOUR AND a.ts
GROUP BY action_id, a.user_id, a.ts"""

FREQUENT_ACTION_PATHS = f"""WITH RECURSIVE {SCORED_CTES}, {_NAMED_ACTIONS_CTE}, population AS (
    SELECT user_id, creation_time, adopted FROM users JOIN scored USING (user_id) WHERE creation_time IS NOT NULL
), early AS (
    SELECT user_id, adopted, ts, action_name AS step FROM named JOIN population USING (user_id)
    WHERE ts >= creation_time AND ts < creation_time + INTERVAL 168 HOUR AND step <> '' AND step NOT LIKE '%>%'
), followed AS (
    SELECT user_id, adopted, step AS path, 1 AS n_steps, min(ts) AS done FROM early GROUP BY ALL
    UNION ALL
    SELECT user_id, early.adopted, path || '>' || step, n_steps + 1, min(ts)
    FROM followed JOIN early USING (user_id) WHERE ts > done AND n_steps < 5 GROUP BY ALL
)
SELECT path, n_steps, count(*) AS n_users, count(*) FILTER (adopted) AS n_adopted,
       100 * n_adopted / n_users AS adoption_percent
FROM followed WHERE n_steps >= 2 GROUP BY path, n_steps HAVING 100 * count(*) >= (SELECT count(*) FROM population)"""
