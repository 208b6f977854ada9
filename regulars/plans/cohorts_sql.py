"""The results of the cohort jobs in DuckDB SQL, against which the tests compare them.

The SQL walks through single sessions, the way the rule is worded, and so shares no shortcut with the jobs.
"""

from regulars.plans.features_sql import USER_FEATURES

# Common table expressions: every session's window, and each logged user's verdict under the coded rule.
SCORED_CTES = """
gaps AS (
    SELECT user_id, ts::DATE AS session_date, row_number() OVER by_date AS seq,
           coalesce(ts::DATE - lag(ts::DATE) OVER by_date, 0)::INT AS gap_days
    FROM engagement WHERE user_id IS NOT NULL AND visited IS NOT NULL
    WINDOW by_date AS (PARTITION BY user_id ORDER BY ts::DATE)
), windows AS (
    SELECT *, CASE WHEN seq >= 3
                   THEN sum(gap_days) OVER (PARTITION BY user_id ORDER BY seq ROWS 2 PRECEDING)::INT
              END AS window_days
    FROM gaps
), totals AS (
    SELECT user_id, count(*) AS n_sessions, coalesce(sum(visited), 0)::BIGINT AS n_visits,
           min(ts) AS first_ts, max(ts) AS last_ts
    FROM engagement WHERE user_id IS NOT NULL GROUP BY user_id
), bursts AS (
    SELECT user_id, min(session_date) AS adopted_on, min(seq) AS sessions_needed
    FROM windows JOIN totals USING (user_id) WHERE window_days <= 7 AND n_visits >= 3 GROUP BY user_id
), scored AS (
    SELECT *, adopted_on IS NOT NULL AS adopted,
           CASE WHEN n_visits < 3 THEN 'low' WHEN adopted_on IS NULL THEN 'sporadic' ELSE 'adopted' END
               AS segment
    FROM totals LEFT JOIN bursts USING (user_id)
)"""

VISIT_DAYS_CTE = """
visit_days AS (
    SELECT DISTINCT user_id, ts::DATE AS day FROM engagement WHERE user_id IS NOT NULL AND visited > 0
)"""

_DOCUMENTED_RULE_CTES = f"""{VISIT_DAYS_CTE}, triples AS (
    SELECT user_id, day, day - lag(day, 2) OVER (PARTITION BY user_id ORDER BY day) AS span FROM visit_days
), everyone AS (
    SELECT user_id FROM users UNION SELECT user_id FROM engagement WHERE user_id IS NOT NULL
), documented AS (
    SELECT user_id, count(day)::INT AS visit_days, coalesce(min(span) <= 7, false) AS adopted,
           CASE WHEN count(day) < 3 THEN 'low' WHEN min(span) <= 7 THEN 'adopted' ELSE 'sporadic' END
               AS segment
    FROM everyone LEFT JOIN triples USING (user_id) GROUP BY user_id
)"""

ADOPTION_SCORES = f"WITH {SCORED_CTES} SELECT user_id, adopted, segment FROM scored"

ADOPTION_SCORES_DOCUMENTED = f"WITH {_DOCUMENTED_RULE_CTES} SELECT * FROM documented"

SEGMENTED_USERS = (
    f"SELECT * FROM ({USER_FEATURES}) JOIN ({ADOPTION_SCORES}) USING (user_id)"
)

ROLLING_GAP_SUMS = f"""WITH {SCORED_CTES}
SELECT user_id, seq, session_date, gap_days, window_days, coalesce(window_days <= 7, false) AS hit
FROM windows"""

ADOPTION_DATES = f"""WITH {SCORED_CTES}
SELECT user_id, adopted_on, sessions_needed, (adopted_on - session_date)::INT AS days_from_first_session,
       (adopted_on - creation_time::DATE)::INT AS days_from_signup
FROM bursts JOIN gaps USING (user_id) LEFT JOIN users USING (user_id) WHERE seq = 1"""

LOW_ACTIVITY_USERS = f"""WITH {SCORED_CTES}
SELECT user_id, n_visits, 'few_visits' AS reason, user_id IN (SELECT user_id FROM users) AS has_account
FROM scored WHERE segment = 'low'
UNION ALL
SELECT user_id, 0, 'never_visited', true FROM users ANTI JOIN scored USING (user_id)"""

QUALIFYING_VISITS = """
SELECT ts, user_id, visited FROM engagement WHERE user_id IS NOT NULL AND visited IS NOT NULL
QUALIFY sum(visited) OVER (PARTITION BY user_id) >= 3"""

LABEL_VISITS = f"""WITH {SCORED_CTES}
SELECT ts, user_id, visited, coalesce(adopted, false) AS adopted
FROM engagement LEFT JOIN scored USING (user_id)"""

ADOPTION_BUSINESS_DAYS = f"""WITH {SCORED_CTES}, weekdays AS (
    SELECT user_id, seq, count(*) FILTER (back < window_days AND isodow(session_date - back::INT) <= 5) AS n
    FROM (SELECT *, unnest(range(0, window_days + 1)) AS back FROM windows WHERE window_days IS NOT NULL)
    GROUP BY user_id, seq
)
SELECT user_id, segment AS calendar_segment,
       CASE WHEN segment = 'low' THEN 'low'
            WHEN user_id IN (SELECT user_id FROM weekdays WHERE n <= 7) THEN 'adopted'
            ELSE 'sporadic' END AS business_segment
FROM scored"""

RULE_DISAGREEMENT = f"""WITH {SCORED_CTES}, {_DOCUMENTED_RULE_CTES}, moves AS (
    SELECT coalesce(scored.segment, 'none') AS coded_segment, documented.segment AS documented_segment,
           count(*) AS n_users
    FROM documented LEFT JOIN scored USING (user_id) GROUP BY ALL
)
SELECT *, 100 * n_users / sum(n_users) OVER (PARTITION BY coded_segment) AS percent FROM moves"""

ADOPTION_RULE_SWEEP = f"""WITH {SCORED_CTES}, places AS (
    SELECT *, unnest([2, 3, 4, 5]) AS min_visits FROM gaps
), tightest AS (
    SELECT p.user_id, min_visits, min(p.session_date - g.session_date) AS span
    FROM places p JOIN gaps g ON g.user_id = p.user_id AND g.seq = greatest(p.seq - min_visits, 1)
    WHERE p.seq >= min_visits GROUP BY ALL
), cases AS (
    SELECT *, unnest([3, 7, 14, 30]) AS max_days
    FROM (SELECT *, unnest([2, 3, 4, 5]) AS min_visits FROM totals)
    LEFT JOIN tightest USING (user_id, min_visits)
)
SELECT min_visits, max_days,
       count(*) FILTER (n_visits >= min_visits AND span <= max_days) AS n_adopted,
       count(*) FILTER (n_visits >= min_visits AND coalesce(span > max_days, true)) AS n_sporadic,
       count(*) FILTER (n_visits < min_visits) AS n_low
FROM cases GROUP BY ALL"""

SEGMENT_TRANSITIONS = f"""WITH {SCORED_CTES}, monthly AS (
    SELECT user_id, date_trunc('month', ts)::DATE AS month, sum(visited) AS visits
    FROM engagement GROUP BY ALL
), months AS (
    SELECT user_id, unnest(generate_series(
               date_trunc('month', first_ts), (SELECT max(ts) FROM engagement), INTERVAL 1 MONTH
           ))::DATE AS month
    FROM totals
), first_hits AS (
    SELECT user_id, min(session_date) AS hit_on FROM windows WHERE window_days <= 7 GROUP BY user_id
), states AS (
    SELECT user_id, month,
           CASE WHEN coalesce(sum(visits) OVER (PARTITION BY user_id ORDER BY month), 0) < 3 THEN 'low'
                WHEN hit_on <= last_day(month) THEN 'adopted' ELSE 'sporadic' END AS to_segment
    FROM months LEFT JOIN monthly USING (user_id, month) LEFT JOIN first_hits USING (user_id)
)
SELECT month, from_segment, to_segment, count(*) AS n_users
FROM (SELECT *, lag(to_segment, 1, 'none') OVER (PARTITION BY user_id ORDER BY month) AS from_segment
      FROM states)
GROUP BY ALL"""
