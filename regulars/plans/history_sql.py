"""DuckDB reference queries that produce the expected results for the history job tests."""

from regulars.plans.cohorts_sql import SCORED_CTES
from regulars.plans.features_sql import USER_FEATURES
from regulars.plans.refreshes_sql import REFRESH_USER_FEATURES

FEATURE_SNAPSHOTS = f"""WITH {SCORED_CTES},
starts AS (
    SELECT unnest(generate_series(date_trunc('month', min(ts)), max(ts), INTERVAL 1 MONTH)) AS as_of FROM engagement
), first_hits AS (SELECT user_id, min(session_date) AS hit_on FROM windows WHERE window_days <= 7 GROUP BY user_id),
histories AS (
    SELECT user_id, as_of, count(*) FILTER (ts < as_of) AS n_rows,
           coalesce(sum(visited) FILTER (ts < as_of), 0) AS n_visits, coalesce(sum(visited), 0) AS n_visits_after,
           min(ts) AS earliest, max(ts) FILTER (ts < as_of) AS latest
    FROM engagement JOIN starts ON ts < as_of + INTERVAL 1 MONTH GROUP BY user_id, as_of HAVING n_rows > 0
)
SELECT user_id, as_of::DATE AS as_of, n_visits::BIGINT AS n_visits,
       CASE WHEN n_visits > 1 THEN date_diff('hour', earliest, latest) / n_rows / 168 END AS mean_gap,
       (epoch_us(as_of) - epoch_us(latest)) / 168 / 3600e6 AS silence,
       floor((epoch_us(latest) - coalesce(epoch_us(creation_time), 0)) / 86400e6)::BIGINT AS usage_tenure,
       CASE WHEN n_visits < 3 THEN 'low' WHEN hit_on < as_of THEN 'adopted' ELSE 'sporadic' END AS segment,
       coalesce(n_visits_after >= 3 AND hit_on < as_of + INTERVAL 1 MONTH, false)::INT AS label
FROM histories JOIN users USING (user_id) LEFT JOIN first_hits USING (user_id)"""

FEATURE_DRIFT = f"""
WITH accounts AS (
    SELECT true AS in_baseline, COLUMNS(* EXCLUDE user_id)::DOUBLE FROM ({USER_FEATURES})
    UNION ALL BY NAME SELECT false AS in_baseline, COLUMNS(* EXCLUDE user_id)::DOUBLE FROM ({REFRESH_USER_FEATURES})
), ranked AS (
    SELECT *, count(*) FILTER (in_baseline) OVER (PARTITION BY feature) AS n,
           n - count(*) FILTER (in_baseline) OVER (PARTITION BY feature ORDER BY value DESC) AS smaller
    FROM (UNPIVOT accounts ON COLUMNS(* EXCLUDE in_baseline) INTO NAME feature VALUE value)
), counts AS (
    SELECT feature,
           CASE WHEN feature NOT IN ('n_visits', 'intersession_mu', 'usage_tenure') THEN (value <> 0)::INT
                ELSE least(10, 1 + 10 * smaller // greatest(n, 1))::INT END AS bin,
           count(*) FILTER (in_baseline) AS n_baseline, count(*) FILTER (NOT in_baseline) AS n_current
    FROM ranked GROUP BY ALL
), shares AS (
    SELECT *, (n_baseline + 0.5) / sum(n_baseline + 0.5) OVER (PARTITION BY feature) AS p,
           (n_current + 0.5) / sum(n_current + 0.5) OVER (PARTITION BY feature) AS q
    FROM counts
)
SELECT * EXCLUDE (p, q), sum((q - p) * ln(q / p)) OVER (PARTITION BY feature) AS psi FROM shares"""
