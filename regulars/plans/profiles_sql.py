"""DuckDB reference queries that produce the expected results for the profile job tests."""

from regulars.plans.cohorts_sql import SEGMENTED_USERS

_FEATURE_VALUES_CTES = f"""
segmented AS ({SEGMENTED_USERS}
), cells AS (
    UNPIVOT (SELECT user_id, adopted, segment, COLUMNS(* EXCLUDE (user_id, adopted, segment))::DOUBLE
             FROM segmented)
    ON COLUMNS(* EXCLUDE (user_id, adopted, segment)) INTO NAME feature VALUE value
)"""

_USAGE_FEATURES = "('n_visits', 'intersession_mu', 'usage_tenure')"

SEGMENT_PROFILE = f"""WITH {_FEATURE_VALUES_CTES}
SELECT segment, feature, avg(value) * 100 AS percent
FROM cells WHERE feature NOT IN {_USAGE_FEATURES} GROUP BY ALL"""

COHORT_DESCRIBE = f"""WITH {_FEATURE_VALUES_CTES}
SELECT segment, feature, count(*) AS n_users, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS q75, max(value) AS max
FROM cells GROUP BY ALL"""

FEATURE_SEGMENT_TESTS = f"""WITH {_FEATURE_VALUES_CTES}, observed AS (
    SELECT feature, segment, value <> 0 AS side, count(*) AS n
    FROM cells WHERE feature NOT IN {_USAGE_FEATURES} GROUP BY ALL
), contingency AS (
    SELECT *, n_segment * n_side / n_users AS expected
    FROM (SELECT feature, sum(n)::BIGINT AS n_users FROM observed GROUP BY ALL)
    JOIN (SELECT feature, segment, sum(n) AS n_segment FROM observed GROUP BY ALL) USING (feature)
    JOIN (SELECT feature, side, sum(n) AS n_side FROM observed GROUP BY ALL) USING (feature)
    LEFT JOIN observed USING (feature, segment, side)
), tests AS (
    SELECT feature, n_users, sum(pow(coalesce(n, 0) - expected, 2) / expected) AS chi_square,
           ((count(DISTINCT segment) - 1) * (count(DISTINCT side) - 1))::INT AS dof
    FROM contingency GROUP BY ALL
)
SELECT *, sqrt(chi_square / n_users) AS cramers_v FROM tests"""

FEATURE_CORRELATIONS = f"""WITH {_FEATURE_VALUES_CTES}, variables AS (
    SELECT user_id, feature, value FROM cells
    UNION ALL
    SELECT user_id, 'label', adopted::INT FROM segmented
)
SELECT a.feature AS feature_a, b.feature AS feature_b,
       CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
            THEN round(corr(a.value, b.value), 9) END AS correlation
FROM variables a JOIN variables b ON a.user_id = b.user_id AND a.feature < b.feature GROUP BY ALL"""

FEATURE_AUC = f"""WITH {_FEATURE_VALUES_CTES}, ranked AS (
    SELECT feature, adopted,
           rank() OVER (PARTITION BY feature ORDER BY value)
               + (count(*) OVER (PARTITION BY feature, value) - 1) / 2 AS mean_rank
    FROM cells
), sums AS (
    SELECT feature, sum(mean_rank) FILTER (adopted) AS rank_sum, count(*) FILTER (adopted) AS n_adopted,
           count(*) FILTER (NOT adopted) AS n_other
    FROM ranked GROUP BY feature
)
SELECT feature, (rank_sum - n_adopted * (n_adopted + 1) / 2) / nullif(n_adopted * n_other, 0) AS roc_auc,
       n_adopted, n_other
FROM sums"""

ADOPTION_BY_FEATURE_DECILE = f"""WITH {_FEATURE_VALUES_CTES}, placed AS (
    SELECT *, (1 + 10 * (rank() OVER (PARTITION BY feature ORDER BY value) - 1)
                   // count(*) OVER (PARTITION BY feature))::INT AS decile
    FROM cells WHERE feature IN {_USAGE_FEATURES}
)
SELECT feature, decile, min(value) AS min_value, max(value) AS max_value, count(*) AS n_users,
       count(*) FILTER (adopted) AS n_adopted, 100 * n_adopted / n_users AS adoption_percent
FROM placed GROUP BY feature, decile"""

THRESHOLD_RULE_SCORES = f"""
WITH confusion AS (
    SELECT DISTINCT n_visits AS threshold,
           count(*) FILTER (adopted) OVER (ORDER BY n_visits DESC) AS tp,
           count(*) FILTER (NOT adopted) OVER (ORDER BY n_visits DESC) AS fp,
           count(*) FILTER (adopted) OVER () - tp AS fn,
           count(*) FILTER (NOT adopted) OVER () - fp AS tn
    FROM ({SEGMENTED_USERS})
)
SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       2 * tp / (2 * tp + fp + fn) AS f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM confusion"""
