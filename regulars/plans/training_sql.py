"""DuckDB reference queries used by the tests to verify the training input and report jobs."""

from regulars.plans.cohorts_sql import SEGMENTED_USERS

TRAINING_SET = f"""
SELECT user_id, adopted::INT AS label,
       * EXCLUDE (user_id, adopted, segment, n_visits, intersession_mu, usage_tenure)
FROM ({SEGMENTED_USERS}) WHERE segment IN ('adopted', 'sporadic')"""

CLASS_WEIGHTS = f"""
SELECT user_id, adopted::INT AS label, count(*) OVER () / (2 * count(*) OVER (PARTITION BY adopted)) AS weight
FROM ({SEGMENTED_USERS})"""

FOLD_SCORE_SUMMARY = """
WITH counted AS (
    SELECT trial_id, fold.n_test, fold.score
    FROM (SELECT trial_id, unnest(folds) AS fold FROM search_trials)
    WHERE fold.n_test > 0 AND isfinite(fold.score)
)
SELECT trial_id, run_id, count(score)::INT AS n_folds, coalesce(sum(n_test), 0)::BIGINT AS n_tested,
       round(sum(score * n_test) / sum(n_test), 9) AS mean_score, round(stddev_pop(score), 9) AS std_score
FROM search_trials LEFT JOIN counted USING (trial_id) GROUP BY trial_id, run_id"""

SEARCH_REPORT = f"""
SELECT run_id, (row_number() OVER (PARTITION BY run_id ORDER BY mean_score DESC, trial_id))::INT AS rank,
       trial_id, mean_score, std_score, params.*
FROM ({FOLD_SCORE_SUMMARY}) JOIN search_trials USING (trial_id, run_id)
WHERE n_folds > 0 QUALIFY rank <= 5"""
