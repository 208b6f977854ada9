"""Tests that jobs return well-defined results on empty tables and that training fails with a clear error."""

from concurrent.futures import ThreadPoolExecutor

from regulars.cli import JOBS
from tests.support import write_tables

# These reports emit one row per check, feature or parameter, even on empty input.
FIXED_ROW_COUNTS = {
    "input_audit": 11,
    "adoption_rule_sweep": 16,
    "feature_segment_tests": 8,
    "feature_correlations": 66,
    "feature_auc": 11,
    "silence_return_rates": 5,
}
TRAINING_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.endswith((".models", ".searches"))
]


def test_every_job_handles_empty_tables(spark, tmp_path):
    data_dir = write_tables(tmp_path)

    def get_row_count_or_error(job_name: str) -> int | str:
        try:
            return len(JOBS[job_name](spark, data_dir).collect())
        except Exception as error:
            return str(error)

    expected = dict.fromkeys(JOBS, 0) | FIXED_ROW_COUNTS
    expected |= dict.fromkeys(
        {*TRAINING_JOBS, "adoption_backtest", "stream_adoption_predictions"}
        - {"usage_clusters"},
        "training needs both labels, but 0 of 0 users have label 1",
    )
    expected |= dict.fromkeys(
        ["inferred_export_table", "export_to_tables", "export_to_segments"],
        "the exports have no file named users.csv or *_users.csv",
    )
    with ThreadPoolExecutor(4) as pool:
        assert dict(zip(JOBS, pool.map(get_row_count_or_error, JOBS))) == expected
