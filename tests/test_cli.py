"""Tests for the command-line interface."""

from datetime import date

from regulars.cli import JOBS, build_parser, run
from tests.support import jan, collect_rows, write_tables


def test_every_job_is_a_documented_command():
    parser = build_parser()
    for name, job in JOBS.items():
        assert job.__doc__ and parser.parse_args([name, "data"]).job == name


def test_options_are_parsed_to_parameter_types():
    parse = build_parser().parse_args
    assert parse("adoption_rule_sweep data --max-days 1 2".split()).max_days == [1, 2]
    assert parse(
        "early_adoption_model data --train-before 2024-02-01".split()
    ).train_before == date(2024, 2, 1)
    assert (
        parse("fit_adoption_model data --n-candidates 200".split()).n_candidates == 200
    )


def test_rule_options_apply_to_saved_output(spark, tmp_path, folder):
    data_dir = write_tables(
        tmp_path / "data", engagement=[(jan(5), 1, 1), (jan(8), 1, 1)]
    )
    options = f"--min-visits 2 --max-days 1 --business-days --format csv --save {folder}".split()
    run(spark, build_parser().parse_args(["adoption_scores", data_dir, *options]))
    assert collect_rows(spark.read.csv(folder, header=True)) == [
        ("1", "true", "adopted")
    ]
