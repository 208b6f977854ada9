"""End-to-end tests from CSV input to the cohort profile, using hand-computed results for eleven accounts."""

import pytest

from regulars.operators.rule import AdoptionRule
from regulars.plans.exports import export_to_segments
from tests.support import assert_same_rows, collect_as_dict

# The accounts and email addresses are synthetic test data.
USERS_CSV = """\
id,creation_time,name,email,creation_source,last_session_creation_time,\
opted_in_to_mailing_list,enabled_for_marketing_drip,org_id,invited_by_user_id
1,2024-01-01 09:00:00,u1,u1@example.com,GUEST_INVITE,1704274200,1,1,10,2
2,2024-01-01 00:00:00,u2,u2@example.com,SIGNUP,1704757800,1,0,10,
3,2024-01-01 23:00:00,u3,u3@example.com,ORG_INVITE,1704759000,0,0,10,2
4,2023-12-31 12:00:00,u4,u4@example.com,PERSONAL_PROJECTS,1705924800,1,0,20,
5,2024-01-01 00:00:00,u5,u5@example.com,SIGNUP_GOOGLE_AUTH,1706011200,0,0,20,
6,2024-01-10 18:00:00,u6,u6@example.com,ORG_INVITE,1704906000,0,0,20,0
7,2024-01-01 00:00:00,u7,u7@example.com,GUEST_INVITE,0,1,1,30,4
8,2024-01-05 12:00:00,u8,u8@example.com,,1704456000,,0,30,
9,2024-01-01 00:00:00,u9,u9@example.com,SIGNUP,,0,0,30,
10,,u10,u10@example.com,SIGNUP,1706616000,0,0,40,
11,2024-01-01 00:00:00,u11,u11@example.com,ORG_INVITE,1705752000,0,0,40,10
"""

SESSIONS_CSV = """\
when,user_id,visited
2024-01-01 09:59:59,1,1
2024-01-02 10:00:01,1,1
2024-01-03 09:30:00,1,1
2024-01-01 00:10:00,2,1
2024-01-04 12:00:00,2,1
2024-01-08 23:50:00,2,1
2024-01-01 23:50:00,3,1
2024-01-05 12:00:00,3,1
2024-01-09 00:10:00,3,1
2024-01-01 12:00:00,4,1
2024-01-20 12:00:00,4,1
2024-01-21 12:00:00,4,1
2024-01-22 12:00:00,4,1
2024-01-01 12:00:00,5,1
2024-01-20 12:00:00,5,1
2024-01-21 12:00:00,5,1
2024-01-22 12:00:00,5,1
2024-01-23 12:00:00,5,1
2024-01-10 08:05:00,6,1
2024-01-10 08:40:00,6,1
2024-01-10 17:00:00,6,1
2024-01-01 12:00:00,7,1
2024-01-02 12:00:00,7,1
2024-01-05 12:00:00,8,1
2024-01-01 12:00:00,10,1
2024-01-02 12:00:00,10,0
2024-01-03 12:00:00,10,0
2024-01-20 12:00:00,10,1
2024-01-30 12:00:00,10,1
2024-01-01 12:00:00,11,1
2024-01-02 12:00:00,11,
2024-01-03 12:00:00,11,1
2024-01-20 12:00:00,11,1
2024-01-01 12:00:00,98,
2024-01-01 12:00:00,99,1
2024-01-02 12:00:00,99,1
2024-01-03 12:00:00,99,1
"""

# user ID, tenure, invited flag, visit count, mean intersession gap, coded-rule segment, documented-rule segment
EXPECTED_USER_METRICS = [
    (1, 2, 1, 3, 48 / 3, "adopted", "adopted"),
    (2, 7, 0, 3, 191 / 3, "adopted", "adopted"),
    (3, 7, 1, 3, 169 / 3, "sporadic", "sporadic"),
    (4, 22, 0, 4, 504 / 4, "sporadic", "adopted"),
    (5, 22, 0, 5, 528 / 5, "adopted", "adopted"),
    (6, -1, 0, 3, 9 / 3, "adopted", "low"),
    (7, 0, 1, 2, 24 / 2, "low", "low"),
    (8, 0, 0, 1, 999, "low", "low"),
    (9, 0, 0, 0, 999, None, "low"),
    (10, 19752, 0, 3, 696 / 5, "adopted", "sporadic"),
    (11, 19, 1, 3, 456 / 4, "sporadic", "sporadic"),
]

# How many of the 5 adopted, 3 sporadic and 2 low users have each feature.
EXPECTED_COHORT_SIZES = {"adopted": 5, "sporadic": 3, "low": 2}
EXPECTED_FEATURE_COUNTS = {
    "opted_in_to_mailing_list": (2, 1, 1),
    "enabled_for_marketing_drip": (1, 0, 1),
    "invited_by_user_id": (1, 2, 1),
    "creation_source_GUEST_INVITE": (1, 0, 1),
    "creation_source_ORG_INVITE": (1, 2, 0),
    "creation_source_PERSONAL_PROJECTS": (0, 1, 0),
    "creation_source_SIGNUP": (2, 0, 0),
    "creation_source_SIGNUP_GOOGLE_AUTH": (1, 0, 0),
}


@pytest.fixture
def csv_dir(tmp_path) -> str:
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "example_users.csv").write_text(USERS_CSV)
    (tmp_path / "in" / "example_engagement.csv").write_text(SESSIONS_CSV)
    return str(tmp_path / "in")


def test_features_cohorts_and_profile_under_the_coded_rule(spark, csv_dir, folder):
    segmented_df = export_to_segments(spark, csv_dir, folder)
    assert collect_as_dict(segmented_df, "user_id", "segment") == {
        row[0]: row[5] for row in EXPECTED_USER_METRICS if row[5]
    }
    columns = (
        "user_id",
        "usage_tenure",
        "invited_by_user_id",
        "n_visits",
        "intersession_mu",
    )
    assert_same_rows(
        spark.read.parquet(f"{folder}/features").select(*columns),
        [row[:5] for row in EXPECTED_USER_METRICS],
    )
    expected_profile = [
        (segment, feature, 100 * count / size)
        for feature, counts in EXPECTED_FEATURE_COUNTS.items()
        for (segment, size), count in zip(EXPECTED_COHORT_SIZES.items(), counts)
    ]
    assert_same_rows(spark.read.parquet(f"{folder}/profile"), expected_profile)


def test_cohorts_under_the_documented_rule(spark, csv_dir, folder):
    segmented_df = export_to_segments(
        spark, csv_dir, folder, rule=AdoptionRule.documented()
    )
    assert collect_as_dict(segmented_df, "user_id", "segment") == {
        row[0]: row[6] for row in EXPECTED_USER_METRICS
    }
