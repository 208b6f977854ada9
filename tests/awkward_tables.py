"""A small synthetic dataset covering the edge cases that the schemas allow.

The data is deliberately skewed: a single user, organisation, inviter, file and tuning run each account for about
a third of their table, as does one heavily duplicated row.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from regulars.operators.actions import FUNNEL_STEPS
from regulars.operators.features import SIGNUP_SOURCES
from tests.support import write_tables

HOT_USER_ID = 1
ACCOUNT_IDS = [0, -7, 2**40, *range(1, 148)]
UNKNOWN_IDS = [900, 901, 902]
START = datetime(2024, 1, 1)
# Pre-epoch, nonexistent and ambiguous under New York daylight saving time, and the last microsecond of a day.
EDGE_CASE_TIMESTAMPS = [
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 2, 29, 23, 59, 59, 999_999),
]


def _random_timestamp(
    rng: random.Random, first_day: int = 0, n_days: int = 150
) -> datetime:
    """Return a random timestamp on or near a half-hour mark, so that ties and boundary values are common."""
    jitter = rng.choice([0, 0, 0, 1, -1, 999_000])
    return START + timedelta(
        days=first_day, minutes=30 * rng.randrange(48 * n_days), microseconds=jitter
    )


def _random_user_timestamp(rng: random.Random, user_id: int | None) -> datetime:
    if user_id in (None, HOT_USER_ID):
        return (
            rng.choice(EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.02
            else _random_timestamp(rng)
        )
    return _random_timestamp(
        rng, first_day=user_id % 60, n_days=(2, 12, 40, 90)[user_id % 4]
    )


def _random_user_id(rng: random.Random) -> int | None:
    return (
        HOT_USER_ID
        if rng.random() < 0.33
        else rng.choice([*ACCOUNT_IDS[:130], *UNKNOWN_IDS, None, None])
    )


def _generate_account(rng: random.Random, user_id: int) -> dict:
    created_at = rng.choice(
        [
            *[_random_timestamp(rng, user_id % 60, 1)] * 6,
            START,
            START,
            START,
            rng.choice([None, *EDGE_CASE_TIMESTAMPS]),
        ]
    )
    signup_epoch = int(((created_at or START) - datetime(1970, 1, 1)).total_seconds())
    return {
        "user_id": user_id,
        "creation_time": created_at,
        "name": rng.choice([None, "Plain", 'Last, "First"', "名前"]),
        "email": rng.choice(
            [
                None,
                "no-at",
                "a@",
                "a@b@ One.Example ",
                "é@É.example",
                *["a@one.example"] * 3,
            ]
        ),
        "creation_source": rng.choice(
            [*SIGNUP_SOURCES * 3, None, "", "signup", "SIGNUP ", "unknown", "all", "é"]
        ),
        "last_session_creation_time": rng.choice(
            [
                None,
                0,
                signup_epoch,
                signup_epoch - 1,
                signup_epoch + 86_400,
                signup_epoch + rng.randrange(10**7),
            ]
        ),
        "opted_in_to_mailing_list": rng.choice([0, 0, 1, 1, None, 2]),
        "enabled_for_marketing_drip": rng.choice([0, 0, 1, None]),
        "org_id": 1 if created_at == START else rng.choice([None, 0, *range(1, 90)]),
        "invited_by_user_id": rng.choice(
            [
                2,
                2,
                2,
                2,
                user_id - 1,
                user_id - 1,
                None,
                0,
                user_id,
                900,
                rng.choice(ACCOUNT_IDS),
            ]
        ),
    }


def _users(rng: random.Random) -> list[dict]:
    accounts = {user_id: _generate_account(rng, user_id) for user_id in ACCOUNT_IDS}
    for user_id, inviter_id in {
        10: 11,
        11: 10,
        20: 21,
        21: 22,
        22: 23,
        23: 24,
        24: 20,
        25: 24,
        26: 25,
    }.items():
        accounts[user_id]["invited_by_user_id"] = inviter_id
    return list(accounts.values())


def _generate_session(rng: random.Random) -> tuple:
    user_id = _random_user_id(rng)
    return (
        _random_user_timestamp(rng, user_id),
        user_id,
        rng.choice([1] * 12 + [None, 0, 0, 2, 3, -1]),
    )


def _with_copies(rng: random.Random, rows: list, hot_row: object) -> list:
    with_duplicates = [
        *rows,
        *rng.sample(rows, len(rows) // 10),
        *[hot_row] * (len(rows) // 2),
    ]
    return rng.sample(with_duplicates, len(with_duplicates))


def _generate_feed(rng: random.Random) -> list[tuple]:
    records = [
        (1000 * i, *_generate_session(rng), _random_timestamp(rng)) for i in range(400)
    ]
    return _with_copies(rng, records, records[0])


def _generate_updates(rng: random.Random) -> list[dict]:
    updates = []
    for update_id in range(240):
        account = _generate_account(rng, _random_user_id(rng) or 903)
        is_deleted = rng.choice([None, False, False, True])
        updated_at = rng.choice(
            [account["creation_time"] or START] * 4 + [START + timedelta(days=200)]
        )
        payload = (
            {"user_id": account["user_id"]}
            if is_deleted and rng.random() < 0.7
            else account
        )
        updates.append(
            {
                "update_id": update_id,
                "updated_at": updated_at,
                "is_deleted": is_deleted,
                **payload,
            }
        )
    return _with_copies(rng, updates, updates[0])


def _generate_actions(rng: random.Random) -> list[tuple]:
    action_names = [
        *FUNNEL_STEPS * 3,
        " Open_Workspace ",
        "CREATE_PROJECT",
        "search",
        "É",
        "",
        " ",
        None,
    ]
    actions = []
    for action_id in range(1500):
        user_id = HOT_USER_ID if action_id < 60 else _random_user_id(rng)
        ts = (
            START
            if action_id < 60
            else None if rng.random() < 0.02 else _random_user_timestamp(rng, user_id)
        )
        actions.append((action_id, ts, user_id, rng.choice(action_names), "web"))
    return _with_copies(rng, actions, actions[0])


def _generate_trials(rng: random.Random) -> list[dict]:
    def generate_fold() -> dict | None:
        score = rng.choice([0.5, 0.5, 0.75, 1.0, 0.1, None, float("nan"), float("inf")])
        return rng.choice(
            [
                None,
                *[{"n_test": rng.choice([1, 3, 3, 4, 0, -1, None]), "score": score}]
                * 9,
            ]
        )

    return [
        {
            "trial_id": trial_id,
            "run_id": rng.choice([1] * 10 + list(range(2, 22))),
            "params": rng.choice(
                [None, {"max_depth": rng.choice([None, 3]), "criterion": "gini"}]
            ),
            "folds": rng.choice(
                [None, *[[generate_fold() for _ in range(rng.randrange(6))]] * 9]
            ),
        }
        for trial_id in range(120)
    ]


# Synthetic CSV data, deliberately malformed.
_MALFORMED_USER_LINES = [
    "id,creation_time,name,org_id,opted_in_to_mailing_list",
    '300,2024-01-01 00:00:00,"Last, ""First""",5,1',
    '"301","2024-03-10 02:30:00","","-0","007"',
    '302,,"' + 'long ""text"", ' * 3000 + '",,',
    "303,2024-01-01 00:00:00, padded ,9223372036854775807,-2147483648",
    "",
    " ",
    ",,,,",
    '"",2024-01-01 00:00:00,x,1,1',
    '304,2024-01-01 00:00:00,"unclosed,1,1',
    '305,2024-01-01 00:00:00,in"side,1,1',
    '306,2024-01-01 00:00:00,"closed"early,1,1',
    "307,2024-01-01 00:00:00,short",
    "308,2024-01-01 00:00:00,long,1,1,1",
    "309,2023-02-29 00:00:00,x,1,1",
    "310,2024-01-01 24:00:00,x,1,1",
    "311,2024-1-1 00:00:00,x,1,1",
    "312,0000-01-01 00:00:00,x,1,1",
    "313,2024-01-01 00:00:00,x,9223372036854775808,1",
    "314,2024-01-01 00:00:00,x,1,2147483648",
    "315,2024-01-01 00:00:00,x,+1,1",
    "316,2024-01-01 00:00:00,x, 1,1",
    "317,2024-01-01 00:00:00,x,1.0,1",
    "318,2024-01-01 00:00:00,x,١,1",
    "id,creation_time,name,org_id,opted_in_to_mailing_list",
]


def generate_export_files(rng: random.Random) -> dict[str, list[str]]:
    def format_field(value: object) -> str:
        return (
            ""
            if value is None
            else (
                f"{value:%Y-%m-%d %H:%M:%S}"
                if isinstance(value, datetime)
                else str(value)
            )
        )

    sessions = [list(map(format_field, _generate_session(rng))) for _ in range(400)]
    return {
        "a_users.csv": _MALFORMED_USER_LINES,
        "users.csv": [
            'org_id,plan,"creation_source",org_id,org_id,user_id,last_session_creation_time',
            *(
                f"{user_id},x,{rng.choice(SIGNUP_SOURCES)},4,word,word,1710000000"
                for user_id in [*range(60), 5, 300]
            ),
        ],
        "b c+%é_daily_engagement.csv": [
            "when,user_id,visited",
            *map(",".join, sessions[:300]),
        ],
        "engagement.csv": [
            ",visited,user_id",
            *(f"{ts},{visited},{user_id}" for ts, user_id, visited in sessions[300:]),
        ],
        "d_engagement.csv": ["ts", "2024-01-01 00:00:00", "yesterday"],
        "e_engagement.csv": ["ts,user_id,visited"],
        "f_engagement.csv": ['"ts,user_id,visited', "2024-01-01 00:00:00,1,1"],
        "a_orgs.csv": [
            "org_id,price,seats,big,founded,remark",
            "1,2.5,3,1234567890123456789,2024-01-01 00:00:00,",
            "2,4,,1,,",
        ],
        "b_orgs.csv": ["id,seats,title", "3,1.5,x"],
        "g_Users.csv": ["id,name", "1,x"],
        "h_.csv": ["id", "1."],
        ".hidden_users.csv": ["id", "400"],
        "archive/a_users.csv": ["id", "401"],
        "a_users.csv.tmp": ["id", "402"],
        "i_users.CSV": ["id", "403"],
    }


def export_lines(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (path, line_no, line)
        for path, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def generate_edge_case_rows(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "users": _users(rng),
        "engagement": _with_copies(
            rng, [_generate_session(rng) for _ in range(1100)], (START, HOT_USER_ID, 1)
        ),
        "engagement_feed": _generate_feed(rng),
        "user_updates": _generate_updates(rng),
        "product_actions": _generate_actions(rng),
        "search_trials": _generate_trials(rng),
        "export_lines": [
            *export_lines(generate_export_files(rng)),
            ("headless_users.csv", 2, "500"),
        ],
    }


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    return write_tables(folder, **generate_edge_case_rows(seed))
