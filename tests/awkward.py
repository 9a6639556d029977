"""Synthetic inputs sampled from small sets of edge-case values, so that ties and boundary cases are frequent.

Some CSV records are intentionally malformed.
"""

import math
import random

from reviewmart.schemas import CATALOG_FIELDS, REVIEW_FIELDS
from tests.rows import (
    DAY,
    NEW_YEAR_2020,
    make_archive_rows,
    csv_record,
    make_csv_records,
    make_game,
    moment,
    review,
)

# 02:30 on this day does not exist in the test session's time zone.
_DST_TRANSITION_TIMESTAMP = 1_583_634_600
_TIMESTAMPS = [
    *(
        NEW_YEAR_2020 + offset
        for offset in (
            -1,
            0,
            1,
            1800,
            3601,
            DAY,
            7 * DAY - 1,
            7 * DAY,
            7 * DAY + 1,
            29 * DAY,
        )
    ),
    *(NEW_YEAR_2020 + days * DAY for days in (-800, 130, 400)),
    _DST_TRANSITION_TIMESTAMP,
]
_GAME_IDS = [10, 10, 10, 20, 30, 40, 50, 60, -7, 2**62]
_AUTHOR_IDS = [2**53 + 1] * 8 + [2**53 + offset for offset in range(20)] + [-1, 0, 10]
# The last two sort in opposite orders by code point and by UTF-16 code unit.
_WORDS = ["a", "A", "a ", " a", "\ta", "", "é", "é", "�", "\U0001f3ae"]
_TEXTS = [
    "",
    " ",
    "fine",
    'so, "good"\nreally',
    "back\\slash",
    "好玩的",
    "long " * 2000,
    "long " * 2000 + "!",
]
_PLAYTIME_MINUTES = [0.0, -0.0, -5.0, 0.5, 30.0, 30.0, 100.0, 1e6]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for all six input tables, keyed by table name."""
    rng = random.Random(seed)
    # The export and feed share these dense, widely spaced ranges, so that a feed row can have the lower row_no.
    row_numbers = [
        base + offset
        for base in (-(2**50), -60, 2**16 - 60, 2**40 - 60, 2**62)
        for offset in range(140)
    ]
    rng.shuffle(row_numbers)
    export = _inject_duplicates_and_nulls(
        rng, [_random_review(rng) for _ in range(330)], row_numbers
    )
    new_key_reviews = [
        _random_review(rng) | {"author_steamid": 500 + n % 7, "app_id": 100 + n % 5}
        for n in range(20)
    ]
    feed = _inject_duplicates_and_nulls(
        rng,
        [_random_review(rng) for _ in range(150)]
        + new_key_reviews
        + rng.sample(export, 20),
        row_numbers,
    )
    for row in feed:
        row["received_at"] = moment(
            rng.choice(_TIMESTAMPS) + rng.choice([0, DAY, DAY + 1e-6])
        )
    catalog_ids = [appid for appid in _GAME_IDS if appid not in (50, 60)] + list(
        range(100, 125)
    )
    catalog = _inject_duplicates_and_nulls(
        rng,
        [_random_game(rng, appid) for appid in catalog_ids],
        rng.sample(range(-20, 80), 100),
    )
    changes = _inject_duplicates_and_nulls(
        rng,
        [_random_game(rng, rng.choice(_GAME_IDS)) for _ in range(70)],
        rng.sample(range(2**45), 100),
    )
    return {
        "game_reviews": export,
        "game_catalog": [*catalog, make_game(90, 60, price=math.nan)],
        "review_feed": feed + rng.sample(feed, 15),
        "catalog_feed": changes + rng.sample(changes, 5),
        "review_csv": _generate_csv_archive(rng, export[:150], REVIEW_FIELDS),
        "catalog_csv": _generate_csv_archive(rng, catalog + changes, CATALOG_FIELDS),
    }


def _random_review(rng: random.Random) -> dict:
    created_at = rng.choice(_TIMESTAMPS * 10 + [0, 2**32])
    flag_columns = (
        "recommended",
        "steam_purchase",
        "received_for_free",
        "written_during_early_access",
    )
    playtime_columns = (
        "author_playtime_forever",
        "author_playtime_last_two_weeks",
        "author_playtime_at_review",
    )
    return review(
        0,
        app_id=rng.choice(_GAME_IDS),
        author_steamid=rng.choice(_AUTHOR_IDS),
        language=rng.choice(_WORDS),
        review_text=rng.choice(_TEXTS),
        timestamp_created=created_at,
        timestamp_updated=rng.choice([created_at, created_at, *_TIMESTAMPS[:4]]),
        votes_helpful=rng.choice([0, 0, 1, 1, -1, 2**40]),
        votes_funny=rng.choice([0, 0, 3]),
        author_num_games_owned=rng.choice([-2, 0, 7, 2**33]),
        author_last_played=rng.choice(
            [0.0, _DST_TRANSITION_TIMESTAMP + 0.123456, NEW_YEAR_2020 - 0.000001]
        ),
        **{column: rng.random() < 0.5 for column in flag_columns},
        **{column: rng.choice(_PLAYTIME_MINUTES) for column in playtime_columns},
    )


def _random_game(rng: random.Random, appid: int) -> dict:
    def random_delimited_list(words: list[str]) -> str:
        return ";".join(
            ",".join(rng.choices(words, k=rng.randint(1, 3)))
            for _ in range(rng.randint(1, 3))
        )

    list_fields = (
        {}
        if rng.random() < 0.3
        else {
            column: random_delimited_list(_WORDS)
            for column in ("developers", "categories", "genres")
        }
    )
    return make_game(
        0,
        appid,
        name=rng.choice(
            ["Quillmere Crew", "Quillmere Crew", "quillmere crew ", "Unknown"]
        ),
        price=rng.choice([0.0, -0.0, 9.99]),
        about_the_game=rng.choice(_TEXTS),
        changed_at=moment(rng.choice(_TIMESTAMPS) + rng.choice([0, 0, 1e-6, -0.5])),
        **list_fields,
    )


def _inject_duplicates_and_nulls(
    rng: random.Random, rows: list[dict], row_numbers: list[int]
) -> list[dict]:
    """Duplicate some rows, pop a row_no for every row from ``row_numbers``, and set one field to null or NaN in some."""
    numbered_rows = [
        row | {"row_no": row_numbers.pop()}
        for row in rows + rng.choices(rows[:12], k=len(rows) // 6)
    ]
    for row in rng.sample(numbered_rows, len(numbered_rows) // 8):
        column = rng.choice(
            [column for column in row if column not in ("row_no", "received_at")]
        )
        row[column] = (
            rng.choice([math.nan, None]) if isinstance(row[column], float) else None
        )
    rng.shuffle(numbered_rows)
    return numbered_rows


def _generate_csv_archive(rng: random.Random, rows: list[dict], fields) -> list[dict]:
    columns = list(fields)
    shuffled_columns = rng.sample(columns, len(columns))
    title_case_header = [
        column.replace("author_", "author.").replace("_", " ").title()
        for column in shuffled_columns
    ]
    raw_values = [
        "2.5",
        "9" * 21,
        "+7.0",
        "-0",
        "1e3",
        "1,5",
        " 1",
        "TRUE",
        "yes",
        "NULL",
        "n/a",
        ".5",
        "7\n",
        "1.00",
    ]
    # Skip the fractional timestamp column, where the longest value would be a valid number but an out-of-range date.
    fuzz_columns = [column for column in columns if column != "author_last_played"]
    fuzzed_rows = [
        rows[0]
        | {column: rng.choice(raw_values) for column in rng.sample(fuzz_columns, 2)}
        for _ in range(40)
    ]
    malformed_records = [
        csv_record(["1", "2"]),
        csv_record([*(rows[0][column] for column in columns), ""]),
        ",",
    ]
    files = {
        -3: make_csv_records(
            shuffled_columns, rows[0::3] + fuzzed_rows, header=title_case_header
        ),
        0: make_csv_records(columns, rows[1::3], quote_all=True) + malformed_records,
        2: make_csv_records(columns[1:], rows[:3]),
        9: make_csv_records(columns, []),
        10: make_csv_records(
            [*columns, columns[0], columns[1]],
            rows[:2],
            header=[*columns, columns[0].upper(), 'odd, "name"'],
        ),
        2**40: make_csv_records(columns, rows[2::3] + rows[:5]),
    }
    return [
        record
        for file_no, records in files.items()
        for record in make_archive_rows(file_no, records)
    ]
