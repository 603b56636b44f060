"""Small edge-case tables with nulls, duplicates, ties, 64-bit IDs, and a hot key in a third of the rows.

All data is synthetic, including the deliberately malformed lines and documents.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

from tastemill.schemas import GENRE_FLAGS, GENRES

GUEST_USER_ID = 1
USERS = [-5, 0, *range(2, 36), 2**40, 2**40 + 1]
ITEMS = [*range(1, 56), 2**35]
BASE_TIME = datetime(2024, 3, 1, tzinfo=UTC)
TITLES = [None, "", ' "Quoted" \\ ', "日本語 🎬", "tab\there", "Twin", "Twin"]

RATING_LINES = [
    "1 2 3 4",
    "+007\t-8\x0b10\x0c99999999999 extra tokens",
    "2147483647 -2147483648 0 9223372036854775807 ",
    "2147483648 2 3 4",
    "1 2 3 9223372036854775808",
    "",
    " \t",
    " 1 2 3 4",
    "1 2 3",
    "1 2 3 ",
    "1 2 3.0 4",
    "1 2 3 4x",
    "user item rating time",
    "1,2,3,4",
    "1\N{NO-BREAK SPACE}2 3 4 5",
    "1 2 ٣ 4",
    "1 2 3 4\N{LINE SEPARATOR}",
    "\N{ZERO WIDTH NO-BREAK SPACE}1 2 3 4",
]

JSON_BODIES = [
    None,
    "",
    "[1]",
    "7",
    "{}",
    '{"userid": 1',
    '{"userid": 1} trailing',
    '{"index": 1, "userid": "+2", "movieid": 3, "rating": 4, "timestamp": "-5"}',
    '{"itemid": null, "movieid": "9", "Rating": 3}',
    '{"itemid": "x", "movieid": 9, "rating": 3.0, "timestamp": 1e3}',
    '{"rating": 3000000000, "userid": 99999999999999999999, "index": " 1"}',
    '{"itemid": 5, "name": " \\u00e9\\n\\"", "comedy": true, "drama": "true", "war": 1, "action": true}',
    '{"name": 7, "comedy" : true, "drama": true}',
    '{"com\\u0065dy": true}',
    '{"inner": {"comedy": true, "userid": 3}, "comedy": false}',
    '{"userid": 4, "itemids": [3, "4", " 5", 1.5, null, [6], 3]}',
    '{"userid": "x", "itemids": "3, 4,,five,-6, 3"}',
    '{"userid": true, "itemids": ""}',
    '{"itemids": [], "movieid": "1,2"}',
    '{"itemids": 12}',
]


def build() -> dict[str, list[dict]]:
    rng = Random(7)
    ratings = _make_ratings(rng)
    return {
        "ratings": ratings,
        "movies": [_make_movie(rng, itemid) for itemid in [*ITEMS[4:], 70, 71]],
        "user_factors": _make_factors(
            rng, "userid", [*USERS[::4], *USERS[1::4], *USERS[2::4], 777]
        ),
        "item_factors": _make_factors(rng, "itemid", [*ITEMS[:45], ITEMS[-1], 88]),
        "user_lists": [_make_user_list(rng, i) for i in range(90)],
        "rating_lines": _make_file_lines(
            rng, lambda: rng.choice(RATING_LINES), lambda: _make_rating_line(rng)
        ),
        "item_lines": _make_file_lines(
            rng, lambda: _make_malformed_item_line(rng), lambda: _make_item_line(rng)
        ),
        "rating_feed": _make_feed(rng),
        "doc_requests": _make_requests(rng, [row["doc_id"] for row in ratings[:25]]),
        "json_docs": _make_json_docs(rng),
        "score_requests": [
            {"request_id": rng.randrange(12), **_make_user_item_pair(rng)}
            for _ in range(300)
        ],
        "saved_searches": _make_searches(rng),
    }


def _maybe_null(rng: Random, value, null_rate: float = 0.05):
    return None if rng.random() < null_rate else value


def _make_user_item_pair(rng: Random) -> dict:
    userid = GUEST_USER_ID if rng.random() < 1 / 3 else rng.choice(USERS)
    itemid = ITEMS[7] if rng.random() < 1 / 3 else rng.choice(ITEMS)
    return {"userid": _maybe_null(rng, userid), "itemid": _maybe_null(rng, itemid)}


def _make_rating_values(rng: Random) -> dict:
    ts = rng.choice(
        [
            -1,
            0,
            1672531200,
            1704067200,
            1700000000000,
            *range(1709251200, 1710000000, 50_000),
        ]
    )
    rating = rng.choice([-1, 0, 10, *[1, 2, 3, 4, 5] * 5])
    return {
        **_make_user_item_pair(rng),
        "rating": _maybe_null(rng, rating),
        "ts": _maybe_null(rng, ts),
    }


def _make_ratings(rng: Random) -> list[dict]:
    indexes = [
        3 if rng.random() < 1 / 3 else rng.randrange(-25, 300) for _ in range(800)
    ]
    rows = [
        {"idx": _maybe_null(rng, idx), **_make_rating_values(rng)} for idx in indexes
    ]
    rows += rng.sample(rows, 30)
    sparse_interactions = [
        (900, 900, 5),
        (901, 900, 11),
        (901, 901, 12),
        (902, 902, 2),
        (903, 1, 1),
        (2, 903, 2),
    ]
    rows += [
        {"idx": idx, "userid": user, "itemid": item, "rating": 4, "ts": 5}
        for user, item, idx in sparse_interactions
    ]
    prefixes = ["a", "A", " a", "é", "～", "🎬"]
    return [
        {
            "doc_id": f"{rng.choice(prefixes)}{i}",
            "doc_version": rng.randint(1, 3),
            **row,
        }
        for i, row in enumerate(rows)
    ]


def _make_movie(rng: Random, itemid: int) -> dict:
    flags = {flag: _maybe_null(rng, rng.random() < 0.12) for flag in GENRE_FLAGS}
    return {
        "itemid": itemid,
        "title": rng.choice(TITLES),
        "ts": _maybe_null(rng, rng.randint(-9, 9)),
        **flags,
    }


def _make_factors(rng: Random, id_column: str, ids: list[int]) -> list[dict]:
    vectors = [[rng.randint(-3, 5) / 4 for _ in range(12)] for _ in ids]
    vectors[3], vectors[5], vectors[9] = [0.0] * 12, vectors[4], vectors[4]
    return [
        {id_column: entity_id, "features": vector}
        for entity_id, vector in zip(ids, vectors)
    ]


def _make_user_list(rng: Random, list_id: int) -> dict:
    entries = [
        rng.choice([str(rng.choice(ITEMS))] * 6 + [" 8 ", "", "ten", "-3", "9" * 19])
        for _ in range(8)
    ]
    return {
        "doc_id": f"list-{list_id}",
        "userid": _make_user_item_pair(rng)["userid"],
        "itemids": rng.choice([None, "", *[",".join(entries)] * 8]),
        "written_at": BASE_TIME + timedelta(hours=rng.randrange(0, 200, 20)),
    }


def _make_feed(rng: Random) -> list[dict]:
    events = [
        {
            "event_id": event_id,
            **_make_rating_values(rng),
            "received_at": BASE_TIME + timedelta(hours=rng.randrange(0, 240, 5)),
        }
        for event_id in range(400)
    ]
    return events + rng.choices(events, k=60)


def _make_requests(rng: Random, stored_ids: list[str]) -> list[dict]:
    operations = [
        "get",
        "insert",
        "update",
        "upsert",
        "delete",
        "touch",
        *["update_versioned"] * 3,
    ]
    candidate_ids = [
        *stored_ids,
        None,
        None,
        "absent",
        "new:40",
        stored_ids[1] + " ",
        stored_ids[2].swapcase(),
    ]
    return [
        {
            "seq": seq,
            "verb": rng.choice(operations),
            "doc_id": (
                stored_ids[0] if rng.random() < 0.4 else rng.choice(candidate_ids)
            ),
            "expected_version": _maybe_null(rng, rng.randint(1, 5)),
            **{
                name: _maybe_null(rng, value, 0.6)
                for name, value in {"idx": seq, **_make_rating_values(rng)}.items()
            },
        }
        for seq in rng.sample(range(-20, 700), 600)
    ]


def _make_json_docs(rng: Random) -> list[dict]:
    genre_bodies = [
        json.dumps({"itemid": n, **{genre: rng.random() < 0.4 for genre in GENRES}})
        for n in range(12)
    ]
    return [
        {"doc_id": f"doc-{i}", "doc_type": doc_type, "doc_version": 1, "doc_json": body}
        for doc_type in ("Rating", "Item", "User", "Note")
        for i, body in enumerate(JSON_BODIES + genre_bodies)
    ]


def _make_searches(rng: Random) -> list[dict]:
    def make_filters() -> dict:
        low = _make_rating_values(rng)
        high = _make_rating_values(rng)
        bounds = {
            "min_rating": low["rating"],
            "max_rating": high["rating"],
            "min_ts": low["ts"],
            "max_ts": high["ts"],
        }
        return {
            name: _maybe_null(rng, value, 0.55)
            for name, value in {**_make_user_item_pair(rng), **bounds}.items()
        }

    filter_sets = [make_filters() for _ in range(50)]
    return [
        {"search_id": search_id, **filters}
        for search_id, filters in enumerate([{}, *filter_sets, *[filter_sets[0]] * 25])
    ]


def _make_rating_line(rng: Random) -> str:
    return f"{rng.choice([GUEST_USER_ID, *rng.sample(range(2, 20), 2)])} {rng.randint(1, 30)} {rng.randint(1, 5)} 9"


def _make_item_line(rng: Random) -> str:
    flags = [rng.choice("0001") for _ in GENRES]
    return "|".join(
        [rng.choice(["+5", "070", "200", "-1"]), rng.choice(TITLES[1:]), "-7", *flags]
    )


def _make_malformed_item_line(rng: Random) -> str:
    flags = "|0" * len(GENRES)
    prefixes = ["5|a|b|1", "5|a|", "x|a|1", " 5|a|1", "2147483648|a|1", "5|a|1.0"]
    return rng.choice(
        [
            "",
            f"5|a|1{flags[:-2]}",
            f"5|a|1{flags[:-2]}|yes",
            *(prefix + flags for prefix in prefixes),
        ]
    )


def _make_file_lines(rng: Random, make_edge_case_line, make_valid_line) -> list[dict]:
    rows = []
    for file_name, n_lines, edge_case_rate in [
        ("b.txt", 220, 0.4),
        ("B +1%.txt", 40, 0),
        ("é/ü.txt", 30, 0.5),
        ("_a", 1, 0),
    ]:
        offset = 0
        for _ in range(n_lines):
            text = (
                make_edge_case_line()
                if rng.random() < edge_case_rate
                else make_valid_line()
            )
            rows.append(
                {"file_name": file_name, "byte_offset": offset, "line_text": text}
            )
            offset += len(text.encode()) + 1
    rng.shuffle(rows)
    return rows
