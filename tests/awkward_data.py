"""Small synthetic tables with ties, nulls, duplicates, skewed keys and edge-case values."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from affinity.sources.tables import table_path

_ID = pa.int64()
_TEXT = pa.string()
_NUMBER = pa.float64()
_TIME = pa.timestamp("us")
_LINE_COLUMNS = {"line_id": _ID, "file_name": _TEXT, "line_no": _ID, "raw_line": _TEXT}
COLUMNS = {
    "movies": {"movie_id": _ID, "title": _TEXT},
    "movie_ratings": {"user_id": _ID, "movie_id": _ID, "rating": _NUMBER},
    "movie_tags": {"user_id": _ID, "movie_id": _ID, "tag": _TEXT, "tagged_at": _ID},
    "tag_searches": {"search_id": _ID, "terms": _TEXT},
    "follow_edges": {"user_id": _ID, "follows_id": _ID},
    "chart_events": {
        **dict.fromkeys(["row_id", "subject_id", "hadm_id", "icustay_id"], _ID),
        **{"itemid": _TEXT, "charttime": _TIME, "storetime": _TIME, "cgid": _ID},
        **{"value_text": _TEXT, "valuenum": _NUMBER},
        **dict.fromkeys(
            ["valueuom", "warning_flag", "error_flag", "resultstatus", "stopped"], _TEXT
        ),
    },
    "score_requests": {
        **{
            "request_id": _ID,
            "sent_at": _TIME,
            "cgid_flag": pa.int32(),
            "los": _NUMBER,
        },
        "features": pa.list_(pa.struct({"itemid": _TEXT, "valuenum": _NUMBER})),
    },
    "documents": {"doc_id": _ID, "text": _TEXT},
    "benchmark": {"item_id": _ID, "text": _TEXT},
    "chart_lines": _LINE_COLUMNS,
    "catalog_lines": _LINE_COLUMNS,
    "follow_lines": _LINE_COLUMNS,
}

LARGE_ID = 2**62
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
WORDS = [
    "are",
    "bee",
    "Bee",
    "beautiful",
    "",
    "a_b",
    "c\\d",
    "Éa",
    "éa",
    "ｚ",
    "🎬",
    "Christmas",
    "christmas",
    "x1",
]
ITEMS = ["007", "7", "10", "9", *map(str, range(100, 111))]


def write_table(path, name, rows):
    schema = pa.schema(COLUMNS[name])
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    # Parquet statistics exclude NaN, so readers that use them can prune row groups incorrectly.
    pq.write_table(table, path, write_statistics=False)


def write_data_dir(data_dir, rows_by_table):
    """Write all tables to a data directory. Tables missing from ``rows_by_table`` are written empty."""
    for name in COLUMNS:
        write_table(table_path(data_dir, name), name, rows_by_table.get(name, []))
    return str(data_dir)


def generate_tables(seed=0):
    rng = random.Random(seed)
    return {
        **_generate_catalog_tables(rng),
        **_generate_text_tables(rng),
        "follow_edges": _generate_follow_edges(rng),
        "chart_events": _with_duplicates(rng, _generate_chart_events(rng, ITEMS)),
        "score_requests": _with_duplicates(rng, _generate_requests(rng)),
        "chart_lines": _generate_chart_lines(rng),
        "catalog_lines": _generate_catalog_lines(rng),
        "follow_lines": _files_to_line_rows(
            rng,
            {
                "a/follows.csv": _generate_follow_lines(),
                "b/follows.csv": _generate_follow_lines()[:4],
            },
        ),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + [rows[0]] * (len(rows) // 3)
    rng.shuffle(rows)
    return rows


def _random_phrase(rng, max_words, separators=(" ",)):
    words = rng.choices(WORDS, k=rng.randint(1, max_words)) + [
        f"w{rng.randrange(40)}"
    ] * rng.randrange(2)
    return rng.choice(separators).join(words)


def _generate_catalog_tables(rng):
    movie_ids = [-3, 0, LARGE_ID, *range(1, 30)]
    suffixes = [
        " (1999)",
        "(1999)",
        " (1999-)",
        " (2001) again",
        ', "so" ',
        "",
        " (١٩٩٩)",
    ]
    movies = [
        (movie, _random_phrase(rng, 2) + rng.choice(suffixes))
        for movie in movie_ids[:-4]
    ] + [(77, ""), (78, " ")]
    ratings = []
    for user in [-1, LARGE_ID, *range(120)]:
        weighted_movie_ids = movie_ids[user % 4 :: 4] * 3 + movie_ids
        for movie in rng.choices(
            weighted_movie_ids, k=rng.choice([1, 1, 2, 3, 14, 25, 25])
        ) + [1] * rng.randrange(2):
            ratings.append(
                (user, movie, rng.choice([4.0, 4.5, 5.0] * 4 + [0.5, 3.5] + NOT_FINITE))
            )
    separators = [" ", ", ", "\t", "\n", "-", "][", '"', "\r\n", " "]
    tags = [
        (
            rng.randrange(130),
            rng.choice(movie_ids[:6] * 12 + movie_ids),
            rng.choice([None, "", *[_random_phrase(rng, 3, separators)] * 14]),
            rng.choice([None, rng.randrange(10**9)]),
        )
        for _ in range(700)
    ]
    searches = [
        (-1, None),
        (0, ""),
        (1, "bee bee"),
        *((i, _random_phrase(rng, 4)) for i in range(2, 25)),
    ]
    return {
        "movies": movies,
        "movie_ratings": _with_duplicates(rng, ratings),
        "movie_tags": _with_duplicates(rng, tags),
        "tag_searches": searches,
    }


def _generate_text_tables(rng):
    texts = [
        None,
        "",
        " ",
        "are\nbee",
        "bee bee",
        "bee bee",
        *(_random_phrase(rng, 25) for _ in range(40)),
    ]
    queries = [
        None,
        "",
        "unknown",
        "bee bee are",
        *(_random_phrase(rng, 8) for _ in range(10)),
    ]
    return {
        "documents": list(enumerate(texts, start=-2)),
        "benchmark": list(enumerate(queries)),
    }


def _generate_follow_edges(rng):
    accounts = [-7, LARGE_ID, *range(48)]
    edges = [
        (user, followee)
        for user in accounts
        for followee in rng.sample(accounts, rng.choice([0, 3, 20, 26, 50]))
    ]
    chain = [(node + 1, node) for node in range(100, 104)] + [(100, 0)]
    return _with_duplicates(rng, edges + chain + [(200, 200), (201, 202)])


def _generate_chart_events(rng, items):
    events = []
    for subject in range(24):
        # The first timestamp is one hour before a North American DST transition.
        start = rng.choice(
            [
                datetime(2021, 3, 14, 1),
                datetime(2022, 11, 5, 23, 59, 59),
                datetime(1969, 12, 31, 5, 7),
            ]
        )
        for _ in range(rng.choice([1, 2, 30, 60]) if subject else 400):
            admission = rng.choice([0, 0, 0, 1, 2, 3])
            hours = [0, 20, 1430, 3000][admission] + rng.choice(
                [0, 0, 1, 1.5, 4, 10, 11, 24, rng.randrange(40)]
            )
            item = rng.choice(items + items[:3])
            valuenum = rng.choice([rng.randrange(-9, 40) / 2] * 8 + NOT_FINITE)
            events.append(
                (
                    len(events) * 7919 % 10007,
                    subject,
                    rng.choice([subject * 10 + admission] * 12 + [None, 5]),
                    None,
                    item,
                    rng.choice([start + timedelta(hours=hours)] * 15 + [None]),
                    rng.choice([start, None]),
                    rng.choice([3] * 12 + [None]),
                    rng.choice([None, ' say "a,b" ', "\\"]),
                    {"9": None, "10": 0.1}.get(item, valuenum),
                    "µg",
                    rng.choice(["1", "0", None, " 1"]),
                    rng.choice(["1", "0", None, "0"]),
                    rng.choice(["final"] * 6 + [" ", "", None]),
                    None,
                )
            )
    return events + [
        (
            LARGE_ID + i,
            99,
            None,
            None,
            "7",
            None,
            None,
            None,
            None,
            i * 1e30,
            *[None] * 5,
        )
        for i in (0, 1)
    ]


def _generate_requests(rng):
    requests = []
    for request_id in range(40):
        entries = [(item, rng.choice([1.0, 7.5, 1e300] + NOT_FINITE)) for item in ITEMS]
        entries += [("7", 3.0), ("unknown", 1.0), (None, 2.0), None]
        rng.shuffle(entries)
        features = rng.choice([entries] * 6 + [entries[:9], [], None])
        flag = rng.choice([0, 1] * 4 + [None])
        los = rng.choice([5.0, 60.0] * 4 + [None])
        requests.append((request_id, datetime(2023, 1, 1), flag, los, features))
    return requests


def _files_to_line_rows(rng, files):
    lines = [
        (name, line_no, line)
        for name, content in files.items()
        for line_no, line in enumerate(content, start=1)
    ]
    return [
        (line_id, *line)
        for line_id, line in zip(
            rng.sample(range(10**6), len(lines)), lines, strict=True
        )
    ]


def _format_csv_line(rng, values):
    fields = ("" if value is None else str(value) for value in values)
    quoted = (
        (
            '"' + f.replace('"', '""') + '"'
            if set(f) & set('",') or rng.random() < 0.05
            else f
        )
        for f in fields
    )
    return ",".join(quoted)


def _maybe_corrupt_line(rng, values):
    """Format values as a CSV line, randomly injecting invalid fields or malformed syntax."""
    values = list(values)
    bad_values = [
        "",
        " 1",
        "-1",
        "1" * 19,
        "0" * 17 + "7",
        "１",
        "1e2",
        ".5",
        "3.",
        ".",
        "1d",
        "NaN",
        "2021-02-30 10:00:00",
    ]
    bad_values += [
        "2021-03-14 24:00:00",
        "2021-3-4 01:00:00",
        "2021-03-04T01:00:00",
        "2021-03-04 01:00:60",
    ]
    if rng.random() < 0.4:
        values[rng.randrange(min(len(values), 10))] = rng.choice(bad_values)
    line = _format_csv_line(rng, values)
    return rng.choice(
        [line] * 25
        + [
            "",
            line + ",",
            line + '"',
            '"' + line,
            line[: len(line) // 2],
            line + '"a"b',
        ]
    )


def _generate_chart_lines(rng):
    events = _generate_chart_events(rng, ITEMS[2:] + ["555"])
    contents = [
        [_maybe_corrupt_line(rng, event) for event in rng.choices(events, k=400)]
        for _ in range(3)
    ]
    return _files_to_line_rows(
        rng,
        {
            f"ward_{i}/events.csv": lines
            for i, lines in enumerate([*contents, ["only a header"]])
        },
    )


def _generate_catalog_lines(rng):
    catalog = _generate_catalog_tables(rng)
    table_by_file = {
        "a/movies.csv": "movies",
        "a/ratings.csv": "movie_ratings",
        "tags.csv": "movie_tags",
        "x.txt": "movies",
    }
    files = {
        name: [_maybe_corrupt_line(rng, row) for row in catalog[table][:150]]
        for name, table in table_by_file.items()
    }
    return _files_to_line_rows(
        rng,
        {
            name: [line for line in lines if "\n" not in line]
            for name, lines in files.items()
        },
    )


def _generate_follow_lines():
    return [
        "1,2",
        "1,2",
        '"01","2"',
        "2,1",
        "3,3",
        "",
        "user,follows",
        "-1,2",
        "1, 2",
        "1,2,",
        '"1,2"',
        '1,"2',
        "1",
    ]
