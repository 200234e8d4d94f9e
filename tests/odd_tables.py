"""Small input tables of edge-case rows. All values are synthetic test data.

Cardinality is kept low to force key collisions. The data covers nulls, empty strings, case and
whitespace variants, duplicate records, timestamp ties, orphaned run IDs and malformed files.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

URLS = [f"https://b.example/{n}" for n in range(70)] + [
    "",
    " ",
    "N/A",
    "https://B.example/1",
    "https://b.example/1/",
    "https://b.example/1?utm_x=1#top",
    "https://b.example/2?id=7&utm_y",
    'https://b.example/"3",4 ',
    "https://b.example/line\nbreak",
    "https://b.example/～",
    "https://b.example/\U0001f680",
]
TITLES = [
    "Data Engineer",
    "DATA ENGINEER ",
    "C++ Dev",
    "Ingénieur",
    "Cook",
    "Baker",
    "a.c",
]
TITLES += ["", None]
COMPANIES = [
    "Acme",
    " acme",
    "Söhne, Ltd.",
    'The "Co"',
    "合同会社",
    "F",
    "G",
    " ",
    "",
    None,
]
LOCATIONS = [
    "Port",
    "Port",
    "Port",
    "PORT",
    "Port ",
    "Ébrane",
    "ébrane",
    "Elsewhere",
    "",
    None,
]
SITES = [
    "indeed",
    "indeed",
    "google",
    "google",
    "glassdoor",
    "Indeed",
    "other",
    "",
    None,
]
SEARCH_TITLES = ["engineer", "Data Engineer", "C++", "INGÉNIEUR", "engineer", "a.", "%"]
SEARCH_LOCATIONS = ["Port", "ÉBRANE", "port", "Port", "Nowhere", ""]
DESCRIPTIONS = [
    ' two\nlines, "quoted" \\ ',
    "cr\rlf\r\n",
    "null",
    "\\",
    '"',
    "#x",
    "",
    None,
]
RUN_IDS = [-2, 0, 3, 4, 9, 10, 2**40]

_TEXT = pa.string()
_TIME = pa.timestamp("us")
_POSTING = {
    **dict.fromkeys(
        ["site", "job_url", "title", "company", "location", "job_type"], _TEXT
    ),
    "date_posted": pa.date32(),
    "apply_url": _TEXT,
    "is_remote": pa.bool_(),
    "salary": pa.float64(),
    "description": _TEXT,
}
_SEARCH = {"run_id": pa.int64(), "search_title": _TEXT, "search_location": _TEXT}
SCHEMAS = {
    "search_results": {"seq": pa.int64(), **_SEARCH, **_POSTING},
    "board_postings": {"posting_id": pa.int64(), "listed_at": _TIME, **_POSTING},
    "partner_postings": {"posting_id": pa.int64(), "listed_at": _TIME, **_POSTING},
    "seen_jobs": {"job_url": _TEXT},
    "csv_files": {"path": _TEXT, "modified_at": _TIME, "content": _TEXT},
    "scrape_runs": {"run_id": pa.int64(), "started_at": _TIME, "hours_old": pa.int32()},
    "search_errors": {**_SEARCH, "message": _TEXT},
    "search_titles": {"title_pos": pa.int64(), "search_title": _TEXT},
    "search_locations": {"location_pos": pa.int64(), "search_location": _TEXT},
    "search_sites": {"site_pos": pa.int64(), "site": _TEXT},
    "saved_searches": {
        "spec_id": pa.int64(),
        **dict.fromkeys(["titles", "locations", "sites"], pa.list_(_TEXT)),
        "results_per_search": pa.int32(),
        "hours_old": pa.int32(),
    },
}


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> None:
    """Write every input table as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, columns in SCHEMAS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, output_dir / f"{name}.parquet")


def edge_case_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows keyed by table name. All tables except `partner_postings` are shuffled."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_search_key() -> tuple:
        return (
            choice(RUN_IDS),
            choice([*SEARCH_TITLES, "gone"]),
            choice([*SEARCH_LOCATIONS, "Gone"]),
        )

    def random_array(values: list) -> list | None:
        return (
            choice([None, []])
            if rng.random() < 0.1
            else rng.choices([*values, None], k=3)
        )

    board_rows = [
        (3 * n, _random_timestamp(rng), *_random_posting(rng)) for n in range(1500)
    ]
    rows_by_table = {
        "search_results": [
            (7 * n - 50, *random_search_key(), *_random_posting(rng))
            for n in range(400)
        ],
        "board_postings": board_rows + rng.choices(board_rows, k=100),
        "seen_jobs": [(url,) for url in [None, *rng.choices(URLS, k=25)]],
        "csv_files": _files(rng),
        "scrape_runs": [
            (run_id, _random_timestamp(rng), hours)
            for run_id, hours in zip(
                [-2, 0, 1, 3, 9, 10, 2**40], [24, 168, 24, 24, 48, 24, 168]
            )
        ],
        "search_errors": [
            *((*random_search_key(), choice(DESCRIPTIONS)) for _ in range(150)),
            (1, "a.", "", ""),
        ],
        "search_titles": [(5 * n - 3, title) for n, title in enumerate(SEARCH_TITLES)],
        "search_locations": [
            (9 - 2 * n, location) for n, location in enumerate(SEARCH_LOCATIONS)
        ],
        "search_sites": list(
            enumerate(["indeed", "glassdoor", "google", "indeed", "glassdoor"])
        ),
        "saved_searches": [
            (
                spec_id,
                random_array([*SEARCH_TITLES, ""]),
                random_array(SEARCH_LOCATIONS),
                random_array(SITES),
                choice([None, -1, 0, 1, 3, 70, 5000]),
                choice([24, 168, 168, 1]),
            )
            for spec_id in range(60)
        ],
    }
    undated_result = (-99, 5, "C++", "Port", "indeed", "hot", *[None] * 9)
    rows_by_table["search_results"].append(undated_result)
    for rows in rows_by_table.values():
        rng.shuffle(rows)
    partner_rows = [
        (2 * n - 9, _random_timestamp(rng), *_random_posting(rng)) for n in range(200)
    ]
    return rows_by_table | {
        "partner_postings": partner_rows + rng.choices(partner_rows, k=20)
    }


def _random_timestamp(rng: random.Random) -> datetime:
    offset = timedelta(
        hours=rng.randrange(-220, 12, 4), microseconds=rng.choice([0, 0, 1, -1])
    )
    return datetime(2025, 4, 2, 18) + offset


def _random_common_url(rng: random.Random) -> str | None:
    return rng.choice([rng.choice(URLS)] * 4 + ["hot", None])


def _random_posting(rng: random.Random) -> tuple:
    choice = rng.choice
    is_rare = rng.random() < 0.3
    recent_date = date(2025, 4, 3) - timedelta(days=rng.randrange(12))
    return (
        choice(SITES),
        (
            f"https://rare.example/{rng.randrange(400)}"
            if is_rare
            else _random_common_url(rng)
        ),
        choice(TITLES),
        f"Rare {rng.randrange(20)}" if is_rare else choice(COMPANIES),
        choice(LOCATIONS),
        choice(["fulltime", "fulltime, contract", "", None]),
        choice([recent_date] * 8 + [None, None, date(1970, 1, 1)]),
        choice(
            [f"https://apply.example/{rng.randrange(150)}" if is_rare else "", None]
        ),
        choice([True, False, None]),
        choice([0.1, -12.0, 1e21, None]),
        choice(DESCRIPTIONS),
    )


def _files(rng: random.Random) -> list[tuple]:
    paths = [f"raw/jobs_{n}{rng.choice(['', ' é', '+%20'])}.csv" for n in range(30)]
    paths += [f"output/jobs_new_{n}.csv" for n in range(8)]
    paths += [
        "raw/old/jobs_1.csv",
        "raw/jobs_a/b.csv",
        "raw/JOBS_x.csv",
        "raw/jobs_1.csv.bak",
    ]
    files = [
        (path, datetime(2025, 1, rng.randrange(1, 6)), _random_csv_content(rng))
        for path in paths
    ]
    latest_csv = 'title,job_url,Job_URL,run_id,a.b,company,location\nx,u,U,1,2\nx,u\n,\n"",hot,,,,c,l'
    return files + [
        ("raw/jobs_.csv", datetime(2025, 1, 1), ""),
        ("raw/jobs_blank.csv", datetime(2025, 1, 1), "\N{BYTE ORDER MARK}\r\n\n"),
        ("raw/jobs_z.csv", datetime(2025, 1, 5), latest_csv),
        ("output/jobs_new_z.csv", datetime(2025, 1, 5), latest_csv),
    ]


def _random_csv_content(rng: random.Random) -> str:
    choice = rng.choice
    values = {
        "job_url": URLS,
        "title": ['a "b', "Cook", ""],
        "date_posted": [
            "2025-02-28",
            "2025-02-30",
            "2025-2-3",
            "2025-02-28 ",
            "3 days ago",
            "",
        ],
        "is_remote": ["True", "FALSE", "y", "1", ""],
        "salary": ["12", "-0.5", "1e3", "1.", "NaN", " 1", ""],
        "description": DESCRIPTIONS[:-1],
        "Job_URL": ["x"],
        "my note": ["y", ""],
        "": ["z"],
    }
    header = rng.sample(list(values), rng.randrange(1, 8)) + ["job_url"] * (
        rng.random() < 0.7
    )

    def format_row(fields: list[str]) -> str:
        def format_field(text: str) -> str:
            quotes_optional = not set(text) & set(",\r\n") and not text.startswith('"')
            return (
                text
                if quotes_optional and rng.random() < 0.5
                else '"' + text.replace('"', '""') + '"'
            )

        return ",".join(map(format_field, fields)) + choice(["\n", "\r\n", "\n\n"])

    records = [
        [choice(values[name]) for name in header] for _ in range(rng.randrange(9))
    ]
    body = "".join(format_row(fields[: choice([1, 9, 9, 9])]) for fields in records)
    malformed_suffix = choice(
        [""] * 8 + ['"cut off', '"cut ""', "," * len(header), '"a"b"c']
    )
    return (
        choice(["", "\N{BYTE ORDER MARK}", "\n"])
        + format_row(header)
        + body
        + malformed_suffix
    )
