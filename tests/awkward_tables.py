"""A small set of bike-share tables with nulls, duplicates, ties and boundary values.

All data is synthetic, including the personal details and malformed lines. Values are sampled from
short lists to produce many kinds of collisions between rows.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallydock.sources.bikeshare import SCHEMAS

TICK = timedelta(microseconds=1)

TEXTS = [
    "",
    " ",
    " pad ",
    "NULL",
    "\\N",
    "a,b",
    'say "hi"',
    '"',
    '""',
    "line\nbreak",
    "line\r\nbreak",
    "return\r",
    "back\\slash\\",
    "#hash",
    "Süd",
    "Ａ",
    "🚲",
    "long " * 5_000,
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "timestamp_ntz": pa.timestamp("us"),
}

_STATIONS = [
    "1",
    "2",
    "3",
    "4",
    "5",
    "6",
    "7",
    "10",
    "42",
    "42",
    "42",
    "042",
    "42 ",
    "",
]
_REGIONS = ["1", "1", "1", "2", "3", "03", "3 ", "n/a", "", "9", "-4"]
_MIDNIGHTS = [
    datetime(2018, 1, 1, tzinfo=UTC) + timedelta(days=n) for n in (-9, 0, 1, 2, 6, 15)
]
_INSTANTS = [
    *(
        day + offset
        for day in _MIDNIGHTS
        for offset in (-TICK, 0 * TICK, timedelta(hours=9))
    ),
    datetime(1969, 12, 31, 23, 59, 59, 500_000, tzinfo=UTC),
]
_ARRIVALS = [
    datetime(2018, 1, day, 5, tzinfo=UTC) + offset
    for day in (2, 3, 4, 10, 11)
    for offset in (-TICK, 0 * TICK, TICK)
]
# These span a daylight saving time transition in North America.
_PERIOD_BOUNDS = [
    *(
        datetime(2018, 3, day, 2, 30) + offset
        for day in range(7, 16)
        for offset in (0 * TICK, TICK)
    ),
    datetime(2199, 12, 31),
    datetime(9999, 12, 31),
]
_MEMBERS = [*[1] * 15, *range(2, 32), -1]
_BATCHES = ["b20171231", "b20180102", "b20180105", "B20180105", ""]
_MEMBER_NAMES = (
    "Ada Lo| ADA LO |Ada Lob|Ado Lo|Ada  Lo|Adá Lo|Ada L🚲|daA Lo|A| ".split("|")
)
_GOOD_FIELDS = (
    ["1", "2", "-3", "007", '"4"', "", '""', "9223372036854775807"],
    [
        "2018-01-01 00:00:00",
        "2018-01-01 23:59:59.999999",
        '"2018-01-02 09:00:00.5"',
        "",
    ],
    ["42", "42 ", "", '""', "\\N"],
    [
        "Süd",
        '"a,b"',
        '"say ""hi"""',
        '""""',
        " ",
        "",
        "back\\slash\\",
        '"' + 'x""' * 5_000 + '"',
    ],
    ["60", "0", "-9223372036854775808", ""],
)
_BAD_FIELDS = (
    ["+1", " 1", "1.0", "1e3", "١", "-", "9223372036854775808", "1,2"],
    [
        "2018-02-30 00:00:00",
        "2018-01-01 24:00:00",
        "2018-01-01 00:00:60",
        "2018-01-01",
        "2018-01-01T00:00:00",
        "2018-01-01 00:00:00.",
        "2018-01-01 00:00:00.1234567",
        "0000-01-01 00:00:00",
    ],
    ['4"2', '"42" ', '"42'],
    ['"a"b"', "a,b"],
    ["12 min", "60 ", "60\r", "0x10"],
)
_SIGNALS = [
    *(
        f"signals/warehouse_load/{day}/_SUCCESS"
        for day in (20180101, 20180102, 20180107, 20180230)
    ),
    "signals/warehouse_load/99991231/_SUCCESS",
    "signals/warehouse_load/00000101/_SUCCESS",
    "signals/warehouse_load/20180103/_SUCCESS\n",
    "signals/warehouse_load/20180103/_success",
    "signals/warehouse_load/20180103/",
    "old/signals/warehouse_load/20180103/_SUCCESS",
]


def write_empty_tables(folder: Path) -> None:
    """Write every table without rows."""
    for table in SCHEMAS:
        write_table(folder, table, [])


def write_edge_case_tables(folder: Path, seed: int) -> None:
    """Write every table with random rows that are deterministic for a given seed."""
    rng = random.Random(seed)

    def generate_rows(
        count: int, *choices: Sequence, non_null: Sequence[int] = ()
    ) -> list[tuple]:
        def sample_value(column_index: int) -> object:
            is_null = column_index not in non_null and rng.random() < 0.1
            return None if is_null else rng.choice(choices[column_index])

        rows = [
            tuple(sample_value(index) for index in range(len(choices)))
            for _ in range(count)
        ]
        rows += rng.choices(rows, k=count // 5) + [rows[0]] * (count // 3)
        return rng.sample(rows, len(rows))

    ids, sources = range(1, 150), ["app", "desk"]
    station_choices = (
        _STATIONS,
        ["", " pad ", "line\r\nbreak", "🚲", "Ａ"],
        _REGIONS,
        [0, 10, 10, 20],
    )
    trip_choices = (
        ids,
        _INSTANTS,
        _STATIONS,
        TEXTS,
        [-5, 0, 60, 61, 10**6],
        _INSTANTS,
        _STATIONS,
    )
    trips = generate_rows(
        300,
        *trip_choices,
        [1, 1, 2, 3],
        ["member", "casual"],
        TEXTS,
        _ARRIVALS,
        non_null=[10],
    )
    export_dates = [
        date(2018, 1, 1) + timedelta(days=n) for n in (-12, -2, -1, 0, 2, 3)
    ]
    exports = generate_rows(60, export_dates, *station_choices, non_null=[0])
    emails = [*(f"{n}@post.example" for n in range(60)), " 1@POST.example ", " ", "17"]
    phones = [*(f"({n})" for n in range(60)), "+1 7", "n/a"]
    birth_dates = [date(1970, 1, 1), date(1990, 5, 5)]
    days = [midnight.date() for midnight in _MIDNIGHTS]
    keys = (_MEMBERS, range(8), range(4))
    pairs = generate_rows(
        60, _MEMBERS, _MEMBERS, _ARRIVALS, [True, False], non_null=[0, 1, 2]
    )
    tables = {
        "trips": trips + [(*row[:-1], rng.choice(_ARRIVALS)) for row in trips[:40]],
        "trip_lines": _generate_trip_lines(rng),
        "stations": generate_rows(24, *station_choices),
        "station_exports": [
            *exports,
            *((day, "8", "Steady", None, 12) for day in export_dates),
            *(
                (day, "9", "Away", "1", None)
                for day in export_dates
                if day != export_dates[2]
            ),
            *([(date(2018, 1, 9), None, "Keyless", "1", 5)] if seed % 2 else []),
        ],
        "regions": [(1, "🚲"), (1, "Ａ"), *generate_rows(6, [2, 3, -4, 8], TEXTS)],
        "bike_trips_daily": generate_rows(30, days, [0, 5, 7], ["a", "A", "b", ""]),
        "load_signals": generate_rows(24, _SIGNALS, _ARRIVALS, non_null=[0, 1]),
        "dw_members": generate_rows(
            50,
            range(1, 40),
            _MEMBER_NAMES,
            emails,
            phones,
            birth_dates,
            [*range(44), None],
        ),
        "dw_member_history": generate_rows(
            160,
            _MEMBERS,
            range(5),
            range(2),
            _PERIOD_BOUNDS,
            _PERIOD_BOUNDS,
            sources,
            _BATCHES,
        ),
        "dw_charges": generate_rows(
            200, ids, *keys, range(200), _PERIOD_BOUNDS, [-50, 100], sources, _BATCHES
        ),
        "member_reviews": [(review_id, *pair) for review_id, pair in enumerate(pairs)],
    }
    for table, rows in tables.items():
        write_table(folder, table, rows)


def write_table(folder: Path, table: str, rows: Sequence[tuple]) -> None:
    """Write one source table from tuples whose values are in schema order."""
    fields = [field.split() for field in SCHEMAS[table].split(",")]
    columns = {
        name: pa.array([row[index] for row in rows], _ARROW_TYPES[data_type])
        for index, (name, data_type) in enumerate(fields)
    }
    pq.write_table(pa.table(columns), folder / f"{table}.parquet")


def _generate_trip_lines(rng: random.Random) -> list[tuple]:
    def build_line(overrides: dict[int, str]) -> str:
        return ",".join(
            overrides.get(index, rng.choice(values))
            for index, values in enumerate(_GOOD_FIELDS)
        )

    malformed_lines = [
        build_line({index: text})
        for index, texts in enumerate(_BAD_FIELDS)
        for text in texts
    ]
    files = {
        "trips/20180101/0.csv": [",,,,", '5,,,"two\nlines + 100%",'],
        "trips/20180101/a b+c%20=.csv": [],
        "trips/20180102/0.csv": [
            *malformed_lines,
            "",
            "1,2",
            "trip_id,start_date,station,name,duration_sec",
        ],
        "trips/20180102/1.csv": ["\ufeff1,,,,"],
        "trips/20180102/redo/0.csv": [],
        "trips/20180104/_0.csv": [],
        "loose.csv": [],
    }
    return [
        (path, line_number, line)
        for path, lines in files.items()
        for line_number, line in enumerate(
            [*lines, *(build_line({}) for _ in range(12))], 1
        )
    ]
