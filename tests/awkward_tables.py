"""Small edge-case tables. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from centwise.sources.catalog import DECLARED_TABLES

START = datetime(2025, 3, 8, tzinfo=timezone.utc)
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1
MAX_TOTAL = "99999999999999.99"
MAX_WEIGHT = "999999999999.9999"
BUSY_GROUP = 100
COPIES_GROUP = 101
UNLISTED_GROUP = 999

# group_no: (total, weights)
EDGE_CASE_GROUPS = {
    1: ("100.00", ["1", "1", "1"]),
    2: ("-100.00", ["1", "1", "1"]),
    3: ("0.01", ["1", "1"]),
    4: ("0.01", ["49.9995", "50.0005"]),
    5: ("0.01", ["49.9994", "50.0006"]),
    6: ("0.05", ["1"] * 10),
    7: ("0.00", ["1", "2"]),
    8: (None, ["1", None]),
    9: ("5.00", [None, None]),
    10: ("5.00", ["0", "0", None]),
    11: ("5.00", ["2.5", "-2.5", None]),
    12: ("10.00", ["-1", "-1", "-1"]),
    13: ("10.00", ["7", "-7", "3", None, "0"]),
    14: (MAX_TOTAL, [MAX_WEIGHT, "-999999999999.9998"]),
    15: (MAX_TOTAL, [MAX_WEIGHT, MAX_WEIGHT, "999999999999.9997", "0.0001"]),
    16: ("-" + MAX_TOTAL, ["3", "3", "1"]),
    17: ("5.35", ["1", "1"]),
    18: ("7.00", ["0.0001"]),
    19: ("9.99", []),
    20: (None, []),
    21: ("100.00", ["1000", "100", "10", "1", "1", "1", "1", "1"]),
    22: ("12345678.91", ["-" + MAX_WEIGHT, "999999999999.9992"]),
    LONG_MIN: ("1.00", ["1", "2"]),
    LONG_MAX: ("2.00", ["1", "2"]),
}

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  outer spaces  ",
    "null",
    "NULL",
    "\\N",
    "language",
    "#hash",
    "a,b",
    '"',
    '""',
    'say "hi"',
    "back\\slash\\",
    '\\"',
    "tab\there",
    "line\nfeed\n",
    "\n",
    "carriage\rreturn",
    "both\r\nends",
    "﻿mark",
    "café 語 \U0001f701",
    "long " * 3000,
]

EDGE_CASE_INTEGERS = [
    "+7",
    "007",
    " 7  ",
    "-0",
    "7.0",
    "7x",
    "7 7",
    "\t7",
    "7\n",
    "+",
    "٧",
]
EDGE_CASE_INTEGERS += [
    str(LONG_MAX),
    str(LONG_MAX + 1),
    str(LONG_MIN),
    "0" * 40 + "5",
    "9" * 40,
]
EDGE_CASE_DECIMALS = [
    "1.23455",
    "-1.23455",
    "1.23454999",
    "1.230000",
    "+0.005",
    "-0.00001",
    "1,5",
]
EDGE_CASE_DECIMALS += [
    "999999999999.99994",
    "999999999999.99995",
    "99999999999999.995",
    "NaN",
    "1.2.3",
]
EDGE_CASE_DECIMALS += ["0." + "3" * 60, "0" * 50 + "1.5", " 2.50 ", "5 kg"]
EDGE_CASE_TIMESTAMPS = [
    "2025-03-09T02:30:00",
    "2025-03-10T06:17:05Z",
    " 2025-03-10T06:17:05+05:30 ",
    "2025-03-10T06:17:05-11:00",
    "2024-02-29T23:59:59+00:00",
    "2025-02-29T00:00:00+00:00",
    "2025-03-10T24:00:00Z",
    "2025-03-10T06:17:60Z",
    "2025-13-10T06:17:05Z",
    "2025-03-10T06:17:05+25:00",
    "1969-12-31T23:59:59Z",
    "10/03/2025",
    "2025",
    "now",
]

EDGE_CASE_LINES = [
    None,
    "",
    "?!... --",
    "  Hello,   WORLD!  hello\tworld well-known\r",
    "naïve café café Straße STRASSE",
    "Kelvin İstanbul ΟΔΟΣ Σ",
    "no break em\u0085next line\u001cseparator​zero",
    "one\ntwo\r\nthree\rfour",
    "\U0001f642\U0001f642 smile \U00010400 漢字 ٣ ² A1 42",
]

_OTHER_SCHEMAS = {
    "orders": pa.schema({"o_orderkey": pa.int64(), "o_totalprice": pa.float64()}),
    "lineitem": pa.schema(
        {
            "l_orderkey": pa.int64(),
            "l_partkey": pa.int64(),
            "l_linenumber": pa.int32(),
            "l_extendedprice": pa.float64(),
        }
    ),
    "documents": pa.schema({"doc_id": pa.int64(), "text": pa.string()}),
}


def to_decimal(text):
    return None if text is None else Decimal(text)


def awkward_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    events = _generate_events(rng)
    return {
        "weighted_events": events,
        "group_totals": [
            *[
                (group, to_decimal(total))
                for group, (total, _) in EDGE_CASE_GROUPS.items()
            ],
            (BUSY_GROUP, Decimal("17.77")),
            (COPIES_GROUP, Decimal("-1000.00")),
        ],
        "event_corrections": _generate_corrections(rng, events),
        "group_revisions": [
            (3, 1, Decimal("100.00")),
            (1, 1, Decimal("1.00")),
            (2, 2, None),
            (4, 8, Decimal("8.00")),
            (4, 8, Decimal("8.00")),
            (5, 20, None),
            (6, UNLISTED_GROUP, Decimal("9.00")),
            (7, 12345, None),
        ],
        "event_csv_rows": _generate_event_csv_rows(rng),
        "group_csv_rows": _generate_group_csv_rows(),
        "employees": _generate_employees(rng),
        "bonus_rates": [
            ("sales", Decimal("10.00")),
            ("Sales ", Decimal("99.00")),
            ("interns", Decimal("0.00")),
            ("Étude", Decimal("-2.50")),
            ("default", Decimal("3.33")),
        ],
        "languages": [
            (text, rng.choice([0, -1, 5, LONG_MAX])) for text in EDGE_CASE_TEXTS * 2
        ]
        + [("least", LONG_MIN)]
        + [("copy", 5)] * 30,
        "text_lines": _generate_lines(rng),
        "documents": list(enumerate(EDGE_CASE_LINES * 2 + EDGE_CASE_TEXTS)),
        "orders": list(
            enumerate([100.0, 2.675, 1.005, math.nan, math.inf, 1e14, None, -0.1])
        ),
        "lineitem": [
            (
                rng.choice([0, 0, 0, 0, *range(10)]),
                rng.choice([None, 1, 2]),
                rng.choice([None, 1, 2]),
                rng.choice([1.0, 1.0, 0.00005, 33.33335, -2.0, 1e12, math.nan, None]),
            )
            for _ in range(150)
        ],
    }


def write_tables(tables: dict[str, list[tuple]], output_dir) -> str:
    """Write each table as a directory of three Parquet files so that multiple tasks read it."""
    for name, rows in tables.items():
        schema = _OTHER_SCHEMAS.get(name) or to_arrow_schema(DECLARED_TABLES[name])
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            records = [
                dict(zip(schema.names, row, strict=True)) for row in rows[part::3]
            ]
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            pq.write_table(pa.Table.from_pylist(records, schema), path)
    return str(output_dir)


def _random_timestamp(rng):
    edge_cases = [
        None,
        START,
        START - timedelta(microseconds=1),
        START.replace(year=1969, microsecond=5),
    ]
    typical_timestamp = START + timedelta(seconds=rng.randrange(3 * 86400))
    return rng.choice(edge_cases) if rng.random() < 0.2 else typical_timestamp


def _random_batch_no(rng):
    return rng.choice([-1, 2, 2, 10])


def _generate_events(rng):
    group_weights = [
        (group, weight)
        for group, (_, weights) in EDGE_CASE_GROUPS.items()
        for weight in weights
    ]
    group_weights += [(None, "1")] * 30 + [
        (UNLISTED_GROUP, "2"),
        (UNLISTED_GROUP, None),
    ]
    for _ in range(1200):
        typical_weight = f"{rng.randrange(1, 10**6)}E-4"
        group_weights.append(
            (
                BUSY_GROUP,
                rng.choice(
                    [
                        typical_weight,
                        typical_weight,
                        typical_weight,
                        "100",
                        "-3",
                        "0",
                        None,
                    ]
                ),
            )
        )
    events = [
        (
            event_id,
            _random_timestamp(rng),
            group,
            to_decimal(weight),
            _random_batch_no(rng),
        )
        for event_id, (group, weight) in enumerate(group_weights, start=-20)
    ]
    for event_id, event_time, group, weight, _ in rng.sample(events[100:], 60):
        redelivered_weight = rng.choice([weight, weight, Decimal(100), None])
        events.append(
            (
                event_id,
                event_time,
                rng.choice([group, None]),
                redelivered_weight,
                _random_batch_no(rng),
            )
        )
    events += [
        (LONG_MAX, None, COPIES_GROUP, Decimal(3), _random_batch_no(rng))
        for _ in range(700)
    ]
    events += [(LONG_MIN, START, 1, Decimal(2), 2)] * 3
    rng.shuffle(events)
    return events


def _generate_corrections(rng, events):
    unchanged = [event[:4] for event in rng.sample(events, 6)]
    updates = [
        (event_id, _random_timestamp(rng), rng.choice([1, 19, None]), Decimal(4))
        for event_id in range(-3, 4)
    ]
    upserts = [
        (5000, START, 3, None),
        (5000, None, 4, Decimal(1)),
        (LONG_MIN, START, 1, Decimal(2)),
    ]
    corrections = [
        (index, *row) for index, row in enumerate(unchanged + updates + upserts)
    ]
    return rng.sample(corrections * 2, 2 * len(corrections))


def _generate_event_csv_rows(rng):
    def generate_valid_row():
        event_time = f"2025-03-10T{rng.randrange(24):02}:00:00+00:00"
        return [
            str(rng.randrange(50)),
            event_time,
            rng.choice("77712"),
            f"{rng.randrange(1, 9)}.5",
        ]

    rows = [generate_valid_row() for _ in range(40)] + [
        ["id", "event_time", "group_no", "weight"],
        [None] * 4,
    ]
    for column_index, edge_cases in enumerate(
        [
            EDGE_CASE_INTEGERS,
            EDGE_CASE_TIMESTAMPS,
            EDGE_CASE_INTEGERS,
            EDGE_CASE_DECIMALS,
        ]
    ):
        for text in [*edge_cases, *EDGE_CASE_TEXTS, None]:
            rows.append(generate_valid_row())
            rows[-1][column_index] = text
    return [(3 * index - 10, *row) for index, row in enumerate(rows)]


def _generate_group_csv_rows():
    rows = [
        ("2", "n/a"),
        ("2", "5.00"),
        ("1", "10"),
        ("1", "10.00"),
        ("group_no", "total_value"),
    ]
    rows += [(text, "77.77") for text in [*EDGE_CASE_INTEGERS, *EDGE_CASE_TEXTS, None]]
    rows += [
        (str(group), text)
        for group, text in enumerate(EDGE_CASE_DECIMALS + EDGE_CASE_TEXTS, start=50)
    ]
    return [(2 * index, *row) for index, row in enumerate(rows)]


def _generate_employees(rng):
    depts = (
        ["sales"] * 6
        + [None] * 5
        + ["Sales ", " SALES", "interns", "default", " Default", ""]
    )
    depts += ["Étude", "étude"]
    salaries = [
        None,
        "0",
        "0.01",
        "0.70",
        "99.60",
        "8450",
        "13500",
        "12500",
        "-12500",
        "1.25",
    ]
    salaries += [MAX_TOTAL]
    names = [None, *EDGE_CASE_TEXTS]
    return [
        (
            2 * index,
            rng.choice(names),
            rng.choice(depts),
            to_decimal(rng.choice(salaries)),
        )
        for index in range(400)
    ]


def _generate_lines(rng):
    texts = EDGE_CASE_LINES * 3 + EDGE_CASE_TEXTS + ["status ok"] * 40
    lines = [(_random_batch_no(rng), _random_timestamp(rng), text) for text in texts]
    batches_without_words = [(-5, START, "..."), (3, None, None)]
    return [(index, *line) for index, line in enumerate(lines + batches_without_words)]
