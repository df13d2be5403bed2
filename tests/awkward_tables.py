"""Small edge-case tables containing the dirtiest data that the inputs allow. All rows are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_STRING_LIST = pa.list_(pa.string())
_LINE_FIELDS = {
    "member_id": pa.int64(),
    "purchase_date": pa.date32(),
    "item": pa.string(),
    **dict.fromkeys(["cal_year", "cal_month", "cal_day", "day_of_week"], pa.int32()),
}
SCHEMAS = {
    "purchase_lines": _LINE_FIELDS,
    "web_purchase_lines": _LINE_FIELDS,
    "purchase_feed": {
        "file_id": pa.int64(),
        "arrived_at": pa.timestamp("us"),
        **_LINE_FIELDS,
    },
    "purchase_csv": {
        "file_id": pa.int64(),
        "line_no": pa.int64(),
        "line_text": pa.string(),
    },
    "cart_requests": {
        "request_id": pa.int64(),
        "purchased_items": _STRING_LIST,
        "top_n": pa.int32(),
    },
    "store_sections": {
        "layout_id": pa.int64(),
        "section_name": pa.string(),
        "item_names": _STRING_LIST,
    },
    "category_rules": {
        "rule_order": pa.int64(),
        "category": pa.string(),
        "item_names": _STRING_LIST,
    },
    "promotion_rules": {
        "rule_order": pa.int64(),
        "promotion": pa.string(),
        "on_day": pa.int32(),
        "on_month": pa.int32(),
        "on_weekdays": pa.list_(pa.int32()),
    },
    "lineitem": {"l_orderkey": pa.int64(), "l_partkey": pa.int64()},
    "orders": {
        "o_orderkey": pa.int64(),
        "o_custkey": pa.int64(),
        "o_orderdate": pa.timestamp("us"),
    },
    "part": {"p_partkey": pa.int64(), "p_name": pa.string()},
}

ITEMS = [
    "oat milk",
    "Oat Milk",
    " oat milk",
    "oat  milk",
    "oat\tmilk ",
    "oat milk",
    "milk milk",
    "rye bread",
    "oat bread",
    "pâté",
    "pâté",
    "PÂTÉ rye",
    "a",
    "a,b",
    "b",
    "b,c",
    "c",
    "",
    "  ",
    "null",
    "season",
    "no.2 `pears`",
    "\U0001f350 pears",
    "ｐears",
    "oat rye milk bread pears a b c jam tea",
]
SKEWED_MEMBER_ID = 2**62

_CSV_HEADER = "Card,Date,Item,year,month,day,day_of_week"
# Deliberately malformed CSV lines.
_BAD_CSV_LINES = [
    "",
    "   ",
    ",,,,,,",
    "7",
    "** closed **",
    'guest,n/a,"a,b",2025,1,2,3,extra',
    '"8","2025-01-02","",1,2,3,4',
    "9.0,2025-02-30,a,12.0,+3,-4,007",
    " 9,2025-1-2, a ,2147483648,1 ,x,",
    "99999999999999999999,21-07-2025,b",
    '9,2024-02-29,"6"" sub",1,1,1,1',
    "#9,0000-01-01,back\\slash,1,1,1,1",
    "9,2025-01-02T10:00,null,1,1,1,1",
    "٩,٢025-01-02,NULL,1,1,1,1",
    _CSV_HEADER,
]


def write_table(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the named table's schema."""
    schema = pa.schema(SCHEMAS[table_name])
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with nulls, duplicate rows, near-identical names and a skewed member with a third of the lines."""
    rng = random.Random(seed)
    feed = []
    for line in _lines(rng, 60, date(2025, 12, 20), 40):
        delay = timedelta(rng.choice([0, 0, 0, 1, 7, 8, 400, -1]))
        arrived_at = datetime.combine(
            (line[1] or date(2026, 1, 1)) + delay, rng.choice([time.min, time.max])
        )
        feed.append((rng.randrange(6), arrived_at, *line))
    feed += [
        (-3, datetime(2026, 2, 1), *row[2:]) for row in reversed(feed) if row[0] == 2
    ]
    history = _lines(rng, 160, date(2024, 1, 1), 731) + [
        (1, date(1969, 12, 31), "a", 69, 31, 12, 0),
        (None,) * 7,
    ]
    history += [(*row[2:4], "c", *row[5:]) for row in feed[:12]] + [
        (77, date(2025, 3, 3), None, 2025, 3, 3, 2)
    ]
    # Add enough one-time shoppers that a single member cannot make every subsequence of their history frequent.
    for member_id in range(100, 320):
        day = date(2024, 1, 1) + timedelta(rng.randrange(731))
        history.append(
            (
                member_id,
                day,
                rng.choice(ITEMS),
                day.year,
                day.month,
                day.day,
                day.weekday(),
            )
        )
    csv_lines = [
        _CSV_HEADER,
        *_BAD_CSV_LINES,
        *map(_format_csv_line, _lines(rng, 40, date(2025, 1, 1), 365)),
    ]
    carts = [
        None,
        [],
        [None],
        ["unsold"],
        ITEMS,
        ITEMS[1:],
        ["  "],
        ["a", "a", None, "unsold"],
    ]
    carts += [rng.sample(ITEMS, rng.randint(1, 4)) for _ in range(24)]
    requests = [
        (request_id, cart, [None, 1, 3, 100, 0, -2, 2][request_id % 7])
        for request_id, cart in enumerate(carts, 3)
    ]
    sections = [
        (rng.randrange(4), rng.choice(["Front", "front", "Back", None]), cart)
        for cart in carts
    ]
    return {
        "purchase_lines": history,
        "web_purchase_lines": history,
        "purchase_feed": feed,
        "purchase_csv": [
            (5, line_no, text) for line_no, text in enumerate(csv_lines, 1)
        ]
        + [(2, 4, "3,,b"), (9, 1, "Only,Head")],
        "cart_requests": requests + requests[4:12],
        "store_sections": sections + sections[:9] + [(9, None, None)],
        "category_rules": [
            (30, "Dairy", ["oat milk", "milk milk", "milk milk", None, "rye bread"]),
            (-1, "Bakery", ["rye bread", "oat bread", "never sold"]),
            (7, "Deli", ["pâté", "", "a,b", "OAT MILK"]),
            (8, "Empty", []),
            (9, "Dairy", ["b"]),
        ],
        "promotion_rules": [
            (1, "Never", None, None, []),
            (2, "Impossible", 32, 0, None),
            (5, "Sundays", None, None, [1, None, 9]),
            (4, "March", None, 3, None),
            (6, "March", 15, None, [2, 3, 4, 5]),
        ],
        "lineitem": [
            (rng.randrange(42), rng.choice([None, *range(10)])) for _ in range(120)
        ],
        "orders": [
            (order_key, rng.choice([None, *range(15)]), _random_order_time(rng))
            for order_key in range(40)
        ],
        "part": list(enumerate([None, "a", *ITEMS[9:16]])),
    }


def _lines(
    rng: random.Random, n_visits: int, start_date: date, n_days: int
) -> list[tuple]:
    rows = []
    for _ in range(n_visits):
        member_id = (
            SKEWED_MEMBER_ID
            if rng.random() < 1 / 3
            else rng.choice([None, -5, *range(30)])
        )
        day = start_date + timedelta(rng.randrange(n_days))
        preferred_items = random.Random(str(member_id)).sample(ITEMS, 5)
        for item in rng.choices(preferred_items, k=rng.randint(1, 5)):
            values = (
                day,
                item,
                day.year,
                day.month,
                day.day,
                rng.choice([day.weekday(), day.isoweekday() % 7 + 1]),
            )
            rows += [
                (
                    member_id,
                    *(None if rng.random() < 0.04 else value for value in values),
                )
            ] * rng.choice([1, 1, 3])
    return rows


def _format_csv_line(line: tuple) -> str:
    return ",".join(
        "" if value is None else f'"{value}"' if "," in str(value) else str(value)
        for value in line
    )


def _random_order_time(rng: random.Random) -> datetime | None:
    return rng.choice(
        [None, datetime(2025, 1, 1), datetime(2025, 1, 1, 23, 59), datetime(2025, 1, 2)]
    )
