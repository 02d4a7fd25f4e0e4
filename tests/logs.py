"""Event logs for the tests. All rows are synthetic, including the deliberately corrupt ones."""

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillscope.schema import LATE_EVENTS_SCHEMA, SHOP_EVENTS_SCHEMA

START = datetime(2020, 1, 1)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "acme",
    "Acme",
    " acme ",
    "null",
    "a,b",
    'the "best"',
    '"',
    '""',
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "return\r",
    "#1",
    "caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "cafe\N{COMBINING ACUTE ACCENT}",
    "\N{FULLWIDTH LATIN SMALL LETTER Z}",
    "\N{SHOPPING TROLLEY}",
    "x" * 5000,
]


def event(time=0, kind="view", user=1, product=1, price=10.0, session="s", **overrides):
    """Build a raw event row. ``time`` is a string, a datetime, or seconds since 2020-01-01."""
    if isinstance(time, int):
        time = START + timedelta(seconds=time)
    return {
        "event_time": f"{time} UTC" if isinstance(time, datetime) else time,
        "event_type": kind,
        "user_id": user,
        "product_id": product,
        "price": price,
        "user_session": session,
        "log_file": "export.csv",
        **overrides,
    }


def write_rows(path, rows, schema=SHOP_EVENTS_SCHEMA):
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)


def write_tables(tables_dir, rows, late_rows=()):
    write_rows(tables_dir / "shop_events.parquet", rows)
    write_rows(tables_dir / "late_events.parquet", late_rows, LATE_EVENTS_SCHEMA)
    return str(tables_dir)


def generate_edge_case_log(seed, size=2500):
    """Generate events with low-cardinality keys and times, so ties and boundary cases are common."""
    rng = random.Random(seed)
    base_times = [
        datetime(1969, 12, 31, 23, 30),
        datetime(2019, 10, 31, 23, 30),
        datetime(2019, 11, 3, 1, 0),  # Occurs twice when DST ends in New York
        datetime(2019, 12, 31, 23, 59, 59),
        datetime(2020, 2, 28, 12, 10),
        datetime(2020, 3, 8, 1, 30),  # 30 minutes before DST skips an hour in New York
        datetime(2020, 3, 31, 23, 0),
        *(datetime(2020, 1, day, 9) for day in (5, 6, 7, 8, 11, 12, 13, 14, 19)),
    ]
    offsets = [
        0,
        0,
        1,
        59,
        60,
        899,
        1799,
        1800,
        1801,
        3600,
        3601,
        5401,
        86399,
        86400,
        86401,
    ]
    invalid_times = [
        None,
        "",
        "soon",
        "2020-02-30 10:00:00",
        "2020-01-05T09:00:00Z",
        "2020-01-05",
    ]
    event_types = ["view", "cart", "purchase"] * 4 + [
        "remove_from_cart",
        "View",
        "purchase ",
        "",
        None,
    ]
    prices = [0.1, 0.2, 0.3, 0.3, 1.005, 19.994, 19.99, 0.0, -5.0, 0.004, None]
    prices += [float("nan"), float("inf"), 1e17]
    categories = [None, "", "a", "a.b", "a.b.c", "a..c", "a.", ".", "A.b", "a.b "]

    def generate_row():
        time = rng.choice(base_times) + timedelta(seconds=rng.choice(offsets))
        suffix = rng.choice([" UTC", " UTC", "", ".987 UTC", " +08:00"])
        return event(
            rng.choice(invalid_times) if rng.random() < 0.05 else f"{time}{suffix}",
            rng.choice(event_types),
            user=rng.choice([None, -1, 0, 1, 1, 1, 2**62, rng.randrange(60)]),
            product=rng.choice(
                [None, -1, 0, 1, 1, rng.randrange(8), rng.randrange(400)]
            ),
            price=rng.choice(prices),
            session=rng.choice(
                [None, "", "hot", "hot", str(rng.randrange(9)), str(rng.random())]
            ),
            brand=rng.choice([None, None, *EDGE_CASE_TEXTS]),
            category_code=rng.choice(categories),
            category_id=rng.choice([None, 7]),
            log_file=rng.choice(["a.csv", "b/c d.csv", ""]),
        )

    rows = [generate_row() for _ in range(size)]
    rows += [
        {**duplicate, "log_file": "a.csv"}
        for duplicate in rng.choices(rows[:50], k=150)
    ]
    for user, time, count in [(70, 0, 30), (71, 0, 29), (None, 0, 40), (72, None, 40)]:
        rows += [event(time, user=user, session=None, log_file="a.csv")] * count
    rows.append(event(datetime(2020, 4, 20), None, user=70, log_file="a.csv"))
    rows.append(event(datetime(2020, 4, 21), "purchase", price=None, log_file="a.csv"))
    rng.shuffle(rows)
    return rows


def generate_edge_case_late_events(existing_rows, seed):
    """Generate a late-arriving batch of existing, new and redelivered events.

    Arrival times cover the one-week lateness boundary, and some precede the event time.
    """
    rng = random.Random(seed)
    events = existing_rows[:80] + generate_edge_case_log(seed, size=120)
    week = timedelta(hours=168)
    delays = [
        timedelta(hours=1),
        week,
        week + timedelta(microseconds=1),
        timedelta(days=-40),
    ]

    def generate_received_at(row):
        try:
            return datetime.fromisoformat(row["event_time"][:19]) + rng.choice(delays)
        except (TypeError, ValueError):
            return START

    return [
        {**row, "received_at": generate_received_at(row)}
        for row in rng.choices(events, k=700)
    ]
