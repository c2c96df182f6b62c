"""A small shop dataset consisting mostly of edge cases. All values, including the corrupt ones, are synthetic."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank.ingest.raw_load import EVENTS_FILE, PRODUCTS_FILE, USERS_FILE
from shelfrank.sources.shop import SCHEMAS

TICK = timedelta(microseconds=1)
HOT_USER = 1
USERS = [HOT_USER, 2, 3, 4, 5, 6, 7, -8, 2**40, 2**63 - 1]
PRODUCTS = [*range(1, 16), -3, 2**33]

_INFINITY = float("inf")
_TEXTS = [
    "Books",
    "books",
    " Books",
    "",
    "\u00c9criture",
    "E\u0301criture",
    "\uffff",
    "\U0001f642",
    None,
]
_NAMES = [
    'a "b", c',
    "back\\slash\\",
    "two\nlines",
    "cr\r\nlf",
    "\r",
    " pad ",
    "#1",
    '"',
    '""',
    "",
    None,
    "x" * 5000,
]
_DATES = [
    "2023-02-28",
    "2023-02-30",
    "2023-2-3",
    " 2023-02-28",
    "2023-02-28\n",
    "0000-01-01",
    "0001-01-01",
    "",
    None,
]
_NUMBERS = [
    2.345,
    -2.345,
    1.005,
    9.95,
    9.94,
    0.0,
    1.0,
    99999999.995,
    1e300,
    _INFINITY,
    float("nan"),
    None,
]
_EVENT_TYPES = [
    *["view", "click", "add_to_cart", "purchase"] * 3,
    "remove_from_cart",
    "wishlist",
    "Click",
    "",
    None,
]

# The jobs' time window boundaries, the Unix epoch, and times in the DST overlap and gap of the test session's time zone.
_BASE_TIMESTAMPS = [
    *(datetime(2024, 1, day) for day in (1, 10, 17, 24, 24, 30, 30, 31, 31)),
    datetime(1970, 1, 1),
    datetime(2023, 10, 29, 2, 30),
    datetime(2024, 3, 31, 2, 30),
]
_TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 20, 60, 90, 1800, 3600, 7200, -60, -30, -1800)
]
_DELAYS = [timedelta(hours=hours) for hours in (0, 0, 0, 0.5, 1, -1, 30, 48, 240)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,2)": pa.decimal128(10, 2),
    "array<float>": pa.list_(pa.float32()),
    "array<bigint>": pa.list_(pa.int64()),
    "struct<factors:int,regularization:double,iterations:int>": pa.struct(
        {
            "factors": pa.int32(),
            "regularization": pa.float64(),
            "iterations": pa.int32(),
        }
    ),
}


def write_rows(path: Path, table_name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the schema of the named shop table."""
    columns = (column.split(" ") for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each shop table as a Parquet file in `data_dir` and return the directory path."""
    for name, rows in tables.items():
        write_rows(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = _RandomDataGenerator(seed)
    choice = rng.choice
    return {
        "shop_events": rng.with_repeats(
            [rng.event(event_id) for event_id in range(-5, 700)]
        ),
        "shop_users": [
            (
                user,
                name,
                choice([30, -1, 2**31, None]),
                "F",
                choice(_TEXTS),
                choice(_DATES),
                choice([True, False, None]),
            )
            for user, name in zip([*USERS, 50, 51], _NAMES)
        ],
        "shop_products": [
            (
                product,
                choice(_TEXTS),
                choice(_NAMES),
                *rng.sample(_NUMBERS, 2),
                choice([5, 0, 2**31, None]),
                choice(_DATES),
            )
            for product in PRODUCTS
        ],
        "shop_orders": rng.with_repeats(
            [rng.order(order_id) for order_id in range(300)]
        ),
        "marketing": [
            (choice(_TEXTS), choice(["Mail", None]), choice([0.1, 0.5, *_NUMBERS]))
            for _ in range(60)
        ],
        "export_lines": [
            (3 * n, file, line) for n, (file, line) in enumerate(rng.delivery())
        ],
        "feature_history": rng.with_repeats(rng.feature_rows()),
        "training_runs": _runs(),
        "model_users": [
            (user, run, rng.vector(), rng.seen())
            for run in "abc"
            for user in [HOT_USER, *rng.sample(USERS[1:], 6)]
        ],
        "model_products": [
            (run, code, product, rng.vector())
            for run in "abz"
            for code, product in enumerate(rng.sample([*PRODUCTS, 99, None, None], 18))
        ],
        "reco_requests": [
            (n, rng.user() or 77, rng.time() or _BASE_TIMESTAMPS[0])
            for n in rng.sample(range(900), 300)
        ],
    }


def _runs() -> list[tuple]:
    """Return training runs in which run b is the one served.

    Run b ties with run a on start time, and all newer runs are unfinished or belong to another experiment.
    """
    start = datetime(2024, 1, 1)
    later = datetime(2024, 1, 2)
    return [
        ("a", "als", "FINISHED", start, later, (64, 0.1, 20), 0.1),
        ("b", "als", "FINISHED", start, None, None, None),
        ("c", "als", "FAILED", later, later, (64, None, 20), None),
        ("d", "ALS", "FINISHED", later, later, (16, 1.0, None), 0.2),
        ("e", "als", "finished", later, later, None, None),
    ]


class _RandomDataGenerator(random.Random):
    def user(self) -> int | None:
        return self.choice([*[HOT_USER] * 5, *USERS, 99, None])

    def product(self) -> int | None:
        return self.choice([*[1] * 8, *PRODUCTS[:-1], 99, None])

    def nudge(self) -> timedelta:
        return self.choice([0, 0, 0, 1, -1]) * TICK

    def time(self) -> datetime | None:
        timestamp = (
            self.choice(_BASE_TIMESTAMPS) + self.choice(_TIME_OFFSETS) + self.nudge()
        )
        return self.choices(
            [timestamp, datetime(1969, 12, 31, 23, 59), None], [30, 1, 1]
        )[0]

    def with_repeats(self, rows: list[tuple]) -> list[tuple]:
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 5)
        return self.sample(rows_with_duplicates, len(rows_with_duplicates))

    def event(self, event_id: int) -> tuple:
        event_time = self.time()
        sent_at = event_time or self.choice(_BASE_TIMESTAMPS)
        session = self.choice(["s1", "s2", "S1", "", None])
        device = self.choice(["phone", "tablet", None])
        received_at = sent_at + self.choice(_DELAYS) + self.nudge()
        return (
            event_id,
            self.user(),
            self.product(),
            self.choice(_EVENT_TYPES),
            event_time,
            session,
            device,
            received_at,
        )

    def order(self, order_id: int) -> tuple:
        user = self.user()
        product = self.product()
        quantity = self.choice([1, 3, 0, -1, None])
        return order_id, user, product, quantity, self.choice(_NUMBERS), self.time()

    def feature_rows(self) -> list[tuple]:
        boundaries = {
            base_time - timedelta(days=days)
            for base_time in _BASE_TIMESTAMPS
            for days in (0, 90)
        }
        snapshot_times = sorted(
            {
                boundary + offset * TICK
                for boundary in boundaries
                for offset in (-1, 0, 1)
            }
        )
        counts = [-1, 0, 1, 2, 3, 5, 6, 10, 11]
        return [
            (
                user,
                "X",
                *self.choices(counts, k=3),
                None,
                Decimal(self.randrange(12000)) / 100,
                snapshot_time,
            )
            for index, user in enumerate([*USERS, 99])
            for snapshot_time in [
                *self.sample(snapshot_times[: -1 - 4 * index], 5),
                snapshot_times[-1],
            ]
        ]

    def vector(self) -> list[float]:
        """Return a zero vector or one with four +/-1 entries, so dot products and cosines are exact and often tie."""
        if self.random() < 0.15:
            return [0.0] * 64
        return self.sample([*self.choices([-1.0, 1.0], k=4), 0.0, 0.0], 6) + [0.0] * 58

    def seen(self) -> list[int]:
        return self.choice(
            [
                [],
                [3, 3, 500],
                list(range(18)),
                self.sample(range(18), 12),
                self.sample(range(18), 4),
            ]
        )

    def delivery(self) -> list[tuple[str, str]]:
        choice = self.choice
        ids = [
            *map(str, range(1, 25)),
            "12.0",
            "007",
            '"5"',
            "1.5",
            "-1",
            "+1",
            " 1",
            "1e3",
            "١",
            str(2**63),
            "",
        ]
        times = [
            *["2024-01-31 10:00:00"] * 6,
            "2024-03-31 02:30:00",
            "2024-02-30 00:00:00",
            "2024-01-31 24:00:00",
        ]
        times += [
            "2024-01-31 23:59:60",
            "2024-01-31T10:00:00",
            "2024-01-31",
            "0001-01-01 00:00:00",
            "",
        ]
        texts = [
            *["plain"] * 12,
            '"a,b"',
            '"say ""hi"""',
            '""',
            '""""',
            " x ",
            '" y "',
            "\\",
            '"\\"',
            "#",
            "",
        ]
        texts += ['a"b', '"open']
        numbers = ["30", "-4", "30.0", "x", str(2**63), ""]
        flags = ["True", "FALSE", "yes", " true", ""]

        def generate_csv_lines(header: str, *fields: list[str]) -> list[str]:
            records = [
                ",".join(choice(values) for values in fields) for _ in range(150)
            ]
            return [
                header,
                *records[:75],
                "",
                header,
                "1,2",
                ",,,,,,",
                ",,,,,,,",
                " ",
                *records[70:],
            ]

        files = {
            EVENTS_FILE.file_name: generate_csv_lines(
                EVENTS_FILE.header, ids, ids, ids, texts, times, texts, texts
            ),
            USERS_FILE.file_name: generate_csv_lines(
                USERS_FILE.header, ids, texts, numbers, texts, texts, texts, flags
            ),
            PRODUCTS_FILE.file_name: [PRODUCTS_FILE.header],
            "transfer.log": ["1,2,3,4,5,6,7"],
        }
        return [(name, line) for name, content in files.items() for line in content]
