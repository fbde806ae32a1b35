"""Test data for a small sales warehouse with a high density of edge cases.

Values are drawn from small pools, so ties, duplicates, conflicts and overlaps are frequent, and
timestamps fall on or near the boundaries that the queries use. All content, including the
deliberately malformed text, is synthetic.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from histmart import sales
from histmart.queries.tables import SCHEMAS, table_path
from tests.samples import arrow_table, at, digest

HOT_KEY = 9_999_999_999
KEYS = [None, -5, 0, *range(1, 60)]

RUNS = [
    at("2026-03-03 06:00"),
    at("2026-03-08 02:30:00.25"),
    at("2026-04-01 00:00:30"),
    at("2026-04-01 14:30"),
    at("2027-03-08 02:29:00.25"),
]

# Cutoffs, reporting timestamps, midnights, and times in daylight saving gaps.
_INSTANTS = """
    2024-12-31T12:00 2025-01-31T12:00 2025-02-28T12:00 2025-03-02T06:00 2025-03-03T06:00
    2025-03-04T12:00 2025-03-09T02:30 2025-03-30T02:30 2025-06-30T12:00 2025-10-15T12:00
    2025-12-31T12:00 2026-02-28T12:00 2026-03-01T00:00 2026-03-01T06:00 2026-03-02T00:00
    2026-03-02T06:00 2026-03-02T12:00 2026-03-03T00:00
"""
_TIME_OFFSETS = [
    timedelta(seconds=n) for n in (0, 0, 0, -1e-6, 1e-6, 20, -60, -60.000001)
]

TEXTS = [None, "", " ", "NULL", "a", "A", "a ", "ü", "u\u0308", "\uff5e", "\U0001f4de"]
NOTES = [
    *TEXTS,
    '"',
    '""',
    'a;"b"',
    "\\",
    '\\"',
    "\\N",
    "\n",
    "\r",
    "x\r\ny",
    "#c",
    "\ufeffz",
]
EMAILS = [
    *(
        None,
        "",
        "NULL",
        "-777",
        "@x.example",
        "a@@x.example",
        "a b@x.example",
        "x@y.example\n",
    ),
    *(sales.PLACEHOLDER_EMAIL.upper(), " MÜLLER@x.example ", "müller@x.example"),
]

# Raw phone-check results mapped to their parsed numeric values.
PING_RESULTS = {
    "1": 1.0,
    "1.0": 1.0,
    "02": 2.0,
    "1e0": 1.0,
    "+.5": 0.5,
    "-3.": -3.0,
    "0": 0.0,
}
PING_RESULTS |= dict.fromkeys(
    [None, "", "n/a", "1,5", "1d", "NaN", " 1", "1\n", "1e999", "0x1p0"]
)
PING_DATES = [
    None,
    *(date(2026, 3, 2) - timedelta(days) for days in (-1, 30, 31, 90, 365, 366)),
]


def write_edge_case_tables(folder: Path, seed: int = 0) -> str:
    """Write all the tables that the queries read, and return their folder."""
    return write_tables(folder, _TableGenerator(seed).tables())


def write_tables(folder: Path, tables: dict[str, list]) -> str:
    """Write each table as Parquet; any table missing from ``tables`` is written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            arrow_table(tables.get(name, []), schema), table_path(str(folder), name)
        )
    return str(folder)


class _TableGenerator(random.Random):
    def tables(self) -> dict[str, list]:
        self.states = {key: self.few_states(key) for key in KEYS}
        self.states[HOT_KEY] = [self.state(HOT_KEY) for _ in range(30)]
        history = self.history()
        ping_timestamps = [_to_midnight(day) for day in PING_DATES]
        return {
            "source_snapshots": self.snapshots(),
            "entity_history": history,
            "fact_versions": [
                self.fact_row(row) for row in self.choices(history, k=600)
            ],
            "deleted_stage": self.choices(history, k=60),
            "dim_customer": self.customers(),
            "dim_address": self.members(TEXTS),
            "dim_phone": self.members(TEXTS),
            "dim_route": self.members(TEXTS),
            "dim_ping": self.members([None, 0.0, 1.0, 1.0, 2.0], ping_timestamps),
            "email_corrections": self.rows(
                500, self.key, self.few_emails, self.instant
            ),
            "events": self.events(),
            "orders": self.orders(),
        }

    def key(self) -> int | None:
        return HOT_KEY if self.random() < 0.4 else self.choice(KEYS)

    def instant(self) -> datetime:
        return at(self.choice(_INSTANTS.split())) + self.choice(_TIME_OFFSETS)

    def text(self) -> str | None:
        return self.choice(TEXTS)

    def flag(self) -> int | None:
        return self.choice([0, 0, 1, 1, None])

    def email(self) -> str | None:
        return self.choice(
            [self.choice(EMAILS), f"info@firm{self.randrange(90)}.example"]
        )

    def few_emails(self) -> str | None:
        return self.choice(EMAILS[:3])

    def rows(self, count: int, *column_generators) -> list[tuple]:
        return [
            tuple(generate() for generate in column_generators) for _ in range(count)
        ]

    def customers(self) -> list[tuple]:
        return [
            (key, self.email()) for key in self.sample([HOT_KEY, *KEYS[1:], 99], 50)
        ]

    def members(self, *pools: list) -> list[tuple]:
        return [(n, *map(self.choice, pools)) for n in self.sample(range(1, 16), 12)]

    def state(self, key: int | None) -> dict:
        text_columns = ("status", "route_category", "phone_type", "address_class")
        return {
            "entity_id": key,
            "email": self.email(),
            "ping_result": self.choice(list(PING_RESULTS)),
            "ping_date": self.choice(PING_DATES),
            **{name: self.text() for name in text_columns},
            **{name: self.flag() for name in sales.FLAGS},
        }

    def few_states(self, key: int | None) -> list[dict]:
        """Generate states for a key, including a single-column change and a row hash collision."""
        base, other = self.state(key), self.state(key)
        column = self.choice(sales.HISTORY.attributes)
        base |= {"is_marketable": 1, "is_blacklisted": 0, "status": None}
        return [base] * 3 + [
            base | {column: other[column]},
            base | {"status": "NULL"},
            other,
        ]

    def snapshots(self) -> list[dict]:
        delays = [timedelta(minutes=n) for n in (-30, -10, -10, 0, 0, 1e-6, 9000)]
        return [
            self.choice(self.states[key])
            | {
                name: self.choice(NOTES)
                for name in ("company_name", "postal_code", "note")
            }
            | {"run_ts": run, "landed_at": run + self.choice(delays)}
            for run in RUNS
            for key in [*KEYS, *[HOT_KEY] * 25]
            for _ in range(self.choice([0, 1, 1, 1, 2]))
        ]

    def history(self) -> list[dict]:
        versions = {}
        for _ in range(750):
            raw = self.choice(self.states[self.key()])
            if raw["entity_id"] in KEYS[30:] and self.random() < 0.7:
                continue
            version_key = {
                "entity_id": raw["entity_id"],
                "valid_from": self.instant(),
                "row_hash": digest(*map(raw.get, sales.HISTORY.tracked)),
            }
            stored_values = {
                "ping_result": PING_RESULTS[raw["ping_result"]],
                "ping_date": _to_midnight(raw["ping_date"]),
                "valid_to": self.choice([None, self.instant(), self.instant()]),
            }
            versions[tuple(version_key.values())] = raw | version_key | stored_values
        return [*versions.values(), *self.choices(list(versions.values()), k=60)]

    def fact_row(self, version: dict) -> dict:
        overrides = [{}] * 6 + [
            {"valid_to": None},
            {"is_customer": self.flag()},
            {"entity_id": None},
        ]
        dim_ids = {
            lookup.id_column: self.choice([None] * 5 + [*range(17)])
            for lookup in sales.LOOKUPS
        }
        date_keys = {
            "valid_from_id": int(f"{version['valid_from']:%Y%m%d}"),
            "valid_to_id": self.choice([None, 19990101, 20260301, 20260302]),
        }
        return (
            version
            | self.choice([*overrides, {"valid_from": self.instant()}])
            | dim_ids
            | date_keys
        )

    def events(self) -> list[tuple]:
        days = [
            at("2025-03-09 02:30") + timedelta(days) for days in (0, 1, 2, 4, 5, 16, 18)
        ]
        timestamps = [None, *(day + offset for day in days for offset in _TIME_OFFSETS)]
        values = [None, 0.0, 0.001, 5.0, 6.55, 99.99, 100.0, 9_999_999.5, -1234.125]
        pools = [range(50), timestamps, [None, 1, 2, 3], TEXTS[:5], values, NOTES]
        return [tuple(map(self.choice, pools)) for _ in range(200)]

    def orders(self) -> list[tuple]:
        def random_order_date() -> datetime | None:
            return self.choice([None, self.instant()])

        rows = self.rows(
            200, self.key, self.text, self.random, random_order_date, self.text
        )
        return [(order_id, *row) for order_id, row in enumerate(rows)]


def _to_midnight(day: date | None) -> datetime | None:
    return day and datetime.combine(day, time())
