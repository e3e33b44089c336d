"""Small raw feeds for tests. All rows, including the corrupted text, are synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tallywind import vocabulary
from tallywind.sources.feeds import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "bigint": pa.int64(),
    "double": pa.float64(),
}
NAN = float("nan")
TICK = timedelta.resolution
PRICE_LIST = [
    ("free", "none", 0),
    ("basic", "monthly", 20),
    ("pro", "monthly", 50),
    ("enterprise", "annual", 1000),
]


def at(text):
    return datetime.fromisoformat(text)


def arrow_table(feed, rows):
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in SCHEMAS[feed].items()]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def to_nanosecond_timestamps(table):
    """Cast timestamp columns to nanosecond precision, as pandas would write them."""
    type_map = {pa.timestamp("us"): pa.timestamp("ns")}
    return table.cast(
        pa.schema((f.name, type_map.get(f.type, f.type)) for f in table.schema)
    )


def write_feeds(data_dir, feeds):
    """Write one Parquet file per feed. Omitted feeds are written as empty tables."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for feed in SCHEMAS:
        pq.write_table(
            arrow_table(feed, feeds.get(feed, [])),
            Path(data_dir, f"raw_{feed}.parquet"),
        )
    return str(data_dir)


def append_feed_file(data_dir, feed, rows):
    """Atomically add a part file to a feed stored as a directory."""
    feed_dir = Path(data_dir, f"raw_{feed}.parquet")
    feed_dir.mkdir(parents=True, exist_ok=True)
    name = f"part-{len(list(feed_dir.iterdir()))}.parquet"
    pq.write_table(arrow_table(feed, rows), feed_dir / f".{name}")
    (feed_dir / f".{name}").rename(feed_dir / name)
    return str(data_dir)


def make_valid_feeds():
    """Return feeds that pass all data quality checks."""
    start_ts = at("2026-01-05")
    loaded_at = at("2026-01-20")
    hour = timedelta(hours=1)
    return {
        "users": [("U1", start_ts, "gb", "ORGANIC"), ("U2", start_ts, None, "partner")],
        "subscriptions": [
            ("S1", "U1", "Basic", start_ts, start_ts + 240 * hour, "monthly", 20),
            ("S2", "U2", "enterprise", start_ts + 48 * hour, None, "annual", 1200),
        ],
        "events": [
            ("E1", "U1", "login", start_ts + hour, loaded_at),
            ("E2", "U1", " Export_Report ", start_ts + 200 * hour, loaded_at),
            ("E3", "U2", "create_alert", start_ts + 30 * hour, loaded_at),
        ],
        "assets": [
            ("A1", "turbine", "North_Sea", start_ts, 3000),
            ("A2", "met_station", "atlantic", None, 10),
        ],
        "telemetry": [
            (
                asset_id,
                start_ts + n * hour,
                "down" if n % 7 < 2 else "UP",
                9.0,
                loaded_at,
            )
            for asset_id in ("A1", "A2")
            for n in range(30)
        ],
        "incidents": [
            (
                "I1",
                "A1",
                start_ts,
                start_ts + 4 * hour,
                4,
                "Medium",
                "network",
                loaded_at,
            )
        ],
        "plan_prices": PRICE_LIST,
    }


def make_edge_case_feeds(seed=1):
    """Generate feeds with many nulls, duplicates, ties, hot keys and boundary timestamps."""
    rng = random.Random(seed)
    choice = rng.choice

    def maybe_null(value, null_rate=0.05):
        return None if rng.random() < null_rate else value

    def noisy_label(values, *dirty_values):
        value = choice(values)
        if rng.random() < 0.75:
            return value
        return choice(
            [
                value.upper(),
                value.title(),
                value + " ",
                "",
                None,
                "Übrig",
                *dirty_values,
            ]
        )

    def random_ts(origin, num_steps, step):
        return (
            at(origin)
            + rng.randrange(num_steps) * step
            + choice([0, 0, 0, 0, 1, -1]) * TICK
        )

    def random_ingest_ts(event_ts):
        delay_hours = choice([0, 1, 6, 24, 30, 31, 24 * 27, -1])
        base = event_ts or at("2026-01-01")
        return (
            choice([base, base.replace(hour=0, minute=0, second=0, microsecond=0)])
            + delay_hours * hour
        )

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8) + rows[:1] * 20
        rng.shuffle(rows)
        return rows

    def random_period_ts():
        month_boundary = choice(
            ["2025-10-30", "2025-11-29", "2025-12-30", "2026-01-30"]
        )
        return choice(
            [random_ts(month_boundary, 4, day), random_ts("2025-09-25", 600, 6 * hour)]
        )

    day = timedelta(days=1)
    hour = timedelta(hours=1)
    quarter_hour = timedelta(minutes=15)
    user_ids = [f"U{n}" for n in range(30)]
    asset_ids = [f"A{n}" for n in range(13)] + ["a1", "Å2"]
    skewed_user_ids = user_ids[:26] + ["U0"] * 14 + ["U99", "u1", None]
    skewed_asset_ids = asset_ids[1:] + ["A1"] * 7 + ["A99", None]
    # The first two dates are New York DST transitions: one skips 02:00, the other repeats 01:00.
    peak_dates = [
        "2025-03-09",
        "2025-11-02",
        "2025-12-02 23:00",
        "2025-12-31 22:00",
        "2026-02-01",
    ]

    users = [
        (
            user_id,
            maybe_null(random_period_ts(), 0.1),
            noisy_label(["gb", "dk"]),
            noisy_label(vocabulary.SIGNUP_CHANNELS),
        )
        for user_id in user_ids
    ]
    subscriptions = [
        (
            f"S{n}",
            choice(skewed_user_ids),
            noisy_label(vocabulary.PLANS, "none"),
            maybe_null(start := random_period_ts()),
            maybe_null(
                choice([random_period_ts(), start + choice([0, 1, 31, 62]) * day]), 0.2
            ),
            noisy_label(["monthly", "monthly", "annual", "none"]),
            maybe_null(choice([20, 20, 50, 1000, 7, 0, -12, 2**31 - 1])),
        )
        for n in range(150)
    ]
    chained_changes = [
        (f"C{n + 1}", f"C{n}", "pro", random_period_ts()) for n in range(11)
    ]
    plan_changes = [
        (f"N{n}", choice([f"S{n % 25}", f"N{rng.randrange(60)}", "S999"]))
        + (
            noisy_label(vocabulary.PLANS),
            maybe_null(random_ts("2026-01-01", 8, 12 * hour), 0.1),
        )
        for n in range(60)
    ] + [
        *chained_changes,
        ("C0", "S100", "basic", at("2026-01-01")),
        ("S101", "S100", "pro", at("2025-01-01")),
        ("L1", "L2", "pro", at("2026-01-01")),
        ("L2", "L1", "pro", at("2026-01-01")),
        ("L3", "L3", "pro", at("2026-01-01")),
    ]
    dirty_event_types = (
        " Login ",
        "　create_alert",
        "login\t",
        "NONE",
        " NaN",
        "null",
        "x" * 5000,
    )
    events = [
        (
            maybe_null(f"E{rng.randrange(1400)}"),
            choice(skewed_user_ids),
            noisy_label(vocabulary.EVENT_TYPES, *dirty_event_types),
            event_ts := maybe_null(
                choice(
                    [
                        random_ts(choice(peak_dates), 16, quarter_hour),
                        random_period_ts(),
                    ]
                )
            ),
            random_ingest_ts(event_ts),
        )
        for _ in range(1500)
    ]
    assets = [
        (
            asset_id,
            noisy_label(["turbine", "turbine", "met_station"]),
            maybe_null(noisy_label(["north_sea", "north_sea", "channel"]), 0.15),
            maybe_null(random_ts("2025-12-27", 20, 12 * hour), 0.2),
            maybe_null(choice([3000, 8000, 12, 0, -5])),
        )
        for asset_id in [*asset_ids, None]
    ]
    wind_speeds = [
        None,
        None,
        None,
        NAN,
        -999.0,
        655.35,
        0.0,
        -0.0,
        75.0,
        6.4,
        10.0,
        10.01,
        13.6,
        13.61,
    ]
    telemetry = [
        (
            choice(skewed_asset_ids),
            event_ts := maybe_null(
                random_ts(
                    choice(["2025-12-28", "2025-12-31 12:00"]), 72, 2 * quarter_hour
                )
            ),
            noisy_label(["up", "down"]),
            choice(wind_speeds),
            random_ingest_ts(event_ts),
        )
        for _ in range(1500)
    ] + [
        (
            "A2",
            at("2025-03-09") + n * 2 * quarter_hour,
            "down",
            choice(wind_speeds),
            at("2025-03-10 06:00"),
        )
        for n in range(9)
    ]
    incidents = [
        (
            maybe_null(f"I{choice([0, rng.randrange(120), rng.randrange(120)])}"),
            choice(skewed_asset_ids),
            maybe_null(start := random_ts("2025-12-27", 170, hour)),
            end := maybe_null(start + choice([-2, 0, 1, 1, 3, 6, 24, 80]) * hour),
            maybe_null(choice([-1, 0, 1, 2, 3, 3, 8, 40])),
            noisy_label(vocabulary.SEVERITIES),
            noisy_label(vocabulary.CAUSES),
            choice([random_ingest_ts(end), at("2026-01-01"), at("2026-01-25")]),
        )
        for _ in range(300)
    ]
    return {
        "users": users,
        "subscriptions": subscriptions,
        "plan_changes": add_duplicates(plan_changes),
        "plan_prices": PRICE_LIST,
        "events": add_duplicates(events),
        "assets": assets,
        "telemetry": add_duplicates(telemetry),
        "incidents": add_duplicates(incidents),
        "adjustments": [
            (
                adjustment_id,
                maybe_null(choice(skewed_user_ids), 0.5),
                maybe_null(f"S{rng.randrange(170)}", 0.7),
                maybe_null(choice(skewed_asset_ids), 0.8),
                maybe_null(
                    choice([random_ts("2025-12-27", 12, 12 * hour), random_period_ts()])
                ),
            )
            for adjustment_id in range(300)
        ],
    }
