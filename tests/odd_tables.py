"""Generate small test tables from pools of edge-case values. All data is synthetic.

Only the guarantees of the landed tables hold: required columns are non-null, and rows with the same
key are exact duplicates. Other values are often null, repeated, on a boundary or out of range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

from daybook.sources import tables
from daybook.sources.spec import TableSpec
from tests.support import land_rows

TICK = timedelta(microseconds=1)

# Rule-based and historical DST transitions, plus calendar and fiscal period boundaries.
EDGE_DAYS = [date.fromisoformat(day) for day in """
    1965-12-31 1966-01-01 1969-12-31 1970-01-01 1974-01-06 1987-03-29 1987-04-05 2006-04-02
    2006-10-29 2007-03-11 2007-11-04 2009-12-31 2010-01-01 2010-12-31 2011-01-01 2019-12-28
    2019-12-31 2020-01-01 2020-02-29 2020-08-31 2020-09-01 2020-12-31 2021-01-03 2022-10-29
    2022-10-31 2023-03-10 2023-12-22 2023-12-25 2023-12-31 2024-01-02 2024-03-08 2024-03-10
    2024-07-04 2024-11-03 2025-12-31 2026-01-01 2027-12-31 2028-01-01 2028-12-31 2038-01-19
    """.split()]
PLACEHOLDER_DAYS = [date(1, 1, 1), date(1900, 1, 1), date(2099, 12, 31)]
ZONES = ["Eastern", "Central", "Mountain", "Pacific"] * 3 + [
    "eastern",
    "Pacific ",
    "",
    None,
]
AMOUNTS = [
    None,
    *map(Decimal, "0 0.01 -0.05 100 -100 33.33 9999999999.99 -9999999999.99".split()),
]
SYSTEM_IDS = [None, -1, 0, 1, 2, 3, 3, 3, 3, 5, 8, 40, 2**62]
SCRIPTS = [None, "", "load", "load", "load", "Load", "load ", "tidy", "～", "🔧" * 256]
SYSTEM_POOLS = {
    "system_name": [
        None,
        "",
        "Unknown",
        "unknown",
        "A B",
        "A_B",
        "A B ",
        "é" * 32,
        "🔧" * 32,
    ],
    "system_version": [None, "1", "1", "2"],
    "system_type": [None, "", "ERP", "ERP", "erp", "Unknown"],
    "external_schema": [None, "", "dwh", "DWH", "stage", "erp", "～", "🔧" * 16],
    "is_production": [True, True, False],
}
MESSAGES = [
    None,
    "",
    "Entered by hand",
    "ErrorNumber - 1 ; ErrorState - 2 ; Err",
    "ErrorNumber -  ; ErrorState -  ; ErrorProcedure -  ; ErrorLine - ; ErrorMessage - ",
    "ErrorNumber - 007 ; ErrorState - 1 ; ErrorProcedure - p\n ; ErrorLine -3 ; ErrorMessage - m\n",
    "ErrorNumber - 1 ; ErrorState - 1 ; ErrorProcedure - p ; ErrorLine - 3 ; ErrorMessage - m",
    "ErrorNumber - 1234567890 ; ErrorState -  ; ErrorProcedure -  ; ErrorLine - ; ErrorMessage - m",
    " ErrorNumber - 1 ; ErrorState - 1 ; ErrorProcedure - p ; ErrorLine -3 ; ErrorMessage - m",
    "ErrorNumber - 1 ; ErrorState - 1 ; ErrorProcedure - p ; ErrorLine -x ; ErrorLine -3"
    " ; ErrorMessage - a ; ErrorLine -7 ; ErrorMessage - b",
]
LINE_POOLS = {
    "document_no": ["1", " 007 ", "9" * 18] * 9
    + [None, " ", "9" * 19, "-1", "1\n", "\t1", "１"],
    "modified_ms": [None, "", "-0", "-" + "9" * 18] * 5 + ["+1", "1e3", "1.0", "-"],
    "posting_date": [
        None,
        "2024-02-29",
        "20240229",
        "0001-01-01",
        "15821010",
        "9999-12-31",
    ]
    * 3
    + [
        "2023-02-29",
        "00000101",
        "2024-0229",
        "202402-29",
        "2024-2-9",
        "20241301",
        "20240229\n",
    ],
    "amount": [None, "-0", "1.5", " -9999999999.99"] * 5
    + ["1.", ".5", "1,5", "1.234", "1" * 11],
    "note": [None, "", " a\t", "🔧" * 256, " " + "x" * 256 + " ", "x" * 257],
}


def _sample_fields(rng: Random, **pools: Sequence[object]) -> dict[str, object]:
    return {name: rng.choice(pool) for name, pool in pools.items()}


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 4) + rows[:1] * 20
    rng.shuffle(rows)
    return rows


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def _random_edge_timestamp(rng: Random, days: Sequence[date] = EDGE_DAYS) -> datetime:
    hour_offset = timedelta(
        hours=rng.choice([0, 0, 1, 2, 3, *range(6, 11), 14, 17, 21, 22])
    )
    jitter = rng.choice(
        [0 * TICK, 0 * TICK, -TICK, TICK, timedelta(minutes=30, seconds=0.5)]
    )
    return _midnight(rng.choice(days)) + hour_offset + jitter


def _maybe_null(rng: Random, value: object) -> object:
    return None if rng.random() < 0.1 else value


def _holidays(rng: Random) -> list[dict]:
    shutdown_days = [date(2023, 12, 20) + timedelta(offset) for offset in range(45)]
    days = [
        *shutdown_days,
        *rng.sample(EDGE_DAYS, 12),
        date(2017, 7, 4),
        date(1998, 7, 3),
    ]
    return _with_duplicates(
        rng,
        [
            {
                "holiday_key": rng.choice(["b", "B", "～", "🔧"]),
                "actual_date": datetime(2000, 1, 1),
                "observed_date": _midnight(day) + rng.choice([0, 0, 1, 10**10]) * TICK,
                "created_date": _random_load_time(rng),
            }
            for day in days
        ],
    )


def _random_load_time(rng: Random) -> datetime:
    """Pick from a few timestamps around year end so that loads, batches and changes often tie."""
    offset = timedelta(minutes=10) * rng.choice(
        [0, 1, 2, 4, 143, 144, 145, 146, 576, 577, 9000]
    )
    return datetime(2025, 12, 31) + offset + rng.choice([0, 0, 0, -1, 1, 1000]) * TICK


def _make_records(rng: Random) -> list[dict]:
    epoch_ms = [None, 0, 999, -999, -1500, 2**31 * 1000, 2**63 - 1, -(2**63)]
    epoch_ms += [-6847804800999, -6847804801000, 253402300799999, 253402300800000]
    records = {}
    for _ in range(900):
        opened_at = _random_edge_timestamp(rng)
        duration_seconds = rng.choice(
            [0, 0.4, -0.4, -5, 3600, 86_400, 300_000, 4e6, 4e7, -1e5]
        )
        key = rng.randrange(600), _random_load_time(rng)
        records[key] = {
            "record_id": key[0],
            "loaded_at": key[1],
            "opened_utc": _maybe_null(rng, opened_at),
            "closed_utc": _maybe_null(
                rng, opened_at + timedelta(seconds=duration_seconds)
            ),
            "visit_local": _maybe_null(
                rng, _random_edge_timestamp(rng, EDGE_DAYS[-10:])
            ),
            **_sample_fields(
                rng,
                source_system_id=SYSTEM_IDS,
                account_id=[None, -7, *range(30)],
                timezone_name=ZONES,
                posting_date=[None, *PLACEHOLDER_DAYS, *EDGE_DAYS],
                amount=AMOUNTS,
                modified_ms=epoch_ms,
            ),
        }
    return _with_duplicates(rng, list(records.values()))


def _split_timestamp(prefix: str, timestamp: datetime) -> dict[str, object]:
    milliseconds = (timestamp - _midnight(timestamp)) // timedelta(milliseconds=1)
    return {f"{prefix}_date": timestamp.date(), f"{prefix}_time": milliseconds}


def _make_log_entries(
    rng: Random, log_ids: Sequence[int], batch_ids: Sequence[str]
) -> list[dict]:
    return [
        {
            "log_id": log_id,
            **_split_timestamp("log_created", _random_load_time(rng)),
            **_sample_fields(
                rng,
                batch_id=[None, "gone", "B0", *batch_ids],
                error_level=[None, -1, 0, 11, 16, 16, 16],
                script_name=SCRIPTS,
                custom_message=[None, "", "note"],
                message=MESSAGES,
            ),
        }
        for log_id in log_ids
    ]


def _errors(rng: Random) -> list[dict]:
    pools = {
        "script_name": [*SCRIPTS, "x" * 257],
        "custom_message": [None, "", "🔧" * 1001],
        "has_batch_id": [None, True, True, False],
        "error_number": [None, 50000, -1],
        "error_severity": [None, -1, 0, 11, 16, 16],
        "error_state": [None, 1],
        "error_procedure": [None, "", "p"],
        "error_line": [None, 7],
        "error_message": [None, "", "m", "M", "a\nb ; ErrorLine -"],
    }
    error_ids = rng.sample(range(-5, 400), 120)
    rows = [
        {
            "error_id": i,
            "raised_at": _random_load_time(rng),
            **_sample_fields(rng, **pools),
        }
        for i in error_ids
    ]
    return _with_duplicates(rng, rows)


def _make_registry_tables(rng: Random) -> dict[TableSpec, list[dict]]:
    invalid_values = {
        "system_name": ["x" * 33],
        "external_schema": ["y" * 16 + " "],
        "is_production": [None],
    }
    staged_pools = {
        name: pool * 2 + invalid_values.get(name, [])
        for name, pool in SYSTEM_POOLS.items()
    }
    systems = [
        {"source_system_id": i, **_sample_fields(rng, **SYSTEM_POOLS)}
        for i in range(-1, 40)
    ]
    staged_rows = [
        {
            **system,
            **_sample_fields(
                rng, **{name: staged_pools[name] for name in changed_columns}
            ),
        }
        for system in systems[:32]
        for changed_columns in [rng.sample(list(staged_pools), rng.randrange(3))]
    ]
    staged_rows += [
        _sample_fields(rng, source_system_id=[None, *range(28, 60)], **staged_pools)
        for _ in range(40)
    ]
    states = [_sample_fields(rng, **SYSTEM_POOLS) for _ in range(2)] + [
        {"is_production": False}
    ]
    change_feed = [
        {
            "change_id": change_id,
            "source_system_id": rng.choice(SYSTEM_IDS[2:]),
            "staged_at": _random_load_time(rng),
            **rng.choice(states),
        }
        for change_id in range(90)
    ]
    return {
        tables.SOURCE_SYSTEM: systems,
        tables.SOURCE_SYSTEM_STAGE: _with_duplicates(rng, staged_rows),
        tables.SOURCE_SYSTEM_FEED: _with_duplicates(rng, change_feed),
    }


def _make_sales_tables(rng: Random) -> dict[TableSpec, list[dict]]:
    days = [date(1969, 12, 31), date(1995, 1, 1), date(1998, 7, 3), date(2000, 2, 29)]
    days += [date(2000, 9, 1), date(2001, 3, 31), date(2001, 4, 1), date(2002, 1, 1)]
    line_pools = {
        "l_orderkey": range(70),
        "l_linenumber": [None, 1, 2, 3],
        "l_extendedprice": [None, 10.5, 99.99],
        "l_discount": [None, 0.0, 0.1],
        "l_returnflag": [None, "A", "a"],
    }

    def sample_timestamp(candidate_days: Sequence[date]) -> object:
        return _maybe_null(rng, _random_edge_timestamp(rng, candidate_days))

    line_items = [
        {"l_shipdate": sample_timestamp(days), **_sample_fields(rng, **line_pools)}
        for _ in range(150)
    ]
    events = [
        {
            "event_id": event_id,
            "ts": sample_timestamp(
                [date(2024, 3, 9), date(2024, 3, 10), date(2024, 3, 13)]
            ),
            **_sample_fields(
                rng, user_id=[None, 1, 2], event_type=[None, "", "view", "View"]
            ),
        }
        for event_id in range(150)
    ]
    return {
        tables.ORDERS: [
            {"o_orderkey": key, "o_orderdate": sample_timestamp(days)}
            for key in range(60)
        ],
        tables.LINEITEM: _with_duplicates(rng, line_items),
        tables.EVENTS: _with_duplicates(rng, events),
    }


def make_edge_case_tables(seed: int = 0) -> dict[TableSpec, list[dict]]:
    """Generate edge-case rows for every landed table."""
    rng = Random(seed)
    start_delay = timedelta(minutes=10)
    batches = [
        {
            "batch_id": f"b{i}",
            **_split_timestamp("batch_start", _random_load_time(rng) + start_delay),
        }
        for i in range(14)
    ]
    batch_ids = [batch["batch_id"] for batch in batches]
    outlier_ids = [-(2**61), -3, 2**18 - 1, 2**18, 2**19 + 1, 2**41 - 2, 2**41, 2**61]
    request_days = [None, *EDGE_DAYS[15:34]]
    request_pools = dict.fromkeys(
        ("start_date", "end_date", "fiscal_start_date"), request_days
    )
    return {
        tables.HOLIDAY: _holidays(rng),
        tables.CALENDAR_REQUEST: [
            {
                "request_id": i,
                **_sample_fields(rng, source_system_id=SYSTEM_IDS, **request_pools),
            }
            for i in range(40)
        ],
        tables.STAGE_RECORD: _make_records(rng),
        tables.STAGE_EXTRACT: [
            {
                "line_id": line_id,
                "received_at": _random_load_time(rng),
                **_sample_fields(rng, source_system_id=SYSTEM_IDS, **LINE_POOLS),
            }
            for line_id in range(500)
        ],
        tables.ETL_BATCH: batches,
        tables.ETL_ERROR: _errors(rng),
        tables.ETL_LOG: _make_log_entries(
            rng, rng.sample(range(150, 260), 70), batch_ids
        ),
        tables.ETL_LOG_HISTORY: _with_duplicates(
            rng,
            _make_log_entries(
                rng, rng.sample(range(200), 150) + outlier_ids, batch_ids
            ),
        ),
        **_make_registry_tables(rng),
        **_make_sales_tables(rng),
    }


def land_edge_case_tables(source_dir: Path, seed: int = 0) -> str:
    """Write each edge-case table to the source directory as two Parquet files."""
    for spec, rows in make_edge_case_tables(seed).items():
        land_rows(source_dir, spec, rows[::2])
        land_rows(source_dir, spec, rows[1::2])
    return str(source_dir)
