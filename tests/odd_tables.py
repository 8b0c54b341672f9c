"""Generate a small export full of edge cases, skewed so that one hot key holds about a third of each table.

All names, phone numbers and corrupted fields are synthetic test data.
"""

from __future__ import annotations

import hashlib
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOW = datetime(2026, 1, 15, 6, 25, tzinfo=UTC)
TODAY = NOW.date()

WARDS = [
    "W000004",
    "W1",
    "w1",
    "W1 ",
    " ",
    'Ward, "East"',
    "Café",
    "Café",
    "নদী",
    "W\n2",
]
RESIDENTS = [f"R{n}" for n in range(24)] + ["r1", "R1 ", " "]
SUBSCRIPTIONS = [f"S{n}" for n in range(40)] + ["s1", "S1 "]
FAMILIES = [
    "seasonal_naive",
    "additive",
    "auto_arima",
    "auto_ets",
    "lag_mlp",
    "theta",
    "Additive",
]
BLANKS = [None, ""]
NAMES = [
    "Mill",
    "mill",
    "Mill ",
    'The "Old", Dock',
    "নদী",
    "\U0001d4d0",
    "￮",
    "x" * 3000,
    *BLANKS,
]
NUMBERS = [
    "0",
    "-0",
    "35",
    "35.01",
    "500",
    "501",
    "-999",
    " 12.50 ",
    "+.5",
    "7.",
    "1.2E+01",
    *BLANKS,
]
INVALID_NUMBERS = [
    "n/a",
    "NaN",
    "Infinity",
    "1e999",
    "12,5",
    "1d",
    "0x10",
    "1_0",
    "١٢",
    "\t5",
    "5\n",
    ".",
    "-",
]
INVALID_DATES = [
    "2025-02-30",
    "2025-1-5",
    "2025",
    "05/01/2026",
    "2026-01-055",
    "0000-01-01",
    "\t2026-01-05",
    *BLANKS,
]
PHONES = [
    "+999123456789",
    "+99 9123 456789",
    "+99\t9123456789 / +999000111222",
    "+99 9123 456 789",
    "0123",
    *BLANKS,
]
LANGUAGES = ["en", "bn", "BN", "bn ", *BLANKS]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -3.0]


def write(output_dir: Path, with_rows: bool = True, seed: int = 7) -> None:
    generator = _TableGenerator(seed)
    ledger = generator.alert_ledger()
    tables = {
        "raw_readings": generator.raw("air_quality_readings", generator.readings()),
        "raw_residents": generator.raw(
            "residents", [generator.resident() for _ in range(90)]
        ),
        "raw_subscriptions": generator.raw(
            "subscriptions", [generator.subscription() for _ in range(150)]
        ),
        "inbox_files": generator.inbox_files(),
        "model_runs": [generator.run(index) for index in range(900)],
        "model_versions": generator.versions(),
        "ward_forecasts": generator.forecasts(),
        "alert_ledger": ledger,
        "delivery_receipts": generator.receipts(
            [alert["alert_key"] for alert in ledger]
        ),
        "band_scales": [
            {"scale_name": name, "band": band, "upper_bound": step * band}
            for name, step in (
                ("no2", 9.0),
                ("o3", 10.0),
                ("pm25_revised", 10.5),
                ("NO2", 1.0),
            )
            for band in (9, 8, 6, 5, 4, 3, 2, 1)
        ],
    }
    for name, rows in tables.items():
        table = _downcast_integers(pa.Table.from_pylist(rows))
        pq.write_table(
            table if with_rows else table.slice(0, 0), output_dir / f"{name}.parquet"
        )
    # Synthetic network that repeats the last week. Weights are a model artifact, so even an empty export includes them.
    weights = [
        {
            "layer_no": 1,
            "unit_no": unit_no,
            "input_no": input_no,
            "weight": float(input_no == unit_no),
        }
        for unit_no in range(1, 8)
        for input_no in range(8)
    ]
    pq.write_table(
        pa.Table.from_pylist(weights), output_dir / "pretrained_weights.parquet"
    )


def _downcast_integers(table: pa.Table) -> pa.Table:
    downcast_mask = [
        field.type == pa.int64() and field.name not in ("line_id", "version")
        for field in table.schema
    ]
    return table.cast(
        pa.schema(
            [
                f.with_type(pa.int32()) if downcast else f
                for f, downcast in zip(table.schema, downcast_mask)
            ]
        )
    )


class _TableGenerator(random.Random):
    def hot(self, values: list):
        """Simulate a hot key: return the first value a third of the time, otherwise sample uniformly."""
        return values[0] if self.random() < 1 / 3 else self.choice(values)

    def mostly(self, default, edge_cases: list):
        return default if self.random() < 0.8 else self.choice(edge_cases)

    def moment(self, lookback_days: int) -> datetime:
        """Return a random timestamp, often on or within a microsecond of a reporting boundary."""
        minutes = self.choice([0, 5, 25, 60, 385, -1054, self.randrange(1440)])
        return NOW - timedelta(
            self.randint(0, lookback_days),
            minutes=minutes,
            microseconds=self.choice([0, 0, 1, -1]),
        )

    def raw(self, feed: str, records: list[dict]) -> list[dict]:
        line_ids = self.sample(range(-50, 10_000), len(records))
        return [
            {
                "line_id": line_id,
                **record,
                "source_file": f"{feed}_{line_id % 5}.csv",
                "landed_at": self.moment(25),
            }
            for line_id, record in zip(line_ids, records)
        ]

    def reading(self, ward_id: str | None, day: date) -> dict:
        measurements = {
            f"{pollutant}_ugm3": self.mostly(
                repr(self.uniform(1, 80)), NUMBERS + INVALID_NUMBERS
            )
            for pollutant in ("pm25", "no2", "o3")
        }
        raw_date = self.mostly(
            str(day),
            [f" {day} ", f"{day}T25:61", f"{day} noon", f"{day}\n", *INVALID_DATES],
        )
        return {
            "ward_id": ward_id,
            "ward_name": self.choice(NAMES),
            "reading_date": raw_date,
            **measurements,
        }

    def readings(self) -> list[dict]:
        age_overrides = {
            "W1": range(40, 70),
            "w1": range(1, 4),
            " ": [3, 29, 31],
        }  # Stale, new and sparse wards.
        ages_by_ward = dict.fromkeys(WARDS + BLANKS, range(1, 71)) | age_overrides
        records = [
            self.reading(ward_id, TODAY - timedelta(age))
            for ward_id in ages_by_ward
            for age in ages_by_ward[ward_id]
        ]
        resent_records = [
            self.reading(self.choice(WARDS[5:]), TODAY - timedelta(self.randint(1, 70)))
            for _ in range(60)
        ]
        return (
            records
            + resent_records
            + [self.reading(WARDS[0], TODAY - timedelta(2)) for _ in range(350)]
        )

    def home(self, resident_id: str | None) -> str | None:
        return self.mostly(
            WARDS[sum((resident_id or "").encode()) % len(WARDS)], WARDS + BLANKS
        )

    def resident(self) -> dict:
        resident_id = self.hot(RESIDENTS + BLANKS)
        contact = {
            "phone_e164": self.choice(PHONES),
            "preferred_language": self.choice(LANGUAGES),
        }
        return {
            "resident_id": resident_id,
            "ward_id": self.home(resident_id),
            **contact,
        }

    def subscription(self) -> dict:
        resident_id = self.hot([*RESIDENTS, "R404", *BLANKS])
        timestamps = [
            f"2025-06-01{time}"
            for time in ("T23:59:59", " ", " 24:00:00", " 10:00", " 10:00:00Z")
        ]
        return {
            "subscription_id": self.hot(SUBSCRIPTIONS + BLANKS * 2),
            "resident_id": resident_id,
            "ward_id": self.home(resident_id),
            "opt_in_status": self.choice(
                ["ACTIVE"] * 9 + ["PAUSED", "REVOKED"] * 2 + ["active", *BLANKS]
            ),
            "daqi_threshold": self.mostly(
                str(self.randint(3, 8)),
                [" +4 ", "4.0", "-1", "11", "2147483648", *BLANKS],
            ),
            "opt_in_at": self.choice(
                ["2025-03-30 01:30:00", *timestamps, *INVALID_DATES]
            ),
        }

    def inbox_files(self) -> list[dict]:
        def make_csv(records: list[dict]) -> str:
            header = self.sample(
                [*records[0], "note", "Ward_id", ""], len(records[0]) + 1
            )
            rows = [header] + [
                [record.get(column) or "" for column in header] for record in records
            ]
            ragged_rows = [rows[0]] + [
                self.mostly(row, [row[:2], [*row, "surplus"], [], rows[0]])
                for row in rows[1:]
            ]
            line_ending = self.choice(["\n", "\r\n"])
            lines = [
                ",".join(self.csv_field(field.replace("\n", "")) for field in row)
                for row in ragged_rows
            ]
            return (
                self.choice(["", line_ending])
                + line_ending.join(lines)
                + self.choice(["", line_ending])
            )

        def make_readings_csv() -> str:
            return make_csv(
                [
                    self.reading(
                        self.hot(WARDS), TODAY - timedelta(self.randint(-2, 3))
                    )
                    for _ in range(25)
                ]
            )

        file_contents = {
            f"air_quality_readings_{index}.csv": make_readings_csv()
            for index in range(8)
        } | {
            "air_quality_readings a+b%20é [1].csv": make_readings_csv(),
            "air_quality_readings.csv": "",
            "air_quality_readings_blank.csv": "\r\n\n",
            "air_quality_readings_header.csv": "ward_id,reading_date",
            "air_quality_readings_0.csv.tmp": make_readings_csv(),
            "AIR_QUALITY_READINGS_9.CSV": make_readings_csv(),
            "residents_0.csv": make_csv([self.resident() for _ in range(9)]),
            "subscriptions_0.csv": make_csv([self.subscription() for _ in range(9)]),
        }
        return [
            {"file_name": name, "landed_at": self.moment(0), "body": text}
            for name, text in file_contents.items()
        ]

    def csv_field(self, text: str) -> str:
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or '"' in text or self.random() < 0.1
            else text
        )

    def run(self, index: int) -> dict:
        def sample_value() -> float | None:
            return None if self.random() < 0.04 else round(self.uniform(-1, 1), 3)

        def sample_array() -> list | None:
            return self.mostly(
                [sample_value() for _ in range(self.randint(1, 9))], [None, []]
            )

        state = dict(
            tail=sample_array(),
            frozen=sample_array(),
            level=sample_value(),
            trend=sample_value(),
            season=sample_array(),
            ar=sample_array(),
        )
        return {
            "run_id": hashlib.md5(bytes(index)).hexdigest(),
            "start_time": self.moment(0) - timedelta(self.hot([0, 1, 42, 184, 185])),
            "ward_id": self.hot([*WARDS, "W404", None]),
            "model": self.hot([*FAMILIES, None]),
            "run_owner": self.choice(
                ["analyst01@team.example", "Analyst01@team.example", None]
            ),
            "branch": self.choice(["feature/wider-lags", "develop", None]),
            "git_commit": "local",
            "run_purpose": self.mostly("bakeoff", ["Bakeoff", "tuning", None]),
            "horizon_days": 7,
            "backtest_days": 28,
            "n_train": self.randrange(400),
            "smape": self.mostly(float(self.randint(5, 9)), EDGE_CASE_DOUBLES),
            "mae": self.mostly(self.random(), EDGE_CASE_DOUBLES),
            "error": self.mostly(None, ["did not\nconverge", ""]),
            "model_state": self.mostly(state, [None, dict.fromkeys(state)]),
        }

    def versions(self) -> list[dict]:
        quarter_starts = [
            datetime(year, month, 1, tzinfo=UTC)
            for year, month in ((2025, 7), (2025, 10), (2026, 1))
        ]
        keys = {
            (
                self.hot([*WARDS[:7], "W500"]),
                self.choice([1, 4090, 9000]) + self.randrange(12),
            )
            for _ in range(90)
        }
        return [
            {
                "ward_id": ward_id,
                "version": version,
                "run_id": f"run{version}",
                "model_family": self.hot([*FAMILIES[:2], "Additive", None]),
                "smape_backtest": self.mostly(self.random(), [None]),
                "created_at": self.choice(quarter_starts)
                - timedelta(microseconds=self.randint(0, 1)),
            }
            for ward_id, version in sorted(keys)
        ]

    def forecasts(self) -> list[dict]:
        return [
            {
                "ward_id": ward_id,
                "issued_on": TODAY - timedelta(age),
                "ds": TODAY + timedelta(lead - age),
                "yhat_pm25": self.mostly(
                    self.uniform(20, 60), [11.0, 35.0, 35.01, 70.0, *EDGE_CASE_DOUBLES]
                ),
                "model": self.hot(FAMILIES),
            }
            for ward_id in [*WARDS, ""]
            for age in range(7)
            for lead in range(-1, 4)
        ]

    def alert_ledger(self) -> list[dict]:
        def make_alert() -> dict:
            subscription_id = self.hot([*SUBSCRIPTIONS, None])
            ward_id = self.hot(WARDS)
            forecast_date = TODAY + timedelta(self.randrange(3))
            band = self.randint(4, 7)
            natural_key = "|".join(
                str(part)
                for part in (subscription_id, ward_id, forecast_date, band)
                if part is not None
            )
            return {
                "alert_key": hashlib.sha256(natural_key.encode()).hexdigest(),
                "subscription_id": subscription_id,
                "resident_id": self.hot([*RESIDENTS, ""]),
                "ward_id": ward_id,
                "forecast_date": forecast_date,
                "yhat_pm25": self.mostly(40.0, EDGE_CASE_DOUBLES),
                "daqi_band": band,
                "daqi_label": self.choice(["Moderate", "100%s"]),
                "phone_e164": self.choice(PHONES),
                "phone_masked": self.choice(PHONES),
                "preferred_language": self.choice(LANGUAGES),
                "created_at": self.moment(self.choice([0, 12])) - timedelta(1),
            }

        alerts = [make_alert() for _ in range(150)]
        duplicate_key_alerts = [
            make_alert() | {"alert_key": alerts[0]["alert_key"]} for _ in range(20)
        ]
        return alerts + duplicate_key_alerts + alerts[:10] + [alerts[0]] * 40

    def receipts(self, alert_keys: list[str]) -> list[dict]:
        def make_receipt(index: int, alert_key: str | None, statuses: list) -> dict:
            return {
                "audit_id": f"a{index}",
                "alert_key": alert_key,
                "message_id": self.mostly(f"m{index}", BLANKS),
                "delivery_status": self.choice(statuses),
                "delivery_ts": self.mostly(
                    self.moment(self.choice([1, 10])), [None, NOW]
                ),
                "latency_ms": self.mostly(self.randrange(900), [None, -1, 2**31 - 1]),
                "failure_reason": self.choice(["CARRIER_REJECT", None]),
                "sent_at": self.mostly(self.moment(self.choice([0, 10])), [None]),
            }

        statuses = (
            ["DELIVERED"] * 4
            + ["FAILED"] * 4
            + ["PENDING", "delivered", "a/b=c é", " ", "007", *BLANKS]
        )
        unmatched_keys = [None, alert_keys[1].upper(), ""]
        receipts = [
            make_receipt(
                n, self.mostly(self.hot(alert_keys[:100]), unmatched_keys), statuses
            )
            for n in range(300)
        ]
        retries = [
            make_receipt(300 + n, self.hot(alert_keys[110:120]), ["FAILED"])
            for n in range(30)
        ]
        return receipts + retries + receipts[:20] + retries[:5] + [receipts[0]] * 60
