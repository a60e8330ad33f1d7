"""Synthetic test data. No row describes a real person, and invalid values are intentional."""

import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ebbline import schema

# A Friday. The same time two days later falls in New York's daylight saving time gap.
START = datetime(2024, 3, 8, 2, 30)
TICK = timedelta(microseconds=1)
SHARED_ACCOUNT_ID = 7

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_PAGES = (
    *["NextSong"] * 8,
    *schema.COUNTED_PAGES,
    "Cancel",
    "nextsong",
    " Home",
    "",
    "it's ${x}",
)
_LOCATIONS = (
    *(None, "", "Remote", "Aville, AA", "Bton-Cton, BB-CC", "Dale,", "a, b, cd"),
    *("Eden,\t ee ", "Fell, F \n", "Gap, \U0001d50aÅx", "x" * 3000 + ", LL"),
)
_STATES = ("AA", "BB", "bb", "", "Unknown", None, "Ａ", "\U0001d50a", "O'K")


def make_arrow_table(
    rows: Iterable[Mapping], column_types: schema.ColumnTypes
) -> pa.Table:
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_df(
    spark: SparkSession, rows: Iterable[Mapping], column_types: schema.ColumnTypes
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, column_types), schema.to_ddl(column_types)
    )


def from_pandas(spark: SparkSession, pdf: pd.DataFrame) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def write_tables(output_dir: Path, tables: Mapping[str, pa.Table]) -> Path:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return output_dir


def make_edge_case_events(
    seed: int = 1, users: range = range(-2, 40), count: int = 1500
) -> list[dict]:
    """Generate an event log with coarse timestamps, so many tie or fall exactly on a boundary.

    The log is skewed: one account has a third of the events. All but the three required columns
    can be null, and some rows are duplicated.
    """
    rng = random.Random(seed)

    def make_event(event_id: int, user_id: int | None, **overrides) -> dict:
        jitter = rng.choice([0, 0, 0, 1, -1, 61_500_000, 2_400_000_000]) * TICK
        return {
            "event_id": event_id,
            "user_id": user_id,
            "session_id": rng.choice([None, *range(6)]),
            "ts": START + rng.randrange(50) * timedelta(hours=12) + jitter,
            "registration": rng.choice(
                [None, START + timedelta(hours=rng.randint(-900, 900))]
            ),
            "page": rng.choice(_PAGES),
            "level": rng.choice(["free", "free", "paid", "paid", "Paid", None]),
            "song": rng.choice([None, "", "é", "é", *"ABCDEF"]),
            "artist": rng.choice([None, "", *"XYZ"]),
            "length": rng.choice([None, 0.5, 1200.0, 3000.0, rng.uniform(100, 400)]),
            "gender": rng.choice([None, "F", "M", ""]),
            "location": rng.choice(_LOCATIONS),
            "auth": rng.choice(["Logged In", "Logged In", "Guest", "Unknown", None]),
            **overrides,
        }

    ids = iter(rng.sample(range(-count, 3 * count), 2 * count))
    user_ids = [None, *users, *[SHARED_ACCOUNT_ID] * (len(users) // 2)]
    rows = [make_event(next(ids), rng.choice(user_ids)) for _ in range(count)]
    for user_id in [None, *users[::3], *users[::6]]:
        rows.append(make_event(next(ids), user_id, page=schema.CHURN_PAGE))
        for offset in (
            timedelta(hours=12),
            timedelta(hours=12) + TICK,
            timedelta(hours=48),
        ):
            rows.insert(
                0,
                make_event(
                    next(ids), user_id, page="Cancel", ts=rows[-1]["ts"] - offset
                ),
            )
    null_fields = dict.fromkeys(
        ["session_id", "registration", "level", "song", "gender", "location"]
    )
    rows.append(make_event(next(ids), users.stop, **null_fields))
    rows.append(
        make_event(next(ids), users.stop + 1, page=schema.CHURN_PAGE, **null_fields)
    )
    rows += [make_event(next(ids), users.stop + 2, ts=START) for _ in range(3)]
    rows += [
        make_event(boundary_id, users.stop + 3, ts=START)
        for boundary_id in (2**63 - 1, -(2**63))
    ]
    for churned_user_id in range(users.stop + 4, users.stop + 8):
        timestamps = [
            START + step * timedelta(hours=12) for step in range(rng.randint(24, 40))
        ]
        rows += [make_event(next(ids), churned_user_id, ts=ts) for ts in timestamps]
        rows[-1]["page"] = schema.CHURN_PAGE
    rows += rng.choices(rows, k=count // 10)
    rng.shuffle(rows)
    return rows


def to_feed_record(event: Mapping) -> dict:
    def to_epoch_ms(ts: datetime | None) -> int | None:
        return ts and (ts - datetime(1970, 1, 1)) // timedelta(milliseconds=1)

    timestamps = {
        "time_ms": to_epoch_ms(event["ts"]),
        "registration_ms": to_epoch_ms(event.get("registration")),
    }
    return {**event, "user_id": str(event["user_id"]), **timestamps}


def make_edge_case_feed() -> list[dict]:
    """Generate feed records with new and existing event ids, and invalid user ids and times."""
    rng = random.Random(3)
    events = make_edge_case_events(seed=4, users=range(25, 55), count=300)
    rows = list({event["event_id"]: to_feed_record(event) for event in events}.values())
    edge_case_values = {
        "user_id": [
            *(
                None,
                "",
                " ",
                " 30 ",
                "0030",
                "0" * 30 + "31",
                "+3",
                "-3",
                "3.0",
                "3e1",
                "3\n",
            ),
            *("\t3", "3 3", "７", "n/a", str(2**63 - 1), str(2**63)),
        ],
        "time_ms": [None, -1, 0, 253402300799999, 253402300800000, 2**63 - 1, -(2**63)],
        "registration_ms": [-1, 2**63 - 1, 0, 253402300799999],
        "page": [None] * 5,
    }
    for column, values in edge_case_values.items():
        for row, value in zip(rng.sample(rows, len(values)), values, strict=True):
            row[column] = value
    return rows + rng.choices(rows, k=30)


def make_edge_case_cohort(seed: int, users: range) -> list[dict]:
    """Generate lifetime features with nulls, ties, and constant, duplicate and all-null columns."""
    rng = random.Random(seed)

    def sample_value(dtype: str) -> float | None:
        raw_value = rng.lognormvariate(0, 1.2)
        value = {"int": rng.randint(0, 1), "bigint": int(3 * raw_value)}.get(
            dtype, round(raw_value / 3, 2)
        )
        return None if rng.random() < 0.03 else value

    rows = []
    for user_id in users:
        row = {
            name: sample_value(schema.LIFETIME_FEATURES[name])
            for name in schema.NUMERIC_FEATURES
        }
        row |= {
            "user_id": user_id,
            "total_songs": row["page_nextsong"],
            "page_add_friend": seed,
            "std_song_length": None if seed == 0 else 1.5,
            "activity_trend": rng.choice([None, -1.0, 0.0, 25.0, rng.uniform(-1, 2)]),
            "days_since_registration": rng.choice([None, *range(-3, 40, 2), 400]),
            "is_paid": rng.choice([None, 0, 0, 1, 1, 3]),
            "gender": rng.choice(["F", "M", "f", None]),
            "state": rng.choice([*_STATES, f"N{seed}"]),
            "churn": int(
                rng.random() < (0.5 if (row["days_active"] or 0) < 3 else 0.15)
            ),
        }
        rows.append(row)
    return rows


def make_edge_case_scores() -> list[dict]:
    """Generate model scores with many ties and duplicates, a failed run, and a single-user fold."""
    rng = random.Random(5)
    rows = [
        {
            "user_id": user_id,
            "model": model,
            "feature_set": feature_set,
            "fold": 4 if user_id == 10 else rng.randrange(4),
            "score": rng.choice(
                [None, 0.0, 0.5, 1.0, 0.25, 0.75, rng.random(), rng.random()]
            ),
        }
        for user_id in range(150)
        for model in ("boosted", "forest", "logistic", "odd/name")
        for feature_set in ("base", "enriched")
        if rng.random() < 0.95
    ]
    rows += [{**rows[0], "model": "failed", "score": None}]
    return rows + rng.choices(rows, k=100)


def make_edge_case_tables() -> dict[str, pa.Table]:
    cohort_schema = {"user_id": "bigint", **schema.LIFETIME_FEATURES}
    unseen_page_event = {"event_id": 10**6, "user_id": 36, "ts": START, "page": "Login"}
    labels = (
        {"user_id": user_id, "churn": int(user_id % 4 == 0)}
        for user_id in range(5, 160)
    )
    return {
        "train_log": make_arrow_table(make_edge_case_events(), schema.LOG),
        "test_log": make_arrow_table(
            [unseen_page_event, *make_edge_case_events(2, range(35, 60), 2400)],
            schema.LOG,
        ),
        "log_feed": make_arrow_table(make_edge_case_feed(), schema.FEED),
        "train_cohort": make_arrow_table(
            make_edge_case_cohort(0, range(200)), {**cohort_schema, "churn": "int"}
        ),
        "test_cohort": make_arrow_table(
            make_edge_case_cohort(1, range(200, 260)), cohort_schema
        ),
        "model_scores": make_arrow_table(make_edge_case_scores(), schema.SCORES),
        "score_labels": make_arrow_table(labels, schema.LABELS),
    }


def make_users_with_signal(count: int = 900, seed: int = 0) -> pd.DataFrame:
    """Generate users with churn signal in ``x0``/``x1`` plus noise, duplicate and constant columns."""
    rng = np.random.default_rng(seed)
    churn = (rng.random(count) < 0.25).astype("int32")
    features = rng.normal(size=(count, 4)) + np.outer(churn, [1.5, -1.0, 0, 0])
    features[:, 3] = 1000 + 50 * (features[:, 3] + features[:, 2])
    users = pd.DataFrame(features, columns=["x0", "x1", "x2", "x3"])
    return users.assign(
        twin=users.x2, constant=0.1, user_id=np.arange(count), churn=churn
    )
