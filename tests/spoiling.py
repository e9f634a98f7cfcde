"""Build copies of the exported tables with synthetic data quality issues for testing."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from airshed.schemas import BRONZE_TABLES, TABLES
from tests.building import INF, NAN

NON_NULLABLE_COLUMNS = {
    "response_id",
    "record_id",
    "fetched_at",
    "crawl_id",
    "country_id",
    "page",
}

# Replacement values injected at random, keyed by column name.
EDGE_CASE_VALUES = {
    "value": [
        NAN,
        INF,
        -INF,
        -0.0,
        0.0,
        1000.0,
        35.4,
        9.004999999999999,
        1.005,
        -2.675,
        4.5e7,
    ],
    "city": ["", " ", "Springfield", "springfield"],
    "state": ["", "Nowhere"],
    "timezone": ["+02:00", "america/toronto", "Pacific/Kiritimati", "EST"],
    "parameter_name": ["PM25", "pm25 ", "no2", "o3"],
    "sensors": [
        "",
        "[",
        "7",
        '{"id":1}',
        '[{"id":0},null,[],{"name":"x"}]',
        '[{"id":5}] and more',
    ],
    "body": [
        "",
        "null",
        "[]",
        "{}",
        '{"results":null}',
        '{"results":[null]}',
        '{"results":[]} x',
    ],
    "retry_after": ["", "007", "1234567890", "-1", "5\n", "٣"],
    "status": [429, 500, 200],
    "page": [0, -1, 7],
    "latest_lat": [90.0, -89.9, 91.0, NAN],
    "latest_lon": [180.0, -180.0, 179.99],
    "coordinates": [
        {"latitude": 90.0, "longitude": 10.0},
        {"latitude": 89.999, "longitude": -170.0},
        {"latitude": 0.0, "longitude": 180.0},
        {"latitude": -0.0, "longitude": -180.0},
        {"latitude": 95.0, "longitude": 0.0},
        {"latitude": INF, "longitude": NAN},
    ],
}


def build_dirty_tables(
    data_dir: str, corruption_rate: float = 0.06, seed: int = 1
) -> dict[str, list[dict]]:
    """Return the tables with injected nulls, edge-case values, duplicate rows and key skew.

    A third of the rows in each record log are assigned to one hot key. Keys remain non-null and
    unique where the schemas require it, and rows that share an ID are exact duplicates.
    """
    rng = random.Random(seed)
    tables = {}
    for name, spec in TABLES.items():
        rows = pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        dedup_columns = spec.key or [next(iter(rows[0]))]
        rows = list(
            {
                tuple(row[column] for column in dedup_columns): row for row in rows
            }.values()
        )
        required_columns = NON_NULLABLE_COLUMNS | {
            *spec.key,
            "sensor_id",
            "latitude",
            "longitude",
        }
        if name == "reading_records":
            required_columns.add("location_id")
        for row in rows:
            for column in row:
                if column in EDGE_CASE_VALUES and rng.random() < corruption_rate:
                    row[column] = rng.choice(EDGE_CASE_VALUES[column])
                elif (
                    column not in required_columns
                    and rng.random() < corruption_rate / 2
                ):
                    row[column] = None
        if name.endswith("_records"):
            skew_column = "sensor_id" if name == "reading_records" else "location_id"
            hot_key = next(
                row[skew_column] for row in rows if row[skew_column] is not None
            )
            for row in rng.sample(rows, len(rows) // 3):
                row[skew_column] = hot_key
        if name not in BRONZE_TABLES:
            rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
        tables[name] = rows
    return tables
