"""Synthetic trip, zone and model data for the tests."""

import datetime
import math
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tipforge.cluster.bounded import create_local_df
from tipforge.functions.sql_text import to_ddl
from tipforge.schema import RAW_TRIP_FIELDS, DROPOFF, PICKUP
from tipforge.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
TRIP_SCHEMA = pa.schema(
    {name: _ARROW_TYPES[dtype] for name, dtype in RAW_TRIP_FIELDS.items()}
)

# Zone 5 is duplicated and zone 9 is missing; two boroughs differ only in case.
ZONE_BOROUGHS = [
    (1, "Airfield"),
    (2, "North"),
    (3, "north"),
    (4, "St. Anne's Isle"),
    (5, "Outdated"),
    (6, "Süd"),
    (7, "N/A"),
    (8, None),
    (None, "Nowhere"),
    (5, "North"),
    (10, "New Town"),
]


def parse_datetime(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def trip(
    pickup: str | None = "2024-03-15 08:00:00", minutes: float | None = 20, **changes
) -> dict:
    """Return a valid card-paid trip in its pickup month's file; ``changes`` overrides fields."""
    start = pickup and parse_datetime(pickup)
    end = (
        start + datetime.timedelta(minutes=minutes)
        if start and minutes is not None
        else None
    )
    month = (pickup or "2024-03")[:7]
    return {
        "file_path": f"{month[:4]}/trips_{month}.parquet",
        "vendorid": 2,
        PICKUP: start,
        DROPOFF: end,
        "store_and_fwd_flag": "N",
        "ratecodeid": 1.0,
        "pulocationid": 2,
        "dolocationid": 4,
        "passenger_count": 1.0,
        "trip_distance": 2.5,
        "fare_amount": 14.0,
        "extra": 0.0,
        "mta_tax": 0.5,
        "tip_amount": 2.75,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 18.25,
        "payment_type": 1.0,
        "trip_type": 1.0,
        "congestion_surcharge": 0.0,
    } | changes


def add_record_numbers(trips: list[dict]) -> list[dict]:
    return [{"record_no": record_no} | row for record_no, row in enumerate(trips)]


def make_trips_df(spark, trips: list[dict]):
    return create_local_df(spark, add_record_numbers(trips), to_ddl(RAW_TRIP_FIELDS))


def make_zone_rows() -> list[dict]:
    return [
        {
            "line_no": n,
            "locationid": zone,
            "borough": borough,
            "zone_name": "",
            "service_zone": "x",
        }
        for n, (zone, borough) in enumerate(ZONE_BOROUGHS)
    ]


def make_zones_df(spark):
    return create_local_df(spark, make_zone_rows(), SCHEMAS["zones"])


def generate_trips(count: int = 1_400, seed: int = 5) -> list[dict]:
    """Generate trips from 2024 to April 2026 with fare-correlated tips; 2026 trips are longer."""
    rng = np.random.default_rng(seed)
    trips = []
    for offset_seconds in rng.integers(0, 850 * 86_400, count).tolist():
        start = parse_datetime("2024-01-01") + datetime.timedelta(
            seconds=offset_seconds
        )
        distance = round(rng.gamma(2, 1.5) + 0.1 + 4 * (start.year == 2026), 2)
        fare = round(3 + 2.5 * distance + rng.uniform(0, 12), 1)
        fields = {
            "pulocationid": int(rng.integers(1, 10 + (start.year > 2024))),
            "dolocationid": int(rng.integers(1, 10)),
            "passenger_count": [1.0, 1.0, 2.0, 5.0, None, math.nan][rng.integers(6)],
            "trip_distance": distance,
            "fare_amount": fare,
            "extra": float(rng.integers(3)),
            "congestion_surcharge": None if start.year == 2024 else 2.75,
            "tip_amount": round(max(0.0, 0.2 * fare + rng.normal(0, 0.4)), 2),
        }
        trips.append(
            trip(str(start), int(2 + 3 * distance + rng.integers(9)), **fields)
        )
    edge_cases = [
        *trips[:5],
        trips[5] | {"file_path": "2025/trips_2025-12.parquet"},
        trip("2023-11-20 10:00:00"),
        trip("2010-01-01 00:00:00", file_path="2024/trips_2024-02.parquet"),
        trip("2024-03-10 01:50:00", congestion_surcharge=None),
        trip("2025-01-01 00:00:00", tolls_amount=-0.0),
        trip("2025-07-01 00:00:00"),
        trip("2025-12-31 23:59:59", file_path="2026/trips_2026-01.parquet"),
        trip(None),
        trip(minutes=-5),
        trip(payment_type=2.0),
        trip(fare_amount=math.nan),
        trip(fare_amount=-14.0, tip_amount=-2.75),
        trip(pulocationid=None, store_and_fwd_flag=""),
    ]
    return add_record_numbers(trips + edge_cases)


def make_encoder_rows() -> list[dict]:
    def make_row(name, input_name, category="", fill_value=0.0, center=0.0, spread=1.0):
        metadata = {
            "feature": name,
            "input_name": input_name,
            "is_indicator": bool(category),
        }
        scaling = {"fill_value": fill_value, "center": center, "spread": spread}
        return metadata | {"category": category} | scaling

    return [
        make_row(
            "fare_amount", "fare_amount", fill_value=15.0, center=16.0, spread=6.0
        ),
        make_row(
            "trip_distance", "trip_distance", fill_value=2.0, center=3.0, spread=2.0
        ),
        make_row("passenger_count", "passenger_count", fill_value=1.0, center=1.5),
        make_row("pu_borough_North", "pu_borough", "North", fill_value=1.0),
        make_row("pu_borough_north", "pu_borough", "north"),
        make_row("is_night", "is_night"),
    ]


def generate_forest_rows(trees: int = 3, depth: int = 5, seed: int = 11) -> list[dict]:
    """Generate node rows for unbalanced trees, plus one single-leaf tree.

    Some features are split on repeatedly and one is never used.
    """
    rng, rows = np.random.default_rng(seed), []
    features = [row["feature"] for row in make_encoder_rows()[:-1]]

    def grow_subtree(tree_no: int, level: int, tips: np.ndarray) -> int:
        node_id = 7 * len(rows) + 3
        node = {
            "node_id": node_id,
            "tree_no": tree_no,
            "node_depth": level,
            "is_leaf": True,
        }
        node |= {
            "feature": "",
            "threshold": 0.0,
            "left_id": node_id,
            "right_id": node_id,
        }
        node |= {"n_rows": len(tips), "impurity": tips.var(), "node_value": tips.mean()}
        rows.append(node)
        if level < depth and len(tips) > 1 and (level < 2 or rng.random() < 0.8):
            split_index = rng.integers(1, len(tips))
            node.update(
                is_leaf=False, feature=rng.choice(features), threshold=rng.random()
            )
            node["left_id"] = grow_subtree(tree_no, level + 1, tips[:split_index])
            node["right_id"] = grow_subtree(tree_no, level + 1, tips[split_index:])
        return node_id

    for tree_no in range(1, trees + 1):
        grow_subtree(tree_no, 0, np.sort(rng.gamma(2, 1.5, 500)))
    grow_subtree(trees + 1, 0, np.array([2.5]))
    return rows[::-1]


def write_data_folder(folder: Path) -> None:
    forest = pa.Table.from_pylist(generate_forest_rows())
    depth_idx = forest.schema.get_field_index("node_depth")
    text_trip = trip() | {PICKUP: "2024-03-15 08:00:00", DROPOFF: "soon"}
    del text_trip["congestion_surcharge"]
    request = {
        "request_id": 1,
        "received_at": parse_datetime("2026-01-05"),
        "body": "{}",
    }
    tables = {
        "trips": pa.Table.from_pylist(generate_trips(), TRIP_SCHEMA),
        "text_trips": pa.Table.from_pylist(add_record_numbers([text_trip])),
        "tip_requests": pa.Table.from_pylist([request]),
        "zones": pa.Table.from_pylist(make_zone_rows()),
        "saved_encoder": pa.Table.from_pylist(make_encoder_rows()),
        "saved_forest": forest.set_column(
            depth_idx, "node_depth", forest[depth_idx].cast(pa.int32())
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
