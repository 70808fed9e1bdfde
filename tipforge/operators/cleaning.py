"""Validate and deduplicate trips for tip model training, and report rejection reasons."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tipforge.cluster.bounded import create_local_df
from tipforge.functions.sql_text import literal, quoted
from tipforge.functions.timestamps import TimestampLike, timestamp_literal
from tipforge.functions.trip_features import DURATION_SQL, trip_features
from tipforge.operators.columns import nan_to_null, parse_timestamps, union_by_name
from tipforge.operators.ordering import with_gapless_positions
from tipforge.schema import (
    BASE_FIELDS,
    DROPOFF,
    OPTIONAL_FEES,
    PICKUP,
    RECORD_NO,
    TRIP_ID,
    ZONE_IDS,
)

REQUIRED_FIELDS = (
    PICKUP,
    DROPOFF,
    *ZONE_IDS,
    "trip_distance",
    "fare_amount",
    "tip_amount",
    "trip_type",
)
CARD_PAYMENT = 1


@dataclass(frozen=True)
class CleaningBounds:
    """Valid ranges for trip fields. A bound of None is not enforced.

    Distance and fare bounds are exclusive, and duration and zone id bounds are inclusive. The tip
    has an inclusive lower bound and an exclusive upper bound.
    """

    min_pickup_datetime: TimestampLike = "2024-01-01"
    min_trip_distance: float | None = 0
    max_trip_distance: float | None = 100
    min_fare_amount: float | None = 0
    max_fare_amount: float | None = 500
    min_duration_min: float | None = 1
    max_duration_min: float | None = 180
    min_tip_amount: float | None = 0
    max_tip_amount: float | None = 200
    min_location_id: int | None = 1
    max_location_id: int | None = 263

    def rules(self) -> dict[str, str]:
        """Return the SQL predicates a valid trip must satisfy, by rule name in reporting order."""
        zone_bounds = {">=": self.min_location_id, "<=": self.max_location_id}
        distance_bounds = {">": self.min_trip_distance, "<": self.max_trip_distance}
        duration_bounds = {">=": self.min_duration_min, "<=": self.max_duration_min}
        return {
            "card": f"payment_type = {CARD_PAYMENT}",
            "required": " AND ".join(f"{name} IS NOT NULL" for name in REQUIRED_FIELDS),
            "zone": " AND ".join(
                _build_range_predicate(zone, zone_bounds) for zone in ZONE_IDS
            ),
            "distance": _build_range_predicate("trip_distance", distance_bounds),
            "fare": _build_range_predicate(
                "fare_amount", {">": self.min_fare_amount, "<": self.max_fare_amount}
            ),
            "start": f"{PICKUP} >= {timestamp_literal(self.min_pickup_datetime)}",
            "order": f"{DROPOFF} > {PICKUP}",
            "duration": _build_range_predicate(DURATION_SQL, duration_bounds),
            "tip": _build_range_predicate(
                "tip_amount", {">=": self.min_tip_amount, "<": self.max_tip_amount}
            ),
        }

    def condition(self) -> str:
        return " AND ".join(self.rules().values())


def _build_range_predicate(expr: str, bounds: dict[str, float | None]) -> str:
    predicates = [
        f"{expr} {op} {literal(bound)}"
        for op, bound in bounds.items()
        if bound is not None
    ]
    return " AND ".join(predicates) or "true"


def _normalize_types(trips_df: DataFrame) -> DataFrame:
    return nan_to_null(parse_timestamps(trips_df, (PICKUP, DROPOFF)))


def filter_valid_trips(
    trips_df: DataFrame, bounds: CleaningBounds = CleaningBounds()
) -> DataFrame:
    """Return trips that pass every rule. Only card trips record a tip. Timestamps may be strings."""
    # Filter on raw columns to allow predicate pushdown; remaining NaNs fail the null check below.
    filtered_df = parse_timestamps(trips_df, (PICKUP, DROPOFF)).filter(
        bounds.condition()
    )
    return nan_to_null(filtered_df).filter(bounds.rules()["required"])


def deduplicate_trips(
    trips_df: DataFrame, ignored_columns: Sequence[str] = ()
) -> DataFrame:
    """Keep the first of any rows that differ only in ``record_no`` and ``ignored_columns``.

    Uses an aggregate rather than a window, so any number of duplicates collapse before the shuffle.
    """
    keyed_df = trips_df.selectExpr(
        "*", f"{_build_dedup_key(trips_df, ignored_columns)} AS _trip"
    )
    deduplicated_df = keyed_df.groupBy("_trip").agg(
        F.expr(f"min({RECORD_NO}) AS {RECORD_NO}"),
        *(
            F.expr(f"min_by({name}, {RECORD_NO}) AS {name}")
            for name in map(quoted, ignored_columns)
        ),
    )
    return deduplicated_df.select(RECORD_NO, "_trip.*", *map(quoted, ignored_columns))


def _build_dedup_key(trips_df: DataFrame, ignored_columns: Iterable[str]) -> str:
    """Build the SQL for a struct of the deduplication columns. Struct comparison is null-safe.

    One struct key also groups faster than twenty separate keys when nearly all rows are unique.
    """
    key_columns = [
        quoted(name)
        for name in trips_df.columns
        if name not in (RECORD_NO, *ignored_columns)
    ]
    return f"struct({', '.join(key_columns)})"


def clean_trip_records(
    trips_df: DataFrame, bounds: CleaningBounds = CleaningBounds()
) -> DataFrame:
    """Return valid, deduplicated trips with their derived features.

    Lineage columns are part of the deduplication key, so a trip found in two files is kept in both.
    """
    cleaned_df = deduplicate_trips(
        filter_valid_trips(trips_df.drop(*OPTIONAL_FEES), bounds)
    )
    return cleaned_df.withColumns(trip_features())


def assign_trip_ids(
    trips_df: DataFrame, file_column: str = "source_partition"
) -> DataFrame:
    """Add a sequential, zero-based ``trip_id``, ordered by file and then position in the file."""
    return with_gapless_positions(trips_df, TRIP_ID, file_column, RECORD_NO)


def find_rejected_trips(
    raw_df: DataFrame, bounds: CleaningBounds = CleaningBounds()
) -> DataFrame:
    """Return the trips that cleaning drops, with the first failed rule as ``reason``.

    A valid trip that duplicates an earlier one in the same file gets the reason ``repeat``, and its
    ``kept_record_no`` identifies the retained record.
    """
    trips_df = raw_df.select(RECORD_NO, "file_path", *BASE_FIELDS)
    when_clauses = " ".join(
        f"WHEN ({rule}) IS NOT TRUE THEN '{name}'"
        for name, rule in bounds.rules().items()
    )
    invalid_df = _normalize_types(trips_df).filter(
        f"({bounds.condition()}) IS NOT TRUE"
    )
    violations_df = invalid_df.selectExpr(
        RECORD_NO,
        "file_path",
        f"CASE {when_clauses} END AS reason",
        "bigint(NULL) AS kept_record_no",
    )
    duplicates_df = _find_duplicate_rows(filter_valid_trips(trips_df, bounds))
    return violations_df.union(
        duplicates_df.selectExpr(RECORD_NO, "file_path", "'repeat'", "kept_record_no")
    )


def _find_duplicate_rows(trips_df: DataFrame) -> DataFrame:
    """Return rows that duplicate an earlier row, with that row's ``kept_record_no``.

    The join is salted to spread heavily skewed keys over 64 tasks. Each group tracks its rows'
    salts in a bitmask and is replicated only for those salts.
    """
    salted_df = trips_df.selectExpr(
        RECORD_NO,
        f"{_build_dedup_key(trips_df, ())} AS _trip",
        f"int(xxhash64({RECORD_NO}) & 63) AS _salt",
    )
    groups_df = salted_df.groupBy("_trip").agg(
        F.expr(f"min({RECORD_NO}) AS kept_record_no"),
        F.expr("count(*) AS _copies"),
        F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"),
    )
    replicated_df = groups_df.filter("_copies > 1").selectExpr(
        "* EXCEPT (_copies, _salts)",
        "explode(filter(sequence(0, 63), salt -> getbit(_salts, salt) = 1)) AS _salt",
    )
    duplicates_df = salted_df.join(replicated_df, ["_trip", "_salt"]).filter(
        f"{RECORD_NO} > kept_record_no"
    )
    return duplicates_df.select(RECORD_NO, "_trip.*", "kept_record_no")


def summarise_duplicate_trips(raw_df: DataFrame) -> DataFrame:
    """Return one row per duplicated trip, with the number of files it appears in.

    ``collect_set`` stays small because a trip has at most one file per month. A distinct count
    would shuffle every trip a second time.
    """
    grouped = nan_to_null(raw_df).groupBy(*BASE_FIELDS)
    return (
        grouped.agg(
            F.expr(f"min({RECORD_NO}) AS first_record_no"),
            F.expr(f"max({RECORD_NO}) AS last_record_no"),
            F.expr("count(*) AS copies"),
            F.expr("bigint(size(collect_set(file_path))) AS file_count"),
        )
        .filter("copies > 1")
        .drop(*BASE_FIELDS)
    )


def compute_retention(
    trips_df: DataFrame,
    datasets: Sequence[str],
    bounds: CleaningBounds = CleaningBounds(),
) -> DataFrame:
    """Count the rows remaining per dataset after each cleaning step; empty datasets get zeros."""
    # Valid trips group with their duplicates; invalid ones get a null key and collapse map-side.
    flagged_df = _normalize_types(trips_df).selectExpr(
        "dataset",
        f"{bounds.rules()['card']} AS is_card",
        f"if({bounds.condition()}, {_build_dedup_key(trips_df, OPTIONAL_FEES)}, NULL) AS valid_trip",
    )
    datasets_df = create_local_df(
        trips_df.sparkSession, zip(datasets), "dataset string"
    )
    counts_df = union_by_name(
        [flagged_df.groupBy(flagged_df.columns).count(), datasets_df]
    )
    totals_df = counts_df.groupBy("dataset").agg(
        F.expr("coalesce(sum(count), 0) AS rows_before"),
        F.expr("sum(if(is_card, count, 0)) AS card_rows"),
        F.expr("sum(if(valid_trip IS NULL, 0, count)) AS valid_rows"),
        F.expr("count(valid_trip) AS rows_after"),
    )
    percent_kept = F.expr("coalesce(try_divide(100D * rows_after, rows_before), 0D)")
    return totals_df.withColumn("percent_kept", percent_kept)
