"""Features derived from a trip's timestamps and zones."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tipforge.functions.sql_text import literals
from tipforge.functions.timestamps import minutes_between
from tipforge.schema import DROPOFF, PICKUP, ZONE_IDS

# Days start at Monday = 0, hours refer to the pickup time, and zones are zone lookup table IDs.
WEEKEND_DAYS = (5, 6)
RUSH_HOURS = (7, 8, 9, 17, 18, 19)
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4, 5)
AIRPORT_ZONES = (1, 132, 138)

DURATION_SQL = minutes_between(PICKUP, DROPOFF)


def _indicator_sql(condition: str) -> str:
    return f"if({condition}, 1, 0)"


_IS_WEEKEND = f"weekday({PICKUP}) IN ({literals(WEEKEND_DAYS)})"

DERIVED_FEATURES = {
    "trip_duration_min": DURATION_SQL,
    "pickup_hour": f"hour({PICKUP})",
    "pickup_dayofweek": f"weekday({PICKUP})",
    "pickup_month": f"month({PICKUP})",
    "is_weekend": _indicator_sql(_IS_WEEKEND),
    "is_rush_hour": _indicator_sql(
        f"NOT {_IS_WEEKEND} AND hour({PICKUP}) IN ({literals(RUSH_HOURS)})"
    ),
    "is_night": _indicator_sql(f"hour({PICKUP}) IN ({literals(NIGHT_HOURS)})"),
    "is_airport": _indicator_sql(
        " OR ".join(
            f"{zone_column} IN ({literals(AIRPORT_ZONES)})" for zone_column in ZONE_IDS
        )
    ),
}


def trip_features() -> dict[str, Column]:
    """Return the duration, date parts and non-null 0/1 flags as a mapping for ``withColumns``."""
    return {name: F.expr(sql) for name, sql in DERIVED_FEATURES.items()}
