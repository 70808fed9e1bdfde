"""Column names and types of trips and prediction requests."""

RECORD_NO = "record_no"
TRIP_ID = "trip_id"
PICKUP = "lpep_pickup_datetime"
DROPOFF = "lpep_dropoff_datetime"
ZONE_IDS = ("pulocationid", "dolocationid")
BOROUGHS = ("pu_borough", "do_borough")
LINEAGE_COLUMNS = ("source_partition", "source_year")
LABEL = "tip_amount"
PREDICTION = "predicted_tip_amount"

MODELING = "modeling"
HOLDOUT = "holdout"

# The fields that every monthly trip file is expected to have.
BASE_FIELDS = {
    "vendorid": "bigint",
    PICKUP: "timestamp_ntz",
    DROPOFF: "timestamp_ntz",
    "store_and_fwd_flag": "string",
    "ratecodeid": "double",
    "pulocationid": "bigint",
    "dolocationid": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "payment_type": "double",
    "trip_type": "double",
    "congestion_surcharge": "double",
}
OPTIONAL_FEES = {"ehail_fee": "double", "cbd_congestion_fee": "double"}
TRIP_FIELDS = BASE_FIELDS | OPTIONAL_FEES

# Raw trip schema: the record's position in the input, its source file, and the trip fields.
RAW_TRIP_FIELDS = {RECORD_NO: "bigint", "file_path": "string"} | TRIP_FIELDS

# Prediction request keys, cased as clients send them. Column names use the lowercase form.
REQUEST_FIELDS = {
    "RatecodeID": "double",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "passenger_count": "double",
    "trip_distance": "double",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "trip_type": "double",
    "congestion_surcharge": "double",
    "source_year": "bigint",
    "trip_duration_min": "double",
    "pickup_hour": "bigint",
    "pickup_dayofweek": "bigint",
    "pickup_month": "bigint",
    "is_weekend": "bigint",
    "is_rush_hour": "bigint",
    "is_night": "bigint",
    "is_airport": "bigint",
    "PU_borough": "string",
    "DO_borough": "string",
}
MODEL_INPUTS = tuple(key.lower() for key in REQUEST_FIELDS)
NUMERIC_INPUTS = tuple(name for name in MODEL_INPUTS if name not in BOROUGHS)

# Maximum number of features an encoder can produce or a model can accept. Each category becomes a
# feature, so exceeding this indicates a high-cardinality input included by mistake, such as an ID.
MAX_FEATURES = 4_096
