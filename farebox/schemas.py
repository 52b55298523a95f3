"""Declared schemas, column lists and constants of the trip model.

Trip-specific names live here so that the operators can stay generic.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

# Services as labelled by the models (capitalised) and by the lake files (lower case).
SERVICES = ("Green", "Yellow")
LAKE_SERVICES = ("green", "yellow")

MONEY = T.DecimalType(18, 3)
MONEY_SUM = T.DecimalType(28, 3)

# Charges carried through every layer, in the order the fact declares them.
CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "total_amount",
)

# Vendor ids with a known meter vendor name; any other id has no name.
VENDOR_NAMES = {
    1: "Creative Mobile Technologies",
    2: "VeriFone Inc.",
    4: "Unknown/Other",
}

# Key of one trip: a vendor, the pickup second, the pickup zone and the service.
TRIP_KEY = ("vendor_id", "pickup_datetime", "pickup_location_id", "service_type")

# Text written for a NULL key part when the surrogate trip key is hashed.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


_TYPES = {
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "string": T.StringType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "decimal(18,3)": MONEY,
    "decimal(28,3)": MONEY_SUM,
    "decimal(38,3)": T.DecimalType(38, 3),
}


def _fields(spec: str) -> list[T.StructField]:
    out = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, typ = part.split()
        out.append(T.StructField(name, _TYPES[typ], True))
    return out


def struct(spec: str) -> T.StructType:
    """Build a nullable StructType from ``"name type, name type, ..."``."""
    return T.StructType(_fields(spec))


# Raw yellow rows as the lake files hold them: epoch-nanosecond times, 64-bit codes.
YELLOW_LAKE = struct(
    "VendorID bigint, tpep_pickup_datetime bigint, tpep_dropoff_datetime bigint, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, "
    "store_and_fwd_flag string, PULocationID bigint, DOLocationID bigint, "
    "payment_type bigint, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double"
)

# Raw green rows as a CSV loader leaves them: text times, codes with blanks as doubles.
GREEN_LAKE = struct(
    "VendorID double, lpep_pickup_datetime string, lpep_dropoff_datetime string, "
    "store_and_fwd_flag string, RatecodeID double, PULocationID bigint, "
    "DOLocationID bigint, passenger_count double, trip_distance double, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type double, trip_type double, "
    "congestion_surcharge double"
)

# Declared raw schemas that a lake file is checked against before loading:
# codes and nanosecond times as bigint, flags as text, charges as double.
YELLOW_DECLARED = YELLOW_LAKE
GREEN_DECLARED = struct(
    "VendorID bigint, lpep_pickup_datetime bigint, lpep_dropoff_datetime bigint, "
    "store_and_fwd_flag string, RatecodeID bigint, PULocationID bigint, "
    "DOLocationID bigint, passenger_count bigint, trip_distance double, "
    "fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type bigint, trip_type bigint, "
    "congestion_surcharge double"
)

# The typed raw green table: codes as bigint, times as wall-clock timestamps.
GREEN_RAW = struct(
    "VendorID bigint, lpep_pickup_datetime timestamp_ntz, "
    "lpep_dropoff_datetime timestamp_ntz, store_and_fwd_flag string, "
    "RatecodeID bigint, PULocationID bigint, DOLocationID bigint, "
    "passenger_count bigint, trip_distance double, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, ehail_fee double, "
    "improvement_surcharge double, total_amount double, payment_type bigint, "
    "trip_type bigint, congestion_surcharge double"
)

# Green times: a raw row without valid ones is no trip.
GREEN_TIMES = ("lpep_pickup_datetime", "lpep_dropoff_datetime")

# Green columns that must convert for a row to load, in the order they are checked.
_CHECKED_FIRST = ("VendorID", *GREEN_TIMES, "RatecodeID", "passenger_count", "payment_type", "trip_type")
GREEN_CHECKED = (*_CHECKED_FIRST, *(c for c in GREEN_RAW.fieldNames() if c not in _CHECKED_FIRST))

ZONE_LOOKUP = struct("locationid int, borough string, zone string, service_zone string")
PAYMENT_LOOKUP = struct("payment_type int, description string")

STAGED_GREEN = struct(
    "vendor_id int, rate_code_id int, pickup_location_id int, dropoff_location_id int, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, passenger_count int, trip_distance decimal(18,3), "
    "trip_type int, fare_amount decimal(18,3), extra decimal(18,3), "
    "mta_tax decimal(18,3), tip_amount decimal(18,3), tolls_amount decimal(18,3), "
    "ehail_fee decimal(18,3), improvement_surcharge decimal(18,3), "
    "total_amount decimal(18,3), payment_type int"
)

STAGED_YELLOW = T.StructType(
    [f for f in STAGED_GREEN.fields if f.name not in ("trip_type", "ehail_fee")]
)

UNIONED = T.StructType(STAGED_GREEN.fields + [T.StructField("service_type", T.StringType())])

TRIPS = struct(
    "trip_id string, vendor_id int, service_type string, rate_code_id int, "
    "pickup_location_id int, dropoff_location_id int, pickup_datetime timestamp_ntz, "
    "dropoff_datetime timestamp_ntz, store_and_fwd_flag string, passenger_count int, "
    "trip_distance decimal(18,3), trip_type int, fare_amount decimal(18,3), "
    "extra decimal(18,3), mta_tax decimal(18,3), tip_amount decimal(18,3), "
    "tolls_amount decimal(18,3), ehail_fee decimal(18,3), "
    "improvement_surcharge decimal(18,3), total_amount decimal(18,3), "
    "payment_type int, payment_type_description string"
)

# The declared 27-column trip fact contract, in contract order.
FACT_CONTRACT = struct(
    "trip_id string, vendor_id int, service_type string, rate_code_id int, "
    "pickup_location_id int, pickup_borough string, pickup_zone string, "
    "dropoff_location_id int, dropoff_borough string, dropoff_zone string, "
    "pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, passenger_count int, trip_distance decimal(18,3), "
    "trip_type int, trip_duration_minutes bigint, fare_amount decimal(18,3), "
    "extra decimal(18,3), mta_tax decimal(18,3), tip_amount decimal(18,3), "
    "tolls_amount decimal(18,3), ehail_fee decimal(18,3), "
    "improvement_surcharge decimal(18,3), total_amount decimal(18,3), "
    "payment_type int, payment_type_description string"
)

DIM_ZONES = struct("location_id int, borough string, zone string, service_zone string")
DIM_VENDORS = struct("vendor_id int, vendor_name string")

# Monthly source files the lake should hold: service -> (first month, last month).
LAKE_MANIFEST = {
    "green": ("2019-01-01", "2020-12-01"),
    "yellow": ("2019-01-01", "2019-07-01"),
}
