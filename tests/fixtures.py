"""Hand-built trip rows with known outcomes (made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from farebox import schemas as S
from farebox.plans.inputs import Sources

EPOCH = datetime(1970, 1, 1)


def ns(text: str | None) -> int | None:
    if text is None:
        return None
    dt = datetime.fromisoformat(text)
    delta = dt - EPOCH
    return (delta.days * 86400 + delta.seconds) * 1_000_000_000 + delta.microseconds * 1000


def _green(vendor, pickup, dropoff, zone, payment, fare, source="green_tripdata_2019-01.csv.gz"):
    return {
        "VendorID": vendor, "lpep_pickup_datetime": pickup, "lpep_dropoff_datetime": dropoff,
        "store_and_fwd_flag": "N", "RatecodeID": 1.0, "PULocationID": zone, "DOLocationID": 1,
        "passenger_count": 1.0, "trip_distance": 1.5, "fare_amount": fare, "extra": 0.5,
        "mta_tax": 0.5, "tip_amount": 0.0, "tolls_amount": 0.0, "ehail_fee": None,
        "improvement_surcharge": 0.3, "total_amount": fare + 1.3, "payment_type": payment,
        "trip_type": 1.0, "congestion_surcharge": None, "source_file": source,
    }


def _yellow(vendor, pickup, dropoff, zone, payment, fare, source="yellow_tripdata_2019-01.csv.gz"):
    return {
        "VendorID": vendor, "tpep_pickup_datetime": ns(pickup), "tpep_dropoff_datetime": ns(dropoff),
        "passenger_count": 1, "trip_distance": 2.0, "RatecodeID": 1, "store_and_fwd_flag": "N",
        "PULocationID": zone, "DOLocationID": 1, "payment_type": payment, "fare_amount": fare,
        "extra": 0.5, "mta_tax": 0.5, "tip_amount": 1.0, "tolls_amount": 0.0,
        "improvement_surcharge": 0.3, "total_amount": fare + 2.3, "congestion_surcharge": 2.5,
        "source_file": source,
    }


GREEN_ROWS = [
    # 1: kept, duration 1
    _green(1.0, "2019-01-05 10:00:59", "2019-01-05 10:01:00", 56, 1.0, 10.50),
    # 2: same key as 1 with a later dropoff: dropped
    _green(1.0, "2019-01-05 10:00:59", "2019-01-05 10:20:00", 56, 1.0, 99.00),
    # 4: kept, duration 11, NULL payment becomes 0 / Unknown
    _green(2.0, "2019-01-31 23:59:59", "2019-02-01 00:10:00", 57, None, 4.50),
    # 5: no vendor: dropped by staging, still counted by the lake report
    _green(None, "2019-01-06 08:00:00", "2019-01-06 08:05:00", 56, 1.0, 3.00),
    # unreadable pickup text: rejected by the typed load, NULL month in the lake report
    _green(2.0, "2019-02-30 08:15:00", "2019-03-01 08:20:00", 56, 1.0, 1.00),
]

YELLOW_ROWS = [
    # 3: same key as 1 but another service: kept, duration 10
    _yellow(1, "2019-01-05 10:00:59", "2019-01-05 10:10:00", 56, 2, 7.25),
    # 6: unmapped vendor, zone and payment code; dropoff before pickup
    _yellow(5, "2019-02-01 00:00:00", "2019-01-31 23:58:00", 999, 9, -5.00),
    # 7: NULL dropoff sorts last: dropped in favour of 8
    _yellow(4, "2019-01-10 12:00:00", None, 1, 1, 20.00),
    # 8: kept, duration 30
    _yellow(4, "2019-01-10 12:00:00", "2019-01-10 12:30:00", 1, 1, 21.00),
]

ZONES = [
    (1, "EWR", "Newark Airport", "EWR"),
    (56, "Queens", "Corona", "Boro Zone"),
    (57, "Queens", "Corona", "Boro Zone"),
    (265, "Unknown", "NA", "N/A"),
]

PAYMENTS = [
    (0, "Unknown"), (1, "Credit card"), (2, "Cash"), (3, "No charge"),
    (4, "Dispute"), (5, "Unknown"), (6, "Voided trip"),
]


def edge_sources(spark: SparkSession) -> Sources:
    file_field = T.StructField("source_file", T.StringType())
    green_schema = T.StructType(S.GREEN_LAKE.fields + [file_field])
    yellow_schema = T.StructType(S.YELLOW_LAKE.fields + [file_field])
    green = spark.createDataFrame([tuple(r[f] for f in green_schema.fieldNames()) for r in GREEN_ROWS], green_schema)
    yellow = spark.createDataFrame([tuple(r[f] for f in yellow_schema.fieldNames()) for r in YELLOW_ROWS], yellow_schema)
    zones = spark.createDataFrame(ZONES, "locationid bigint, borough string, zone string, service_zone string")
    payments = spark.createDataFrame(PAYMENTS, "payment_type bigint, description string")
    return Sources(green=green, yellow=yellow, zones=zones, payments=payments)
