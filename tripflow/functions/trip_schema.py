"""The declared trip schema, the loader's defaults and the null-token list."""

from __future__ import annotations

# Declared types of the monthly trip file, bound to columns by name.  Integer
# columns are nullable 64-bit integers, amounts are doubles, the flag is text.
TRIP_DECLARED_TYPES: dict[str, str] = {
    "VendorID": "bigint",
    "passenger_count": "bigint",
    "trip_distance": "double",
    "RatecodeID": "bigint",
    "store_and_fwd_flag": "string",
    "PULocationID": "bigint",
    "DOLocationID": "bigint",
    "payment_type": "bigint",
    "fare_amount": "double",
    "extra": "double",
    "mta_tax": "double",
    "tip_amount": "double",
    "tolls_amount": "double",
    "improvement_surcharge": "double",
    "total_amount": "double",
    "congestion_surcharge": "double",
}

# Columns parsed as zone-less timestamps.
TRIP_TIMESTAMP_COLUMNS: tuple[str, ...] = ("tpep_pickup_datetime", "tpep_dropoff_datetime")

# Types of columns that only newer files have.  A table of many months needs them
# fixed, as a month's values alone may look like another type.
NEWER_COLUMN_TYPES: dict[str, str] = {"airport_fee": "double"}

# Column order of a monthly trip file as published (airport_fee only in newer files).
TRIP_FILE_COLUMNS: tuple[str, ...] = (
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
)

# Amount columns that make up total_amount.
TRIP_AMOUNT_PARTS: tuple[str, ...] = (
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "congestion_surcharge", "airport_fee",
)

# The missing-value tokens of the CSV reader the loader follows (pandas'
# default na_values), matched exactly and case-sensitively.
NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None",
    "n/a", "nan", "null",
)

# Text the reader accepts as booleans when inferring a column type.
TRUE_TOKENS: tuple[str, ...] = ("True", "TRUE", "true")
FALSE_TOKENS: tuple[str, ...] = ("False", "FALSE", "false")

# SQL column types the loader's CREATE TABLE uses for each Spark type.
SQL_TYPE_NAMES: dict[str, str] = {
    "bigint": "BIGINT",
    "double": "FLOAT(53)",
    "string": "TEXT",
    "timestamp_ntz": "TIMESTAMP WITHOUT TIME ZONE",
    "timestamp": "TIMESTAMP WITHOUT TIME ZONE",
    "boolean": "BOOLEAN",
}

DEFAULT_TARGET_TABLE = "yellow_taxi_data"
DEFAULT_CHUNKSIZE = 100_000
ZONE_TABLE = "taxi_zones"
DEFAULT_YEAR = 2021
DEFAULT_MONTH = 1

# Name of one monthly trip file.
MONTHLY_FILE_TEMPLATE = "yellow_tripdata_{year}-{month:02d}.csv.gz"


def check_month(month: int) -> int:
    """Reject a month outside 1 to 12."""
    if not isinstance(month, int) or isinstance(month, bool) or not 1 <= month <= 12:
        raise ValueError(f"month must be an integer from 1 to 12, got {month!r}")
    return month


def monthly_file_name(year: int, month: int) -> str:
    """File name of one month's trips, with a zero-padded month."""
    check_month(month)
    return MONTHLY_FILE_TEMPLATE.format(year=int(year), month=month)


def monthly_file_path(folder: str, year: int, month: int) -> str:
    """Path of one month's file in a feed folder; other months are never opened."""
    return f"{folder.rstrip('/')}/{monthly_file_name(year, month)}"
