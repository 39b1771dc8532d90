"""Typed and inferred CSV reading, null tokens, strict conversion and file-order index."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.helpers import TRIP_HEADER, trip_line, write_csv
from tripflow.functions.trip_schema import NULL_TOKENS, monthly_file_name
from tripflow.sources.csv_files import (
    infer_schema_report, read_csv_inferred, read_csv_text, read_csv_typed)


@pytest.fixture()
def tmp():
    return tempfile.mkdtemp(prefix="tripflow-csv-")


def test_types_bind_by_name_whatever_the_header_order(spark, tmp):
    header = list(reversed(TRIP_HEADER))
    path = write_csv(f"{tmp}/t.csv.gz", header, [trip_line(i) for i in range(5)])
    df = read_csv_typed(spark, path)
    assert df.columns[0] == "index"
    types = dict(df.dtypes)
    assert types["VendorID"] == "bigint" and types["fare_amount"] == "double"
    assert types["tpep_pickup_datetime"] == "timestamp_ntz"
    first = df.where("index = 0").first()
    assert first.fare_amount == 10.25 and first.PULocationID == 1


def test_integers_accept_whole_decimals_and_exponents(spark, tmp):
    rows = [trip_line(0, VendorID="1.0"), trip_line(1, VendorID="1e3"),
            trip_line(2, VendorID="9007199254740993")]
    path = write_csv(f"{tmp}/t.csv.gz", TRIP_HEADER, rows)
    got = [r.VendorID for r in read_csv_typed(spark, path).orderBy("index").collect()]
    assert got == [1, 1000, 9007199254740993]


@pytest.mark.parametrize("bad", ["1.5", "abc"])
def test_bad_integer_fails_on_collect(spark, tmp, bad):
    path = write_csv(f"{tmp}/t.csv.gz", TRIP_HEADER, [trip_line(0), trip_line(1, passenger_count=bad)])
    df = read_csv_typed(spark, path)
    with pytest.raises(Exception, match="passenger_count"):
        df.collect()


def test_unparseable_timestamp_fails(spark, tmp):
    path = write_csv(f"{tmp}/t.csv.gz", TRIP_HEADER,
                     [trip_line(0, tpep_pickup_datetime="yesterday")])
    with pytest.raises(Exception, match="tpep_pickup_datetime"):
        read_csv_typed(spark, path).collect()


def test_every_null_token_is_null_in_text_and_numbers(spark, tmp):
    rows = [trip_line(i, store_and_fwd_flag=tok, congestion_surcharge=tok)
            for i, tok in enumerate(NULL_TOKENS)]
    path = write_csv(f"{tmp}/t.csv.gz", TRIP_HEADER, rows)
    df = read_csv_typed(spark, path)
    assert df.where("store_and_fwd_flag IS NOT NULL OR congestion_surcharge IS NOT NULL").count() == 0
    assert df.count() == len(NULL_TOKENS)


def test_text_is_kept_verbatim(spark, tmp):
    rows = [trip_line(0, store_and_fwd_flag=" N"), trip_line(1, store_and_fwd_flag="y "),
            trip_line(2, store_and_fwd_flag='x "q" y'), trip_line(3, store_and_fwd_flag="two\nlines")]
    path = write_csv(f"{tmp}/t.csv.gz", TRIP_HEADER, rows)
    got = [r.store_and_fwd_flag for r in read_csv_typed(spark, path).orderBy("index").collect()]
    assert got == [" N", "y ", 'x "q" y', "two\nlines"]


def test_short_rows_padded_and_long_rows_fail(spark, tmp):
    path = write_csv(f"{tmp}/t.csv.gz", TRIP_HEADER, [trip_line(0)], raw_lines=["2,2024-01-01 00:00:00,2024-01-01 00:01:00"])
    df = read_csv_typed(spark, path).orderBy("index").collect()
    assert df[1].passenger_count is None and df[1].VendorID == 2
    long_line = ",".join(trip_line(1)[c] for c in TRIP_HEADER) + ",surplus"
    path2 = write_csv(f"{tmp}/u.csv.gz", TRIP_HEADER, [trip_line(0)], raw_lines=[long_line])
    with pytest.raises(Exception, match="more fields"):
        read_csv_typed(spark, path2).collect()


def test_header_only_gives_empty_typed_table(spark, tmp):
    path = write_csv(f"{tmp}/t.csv.gz", TRIP_HEADER, [])
    df = read_csv_typed(spark, path)
    assert df.count() == 0
    assert dict(df.dtypes)["trip_distance"] == "double"


def test_missing_date_column_is_an_error(spark, tmp):
    header = [c for c in TRIP_HEADER if c != "tpep_dropoff_datetime"]
    path = write_csv(f"{tmp}/t.csv.gz", header, [trip_line(0)])
    with pytest.raises(ValueError, match="date columns"):
        read_csv_typed(spark, path)


def test_undeclared_column_is_inferred(spark, tmp):
    header = TRIP_HEADER + ["airport_fee", "note"]
    rows = [trip_line(i, airport_fee="" if i == 1 else "1.75", note="a") for i in range(3)]
    path = write_csv(f"{tmp}/t.csv.gz", header, rows)
    types = dict(read_csv_typed(spark, path).dtypes)
    assert types["airport_fee"] == "double" and types["note"] == "string"


def test_index_is_file_order_across_many_splits(spark, tmp):
    n = 20000
    path = write_csv(f"{tmp}/big.csv", TRIP_HEADER, [trip_line(i, fare_amount=str(i)) for i in range(n)])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_csv_typed(spark, path)
        assert read_csv_text(spark, path).rdd.getNumPartitions() > 5
        rows = df.select("index", "fare_amount").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert sorted(r["index"] for r in rows) == list(range(n))
    assert all(r["index"] == int(r.fare_amount) for r in rows)


def test_several_files_each_numbered_from_zero(spark, tmp):
    a = write_csv(f"{tmp}/{monthly_file_name(2024, 1)}", TRIP_HEADER, [trip_line(i) for i in range(7)])
    b = write_csv(f"{tmp}/{monthly_file_name(2024, 2)}", TRIP_HEADER + ["airport_fee"],
                  [trip_line(i, airport_fee="0.5") for i in range(4)])
    df = read_csv_typed(spark, [a, b], file_name_col="f")
    got = {r.f: (r.n, r.lo, r.hi) for r in df.groupBy("f").agg(
        F.count("*").alias("n"), F.min("index").alias("lo"), F.max("index").alias("hi")).collect()}
    assert got == {os.path.basename(a): (7, 0, 6), os.path.basename(b): (4, 0, 3)}
    assert df.where("f LIKE '%01.csv.gz'").where("airport_fee IS NOT NULL").count() == 0


@pytest.mark.parametrize("suffix", ["csv", "csv.gz"])
def test_index_survives_a_change_of_split_size(spark, tmp, suffix):
    paths = [write_csv(f"{tmp}/resplit/part{k}.{suffix}", TRIP_HEADER,
                       [trip_line(i, VendorID=str(i)) for i in range(2000)]) for k in range(4)]
    setting = "spark.sql.files.minPartitionNum"
    try:
        spark.conf.set(setting, "2")
        df = read_csv_typed(spark, paths, file_name_col="file")
        spark.conf.set(setting, "23")
        rows = df.select("file", "index", "VendorID").collect()
    finally:
        spark.conf.unset(setting)
    assert len(rows) == len(set(rows)) == 8000
    assert all(r["index"] == r.VendorID for r in rows)


def test_inferred_types_follow_the_reader(spark, tmp):
    path = write_csv(f"{tmp}/z.csv", ["a", "b", "c", "d", "e", "f"], [
        {"a": "1", "b": "1", "c": "True", "d": "2024-01-01 00:00:00", "e": "x", "f": ""},
        {"a": "2", "b": "N/A", "c": "False", "d": "2024-01-02 00:00:00", "e": "NA", "f": ""},
    ])
    text = read_csv_text(spark, path)
    from tripflow.functions.columns import normalize_nulls
    cols = ["a", "b", "c", "d", "e", "f"]
    report = {r.column_name: (r.inferred_type, r.n_missing) for r in
              infer_schema_report(normalize_nulls(text, cols), cols).collect()}
    assert report == {"a": ("bigint", 0), "b": ("double", 1), "c": ("boolean", 0),
                      "d": ("string", 0), "e": ("string", 1), "f": ("double", 2)}
    df = read_csv_inferred(spark, path)
    assert dict(df.dtypes) == {"a": "bigint", "b": "double", "c": "boolean", "d": "string",
                               "e": "string", "f": "double"}


def test_session_time_zone_does_not_shift_timestamps(spark, tmp):
    path = write_csv(f"{tmp}/t.csv.gz", TRIP_HEADER,
                     [trip_line(0, tpep_pickup_datetime="2021-03-14 02:30:00")])
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        v = read_csv_typed(spark, path).select(F.col("tpep_pickup_datetime").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert v == "2021-03-14 02:30:00"


def test_large_gzip_files_each_in_own_partition_are_indexed(spark, tmp):
    paths = [write_csv(f"{tmp}/{monthly_file_name(2024, m)}", TRIP_HEADER,
                       [trip_line(i, fare_amount=str(i)) for i in range(3000 + 500 * m)])
             for m in (1, 2, 3)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        assert read_csv_text(spark, paths).rdd.getNumPartitions() == 3
        df = read_csv_typed(spark, paths, file_name_col="f")
        rows = df.select("f", "index", "fare_amount").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for m, p in zip((1, 2, 3), paths):
        mine = [r for r in rows if r.f == os.path.basename(p)]
        assert sorted(r["index"] for r in mine) == list(range(3000 + 500 * m))
        assert all(r["index"] == int(r.fare_amount) for r in mine)


def test_byte_order_mark_does_not_hide_the_first_column(spark, tmp):
    import gzip as gz
    path = f"{tmp}/bom.csv.gz"
    body = ",".join(TRIP_HEADER) + "\n" + ",".join(trip_line(0)[c] for c in TRIP_HEADER) + "\n"
    with gz.open(path, "wb") as fh:
        fh.write(b"\xef\xbb\xbf" + body.encode("utf-8"))
    df = read_csv_typed(spark, path)
    assert df.columns[1] == "VendorID" and dict(df.dtypes)["VendorID"] == "bigint"
    assert df.first().VendorID == 1


def test_headers_of_many_files_read_in_one_job(spark, tmp):
    from tripflow.sources.csv_files import (
        DISTRIBUTED_HEADER_MIN_FILES, csv_header, group_by_header, read_headers)
    paths = []
    for i in range(DISTRIBUTED_HEADER_MIN_FILES + 6):
        header = TRIP_HEADER + (["airport_fee"] if i % 3 == 0 else [])
        ext = ".csv.gz" if i % 2 else ".csv"
        paths.append(write_csv(f"{tmp}/f{i:03d}{ext}", header, [trip_line(i, airport_fee="1")]))
    found = read_headers(spark, paths)
    assert all(found[p] == tuple(csv_header(spark, p)) for p in paths[:8])
    groups = group_by_header(spark, paths)
    assert [len(files) for _, files in groups] == [24, 46]
    assert groups[0][0][-1] == "airport_fee" and groups[1][0][-1] == "congestion_surcharge"
    df = read_csv_typed(spark, paths, file_name_col="f")
    assert df.count() == len(paths) and df.where("index <> 0").count() == 0


def test_reports_do_not_depend_on_the_session_time_zone(spark):
    import datetime as dt

    from tripflow.plans.sketches import zone_speed_profile
    from tripflow.plans.trip_reports import duration_seconds, hourly_demand_profile
    from tripflow.streaming.hourly_counts import hourly_zone_counts
    rows = [(1, "f.csv.gz", dt.datetime(2021, 3, 14, 1, 30), dt.datetime(2021, 3, 14, 2, 30), 3.0, 5),
            (2, "f.csv.gz", dt.datetime(2021, 3, 14, 2, 30), dt.datetime(2021, 3, 14, 3, 30), 4.0, 5),
            (3, "f.csv.gz", dt.datetime(2021, 11, 7, 1, 30), dt.datetime(2021, 11, 7, 1, 10), 1.0, 6)]
    trips = spark.createDataFrame(rows, "line_id bigint, source_file string, "
                                        "tpep_pickup_datetime timestamp_ntz, "
                                        "tpep_dropoff_datetime timestamp_ntz, trip_distance double, "
                                        "PULocationID bigint")

    def answers():
        return (sorted(tuple(r) for r in trips.select("line_id", duration_seconds()).collect()),
                sorted(tuple(r) for r in hourly_zone_counts(trips).collect()),
                sorted(tuple(r) for r in hourly_demand_profile(trips).collect()),
                sorted(tuple(r) for r in zone_speed_profile(trips).collect()))

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = answers()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        ny = answers()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert utc == ny
    assert utc[0] == [(1, 3600), (2, 3600), (3, -1200)]
    assert (dt.datetime(2021, 3, 14, 2, 0), 5, 1) in utc[1]


def test_file_names_are_not_searched_for_in_every_line(spark, tmp):
    """A pattern tried at each character of a long path took most of a load's conversion time."""
    path = write_csv(f"{tmp}/a/b/yellow_tripdata_2024-01.csv", TRIP_HEADER, [trip_line(0)])
    df = read_csv_typed(spark, path, file_name_col="file")
    assert df.first().file == "yellow_tripdata_2024-01.csv"
    assert "regexp_extract" not in df._jdf.queryExecution().optimizedPlan().toString()
