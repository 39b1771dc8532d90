"""Load jobs: replace/create/append semantics, partitioned backfills, requests, validation."""

from __future__ import annotations

import datetime as dt
import filecmp
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from tests.helpers import TRIP_HEADER, trip_line, write_csv
from tripflow.functions.trip_schema import monthly_file_name
from tripflow.plans import loads
from tripflow.sinks.tables import TableExistsError, append_table, replace_table
from tripflow.sources.remote import fetch_remote_files
from tripflow.sources.text_files import directory_text_scan

SIZES = {(2024, 1): 9, (2024, 2): 5, (2024, 3): 7}


@pytest.fixture(scope="module")
def feed():
    d = tempfile.mkdtemp(prefix="tripflow-feed-")
    for (y, m), n in SIZES.items():
        header = TRIP_HEADER + (["airport_fee"] if m >= 2 else [])
        rows = [trip_line(i, tpep_pickup_datetime=f"{y}-{m:02d}-0{1 + i % 9} 10:00:00",
                          airport_fee="1.25") for i in range(n)]
        rows.append(dict(rows[0]))
        write_csv(f"{d}/{monthly_file_name(y, m)}", header, rows)
    return d


def n_lines(y, m):
    return SIZES[(y, m)] + 1


@pytest.fixture()
def db(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{tempfile.mkdtemp(prefix='tripflow-db-')}'")
    return name


def test_ingest_month_replaces_and_is_repeatable(spark, feed, db):
    t = f"{db}.yellow_taxi_data"
    a = loads.ingest_month(spark, feed, 2024, 1, t)
    rows_a = sorted(tuple(r) for r in a.collect())
    assert len(rows_a) == n_lines(2024, 1)
    assert [r[0] for r in rows_a] == list(range(n_lines(2024, 1)))
    again = sorted(tuple(r) for r in loads.ingest_month(spark, feed, 2024, 1, t).collect())
    assert again == rows_a
    b = loads.ingest_month(spark, feed, 2024, 2, t)
    assert b.count() == n_lines(2024, 2) and "airport_fee" in b.columns


def test_ingest_month_rejects_bad_month_and_missing_file(spark, feed, db):
    with pytest.raises(ValueError):
        loads.ingest_month(spark, feed, 2024, 13, f"{db}.x")
    with pytest.raises(Exception):
        loads.ingest_month(spark, feed, 2019, 5, f"{db}.x")


def test_failed_load_keeps_the_old_table(spark, feed, db):
    t = f"{db}.trips"
    loads.ingest_month(spark, feed, 2024, 1, t)
    bad_dir = tempfile.mkdtemp(prefix="tripflow-bad-")
    write_csv(f"{bad_dir}/{monthly_file_name(2024, 1)}", TRIP_HEADER,
              [trip_line(0), trip_line(1, trip_distance="far")])
    with pytest.raises(Exception):
        loads.ingest_month(spark, bad_dir, 2024, 1, t)
    assert spark.table(t).count() == n_lines(2024, 1)


def test_create_table_as_refuses_an_existing_table(spark, feed, db):
    t = f"{db}.created"
    assert loads.create_month_table(spark, feed, 2024, 1, t).count() == n_lines(2024, 1)
    with pytest.raises(TableExistsError):
        loads.create_month_table(spark, feed, 2024, 2, t)
    assert spark.table(t).count() == n_lines(2024, 1)


def test_append_months_keeps_rows_and_repeats(spark, feed, db):
    t = f"{db}.appended"
    first = loads.append_months(spark, feed, [(2024, 2)], t).count()
    total = loads.append_months(spark, feed, [(2024, 3), (2024, 2)], t).count()
    assert first == n_lines(2024, 2)
    assert total == 2 * n_lines(2024, 2) + n_lines(2024, 3)


def test_replace_table_with_another_schema(spark, db):
    t = f"{db}.zones"
    replace_table(spark.createDataFrame([(1, "a")], "x long, y string"), t)
    out = replace_table(spark.createDataFrame([("q",)], "other string"), t)
    assert out.columns == ["other"] and out.count() == 1


def test_backfill_replaces_only_loaded_months(spark, feed):
    dest = tempfile.mkdtemp(prefix="tripflow-bf-") + "/trips"
    loads.backfill_months(spark, feed, (2024, 1), (2024, 2), dest)
    out = loads.backfill_months(spark, feed, (2024, 2), (2024, 3), dest)
    got = {r.file_month: r.n for r in out.groupBy("file_month").agg(F.count("*").alias("n")).collect()}
    assert got == {"2024-01": n_lines(2024, 1), "2024-02": n_lines(2024, 2),
                   "2024-03": n_lines(2024, 3)}
    with pytest.raises(Exception):
        loads.backfill_months(spark, feed, (2024, 3), (2024, 4), dest)
    assert spark.read.parquet(dest).count() == sum(n_lines(*k) for k in SIZES)
    assert out.where("file_month = '2024-01' AND airport_fee IS NOT NULL").count() == 0


def test_resume_backfill_after_a_stop(spark, feed):
    work = tempfile.mkdtemp(prefix="tripflow-resume-")
    dest, log = f"{work}/trips", f"{work}/log"
    loads.write_months(spark, feed, [(2024, 1)], dest)
    spark.createDataFrame([("2024-01", dt.datetime(2025, 1, 1))],
                          "file_month string, committed_at timestamp").write.parquet(log)
    partial = loads.months_frame(spark, [f"{feed}/{monthly_file_name(2024, 2)}"]).limit(2)
    partial.write.mode("append").partitionBy("file_month").parquet(dest)
    out = loads.resume_backfill(spark, feed, (2024, 1), (2024, 3), dest, log, months_at_once=1)
    assert {r.file_month: r.n_rows for r in out.collect()} == {
        f"2024-{m:02d}": n_lines(2024, m) for m in (1, 2, 3)}
    again = loads.resume_backfill(spark, feed, (2024, 1), (2024, 3), dest, log)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())


def test_refresh_plans_load_reload_skip_and_missing(spark, feed):
    work = tempfile.mkdtemp(prefix="tripflow-refresh-")
    t0, t1 = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    manifest = spark.createDataFrame([
        ("f1", 2024, 1, "https://h/a", t0), ("f2", 2024, 2, "https://h/b", t0),
        ("f2", 2024, 2, "https://h/b2", t1), ("f5", 2025, 1, "https://h/e", t0),
    ], "file_name string, year bigint, month bigint, url string, published_at timestamp")
    spark.createDataFrame([("2024-01", t0), ("2024-02", t0)],
                          "file_month string, published_at timestamp").write.parquet(f"{work}/log")
    plan = loads.refresh_republished_months(spark, manifest, feed, f"{work}/trips", f"{work}/log")
    actions = {r.file_month: r.action for r in plan.collect()}
    assert actions == {"2024-01": "skip", "2024-02": "reload", "2025-01": "missing_file"}
    assert spark.read.parquet(f"{work}/trips").select("file_month").distinct().count() == 1
    again = loads.refresh_republished_months(spark, manifest, feed, f"{work}/trips", f"{work}/log")
    assert {r.file_month: r.action for r in again.collect()}["2024-02"] == "skip"


def test_run_load_requests(spark, feed, db):
    ts = lambda d: dt.datetime(2025, 1, d)
    requests = spark.createDataFrame([
        (1, ts(1), 2024, 1, None, None), (2, ts(2), 2024, 13, None, None),
        (3, ts(3), 2024, 2, "other", 0), (4, ts(4), 2019, 1, None, 10),
        (5, ts(5), 2024, 1, None, 50), (6, ts(6), 2024, 3, "other", None),
    ], "request_id bigint, requested_at timestamp, year bigint, month bigint, "
       "target_table string, chunksize bigint")
    out = {r.request_id: (r.status, r.reason, r.target_table, r.chunksize)
           for r in loads.run_load_requests(spark, requests, feed, database=db).collect()}
    assert out == {
        1: ("superseded", None, "yellow_taxi_data", 100000),
        2: ("rejected", "bad_month", "yellow_taxi_data", 100000),
        3: ("rejected", "bad_chunksize", "other", 0),
        4: ("rejected", "no_file", "yellow_taxi_data", 10),
        5: ("run", None, "yellow_taxi_data", 50),
        6: ("run", None, "other", 100000),
    }
    assert spark.table(f"{db}.yellow_taxi_data").count() == n_lines(2024, 1)
    assert spark.table(f"{db}.other").count() == n_lines(2024, 3)


def test_chunk_counts_and_notebook_load(spark, feed, db):
    n = n_lines(2024, 1)
    got = sorted(tuple(r) for r in loads.chunk_counts(spark, feed, 2024, 1, 3).collect())
    assert got == [(k, min(3, n - 3 * k)) for k in range((n + 2) // 3)]
    nb = sorted(tuple(r) for r in loads.notebook_chunked_load(spark, feed, 2024, 1,
                                                              f"{db}.nb", 3).collect())
    assert nb == got
    assert spark.table(f"{db}.nb").count() == n
    with pytest.raises(ValueError):
        loads.chunk_counts(spark, feed, 2024, 1, 0)


def test_many_chunks_share_appends(spark, feed, db, monkeypatch):
    appended = []

    def append(rows, table):
        appended.append([r["index"] for r in rows.collect()])
        return append_table(rows, table)
    monkeypatch.setattr(loads, "append_table", append)
    monkeypatch.setattr(loads, "MAX_APPENDS", 3)
    n = n_lines(2024, 1)
    got = sorted(tuple(r) for r in loads.notebook_chunked_load(spark, feed, 2024, 1, f"{db}.few", 1).collect())
    assert got == [(k, 1) for k in range(n)]
    assert len(appended) <= 3
    assert sum(appended, []) == list(range(n))


def test_runs_of_a_month_read_its_file_once(spark, feed, db, monkeypatch):
    read = []

    def frame(spark, feed_dir, year, month):
        read.append((year, month))
        return real_frame(spark, feed_dir, year, month)
    real_frame = loads.month_frame
    monkeypatch.setattr(loads, "month_frame", frame)
    requests = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1), 2024, 1, "one", None), (2, dt.datetime(2025, 1, 2), 2024, 1, "two", None),
         (3, dt.datetime(2025, 1, 3), 2024, 3, "one", None)],
        "request_id bigint, requested_at timestamp, year bigint, month bigint, target_table string, chunksize bigint")
    loads.run_load_requests(spark, requests, feed, database=db)
    assert sorted(read) == [(2024, 1), (2024, 3)]
    assert spark.table(f"{db}.one").count() == n_lines(2024, 3)
    assert spark.table(f"{db}.two").count() == n_lines(2024, 1)
    assert not [t.name for t in spark.catalog.listTables(db) if "staging" in t.name]


def test_validate_trip_file_reports_bad_fields(spark):
    d = tempfile.mkdtemp(prefix="tripflow-val-")
    rows = [trip_line(0), trip_line(1, VendorID="1.0", RatecodeID="2e1"),
            trip_line(2, passenger_count="1.5", fare_amount="ten"),
            trip_line(3, tpep_dropoff_datetime="2024-01-01T00:00:00", store_and_fwd_flag="NA"),
            trip_line(4, payment_type="NaN", tip_amount="1.5d", extra="2.5e-1")]
    long_line = ",".join(trip_line(5)[c] for c in TRIP_HEADER) + ',"x,y",z'
    path = write_csv(f"{d}/{monthly_file_name(2024, 1)}", TRIP_HEADER, rows, raw_lines=[long_line])
    got = sorted(tuple(r) for r in loads.validate_trip_file(spark, path).collect())
    assert got == [(2, "fare_amount", "ten"), (2, "passenger_count", "1.5"),
                   (3, "tpep_dropoff_datetime", "2024-01-01T00:00:00"),
                   (4, "tip_amount", "1.5d"), (5, "_extra", '"x,y",z')]


def test_ddl_preview_of_typed_month(spark, feed):
    rows = loads.table_ddl_preview(spark, feed, 2024, 2).collect()
    types = {r.column_name: r.sql_type for r in rows}
    assert types["VendorID"] == "BIGINT" and types["fare_amount"] == "FLOAT(53)"
    assert types["store_and_fwd_flag"] == "TEXT"
    assert types["tpep_pickup_datetime"] == "TIMESTAMP WITHOUT TIME ZONE"
    assert [r.ordinal for r in rows] == list(range(1, 20)) and all(r.nullable for r in rows)


def test_stamp_and_export_overwrites(spark):
    dest = tempfile.mkdtemp(prefix="tripflow-exp-") + "/out.parquet"
    spark.createDataFrame([("x",)], "other string").write.parquet(dest)
    df = spark.createDataFrame([(1, 4), (2, 5), (3, 6)], "day bigint, num_rides bigint")
    out = loads.stamp_and_export(df, 12, dest)
    assert sorted(tuple(r) for r in out.collect()) == [(1, 4, 12), (2, 5, 12), (3, 6, 12)]
    assert dict(out.dtypes)["month"] == "bigint"
    with pytest.raises(ValueError):
        loads.stamp_and_export(df, 0, dest)


def test_directory_text_scan(spark):
    d = tempfile.mkdtemp(prefix="tripflow-dir-")
    # made-up file contents for the test
    files = {"file1.txt": "Hello from host\n", "crlf.txt": "a\r\nb  \r\n", "uni.txt": "zoné ✓",
             "list_files.py": "print()", ".hidden": "h", "_draft.txt": "d", "empty.txt": ""}
    for name, text in files.items():
        with open(os.path.join(d, name), "wb") as fh:
            fh.write(text.encode("utf-8"))
    os.makedirs(os.path.join(d, "sub"))
    with open(os.path.join(d, "sub", "inner.txt"), "w") as fh:
        fh.write("inner")
    same_name = os.path.join(d, os.path.basename(d))
    os.makedirs(same_name)
    with open(os.path.join(same_name, "nested.txt"), "w") as fh:
        fh.write("nested")
    got = {r.name: r.content for r in directory_text_scan(spark, d).collect()}
    assert got == {"file1.txt": "Hello from host\n", "crlf.txt": "a\r\nb  \r\n", "uni.txt": "zoné ✓"}


def test_fetch_remote_files_copies_and_records_failures(spark, feed):
    dest = tempfile.mkdtemp(prefix="tripflow-dl-")
    src = f"{feed}/{monthly_file_name(2024, 1)}"
    listing = spark.createDataFrame([
        ("https://h/r//a.csv.gz", "a.csv.gz"), ("https://h/r//a.csv.gz", "a.csv.gz"),
        ("https://h/r/missing.csv.gz", "missing.csv.gz"),
    ], "url string, file_name string")
    mirror = {"https://h/r//a.csv.gz": f"file://{src}", "https://h/r/missing.csv.gz": f"file://{feed}/nope"}
    got = {r.url: r for r in fetch_remote_files(listing, dest, mirror=mirror).collect()}
    assert len(got) == 2
    ok = got["https://h/r//a.csv.gz"]
    assert ok.ok and ok.n_bytes == os.path.getsize(src) and filecmp.cmp(ok.path, src, shallow=False)
    bad = got["https://h/r/missing.csv.gz"]
    assert bad.ok is False and bad.n_bytes is None
    again = {r.url: r for r in fetch_remote_files(listing, dest, mirror=mirror).collect()}
    assert again["https://h/r//a.csv.gz"].path == ok.path
    assert not [f for f in os.listdir(os.path.dirname(ok.path)) if ".part-" in f]


def test_jdbc_address_keeps_the_password_out():
    from tripflow.sinks.jdbc import JdbcTarget
    # made-up credentials for the test
    t = JdbcTarget(user="loader", password="p@ss:word/1")
    assert t.url() == "jdbc:postgresql://localhost:5432/ny_taxi"
    assert "p@ss" not in t.url() and t.properties()["password"] == "p@ss:word/1"
    assert t.properties(batchsize=300)["batchsize"] == "300"


def test_run_ingest_counts_and_stops_when_the_month_fails(spark, feed):
    zdir = tempfile.mkdtemp(prefix="tripflow-zones-")
    zone_file = write_csv(f"{zdir}/zones.csv", ["LocationID", "Borough", "Zone", "service_zone"], [
        {"LocationID": "1", "Borough": "Central", "Zone": "Park  ", "service_zone": "Yellow Zone"},
        {"LocationID": "2", "Borough": "N/A", "Zone": "Outside", "service_zone": "N/A"}])
    name = f"ri_{uuid.uuid4().hex[:8]}"
    out = {r.table_name: r.n_rows for r in loads.run_ingest(
        spark, feed, zone_file, database=name, year=2024, month=2).collect()}
    assert out == {"yellow_taxi_data": n_lines(2024, 2), "taxi_zones": 2}
    again = {r.table_name: r.n_rows for r in loads.run_ingest(
        spark, feed, zone_file, database=name, year=2024, month=2).collect()}
    assert again == out
    zones = {r.LocationID: (r.Borough, r.Zone, r.service_zone)
             for r in spark.table(f"{name}.taxi_zones").collect()}
    assert zones == {1: ("Central", "Park  ", "Yellow Zone"), 2: (None, "Outside", None)}
    other = f"ri_{uuid.uuid4().hex[:8]}"
    with pytest.raises(Exception):
        loads.run_ingest(spark, feed, zone_file, database=other, year=2021, month=1)
    assert not spark.catalog.tableExists(f"{other}.taxi_zones")


def test_validation_sql_over_loaded_tables(spark, feed):
    from tripflow.plans.trip_reports import query_loaded_tables, validate_loaded_tables
    zdir = tempfile.mkdtemp(prefix="tripflow-zones-")
    zone_file = write_csv(f"{zdir}/zones.csv", ["LocationID", "Borough", "Zone", "service_zone"], [
        {"LocationID": str(i), "Borough": "N/A" if i == 3 else f"B{i % 2}", "Zone": f"Z{i}",
         "service_zone": "Boro Zone"} for i in range(1, 7)])
    name = f"v_{uuid.uuid4().hex[:8]}"
    loads.run_ingest(spark, feed, zone_file, database=name, year=2024, month=1).collect()
    key = lambda r: (r[0] is None, r[0] or "")
    got = sorted((tuple(r) for r in validate_loaded_tables(
        spark, f"{name}.yellow_taxi_data", f"{name}.taxi_zones").collect()), key=key)
    raw_zones = spark.read.option("header", True).csv(zone_file).selectExpr(
        "CAST(LocationID AS BIGINT) AS LocationID", "Borough")
    exp = sorted((tuple(r) for r in query_loaded_tables(
        spark.table(f"{name}.yellow_taxi_data"), raw_zones).collect()), key=key)
    assert got == exp and any(r[0] is None for r in got)


def test_command_line_ingest_and_export(spark, feed, capsys):
    from tripflow.__main__ import main
    zdir = tempfile.mkdtemp(prefix="tripflow-zones-")
    zone_file = write_csv(f"{zdir}/zones.csv", ["LocationID", "Borough", "Zone", "service_zone"], [
        {"LocationID": "1", "Borough": "A", "Zone": "Z1", "service_zone": "Boro Zone"}])
    name = f"cli_{uuid.uuid4().hex[:8]}"
    assert main(["ingest", "--feed", feed, "--zones", zone_file, "--year", "2024", "--month", "3",
                 "--pg-db", name]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert sorted(lines) == sorted([f"yellow_taxi_data\t{n_lines(2024, 3)}", "taxi_zones\t1"])
    src = tempfile.mkdtemp(prefix="tripflow-cli-") + "/in.parquet"
    spark.createDataFrame([(1, 4), (2, 5), (3, 6)], "day bigint, num_rides bigint").write.parquet(src)
    dest = tempfile.mkdtemp(prefix="tripflow-cli-") + "/out.parquet"
    assert main(["export", "--input", src, "--output", dest, "12"]) == 0
    assert sorted(tuple(r) for r in spark.read.parquet(dest).collect()) == [
        (1, 4, 12), (2, 5, 12), (3, 6, 12)]
    with pytest.raises(SystemExit):
        main(["ingest", "--feed", feed, "--zones", zone_file, "--pg-user", "u"])


def test_create_table_as_refuses_an_empty_table_of_another_schema(spark, feed, db):
    t = f"{db}.empty_other"
    spark.createDataFrame([], "note string").write.saveAsTable(t)
    with pytest.raises(TableExistsError):
        loads.create_month_table(spark, feed, 2024, 1, t)
    assert spark.table(t).columns == ["note"] and spark.table(t).count() == 0


def test_append_table_matches_by_name_and_rejects_unknown_columns(spark, db):
    from tripflow.sinks.tables import append_table
    t = f"{db}.appendable"
    append_table(spark.createDataFrame([(1, "a")], "x bigint, y string"), t)
    out = append_table(spark.createDataFrame([("b", 2)], "y string, x bigint"), t)
    out = append_table(spark.createDataFrame([(3,)], "x bigint"), t)
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "b"), (3, None)]
    with pytest.raises(ValueError):
        append_table(spark.createDataFrame([(4, "z")], "x bigint, other string"), t)
