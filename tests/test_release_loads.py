"""Loads from release addresses, which the tests serve as local files."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from tests.helpers import TRIP_HEADER, trip_line, write_csv
from tripflow.plans.release_loads import addresses_without_file, load_from_release


def test_latest_files_are_loaded_once(spark, tmp_path):
    served, dest = tmp_path / "served", str(tmp_path / "dest")
    for name, n in (("a", 2), ("b", 4), ("b2", 3), ("c", 0)):
        write_csv(f"{served}/{name}.csv", TRIP_HEADER, [trip_line(i) for i in range(n)], gz=True)
    write_csv(f"{served}/zones.csv", ["LocationID", "Zone"], [{"LocationID": "1", "Zone": "N/A"}])
    t0, t1 = dt.datetime(2024, 3, 1), dt.datetime(2024, 4, 1)
    listing = [(2024, 1, "a", t0), (2024, 2, "b", t0), (2024, 2, "b2", t1), (2024, 2, "b1", t1), (2024, 3, "c", t0),
               (2024, 4, "missing", t1), (2024, 1, "a", t0)]
    host = "https://trips.invalid//"
    manifest = spark.createDataFrame(
        [(f"yellow_tripdata_{y}-{m:02d}.csv.gz", y, m, f"{host}{u}.csv", t) for y, m, u, t in listing],
        "file_name string, year bigint, month bigint, url string, published_at timestamp_ntz")
    db = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tmp_path}/db'")

    def load():
        return load_from_release(spark, manifest, f"{host}zones.csv", dest, f"{db}.taxi_zones",
                                 {host: f"file://{served}/"}, download_dir=f"file://{tmp_path}/downloads")

    want = [("2024-01", f"{host}a.csv", i) for i in range(2)] + [("2024-02", f"{host}b2.csv", i) for i in range(3)]
    rows = load().collect()
    assert sorted((r.file_month, r.url, r["index"]) for r in rows) == want
    assert [tuple(r) for r in spark.table(f"{db}.taxi_zones").collect()] == [(1, None)]
    assert [r.url for r in addresses_without_file(spark, dest).collect()] == [f"{host}missing.csv"]
    names = [n for _, _, files in os.walk(tmp_path / "downloads") for n in files]
    assert sorted(names) == [f"yellow_tripdata_2024-0{m}.csv.gz" for m in (1, 2, 3)] + ["zones.csv"]
    assert sorted(map(str, load().collect())) == sorted(map(str, rows))


def test_using_downloads_again_downloads_nothing(spark, tmp_path):
    from tripflow.sources.remote import fetch_remote_files
    source = tmp_path / "a.csv"
    source.write_text("x\n")
    listing = spark.createDataFrame([(f"file://{source}", "a.csv")], "url string, file_name string")
    fetched = fetch_remote_files(listing, str(tmp_path / "to"))
    source.unlink()
    assert [(r.ok, r.n_bytes) for r in fetched.collect()] == [(True, 2)]
