"""Downloads that match their listing are loaded; others are set aside."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io

from tests.helpers import TRIP_HEADER, trip_line
from tripflow.functions.trip_schema import NULL_TOKENS
from tripflow.plans import verified_loads

SCHEMA = "url string, file_name string, published_at timestamp, n_bytes long, sha256 string, body string"


def listing(url, name, day, body, **other):
    data = (body or "").encode()
    row = {"n_bytes": len(data), "sha256": hashlib.sha256(data).hexdigest(), "body": body} | other
    return (url, name, dt.datetime(2025, 1, day), row["n_bytes"], row["sha256"], row["body"])


def file_of(header, *lines):
    return "\n".join([",".join(header), *[",".join(line.get(c, "") for c in header) for line in lines]]) + "\n"


def test_only_good_downloads_are_loaded(spark, tmp_path):
    old, new = file_of(TRIP_HEADER, trip_line(1)), file_of(TRIP_HEADER[::-1], trip_line(2), trip_line(2), trip_line(3))
    flag = file_of(TRIP_HEADER, trip_line(4, store_and_fwd_flag=' "é"', passenger_count="NA").copy()).replace(' "é"', '" ""é,"')
    rows = [listing("a1", "a.csv", 1, old), listing("a2", "a.csv", 2, new), listing("a3", "a.csv", 3, new[:-4], n_bytes=len(new)),
            listing("b1", "b.csv", 1, flag, sha256=hashlib.sha256(flag.encode()).hexdigest().upper()),
            listing("c1", "c.csv", 1, file_of(TRIP_HEADER)), listing("d1", "d.csv", 1, None), listing("e1", "e.csv", 1, old, sha256=None),
            listing("f1", "f.csv", 1, old, n_bytes=None), listing("g1", "g.csv", 1, old.replace("2024", "2025"), sha256="00"),
            listing("h1", "h.csv", 5, old), listing("h2", "h.csv", 5, new)]
    downloads = spark.createDataFrame(rows, SCHEMA)
    for _ in range(2):
        got = verified_loads.load_verified_files(downloads, str(tmp_path)).orderBy("file_name", "index").collect()
        assert [(r.file_name, r["index"], r.fare_amount) for r in got] == [
            ("a.csv", 0, 12.25), ("a.csv", 1, 12.25), ("a.csv", 2, 13.25), ("b.csv", 0, 14.25),
            ("h.csv", 0, 12.25), ("h.csv", 1, 12.25), ("h.csv", 2, 13.25)]
        assert (got[3].store_and_fwd_flag, got[3].passenger_count, got[3].airport_fee) == (' "é,', None, None)
    aside = {r.url: r.fault for r in spark.read.parquet(f"{tmp_path}/quarantine").collect()}
    assert aside == {"a3": "another size", "d1": "nothing came", "e1": "no published size or checksum",
                     "f1": "no published size or checksum", "g1": "another checksum"}


def test_daily_files_equal_a_plain_reader(spark, small_dir):
    last: dict = {}
    for r in spark.read.parquet(f"{small_dir}/daily_files.parquet").collect():
        data = (r.body or "").encode()
        if r.body is not None and r.n_bytes == len(data) and (r.sha256 or "").lower() == hashlib.sha256(data).hexdigest():
            last[r.file_name] = max(last.get(r.file_name, ()), (r.published_at, r.url, r.body))
    want = []
    for name, (_, _, body) in last.items():
        for i, line in enumerate(csv.DictReader(io.StringIO(body, newline=""))):
            amount = line["total_amount"]
            want.append((name, i, line["tpep_pickup_datetime"], None if amount in NULL_TOKENS else float(amount)))
    got = verified_loads.load_verified_files_job(spark, small_dir)
    assert want and sorted((r.file_name, r["index"], str(r.tpep_pickup_datetime), r.total_amount) for r in got.collect()) == sorted(want)
