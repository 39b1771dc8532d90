"""Property tests: file-order index under random layouts, integer text conversion."""

from __future__ import annotations

import decimal
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.helpers import TRIP_HEADER, trip_line, write_csv
from tripflow.functions.columns import integer_value
from tripflow.sources.csv_files import read_csv_typed


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(sizes=st.lists(st.integers(min_value=0, max_value=2500), min_size=1, max_size=3),
       split_kb=st.sampled_from([4, 16, 64, 1024]), gz=st.booleans())
def test_index_is_line_number_for_any_layout(spark, sizes, split_kb, gz):
    d = tempfile.mkdtemp(prefix="tripflow-prop-")
    ext = ".csv.gz" if gz else ".csv"
    paths = [write_csv(f"{d}/f{i}{ext}", TRIP_HEADER,
                       [trip_line(j, fare_amount=str(j)) for j in range(n)])
             for i, n in enumerate(sizes)]
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(split_kb * 1024))
    try:
        rows = read_csv_typed(spark, paths, file_name_col="f").select(
            "f", "index", "fare_amount").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for i, n in enumerate(sizes):
        mine = [r for r in rows if r.f == f"f{i}{ext}"]
        assert sorted(r["index"] for r in mine) == list(range(n))
        assert all(r["index"] == int(r.fare_amount) for r in mine)


def _expected(text: str):
    try:
        v = decimal.Decimal(text.strip())
    except decimal.InvalidOperation:
        return None
    if not v.is_finite() or v != v.to_integral_value():
        return None
    n = int(v)
    return n if -(2 ** 63) <= n < 2 ** 63 else None


integer_texts = st.one_of(
    st.integers(min_value=-(2 ** 63), max_value=2 ** 63 - 1).map(str),
    st.integers(min_value=-10 ** 6, max_value=10 ** 6).map(lambda n: f"{n}.0"),
    st.integers(min_value=0, max_value=9).map(lambda n: f"{n}e3"),
    st.decimals(allow_nan=False, allow_infinity=False, places=3,
                min_value=-10 ** 6, max_value=10 ** 6).map(str),
    st.sampled_from(["abc", "1.5", "", " 7 ", "+3", "1e", "--1", "9223372036854775808"]),
)


@settings(max_examples=3, deadline=None, suppress_health_check=list(HealthCheck))
@given(texts=st.lists(integer_texts, min_size=50, max_size=200))
def test_integer_text_matches_decimal_rule(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", integer_value(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == _expected(t), (t, got[i])
