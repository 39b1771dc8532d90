"""Graph jobs against brute-force versions; sketches against exact answers within bounds."""

from __future__ import annotations

import math

import duckdb
import numpy as np

from tests.conftest import duck
from tripflow.operators.graph import connected_components, pagerank, weighted_edges
from tripflow.plans import sketches
from tripflow.plans.zone_graph import zone_connected_components_job, zone_flow_rank_job


def _power_iteration(edges, damping=0.85):
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    ix = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[ix[b], ix[a]] += w
    out = m.sum(axis=0)
    x = np.full(n, 1.0 / n)
    for _ in range(5000):
        y = (1 - damping) / n + damping * (m @ np.where(out > 0, x / np.where(out > 0, out, 1), 0)
                                           + x[out == 0].sum() / n)
        if np.abs(y - x).sum() < 1e-15:
            break
        x = y
    return {v: x[ix[v]] for v in nodes}


def test_pagerank_small_graph_with_dangling_node_and_self_loop(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 3, 2.0), (4, 1, 1.0), (1, 5, 1.0)]
    df = spark.createDataFrame(edges, "src bigint, dst bigint, weight double")
    got = {r.node: r.rank for r in pagerank(df).collect()}
    exp = _power_iteration(edges)
    assert set(got) == set(exp)
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for k in exp:
        assert math.isclose(got[k], exp[k], abs_tol=1e-10)


def test_zone_flow_rank_matches_power_iteration(spark, small_dir):
    edges = duckdb.sql(f"SELECT PULocationID, DOLocationID, count(*) FROM "
                       f"'{small_dir}/trip_records.parquet' GROUP BY 1, 2").fetchall()
    exp = _power_iteration([(a, b, float(c)) for a, b, c in edges])
    got = {r.location_id: r.rank for r in zone_flow_rank_job(spark, small_dir).collect()}
    assert set(got) == set(exp)
    assert max(abs(got[k] - exp[k]) for k in exp) < 1e-9


def _components(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_connected_components_against_union_find(spark):
    pairs = [(1, 2), (2, 3), (10, 11), (12, 11), (7, 7), (20, 4), (4, 3)]
    df = spark.createDataFrame([(a, b, 1.0) for a, b in pairs], "src bigint, dst bigint, weight double")
    got = {r.node: r.label for r in connected_components(df).collect()}
    assert got == _components(pairs)


def test_zone_components_on_odd_rows(spark, odd_dir):
    rows = duckdb.sql(f"SELECT DISTINCT PULocationID, DOLocationID FROM '{odd_dir}/trip_records.parquet'"
                      f" WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL").fetchall()
    got = {r.location_id: r.component_id for r in zone_connected_components_job(spark, odd_dir).collect()}
    assert got == _components(rows)


def test_weighted_edges_count_repeats(spark):
    df = spark.createDataFrame([(1, 2), (1, 2), (2, 1), (None, 3)], "a bigint, b bigint")
    got = {(r.src, r.dst): r.weight for r in weighted_edges(df, "a", "b").collect()}
    assert got == {(1, 2): 2.0, (2, 1): 1.0}


def test_approx_distinct_pairs_within_five_percent(spark, odd_dir):
    exact = dict(duck(odd_dir).execute(
        "SELECT regexp_extract(source_file, '(\\d{4}-\\d{2})', 1), count(DISTINCT (PULocationID, DOLocationID)) "
        "FROM trip_records WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL GROUP BY 1").fetchall())
    for r in sketches.approx_distinct_zone_pairs_job(spark, odd_dir).collect():
        assert abs(r.approx_pairs - exact[r.file_month]) <= 0.05 * exact[r.file_month]


def test_fare_quantiles_within_rank_bounds(spark, odd_dir):
    con = duck(odd_dir)
    fares = {}
    for b, f in con.execute(
            "SELECT CASE WHEN z.Borough = 'N/A' THEN NULL ELSE z.Borough END, t.fare_amount "
            "FROM trip_records t LEFT JOIN zone_lookup z ON t.PULocationID = z.LocationID "
            "WHERE t.fare_amount IS NOT NULL").fetchall():
        fares.setdefault(b, []).append(f)
    for r in sketches.approx_fare_quantiles_job(spark, odd_dir).collect():
        vals = sorted(fares[r.pu_borough])
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            target = math.ceil(q * n)
            lo = vals.index(v) + 1
            hi = n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_exact_on_small_input(spark, small_dir):
    con = duck(small_dir)
    n = con.execute("SELECT count(*) FROM trip_records").fetchall()[0][0]
    exact = {(a, b): c for a, b, c in con.execute(
        "SELECT PULocationID, DOLocationID, count(*) FROM trip_records GROUP BY 1, 2").fetchall()}
    got = {(r.PULocationID, r.DOLocationID): r.approx_trips
           for r in sketches.heavy_hitter_zone_pairs_job(spark, small_dir).collect()}
    for k, c in exact.items():
        if c >= 0.01 * n:
            assert k in got
    for k, c in got.items():
        assert exact[k] >= 0.005 * n and abs(c - exact[k]) <= 0.002 * n


def test_zone_speed_profile_within_rank_bounds(spark, odd_dir):
    con = duck(odd_dir)
    speeds, counts = {}, {}
    for z, h, mph in con.execute(
            "SELECT PULocationID, hour(tpep_pickup_datetime), "
            "CASE WHEN epoch(tpep_dropoff_datetime) > epoch(tpep_pickup_datetime) AND trip_distance > 0 "
            "THEN trip_distance / ((epoch(tpep_dropoff_datetime) - epoch(tpep_pickup_datetime)) / 3600.0) END "
            "FROM trip_records").fetchall():
        counts[(z, h)] = counts.get((z, h), 0) + 1
        if mph is not None:
            speeds.setdefault((z, h), []).append(mph)
    rows = sketches.zone_speed_profile_job(spark, odd_dir).collect()
    assert len(rows) == len(counts)
    for r in rows:
        key = (r.PULocationID, r.hour)
        assert r.n_trips == counts[key]
        vals = sorted(speeds.get(key, []))
        assert r.n_timed == len(vals)
        if not vals:
            assert r.median_mph is None
            continue
        n = len(vals)
        for q, v in ((0.5, r.median_mph), (0.9, r.p90_mph)):
            lo = sum(1 for x in vals if x < v - 1e-9) + 1
            hi = sum(1 for x in vals if x <= v + 1e-9)
            assert lo - 0.01 * n - 1 <= math.ceil(q * n) <= hi + 0.01 * n + 1


def test_pagerank_keeps_only_its_result_cached(spark):
    edges = spark.createDataFrame([(1, 2, 1.0), (2, 3, 2.0), (3, 1, 1.0), (3, 2, 1.0)],
                                  "src long, dst long, weight double")
    persisted = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before = persisted()
    ranks = pagerank(edges, tol=1e-3)
    assert persisted() <= before + 1
    assert abs(sum(r["rank"] for r in ranks.collect()) - 1) < 1e-9
