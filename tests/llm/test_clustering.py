"""Clusters equal those of a plain loop over all vectors and centroids."""

from __future__ import annotations

import hashlib
import math

from panelspark.llm import clustering as cl


def plain_clusters(rows, clusters=16, rounds=3):
    kept = {
        i: [math.floor(64 * x) for x in v] for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    }
    first = sorted(kept, key=lambda i: hashlib.sha256(f"1:{i}".encode()).hexdigest())[:clusters]
    centroids = [kept[i] for i in first]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in kept.items()}

    for _ in range(rounds):
        found = assign()
        for k in range(len(centroids)):
            own = [kept[i] for i, (_, c) in found.items() if c == k]
            if own:
                centroids[k] = [sum(x) // len(own) for x in zip(*own)]
    found = assign()
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    inertia = sum(d for d, _ in found.values())
    return sorted((i, c, d, sum(e for e, k in found.values() if k == c), inertia, digest[c]) for i, (d, c) in found.items())


def test_sample_table_equals_plain_loop(spark, odd_dir):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{odd_dir}/embeddings.parquet").collect()]
    assert sorted(map(tuple, cl.cluster_report(spark, odd_dir).collect())) == plain_clusters(rows)


def test_odd_vectors(spark):
    rows = [
        (1, [0.5] * 64), (2, [0.5] * 64), (3, [-0.01] * 64), (4, None), (5, []), (6, [0.1] * 63), (7, [0.1] * 63 + [None]),
        (8, [0.1] * 63 + [float("nan")]), (9, [0.1] * 63 + [float("inf")]), (10, [0.25] * 32 + [-2.0] * 32), (None, [0.5] * 64),
    ]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "'x' AS cluster", "1 AS distance")
    got = sorted(map(tuple, cl.cluster_vectors(table, clusters=2).collect()))
    assert got == plain_clusters([r for r in rows if r[0] is not None], clusters=2) and len(got) == 4
    assert cl.cluster_vectors(table.limit(0)).collect() == []


def test_large_components_have_exact_distances(spark):
    rows = [(i, [float(i * 1000)] * 64) for i in range(40)] + [(99, [1e300] * 64)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in cl.cluster_vectors(table, clusters=3).collect()}
    limited = [(i, [min(x, cl.LARGEST / 64) for x in v]) for i, v in rows]
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got.values()) == [w[:3] for w in plain_clusters(limited, clusters=3)]
