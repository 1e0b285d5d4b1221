"""Shards follow their weights, and growing moves records only to the new shard."""

from __future__ import annotations

import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelspark.llm import sharding as sh


def test_report_on_sample_tables(spark, odd_dir):
    docs = dict(map(tuple, spark.read.parquet(f"{odd_dir}/documents.parquet").select("doc_id", "text").collect()))
    rows = sh.shard_report(spark, odd_dir).collect()
    slots: dict = {}
    assert len(rows) == len(docs)
    for r in rows:
        data = (docs[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert r.grown_shard in (r.shard, 16)
        slots.setdefault(r.shard, []).append(r.slot)
    assert set(slots) == set(range(16)) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shares_follow_weights_and_few_records_move(spark):
    weights = [1.0, 2.0, 3.0, 4.0]
    keys = spark.range(20_000).select(
        sh.shard_of(F.col("id"), weights).alias("a"), sh.shard_of(F.col("id"), [*weights, 2.0]).alias("b")
    ).collect()
    share = Counter(r.a for r in keys)
    assert all(abs(share[i] / 20_000 - w / 10) < 0.015 for i, w in enumerate(weights))
    moved = [r for r in keys if r.a != r.b]
    assert all(r.b == 4 for r in moved) and abs(len(moved) / 20_000 - 1 / 6) < 0.015


def test_odd_rows(spark, make_docs):
    assert sh.place_documents(make_docs([None, "", "é"]).limit(0)).count() == 0
    assert sorted(r["size"] for r in sh.place_documents(make_docs([None, "", "é"])).collect()) == [1, 1, 3]
    with pytest.raises(ValueError):
        sh.shard_of(F.col("id"), [1.0, 0.0])
