"""Jobs that store tables: layout, quarantine, and reruns that replace rather than append."""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import functions as F

from panelspark.plans import market, panel, repo
from panelspark.plans.reference_sql import REPO_TRADES_INGEST_SQL, SECURITY_PANEL_SQL
from panelspark.session import stored_step
from panelspark.sources.tables import read_table
from tests.compare import assert_same_rows, duck


def test_ingest_stores_clean_and_quarantine(spark, sf001, out_dir):
    repo.repo_trades_ingest(spark, sf001, out_dir=out_dir)
    repo.repo_trades_ingest(spark, sf001, out_dir=out_dir)  # a rerun replaces, never appends
    stored = spark.read.parquet(os.path.join(out_dir, "repo_trades_clean"))
    assert any(d.startswith("start_date=") for d in os.listdir(os.path.join(out_dir, "repo_trades_clean")))
    assert_same_rows(stored.select(*repo.R.TRADE_COLUMNS), duck(sf001), REPO_TRADES_INGEST_SQL, "stored clean trades")
    quarantine = spark.read.parquet(os.path.join(out_dir, "repo_trades_quarantine"))
    raw = read_table(spark, sf001, "repo_trades")
    bad = raw.where(~F.coalesce(F.upper(F.trim("trade_direction")).isin("RECEIVED", "DELIVERED"), F.lit(False)))
    assert quarantine.count() == bad.count() > 0
    assert quarantine.columns == raw.columns


def test_panel_is_stored_by_year_with_key_report(spark, sf001, out_dir):
    panel.build_security_panel(spark, sf001, out_dir=out_dir)
    out = panel.build_security_panel(spark, sf001, out_dir=out_dir)
    years = [d for d in os.listdir(os.path.join(out_dir, "security_panel")) if d.startswith("year=")]
    assert len(years) > 10
    assert_same_rows(out, duck(sf001), SECURITY_PANEL_SQL, "stored panel after a rerun")
    report = spark.read.parquet(os.path.join(out_dir, "security_panel_repeated_keys"))
    assert report.where(F.col("n_rows") < 2).count() == 0


def test_jobs_and_sources_dont_replace_each_others_tables(spark, sf001, sf0001):
    first = panel.build_security_panel(spark, sf001)
    rows = first.count()
    market.market_index_refresh(spark, sf001)
    panel.build_security_panel(spark, sf0001)
    assert first.agg(F.count("permno")).first()[0] == rows > 0


def test_jobs_in_one_output_folder_stay_readable(spark, sf001, out_dir):
    first = panel.build_security_panel(spark, sf001, out_dir=out_dir)
    rows = first.count()
    market.market_index_refresh(spark, sf001, out_dir=out_dir)
    assert first.agg(F.count("permno")).first()[0] == rows > 0


def test_workers_get_long_texts_in_small_batches(spark):
    """Invented texts of 5 kB; the session's own setting comes back afterwards."""
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"size": [batch.nbytes]})

    before = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("words"), 1000).alias("text"))
    stored = stored_step(texts.mapInArrow(sizes, "size long"), "sizes")
    found = [r["size"] for r in stored.collect()]
    assert sum(found) >= 15_000_000 and max(found) < 5_000_000
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == before
