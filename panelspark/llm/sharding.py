"""Place records on weighted shards by rendezvous hashing.

Every shard draws a number for a record from a hash of both; the highest, weighted,
takes the record. Another shard can only win records over, and a removed one gives up
its own, so nothing else moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.numbering import with_offsets
from panelspark.llm.shared import documents


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of a record: shares of records follow the weights; a null key is a key too."""
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    # -log(u) / weight is smallest for the winner, u uniform over (0, 1)
    draw = lambda i: (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11).cast("double") + 0.5) / float(1 << 53)
    draws = [F.struct((-F.log(draw(i)) / F.lit(float(w))).alias("at"), F.lit(i).alias("shard")) for i, w in enumerate(weights)]
    return F.array_min(F.array(*draws))["shard"]


def place_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard and slot of every document, and its shard if there were one more.

    ``docs`` has a unique ``doc_id`` and a ``text``. ``size`` is the text's bytes plus 1, with
    nothing for a null text, whose checksum is that of no bytes. Slots number the documents of a shard without gaps.
    """
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"), shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"),
        shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"), F.lit(1).alias("_one"),
    )
    return with_offsets(placed, "shard", "doc_id", "_one", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def shard_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all documents on 16 equal shards."""
    return place_documents(documents(spark, data_dir))
