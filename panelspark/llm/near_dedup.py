"""Group near-duplicate documents by MinHash, banding and connected components.

A document is its set of word shingles. Sets at least ``SIMILARITY`` percent alike,
intersection over union, are linked. ``MINIMA`` universal hash minima per set are cut
into bands of ``ROWS``; two linked sets agree on some band but for a chance of 5e-8.

Equal sets are one class from the start, so exact copies never meet in pairs. Each
band bucket then compares its members with one of them, the one that meets most others
over all bands: among edited copies of a text, that text. Members that ended up outside
its component can still be linked with others of the bucket. Such pairs differ from most of the bucket
in the same shingles, and are found by the rarest of these. A bucket of thousands of near copies
therefore costs little more than one comparison each, and no link between components is lost. Candidates must pass a check on the minima before their texts
are fetched and the full sets decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelspark.llm.hashing import RollingHash, byte_values, find_words, mix, within
from panelspark.llm.shared import Block, documents, on_workers, text_blocks
from panelspark.session import checkpoint_dir, drop_steps, stored_step

#: Minima per document, and how many of them form a band.
MINIMA, ROWS = 128, 4
#: Least similarity of linked documents, in percent.
SIMILARITY = 80
#: Equal minima that a pair needs before its sets are compared. Linked pairs have
#: 102 on average; fewer than 75 occur with a chance below 1e-8. Only their last bytes are
#: kept for this, which are equal wherever the minima are.
AGREEING = 75

#: Rows of the map that tells which texts may be needed; each stands for 64 hashes.
MAP_ROWS = 1 << 18

_RNG = np.random.default_rng(7)
_FACTOR = (_RNG.integers(0, 1 << 31, MINIMA) * 2 + 1).astype(np.uint32)
_SHIFT = _RNG.integers(0, 1 << 32, MINIMA, dtype=np.uint64).astype(np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

SIGNATURES = "doc_id long, n_shingles long, set_a long, set_b long, minima array<tinyint>, bands array<long>"


def _shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of a block, document after document, and how many each has."""
    data = _LOWER[block.data]
    starts, ends, before = find_words(data, block.offsets)
    rolling = RollingHash(RollingHash(byte_values(data)).slices(starts, ends))
    at, doc = within(before, words)
    count = np.bincount(doc, minlength=len(block.ids))
    short = np.flatnonzero((count == 0) & (np.diff(before) > 0))
    whole = rolling.slices(before[short], before[short + 1])
    place = np.searchsorted(doc, short)
    count[short] = 1
    return np.insert(rolling.slices(at, at + words), place, whole), count


def _signatures(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        hashes, count = _shingles(block, words)
        full = np.flatnonzero(count)
        first = (np.cumsum(count) - count)[full]
        minima = np.zeros((MINIMA, len(count)), np.uint32)
        short = (hashes >> np.uint64(32)).astype(np.uint32)
        if len(full):
            for i in range(MINIMA):
                minima[i, full] = np.minimum.reduceat(short * _FACTOR[i] + _SHIFT[i], first)
        size, one, two = (np.zeros(len(count), np.int64) for _ in range(3))
        for i, a in zip(full.tolist(), first.tolist()):
            own = np.sort(hashes[a:a + count[i]])
            own = own[np.append(True, own[1:] != own[:-1])]
            size[i] = len(own)
            one[i], two[i] = own.sum().view(np.int64), mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum().view(np.int64)
        wide = minima.T.astype(np.uint64).reshape(len(count), MINIMA // ROWS, ROWS)
        bands = RollingHash(np.insert(wide, 0, np.arange(MINIMA // ROWS), axis=2).ravel())
        edge = np.arange(0, wide.shape[0] * wide.shape[1] * (ROWS + 1), ROWS + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(block.ids, pa.int64()), pa.array(size), pa.array(one), pa.array(two),
             _lists(minima.T.astype(np.uint8).view(np.int8)),
             _lists(bands.slices(edge, edge + ROWS + 1).view(np.int64).reshape(len(count), -1))],
            names=["doc_id", "n_shingles", "set_a", "set_b", "minima", "bands"],
        )


def _lists(rows: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()), pa.array(rows.ravel()))


def _sets(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        hashes, count = _shingles(block, words)
        ends = np.append(0, np.cumsum(count))
        sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays([pa.array(block.ids, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                                         names=["doc_id", "shingles"])


def near_duplicates(docs: DataFrame, words: int = 5) -> DataFrame:
    """The near-duplicate component of every document.

    ``docs`` has a unique ``doc_id`` and a ``text``. Words are runs of anything but space and
    0x09-0x0D, with A-Z lower-cased; a text of fewer than ``words`` words is one
    shingle. Returns ``doc_id``, ``n_shingles`` (distinct ones) and ``component_id``,
    the smallest ``doc_id`` reachable over links. Documents without a word, or with a
    null text, have no shingles and are linked with nothing.
    """
    spark = docs.sparkSession
    on_workers(spark)
    checkpoint_dir(spark)
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    signed = stored_step(docs.mapInArrow(partial(_signatures, words=words), SIGNATURES), "signatures")
    filled = signed.where("n_shingles > 0")
    classes = filled.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("class_id"))
    firsts = filled.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")

    buckets = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").count().where("count > 1")
    meetings = stored_step(buckets.join(shared, "band"), "meetings")
    central = meetings.join(meetings.groupBy("doc_id").agg(F.sum("count").alias("_met")), "doc_id").groupBy("band").agg(
        F.max(F.struct("_met", (-F.col("doc_id")).alias("_id"))).alias("_c")
    ).select("band", (-F.col("_c._id")).alias("pivot"))
    members = stored_step(meetings.drop("count").join(central, "band"), "buckets")
    first_pairs = members.where("doc_id != pivot").select(
        F.least("pivot", "doc_id").alias("a"), F.greatest("pivot", "doc_id").alias("b")
    ).distinct()
    links = _links(docs, firsts, first_pairs, words)

    found = components(links)
    placed = members.join(found.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "band", "doc_id", "pivot", F.coalesce("component", "doc_id").alias("component")
    )
    # all have been compared with the central document, so only members of different components can give a new link
    compared = placed.where("doc_id != pivot")
    mixed = compared.groupBy("band").agg(F.min("component").alias("_first"), F.max("component").alias("_last")).where("_first != _last")
    home = found.select(F.col("node").alias("pivot"), F.col("component").alias("_home"))
    others = compared.join(mixed, "band", "left_semi").select("pivot", "doc_id", "component").distinct().join(home, "pivot", "left").select(
        "pivot", "doc_id", "component", (F.coalesce("_home", "pivot") != F.col("component")).alias("outside"))
    others = stored_step(others, "others")
    differing = _differences(docs, others, words)
    later_pairs = _possible_pairs(differing)
    later_links = _links(docs, firsts, later_pairs, words)
    drop_steps(meetings, members, others, differing, later_pairs)
    found = components(links.unionByName(later_links))

    grouped = filled.join(classes, ["set_a", "set_b"]).join(found.withColumnRenamed("node", "class_id"), "class_id", "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component", "class_id").alias("component_id")).unionByName(
        signed.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    )


def _sets_of(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``shingles`` of the documents in ``ids``, which has each id once.

    Few texts are needed, so the others are left out before any text is exchanged. Every task gets a map of the
    needed ids' hashes for this. It has a fixed size; the texts that it lets through by chance go in the join.
    """
    hashed = F.xxhash64(F.col("doc_id").cast("long"))
    row, bit = F.shiftrightunsigned(hashed, 6).bitwiseAND(F.lit(MAP_ROWS - 1)), hashed.bitwiseAND(F.lit(63)).cast("int")
    needed = ids.select(row.alias("_row"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("_bit")).groupBy("_row").agg(
        F.bit_or("_bit").alias("_bits"))
    likely = docs.withColumn("_row", row).join(F.broadcast(needed), "_row").where(F.getbit("_bits", bit) == 1).select(*docs.columns)
    # Spark would move a semi join ahead of the map, and exchange all texts for it
    return likely.join(ids, "doc_id").mapInArrow(partial(_sets, words=words), "doc_id long, shingles array<long>")


def _differences(docs: DataFrame, members: DataFrame, words: int) -> DataFrame:
    """``members`` with ``differing``, the shingles in which a document differs from most others with the same ``pivot``.

    That is, it lacks one that more than half of them have, or has another. ``weight`` tells how far it is from the usual set: two documents
    are similar enough if their differences have at least the sum of their weights, over ``2 * (100 + SIMILARITY)``, in common.
    """
    sets = stored_step(members.join(_sets_of(docs, members.select("doc_id").distinct(), words), "doc_id"), "sets")
    size = sets.groupBy("pivot").agg(F.count(F.lit(1)).alias("_size"))
    usual = sets.select("pivot", F.explode("shingles").alias("_s")).groupBy("pivot", "_s").agg(F.count(F.lit(1)).alias("_uses")).join(
        size, "pivot").where("2 * _uses > _size").groupBy("pivot").agg(F.collect_list("_s").alias("_usual"))
    most = F.coalesce("_usual", F.array().cast("array<long>"))
    differing = F.concat(F.array_except("shingles", most), F.array_except(most, "shingles"))
    found = stored_step(sets.join(usual, "pivot", "left").withColumn("differing", differing).select(
        *members.columns, "differing", ((100 + SIMILARITY) * F.size("differing") - (100 - SIMILARITY) * F.size("shingles")).alias("weight")
    ), "differing")
    drop_steps(sets)
    return found


def _possible_pairs(members: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` with the same pivot, in different components, that may be similar enough.

    If the weights of two add up to no more than 0, both are linked with the one of least weight, and need no
    pair of their own. All others that are linked have differences in common. With these ordered by rarity, such a pair already meets
    in the first ones: of ``n`` shingles, ``k`` of which must be common, one of the first ``n - k + 1``. Few copies that were edited in
    different places meet there.
    """
    unit = 2 * (100 + SIMILARITY)
    each = members.select("pivot", "doc_id", F.explode("differing").alias("shingle"))
    common = each.groupBy("pivot", "shingle").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    ordered = each.join(common, ["pivot", "shingle"]).groupBy("pivot", "doc_id").agg(
        F.sort_array(F.collect_list(F.struct("uses", "shingle"))).alias("_shared"))
    least = members.groupBy("pivot").agg(
        F.min(F.when(F.col("outside"), F.col("weight"))).alias("_outside"), F.min(F.when(~F.col("outside"), F.col("weight"))).alias("_inside"))
    ranked = stored_step(members.drop("differing").join(ordered, ["pivot", "doc_id"]).join(least, "pivot"), "ranked")

    def first(rows: DataFrame, least_other: str, side: str) -> DataFrame:
        needed = F.greatest(F.lit(1), F.ceil((F.col("weight") + F.col(least_other)) / unit)).cast("int")
        shared = F.size("_shared")
        return rows.select(
            "pivot", F.col("doc_id").alias(side), F.col("component").alias(f"_c{side}"), F.col("weight").alias(f"_w{side}"),
            shared.alias(f"_n{side}"), F.explode(F.slice("_shared", F.lit(1), F.greatest(shared - needed + 1, F.lit(0)))).alias("_s")
        ).withColumn("shingle", F.col("_s.shingle")).drop("_s")

    outside, inside = ranked.where("outside"), ranked.where("NOT outside")
    able = (F.col("_ca") != F.col("_cb")) & (unit * F.least("_na", "_nb") >= F.col("_wa") + F.col("_wb"))
    met = [first(outside, least_other, "a").join(first(others, "_outside", "b"), ["pivot", "shingle"]).where(able)
           for others, least_other in ((inside, "_inside"), (outside, "_outside"))]
    nearest = members.groupBy("pivot").agg(F.min(F.struct("weight", "doc_id", "component")).alias("_n"))
    close = members.join(nearest, "pivot").where((F.col("weight") + F.col("_n.weight") <= 0) & (F.col("component") != F.col("_n.component")))
    met.append(close.select(F.col("doc_id").alias("a"), F.col("_n.doc_id").alias("b")))
    pairs = stored_step(reduce(DataFrame.unionByName, [m.select("a", "b") for m in met]).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "possible")
    drop_steps(ranked)
    return pairs


def _links(docs: DataFrame, signed: DataFrame, pairs: DataFrame, words: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough."""
    side = lambda name: signed.select(
        F.col("doc_id").alias(name), F.col("minima").alias(f"_m{name}"), F.col("n_shingles").alias(f"_n{name}")
    )
    agree = F.aggregate(F.zip_with("_ma", "_mb", lambda x, y: (x == y).cast("int")), F.lit(0), lambda s, x: s + x)
    near = 100 * F.least("_na", "_nb") >= SIMILARITY * F.greatest("_na", "_nb")
    likely = stored_step(
        pairs.join(side("a"), "a").join(side("b"), "b").where(near & (agree >= AGREEING)).select("a", "b", "_na", "_nb"), "pairs"
    )
    needed = likely.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = stored_step(_sets_of(docs, needed, words), "sets")
    full = likely.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("_sa")), "a").join(
        sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("_sb")), "b"
    )
    both = F.size(F.array_intersect("_sa", "_sb"))
    links = stored_step(
        full.withColumn("_both", both).where(100 * F.col("_both") >= SIMILARITY * (F.col("_na") + F.col("_nb") - F.col("_both")))
        .select("a", "b"), "links"
    )
    drop_steps(likely, sets)
    return links


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes. Large-star hangs the larger neighbours of
    a node under the smallest one, small-star its smaller neighbours; both keep the
    graph connected and leave a star around the smallest node of each component. Links
    from a node to itself are ignored; nodes without other links don't appear.
    """
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("_m")).select("u", F.least("u", "_m").alias("_m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("_m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("_m"))
        small = large.join(least, "u").select(
            F.explode(F.array(F.struct("u", F.col("_m").alias("v")), F.struct(F.col("v").alias("u"), F.col("_m").alias("v")))).alias("_e")
        ).select("_e.*").where("u != v").distinct()
        edges = small.checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = state


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document over links of four-word shingles; the smallest id stays."""
    found = near_duplicates(documents(spark, data_dir), words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Documents without near copies of a document that stays, all columns kept."""
    found = near_duplicates(docs)
    return docs.join(found.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
