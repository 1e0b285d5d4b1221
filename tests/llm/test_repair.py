"""Repairs equal those of a plain search over all edits; long conversations are cut without a difference."""

from __future__ import annotations

import hashlib
import random
from functools import cache

from panelspark.llm import repair as rp

#: Initials that may follow an initial; "" is the beginning.
FOLLOWING = {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}


def plain_repair(rows):
    """Faults, cheapest edits and repaired text of one conversation, as (turn, role, text) rows."""
    rows = sorted(((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults, seen = [], set()
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not body else "duplicate" if (role, text) in seen else "truncated" if body[-1] not in ".!?" else "")
        seen.add((role, text))

    @cache
    def best(i, last, inserts=0):
        """Least (cost, edits, lines) from row i on, after a row with the initial ``last``."""
        found = [(0, "", ())] if i == len(rows) and last in ("", "a") else []

        def write(cost, letter, role, text, j, more=0):
            if role[:1] in FOLLOWING[last]:
                rest = best(j, role[:1], more)
                if rest:
                    found.append((cost + rest[0], letter + rest[1], (f"{role}:{text}", *rest[2])))

        if inserts < 3:
            for role in ("user", "assistant"):
                write(5, "I", role, "", i, inserts + 1)
        if i < len(rows):
            rest = best(i + 1, last)
            found += [(2 + rest[0], "D" + rest[1], rest[2])] if rest else []
            if faults[i] not in ("blank", "duplicate"):
                extra = 5 if faults[i] else 0
                write(extra, "K", *rows[i][1:], i + 1)
                for new in ("user", "assistant"):
                    write(1 + extra, "R", new, rows[i][2], i + 1)
        return min(found, default=None)

    for i in range(len(rows), 0, -1):  # from the back, so that calls stay shallow
        for last in FOLLOWING:
            best(i, last)
    cost, audit, lines = best(0, "")
    turns = [t for t, _, _ in rows if t is not None]
    return (
        max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])), cost, audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def check(spark, conversations, **options):
    """Compare with the plain search; ``conversations`` maps an id to its rows."""
    rows = [(c, *r, "x") for c, own in conversations.items() for r in own]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")
    found = rp.repair(table, **options)
    digest = dict(map(tuple, rp.text_digests(found.turns).collect()))
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit,
                       digest.get(r.conv_id, hashlib.sha256(b"").hexdigest())) for r in found.conversations.collect()}
    want = {c: plain_repair(own) for c, own in conversations.items()}
    assert set(got) == set(want)
    for c in want:
        assert got[c] == want[c], (c, conversations[c])


def random_rows(rng, n):
    """Made-up turns with every fault, equal turn numbers and nulls."""
    return [
        (rng.choice([i, i, i, i // 2, None]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]),
         rng.choice([f"Text {i}.", f"Text {i}!", f"cut {i}", "Same.", "", " \n", None]))
        for i in range(n)
    ]


def test_random_conversations(spark):
    rng = random.Random(5)
    check(spark, {c: random_rows(rng, rng.randint(1, 9)) for c in range(400)})


def test_chunks_make_no_difference(spark):
    rng = random.Random(6)
    check(spark, {c: random_rows(rng, rng.randint(5, 40)) for c in range(60)}, chunk_bits=2)


def test_long_runs(spark):
    same = [(i, "assistant", f"Line {i}.") for i in range(150)]
    check(spark, {1: same, 2: [(0, "user", "Again.")] * 200, 3: [(i, "user", "cut") for i in range(90)]})


def test_sample_table(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    rows: dict = {}
    for r in table.collect():
        rows.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    check(spark, rows)


def test_conversations_without_rows(spark, odd_dir):
    table = spark.read.parquet(f"{odd_dir}/conversations.parquet")
    rows = rp.repair_report(table.where("conv_id > 20"), table).where("conv_id <= 20").collect()
    assert rows and all(r.audit == "" and r.cost == 0 and r.repaired_sha256 == hashlib.sha256(b"").hexdigest() for r in rows)
    assert rp.repair_report(table.limit(0), table.limit(0)).count() == 0
