"""The whole pipeline on sample tables: what each stage must and must not change."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from panelspark.llm.near_dedup import near_duplicates
from panelspark.llm.shared import text_blocks


def texts(docs) -> dict:
    return {r.doc_id: r.text or "" for r in docs.select("doc_id", "text").collect()}


def test_workers_give_free_memory_back():
    """Small pieces between which a few stay, as after a task whose results are kept."""
    def resident() -> int:
        with open("/proc/self/statm") as sizes:
            return int(sizes.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    pieces = [np.ones(8000, np.uint8) for _ in range(20_000)]
    kept = pieces[::100]
    full = resident()
    del pieces
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["made-up text"]})
    assert len(list(text_blocks([batch]))) == 1 and len(kept) == 200
    assert full - resident() > 100_000_000
