"""What the text operators share: reading documents, blocks of UTF-8 bytes."""

from __future__ import annotations

import ctypes
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

import panelspark

#: Bytes of text that a task works on at once; one longer document is taken whole. Hashes take
#: dozens of times as much memory, which workers keep.
BLOCK_BYTES = 512 << 10


class Block(NamedTuple):
    """Some documents laid end to end: document i is ``data[offsets[i]:offsets[i + 1]]``."""

    ids: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    rows: pa.RecordBatch


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_file(name: str) -> str:
    """A public tokenizer's file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def on_workers(spark: SparkSession) -> None:
    """Let Python workers import this package from where the driver has it."""
    home = os.path.dirname(os.path.dirname(os.path.abspath(panelspark.__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if home not in paths:
        env["PYTHONPATH"] = os.pathsep.join([*paths, home])


def release_memory() -> None:
    """Give memory that is free back to the system. Python workers wait for later tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim is not None:
        trim(0)


def text_blocks(batches: Iterable[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut record batches with ``doc_id`` and ``text`` into blocks of about ``size`` bytes.

    A null text counts as empty. Free memory is released after the last block.
    """
    for batch in batches:
        text = pc.fill_null(batch.column("text").cast(pa.large_string()), "")
        if not len(text):
            continue
        _, where, data = text.buffers()
        offsets = np.frombuffer(where, np.int64)[text.offset:text.offset + len(text) + 1]
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
        first = 0
        while first < len(ids):
            last = int(np.searchsorted(offsets, offsets[first] + size, "right")) - 1
            last = min(max(last, first + 1), len(ids))
            begin, end = offsets[first], offsets[last]
            yield Block(ids[first:last], offsets[first:last + 1] - begin, raw[begin:end], batch.slice(first, last - first))
            first = last
    release_memory()
