"""Tables written once to the folder that all executors share, and a bounded filter for keys."""

from __future__ import annotations

import ctypes
import tempfile
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.session import ensure_checkpoint_dir, work_dir

#: Bits of a key filter: 16 MB, however many keys there are.
FILTER_BITS = 27


def release_memory() -> None:
    """Give memory that this process has freed back to the system."""
    pa.default_memory_pool().release_unused()
    if hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def frees_memory(rows: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """Release a task's memory when it ends.

    Python workers live on for later tasks of other steps; without this, an executor would hold the most that each of the
    steps before ever took.
    """

    @wraps(rows)
    def run(parts: Iterator) -> Iterator:
        yield from rows(parts)
        release_memory()

    return run


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path in the folder that spark.checkpoint.dir names; only a one-machine session may leave it unset."""
    if not (path := work_dir(spark, name)):
        master = spark.sparkContext.master
        if not master.startswith("local") or master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="tallyhawk-"))
        path = work_dir(spark, name)
    return path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame as Parquet and read it back: later steps see the same rows even if executors are lost."""
    path = shared_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A bitmap with a bit for each 64-bit key's top FILTER_BITS bits: finds every key and perhaps a few more.

    Its size is fixed, so it can be broadcast whatever the number of keys; callers drop the extra rows by a join.
    """
    place = F.shiftrightunsigned(F.col(column), 64 - FILTER_BITS) + 1
    chunks = (
        keys.select(F.bitmap_bucket_number(place).alias("chunk"), F.bitmap_bit_position(place).alias("bit"))
        .groupBy("chunk")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
        .collect()
    )
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for chunk, body in chunks:  # chunks count from 1
        bits[(chunk - 1) * len(body) : chunk * len(body)] = np.frombuffer(body, np.uint8)
    return bits


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned keys may be among those that made the bitmap."""
    top = (keys >> np.uint64(64 - FILTER_BITS)).astype(np.int64)
    return (bits[top >> 3] >> (top & 7).astype(np.uint8)) & 1 == 1
