"""Deal documents out to shards of limited size by extendible hashing."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.store import saved, shared_path

#: Bits by which buckets may split in one pass over those that are still too large.
STEP = 8


def _paths(key: str) -> Column:
    """Where a row belongs: 64 bits of its key's hash, then 64 of the hash of its place in the input."""
    bits = lambda x: F.lpad(F.bin(x), 64, "0")
    return F.concat(bits(F.xxhash64(F.col(key))), bits(F.xxhash64(F.monotonically_increasing_id())))


def _directory(rows: DataFrame, limit_bytes: int) -> DataFrame:
    """The shards of rows (path, n_bytes): shard, depth and shard_bytes."""
    directory, depth, todo = None, 0, rows
    while True:
        deep = min(128, depth + STEP)
        counts = todo.groupBy(F.substring("path", 1, deep).alias("prefix")).agg(F.sum("n_bytes").alias("bytes"), F.count("*").alias("rows"))
        levels = counts.select(F.explode(F.sequence(F.lit(depth), F.lit(deep))).alias("depth"), "prefix", "bytes", "rows")
        buckets = levels.groupBy(F.expr("substring(prefix, 1, depth)").alias("shard"), "depth").agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("held"))
        fits = (F.col("shard_bytes") <= limit_bytes) | (F.col("held") == 1)
        split = buckets.filter(~fits).select(F.col("shard").alias("above"), F.lit(True).alias("split"))
        above = F.when(F.col("depth") > 0, F.expr("substring(shard, 1, depth - 1)"))
        done = buckets.filter(fits).withColumn("above", above).join(split, "above", "left").filter("depth = 0 or split")
        done = saved(done.select("shard", "depth", "shard_bytes"), "buckets")
        directory = done if directory is None else directory.unionByName(done)
        large = saved(buckets.filter(~fits & (F.col("depth") == deep)).select("shard"), "large")
        if deep == 128 or large.isEmpty():
            return directory
        todo = todo.join(large, F.substring("path", 1, deep) == F.col("shard"), "left_semi")
        depth = deep


def assign_shards(docs: DataFrame, limit_bytes: int, key: str = "doc_id") -> DataFrame:
    """Give each row a shard: columns key, n_bytes (of text), shard (its hash prefix as bits), shard_bytes, oversized.

    The directory starts with one bucket. A bucket whose texts exceed limit_bytes splits on the next bit of the key's
    hash, so a bucket's prefix is the shortest under which its rows fit; others keep theirs. Rows with equal keys (or
    null ones) split on the bits of a second hash, of their place in the input. Only a single text that is larger than
    the limit stays oversized, alone in its shard. Null texts have 0 bytes; an empty table has no shards. Equal input
    files give equal shards.
    """
    rows = saved(docs.select(key, _n_bytes().alias("n_bytes"), _paths(key).alias("path")), "sizes")
    directory = _directory(rows.select("path", "n_bytes"), limit_bytes)
    depths = [x[0] for x in directory.select("depth").distinct().collect()]
    places = F.array(*[F.substring("path", 1, d) for d in sorted(depths)]) if depths else F.array().cast("array<string>")
    assigned = rows.withColumn("shard", F.explode(places)).join(directory, "shard")
    return assigned.select(key, "n_bytes", "shard", "shard_bytes", (F.col("shard_bytes") > limit_bytes).alias("oversized"))


def _n_bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")


def write_shards(docs: DataFrame, path: str, limit_bytes: int, key: str = "doc_id") -> str:
    """Write the rows of docs, with all their columns, as Parquet below path: a folder and one file for each shard.

    Shards are those of assign_shards. Returns the name of the column that holds a row's shard when the files are read
    back, as "b" and its bits: shard, with an underscore before it for each column of docs that has the name already.
    The driver and the tasks hold the directory, a few bytes for each shard, as extendible hashing does. An empty table
    gives an empty one.
    """
    name, taken = "shard", {x.lower() for x in docs.columns}
    while name in taken:
        name = f"_{name}"
    sizes = saved(docs.select(_paths(key).alias("path"), _n_bytes().alias("n_bytes")), "sizes")
    shards = sorted(x[0] for x in _directory(sizes, limit_bytes).select("shard").collect())
    names = docs.sparkSession.sparkContext.broadcast(np.array([f"b{x}" for x in shards], object))
    # Shards don't overlap, so a row belongs to the last that begins at or before its path.
    begins = docs.sparkSession.sparkContext.broadcast(np.array([x.ljust(128, "0") for x in shards], "S128"))

    @F.arrow_udf("string")
    def shard(paths: pa.Array) -> pa.Array:
        own = np.array(paths.to_pylist(), "S128")
        return pa.array(names.value[np.searchsorted(begins.value, own, side="right") - 1], pa.string())

    placed = docs.withColumn(name, shard(_paths(key)))
    placed.repartition(max(1, len(shards)), name).write.partitionBy(name).parquet(path)
    return name


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shards of at most 64 MB of text; the shard of each, as the files have it."""
    limit = 64 << 20
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    name = write_shards(docs, path := shared_path(spark, "shards"), limit)
    held = spark.read.schema(docs.schema.add(name, "string")).parquet(path).select("doc_id", _n_bytes().alias("n_bytes"), F.substring(name, 2, 128).alias("shard"))
    sizes = held.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return held.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes", (F.col("shard_bytes") > limit).alias("oversized"))
