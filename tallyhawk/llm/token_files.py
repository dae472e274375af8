"""Token files: ids in byte or bit planes, each compressed by itself.

A file is Parquet, so Spark can write and read it anywhere and commits it whole. Each row is a chunk of whole documents.
Its ids are cut into blocks of BLOCK_IDS. A block is transposed: first the lowest byte (or bit) of every id, then the
next, so that similar values lie together; each such plane is compressed with zstandard, and planes of zeros are left
out. The other columns are the chunk's index: where it lies (part, chunk), the number of ids before it in its part, and
the id and length of every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhawk.llm.store import shared_path
from tallyhawk.llm.tokens import encode_texts, tokenizer_path, word_encoder

BLOCK_IDS = 1 << 16


def pack_planes(ids: np.ndarray, bit_planes: bool = False) -> list[list[bytes]]:
    """Compressed planes of each block of ids, lowest first; a plane of zeros is empty."""
    compress, blocks = zstandard.ZstdCompressor(level=3).compress, []
    for begin in range(0, len(ids), BLOCK_IDS):
        planes = ids[begin : begin + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, 4).T
        if bit_planes:
            planes = np.concatenate([np.packbits((x >> np.arange(8, dtype=np.uint8)[:, None]) & 1, axis=1) for x in planes])
        blocks.append([compress(x.tobytes()) if x.any() else b"" for x in planes])
    return blocks


def unpack_planes(blocks: list[list[bytes]], count: int) -> np.ndarray:
    """The ids that pack_planes had; count is their number."""
    expand, parts = zstandard.ZstdDecompressor().decompress, []
    for begin, planes in zip(range(0, count, BLOCK_IDS), blocks, strict=True):
        size = min(BLOCK_IDS, count - begin)
        ids = np.zeros((size, 4), np.uint8)
        for k, plane in enumerate(planes):
            if plane and len(planes) == 4:
                ids[:, k] = np.frombuffer(expand(plane), np.uint8)
            elif plane:
                ids[:, k // 8] |= np.unpackbits(np.frombuffer(expand(plane), np.uint8), count=size) << (k % 8)
        parts.append(ids.view("<u4").ravel())
    return np.concatenate(parts) if parts else np.zeros(0, "<u4")


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2, bit_planes: bool = False) -> None:
    """Encode whole texts (null: empty), end each with end_id, and write them in ascending order of doc_id."""
    body = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, chunk, before = word_encoder(body.value), TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            kinds = pa.schema({"part": pa.int64(), "chunk": pa.int64(), "before": pa.int64(), "doc_ids": pa.list_(batch.schema.field("doc_id").type), "counts": pa.list_(pa.int64()), "blocks": pa.list_(pa.list_(pa.binary()))})
            for begin, ids, first in encode_texts(encoder, batch.column("text")):
                ids = np.insert(ids, first[1:], end_id)
                first = first + np.arange(len(first))
                doc = 0
                while doc < len(first) - 1:
                    stop = max(doc + 1, int(np.searchsorted(first, first[doc] + BLOCK_IDS, side="right")) - 1)
                    own = ids[first[doc] : first[stop]]
                    yield pa.RecordBatch.from_pylist(
                        [{"part": part, "chunk": chunk, "before": before, "doc_ids": batch.column("doc_id").slice(begin + doc, stop - doc).to_pylist(), "counts": np.diff(first[doc : stop + 1]).tolist(), "blocks": pack_planes(own, bit_planes)}],
                        kinds,
                    )
                    chunk, before, doc = chunk + 1, before + len(own), stop

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    chunks = ordered.mapInArrow(rows, f"part long, chunk long, before long, doc_ids array<{kind}>, counts array<long>, blocks array<array<binary>>")
    chunks.write.option("compression", "none").parquet(path)


def _chunks(spark: SparkSession, path: str) -> DataFrame:
    """Chunks with start, the number of ids before them in the whole corpus."""
    files = spark.read.parquet(path)
    sizes = files.groupBy("part").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda n, x: n + x)).alias("held"))
    starts = sizes.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("first"))  # a row for each file
    return files.join(F.broadcast(starts), "part").withColumn("start", F.col("first") + F.col("before"))


def read_tokens(spark: SparkSession, path: str, digests: bool = False) -> DataFrame:
    """Read token files: doc_id, start (ids of all documents before it), n_tokens, and ids or, as digests, ids_crc32."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                counts = np.array(batch.column("counts")[k].as_py(), np.int64)
                ends = np.cumsum(counts)
                ids = unpack_planes(batch.column("blocks")[k].as_py(), int(ends[-1]))
                if digests:
                    last = pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends - counts, ends, strict=True)], pa.int64())
                else:
                    last = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids.astype(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column("doc_ids")[k].values, pa.array(batch.column("start")[k].as_py() + ends - counts), pa.array(counts), last], names=["doc_id", "start", "n_tokens", name])

    name = "ids_crc32" if digests else "ids"
    chunks = _chunks(spark, path).select("start", "doc_ids", "counts", "blocks")
    kind = chunks.schema["doc_ids"].dataType.elementType.simpleString()
    return chunks.mapInArrow(rows, f"doc_id {kind}, start long, n_tokens long, {name} {'long' if digests else 'array<long>'}")


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder, and tell from these where each one lies."""
    path = shared_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), path, tokenizer_path())
    return read_tokens(spark, path, digests=True)
