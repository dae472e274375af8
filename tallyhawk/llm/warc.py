"""Web archive records, and an audit that finds where two copies of an archive differ."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhawk.llm.store import saved

#: Bytes of a file that a leaf of the hash tree covers, and the children of a node.
RANGE_BYTES = 1 << 20
CHILDREN = 16

_BREAK = "\r\n"
_BLOCK = _BREAK * 2


def to_records(pages: DataFrame) -> DataFrame:
    """Make WARC 1.1 resource records of pages (page_id, url, html): file, offset, record.

    Each task of the input makes one file. A null page is an empty block. The header holds the block's SHA-256.
    """
    html = F.coalesce("html", F.lit(""))
    header = [
        "WARC/1.1",
        "WARC-Type: resource",
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("unknown")), F.lit(">")),
        F.concat(F.lit("WARC-Target-URI: "), F.coalesce("url", F.lit(""))),
        "Content-Type: text/html",
        F.concat(F.lit("WARC-Block-Digest: sha256:"), F.sha2(html.cast("binary"), 256)),
        F.concat(F.lit("Content-Length: "), F.octet_length(html).cast("string")),
    ]
    record = F.concat(F.concat_ws(_BREAK, *[F.lit(x) if isinstance(x, str) else x for x in header]), F.lit(_BLOCK), html, F.lit(_BLOCK))
    return pages.select(record.cast("binary").alias("record")).mapInArrow(_placed, "file string, offset long, record binary")


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Line up a task's records in a file of its own; they aren't moved for it."""
    name, end = f"pages-{TaskContext.get().partitionId():05d}.warc", 0
    for batch in batches:
        ends = end + np.cumsum(pc.binary_length(batch.column("record")).to_numpy(), dtype=np.int64)
        begins = np.append(end, ends)[:-1]
        end = int(ends[-1]) if len(ends) else end
        yield pa.RecordBatch.from_arrays([pa.array([name] * len(ends), pa.string()), pa.array(begins, pa.int64()), batch.column("record")], names=["file", "offset", "record"])


def _intact(record: Column) -> Column:
    """Whether a record's block, whatever bytes it holds, has the digest and length that its header gives."""
    header = F.substring_index(F.decode(record, "ISO-8859-1"), _BLOCK, 1)  # a character for each byte
    begin = F.length(header) + len(_BLOCK)
    block = F.substring(record, begin + 1, F.greatest(F.lit(0), F.octet_length(record) - begin - len(_BLOCK)))
    digest = F.sha2(block, 256) == F.regexp_extract(header, "WARC-Block-Digest: sha256:([0-9a-f]{64})", 1)
    length = F.octet_length(block).cast("string") == F.regexp_extract(header, f"{_BREAK}Content-Length: ([0-9]+)", 1)
    return F.coalesce(digest & length, F.lit(False))


def index_records(records: DataFrame) -> DataFrame:
    """Hash every record (file, offset, record), and write the result: file, offset, length, digest, intact."""
    return saved(records.select("file", "offset", F.octet_length("record").cast("long").alias("length"), F.sha2("record", 256).alias("digest"), _intact(F.col("record")).alias("intact")), "record-index")


def _joined(*columns: str) -> Column:
    """Hash of the group's rows in the order of columns."""
    return F.sha2(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*columns))), lambda x: F.concat_ws(":", *[x[c].cast("string") for c in columns])), ","), 256).alias("digest")


def hash_tree(index: DataFrame, height: int) -> DataFrame:
    """Hash trees over the offset ranges of each file, and over the files: level, file, node, digest.

    Level 0 has a leaf for each range, which covers the records that begin there in order. A node covers CHILDREN
    neighbours of the level below; level height has one for each file. The levels above it join the files by the first
    characters of their names' hashes, up to the root, whose level is height + 3. All groups are of limited size.
    """
    level = saved(index.groupBy("file", F.floor(F.col("offset") / RANGE_BYTES).alias("node")).agg(_joined("offset", "length", "digest")), "leaves")
    levels = [level]
    for _ in range(height):
        levels.append(levels[-1].groupBy("file", F.floor(F.col("node") / CHILDREN).alias("node")).agg(_joined("node", "digest")))
    for size in (4, 2, 0):
        above = levels[-1].withColumn("name", F.col("file"))
        key = F.substring(F.sha2("file", 256), 1, size) if size == 4 else F.substring("file", 1, size)
        levels.append(above.groupBy(key.alias("file"), F.lit(0).cast("long").alias("node")).agg(_joined("name", "digest")))
    tree = None
    for k, x in enumerate(levels):
        part = x.select(F.lit(k).alias("level"), "file", F.col("node").cast("long").alias("node"), "digest")
        tree = part if tree is None else tree.unionByName(part)
    return saved(tree, "hash-tree")


def audit_copies(first: DataFrame, second: DataFrame) -> DataFrame:
    """Find the records in which two copies of an archive differ.

    Takes the records of both (file, offset, record) and returns file, offset, length and other_length, and intact and
    other_intact: whether the copy's record still has the digest and length in its header, null where the copy has no record at
    that offset. Equal copies give no rows, and so do two empty ones. Only roots are compared at first, then only the
    children of nodes that differ, down to the ranges whose records are compared.
    """
    ours, theirs = index_records(first), index_records(second)
    last = max(x.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for x in (ours, theirs))
    height = 0
    while last // RANGE_BYTES // CHILDREN**height:
        height += 1
    trees = [hash_tree(x, height) for x in (ours, theirs)]
    key = ["file", "node"]

    def differing(level: int, among: DataFrame | None) -> DataFrame:
        a, b = (x.filter(F.col("level") == level).select("file", "node", "digest") for x in trees)
        if among is not None:
            file, node = F.col("file"), F.lit(0).cast("long")
            if level < height:
                node = F.floor(F.col("node") / CHILDREN).cast("long")
            elif level == height:
                file = F.substring(F.sha2("file", 256), 1, 4)
            else:
                file = F.substring("file", 1, 2 * (height + 2 - level))
            parents = among.select(F.col("file").alias("parent_file"), F.col("node").alias("parent_node"))
            a, b = (x.join(parents, (file == F.col("parent_file")) & (node == F.col("parent_node")), "left_semi") for x in (a, b))
        both = a.join(b.withColumnRenamed("digest", "other"), key, "full_outer")
        return saved(both.filter(~F.col("digest").eqNullSafe(F.col("other"))).select(*key), "differing")

    nodes = None
    for level in range(height + 3, -1, -1):
        nodes = differing(level, nodes)
    inside = [x.withColumn("node", F.floor(F.col("offset") / RANGE_BYTES)).join(nodes, key, "left_semi").drop("node") for x in (ours, theirs)]
    other = inside[1].select("file", "offset", *[F.col(x).alias(f"other_{x}") for x in ("length", "digest", "intact")])
    both = inside[0].join(other, ["file", "offset"], "full_outer")
    return both.filter(~F.col("digest").eqNullSafe(F.col("other_digest"))).select("file", "offset", "length", "other_length", "intact", "other_intact")
