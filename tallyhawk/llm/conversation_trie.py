"""Shared beginnings of conversations as a tree, to see how much work a cache of prefixes would save."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b, sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhawk.llm.store import saved

#: Sequences whose tree is finished in one task.
MOST_LOOSE = 1_000

_SUMS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved")


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Each conversation's path, a key for every beginning of it, and the bytes that each turn adds."""
    digest = F.unhex(F.sha2(F.concat_ws(":", F.length("role").cast("string"), "role", "text"), 256))
    named = turns.select("conv_id", "turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    listed = named.select("conv_id", F.struct("turn", digest.alias("digest"), F.octet_length("text").cast("long").alias("size")).alias("told"))
    listed = listed.unionByName(conversations.select("conv_id"), allowMissingColumns=True).filter("conv_id is not null")
    told = listed.groupBy("conv_id").agg(F.array_sort(F.collect_list("told")).alias("told"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column("digests").to_pylist():
                path, key = [], b""
                for own in digests:
                    path.append(key := blake2b(key + own, digest_size=16).digest())
                paths.append(path)
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), batch.column("sizes")], names=["conv_id", "path", "sizes"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return told.select("conv_id", F.col("told.digest").alias("digests"), F.col("told.size").alias("sizes")).mapInArrow(rows, f"conv_id {kind}, path array<binary>, sizes array<long>")


def _key(path: list[bytes], depth: int) -> bytes:
    return path[depth - 1] if depth else b""


def _peel(sequences: list[dict], whole: bool) -> Iterator[dict]:
    """Build the nodes of sorted sequences from the deepest up: the turns at each depth are stripped and what is left meets.

    Each sequence has sums for some of its depths: of conversations that end there, and of subtrees that are finished. A
    node is finished if no other sequence can reach it. Unless these are the whole tree, the beginnings of the first and
    the last sequence aren't: these two go on as sequences, with what they have gathered.
    """
    edges = [] if whole else [sequences[0], *sequences[1:][-1:]]
    open_keys = {(depth, _key(x["path"], depth)): k for k, x in reversed(list(enumerate(edges))) for depth in range(len(x["path"]) + 1)}
    levels: dict[int, dict[bytes, list]] = defaultdict(dict)

    def meet(depth: int, sequence: dict, sums: tuple) -> None:
        node = levels[depth].setdefault(_key(sequence["path"], depth), [sums[0], 0, 0, 0, 0, sequence])
        node[0] = min(node[0], sums[0])
        for k in range(1, 5):
            node[k] += sums[k]

    for sequence in sequences:
        for held in sequence["held"]:
            meet(held["depth"], sequence, tuple(held[x] for x in _SUMS))
    gathered: list[list] = [[] for _ in edges]
    for depth in range(max(levels), -1, -1):
        for key, (conv_id, n_convs, n_children, n_leaves, bytes_saved, sequence) in levels.pop(depth, {}).items():
            if (edge := open_keys.get((depth, key))) is not None:
                gathered[edge].append({"depth": depth, **dict(zip(_SUMS, (conv_id, n_convs, n_children, n_leaves, bytes_saved), strict=True))})
                continue
            n_leaves = n_leaves or 1
            if depth:
                bytes_saved += (n_convs - 1) * sequence["sizes"][depth - 1]
                meet(depth - 1, sequence, (conv_id, n_convs, 1, n_leaves, bytes_saved))
            parent = _key(sequence["path"], depth - 1) if depth else None
            yield {"node": {"key": key, "parent": parent, "depth": depth, **dict(zip(_SUMS, (conv_id, n_convs, n_children, n_leaves, bytes_saved), strict=True))}}
    for edge, held in zip(edges, gathered, strict=True):
        if held:
            yield {"sequence": {"path": edge["path"], "sizes": edge["sizes"], "held": held}}


def _nodes(sequences: DataFrame, kind: str) -> DataFrame:
    """Finish most nodes where sorted sequences lie together, and then those that reach over several tasks."""
    sums = ", ".join(f"{x}: {kind if x == 'conv_id' else 'long'}" for x in _SUMS)
    schema = f"node struct<key: binary, parent: binary, depth: long, {sums}>, sequence struct<path: array<binary>, sizes: array<long>, held: array<struct<depth: long, {sums}>>>"
    found, parts = None, []
    while True:
        count = sequences.count()
        whole = count <= MOST_LOOSE

        def rows(batches: Iterator[pa.RecordBatch], whole: bool = whole) -> Iterator[pa.RecordBatch]:
            lists = (x.to_pylist() for x in batches)
            for own in [[x for part in lists for x in part]] if whole else lists:
                if own:
                    yield pa.RecordBatch.from_pylist([{"node": None, "sequence": None, **x} for x in _peel(own, whole)], kinds)

        kinds = _arrow_schema(sequences, schema)
        near = sequences.coalesce(1) if whole else sequences.repartitionByRange(*parts, "path")
        peeled = saved(near.sortWithinPartitions("path").mapInArrow(rows, schema), "nodes")
        own = peeled.filter("node is not null").select("node.*")
        found = own if found is None else found.unionByName(own)
        if whole:
            return found
        sequences, parts = peeled.filter("sequence is not null").select("sequence.*"), [1 + count // MOST_LOOSE]


def _arrow_schema(frame: DataFrame, schema: str) -> pa.Schema:
    return frame.sparkSession.createDataFrame([], schema).toArrow().schema


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the sorted ids that end at each key, joined by commas.

    Sorted runs are written out side by side; only these pass through one task in order, a run at a time.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist(), strict=True)
            joined = [(key, ids[0], ",".join(map(str, ids))) for key, ids in ((k, [x[1] for x in g]) for k, g in groupby(own, lambda x: x[0]))]
            columns = list(zip(*joined, strict=True)) or [[], [], []]
            yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), pa.array(columns[1], batch.schema.field("conv_id").type), pa.array(columns[2], pa.string())], names=["key", "first", "ids"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if now == key:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        done.append((key, state.hexdigest()))
                    key, state = now, sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"key": [x[0] for x in done], "ends_sha256": [x[1] for x in done]}, kinds)
        if state:
            yield pa.RecordBatch.from_pydict({"key": [key], "ends_sha256": [state.hexdigest()]}, kinds)

    kinds = pa.schema([("key", pa.binary()), ("ends_sha256", pa.string())])
    kind = ends.schema["conv_id"].dataType.simpleString()
    joined = ends.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(runs, f"key binary, first {kind}, ids string")
    return joined.repartition("key").sortWithinPartitions("key", "first").select("key", "ids").mapInArrow(digests, "key binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The tree of all distinct beginnings of conversations; a node is a sequence of depth turns (role, text).

    turns has conv_id, turn, role and text; conversations has every conv_id, also of those without turns. Turns are
    ordered by turn, null first; equal ones have a fixed order. Null roles and texts are empty; rows with a null conv_id
    don't count; repeated turns are turns of their own.

    Returns for each node conv_id (the least of the conversations that begin with it), depth, parent_conv_id, n_convs (how
    many begin with it), n_children, n_leaves (nodes below it, or itself, without children), saved_tokens (bytes of turns
    in its subtree that are repeated by a later conversation) and ends_sha256 (of the sorted ids, joined by commas, of
    those that end there). The root, depth 0, has no parent. No conversations give no rows.

    The turns of one conversation have to fit in a task's memory, as digests; neither common beginnings nor many copies do.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    paths = saved(_sequences(turns, conversations).withColumn("key", F.coalesce(F.expr("try_element_at(path, -1)"), F.lit(b""))), "conversations")
    distinct = paths.groupBy("key").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("path").alias("path"), F.first("sizes").alias("sizes"))
    none = F.lit(0).cast("long")
    held = F.array(F.struct(F.size("path").cast("long").alias("depth"), "conv_id", "n_convs", none.alias("n_children"), none.alias("n_leaves"), none.alias("saved")))
    nodes = _nodes(saved(distinct.select("path", "sizes", held.alias("held")), "sequences"), kind)
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    full = nodes.join(_end_digests(paths.select("key", "conv_id")), "key", "left").join(parents, "parent", "left")
    return full.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
