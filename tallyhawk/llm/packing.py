"""Pack documents into as few training sequences of fixed length as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhawk.llm.store import frees_memory, saved
from tallyhawk.llm.tokens import WordEncoder, encode_texts, tokenizer_path

#: Equal sequences: how many there are, and (length, copies) of the pieces in each, in order.
Run = tuple[int, list[tuple[int, int]]]


def dominant_sets(counts: Counter, capacity: int) -> list[Run]:
    """Take pieces out of counts whose sequence is optimal whatever happens to the others.

    For each piece, the longest first, a set of companions dominates when every other choice could be exchanged for it
    without needing another sequence: the one piece that fills the sequence exactly; nothing, if nothing fits; the longest
    that fits, if no three fit together and no two that fit are longer in sum.
    """
    fixed: list[Run] = []
    for length in sorted(counts, reverse=True):
        other = capacity - length
        if other == 0:
            fixed.append((counts.pop(length), [(length, 1)]))
        elif counts[length] and counts[other]:
            pairs = counts[length] // 2 if other == length else min(counts[length], counts[other])
            if pairs:
                fixed.append((pairs, [(length, 2)] if other == length else [(length, 1), (other, 1)]))
                counts[length] -= pairs
                counts[other] -= pairs
    lengths = sorted(x for x in counts if counts[x])
    for length in lengths[::-1]:
        while counts[length]:
            room, at = capacity - length, bisect_left(lengths, capacity - length + 1) - 1
            if at < 0:
                fixed.append((counts[length], [(length, 1)]))
                counts[length] = 0
                lengths.remove(length)
                break
            best, shortest = lengths[at], [x for x in lengths[:3] for _ in range(min(3, counts[x]))]
            if best == length or (len(shortest) > 2 and sum(shortest[:3]) <= room) or _best_pair(lengths, counts, room) > best:
                break
            bins = min(counts[length], counts[best])
            fixed.append((bins, [(length, 1), (best, 1)]))
            for x in (length, best):
                counts[x] -= bins
                if not counts[x]:
                    lengths.remove(x)
    for x in [x for x in counts if not counts[x]]:
        del counts[x]
    return fixed


def _best_pair(lengths: list[int], counts: Counter, room: int) -> int:
    """Largest sum of two pieces that fit together into room."""
    low, high, best = 0, len(lengths) - 1, 0
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room:
            high -= 1
        else:
            if low < high or counts[lengths[low]] > 1:
                best = max(best, total)
            low += 1
    return best


def best_fit(counts: Counter, capacity: int) -> list[Run]:
    """Put the longest pieces first, each into the fullest sequence that has room; equal sequences are filled together."""
    rooms: list[int] = []
    groups: defaultdict[int, list[Run]] = defaultdict(list)

    def put(room: int, run: Run) -> None:
        if run[0]:
            if not groups[room]:
                insort(rooms, room)
            groups[room].append(run)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                room, (bins, content) = capacity, (left, [])
            else:
                room = rooms[at]
                bins, content = groups[room].pop()
                if not groups[room]:
                    rooms.pop(at)
            copies = room // length
            full = min(bins, left // copies)
            put(room - copies * length, (full, [*content, (length, copies)]))
            left -= full * copies
            bins -= full
            if bins and left and left < copies:
                put(room - left * length, (1, [*content, (length, left)]))
                left, bins = 0, bins - 1
            if content:
                put(room, (bins, content))
    return [run for runs in groups.values() for run in runs]


def _pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """Encode texts and cut long ones; nth counts the pieces of a length within its task."""
    body = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))

    @frees_memory
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = WordEncoder(body.value), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for begin, ids, first in encode_texts(encoder, batch.column("text")):
                owner, found = [], []
                for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                    own = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(own), capacity)):
                        part = own[start : start + capacity]
                        owner.append(begin + i)
                        found.append((piece, start, len(part), zlib.crc32(part), task, seen[len(part)]))
                        seen[len(part)] += 1
                if found:
                    columns = [pa.array(x, kind) for x, kind in zip(zip(*found, strict=True), (pa.int32(), *[pa.int64()] * 3, pa.int32(), pa.int64()), strict=True)]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(owner)), *columns], names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long")


def _slots(runs: list[Run], capacity: int) -> np.ndarray:
    """Rows (length, first rank, first sequence, copies, offset), sorted: where the pieces of a length go, by rank."""
    slots, ranks, sequence = [], Counter(), 0
    for bins, content in runs:
        offset = 0
        for length, copies in content:
            slots.append((length, ranks[length], sequence, copies, offset))
            ranks[length] += bins * copies
            offset += copies * length
        sequence += bins
    return np.array(sorted(slots), np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Place every document's tokens in sequences of at most capacity tokens, using few sequences.

    Only documents longer than capacity are cut. Returns a row for each piece: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset. The pieces of a sequence leave no gap. A null or empty text is its end id alone; rows with
    repeated or null ids are packed like others; an empty table gives no rows.

    Only the number of pieces of each length decides how they are packed, at most capacity figures. The driver plans
    with them: it fixes sets that dominate all others, then packs the rest by best fit. Pieces find their place by their
    rank among those of equal length, which needs no sort: each task has counted its own.
    """
    pieces = saved(_pieces(docs, tokenizer, end_id, capacity), "pieces")
    held = saved(pieces.groupBy("length", "task").agg(F.count("*").alias("held")), "held")
    counts = Counter({x[0]: x[1] for x in held.groupBy("length").agg(F.sum("held")).collect()})
    runs = dominant_sets(counts, capacity)
    slots = docs.sparkSession.sparkContext.broadcast(_slots(runs + best_fit(counts, capacity), capacity))
    before = F.sum("held").over(Window.partitionBy("length").orderBy("task")) - F.col("held")
    ranked = pieces.join(held.select("length", "task", before.alias("before")), ["length", "task"])

    @frees_memory
    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = slots.value
        keys = (table[:, 0] << 48) + table[:, 1]
        for batch in batches:
            length, rank = batch.column("length").to_numpy(), batch.column("rank").to_numpy()
            _, first, sequence, copies, offset = table[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            nth = rank - first
            own = [batch.column(x) for x in ("doc_id", "piece", "start", "length", "ids_crc32")]
            yield pa.RecordBatch.from_arrays([*own, pa.array(sequence + nth // copies), pa.array(offset + nth % copies * length)], names=names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(places, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as sequences of 4,096 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_path())
