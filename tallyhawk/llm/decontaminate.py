"""Find and remove passages of a benchmark in training documents."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.store import frees_memory, saved
from tallyhawk.llm.words import LETTERS_AND_DIGITS, Words, hash_words, text_blocks

#: Benchmark windows that are broadcast at a time (about 100 MB); a larger benchmark is searched for in several passes.
MOST_WINDOWS = 500_000

#: Word and byte ranges that are covered by benchmark windows, and the items these belong to.
FOUND = "n_words long, ranges array<struct<word: long, word_end: long, byte: long, byte_end: long>>, items array<string>"
_RANGES = pa.list_(pa.struct([(x, pa.int64()) for x in ("word", "word_end", "byte", "byte_end")]))

#: What is left of text without its ranges. These are in bytes, so the text is cut as binary.
_CUT = """
  cast(aggregate(ranges, struct(0 as begin, cast('' as binary) as kept),
    (s, x) -> struct(cast(x.byte_end as int) as begin,
                     concat(s.kept, substring(cast(text as binary), s.begin + 1, cast(x.byte as int) - s.begin)) as kept),
    s -> concat(s.kept, substring(cast(text as binary), s.begin + 1))) as string)
"""


def _window_text(words: Words, place: int, size: int) -> bytes:
    return b" ".join(words.data[words.start[k] : words.end[k]].tobytes() for k in range(place, place + size))


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct windows of all items: their text, hash and size, and the ids of the items that hold them."""

    @frees_memory
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                words, ids = hash_words(texts, LETTERS_AND_DIGITS), batch.column("item_id").slice(begin)
                found = []
                for i, count in enumerate(np.diff(words.first)):
                    length = min(size, int(count))
                    if not length:
                        continue
                    hashes = words.windows(length)[0] if length < size else None
                    for k in range(words.first[i], words.first[i + 1] - length + 1):
                        found.append((ids[i].as_py(), length, k, None if hashes is None else hashes[k]))
                full = words.windows(size)[0]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([x[0] for x in found], pa.string()),
                        pa.array([x[1] for x in found], pa.int32()),
                        pa.array(np.array([full[x[2]] if x[3] is None else x[3] for x in found], np.uint64).view(np.int64)),
                        pa.array([_window_text(words, x[2], x[1]) for x in found], pa.binary()),
                    ],
                    names=["item_id", "size", "hash", "window"],
                )

    named = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("item_id"), "text")
    listed = named.mapInArrow(rows, "item_id string, size int, hash long, window binary")
    return listed.groupBy("size", "hash", "window").agg(F.collect_set("item_id").alias("items"))


class _Searcher:
    """Looks windows up by hash, then by their words."""

    def __init__(self, windows: list) -> None:
        self.items = {bytes(x["window"]): x["items"] for x in windows}
        by_size = defaultdict(list)
        for x in windows:
            by_size[x["size"]].append(x["hash"])
        self.hashes = {k: np.unique(np.array(v, np.int64).view(np.uint64)) for k, v in by_size.items()}
        self.shift = np.uint64(64 - max(16, (16 * len(windows)).bit_length()))
        self.maybe = {}
        for k, v in self.hashes.items():
            self.maybe[k] = np.zeros(1 << (64 - int(self.shift)), bool)
            self.maybe[k][v >> self.shift] = True

    def find(self, words: Words) -> Iterator[tuple[int, int, list[str]]]:
        for size, hashes in self.hashes.items():
            runs, whole = words.windows(size)
            places = np.flatnonzero(self.maybe[size][runs >> self.shift] & whole)
            at = np.minimum(np.searchsorted(hashes, runs[places]), len(hashes) - 1)
            for place in places[hashes[at] == runs[places]]:
                if items := self.items.get(_window_text(words, place, size)):
                    yield int(place), size, items


def _search(frame: DataFrame, windows: list) -> DataFrame:
    """Add what the windows hit to what earlier passes found; the text is in column text."""
    shared, names = frame.sparkSession.sparkContext.broadcast(windows), frame.columns

    @frees_memory
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = _Searcher(shared.value)
        for batch in batches:
            counts, ranges, items = [], [], []
            for begin, texts in text_blocks(batch.column("text")):
                words = hash_words(texts, LETTERS_AND_DIGITS)
                change, own = np.zeros(len(words.start) + 1, np.int64), defaultdict(set)
                for i in range(len(texts)):
                    own[i].update(batch.column("items")[begin + i].as_py())
                    for x in batch.column("ranges")[begin + i].as_py():
                        change[words.first[i] + x["word"]] += 1
                        change[words.first[i] + x["word_end"]] -= 1
                for place, size, found in searcher.find(words):
                    change[place] += 1
                    change[place + size] -= 1
                    own[int(np.searchsorted(words.first, place, side="right")) - 1].update(found)
                hit = np.concatenate([np.cumsum(change[:-1]) > 0, [False]])
                for i, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
                    edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]).astype(np.int8))) if own[i] else np.zeros(0, int)
                    byte = words.text_start[i]
                    ranges.append([{"word": x, "word_end": y, "byte": words.start[a + x] - byte, "byte_end": words.end[a + y - 1] - byte} for x, y in edges.reshape(-1, 2)])
                    counts.append(b - a)
                    items.append(sorted(own[i]))
            kept = [batch.column(x) for x in batch.schema.names if x not in ("n_words", "ranges", "items")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(counts, pa.int64()), pa.array(ranges, _RANGES), pa.array(items, pa.list_(pa.string()))], names=names)

    return frame.mapInArrow(rows, frame.schema)


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, most_windows: int = MOST_WINDOWS, short_items: bool = True) -> DataFrame:
    """Search whole documents for windows of size words that benchmark items (item_id, text) hold.

    An item with fewer words is one window, or is left out without short_items. Words are ASCII letters (in lower case), ASCII digits and all characters
    beyond ASCII; anything else separates them. Returns docs as column doc (a struct of all its columns), its text, and
    n_words, ranges and items as in FOUND: ranges don't touch and are in order, items are sorted strings, a null item_id
    reads "null". A text that is null or has no words has no ranges. An empty benchmark finds nothing.
    """
    windows = saved(_windows(benchmark, size).filter(F.lit(short_items) | (F.col("size") == size)), "windows")
    passes = max(1, -(-windows.count() // most_windows))
    found = docs.select(F.struct("*").alias("doc"), "text").selectExpr("doc", "text", "0L as n_words", "cast(array() as array<struct<word: long, word_end: long, byte: long, byte_end: long>>) as ranges", "cast(array() as array<string>) as items")
    for k in range(passes):
        part = windows.filter(F.pmod(F.xxhash64("hash"), F.lit(passes)) == k).collect()
        found = _search(found if not k else saved(found, "passages"), part)
    return found


def remove_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Cut benchmark passages of size words or more out of documents; drop those that have no words left besides them.

    Returns the columns of docs; n_chars, if there, is counted anew where text was cut. Other documents stay as they are.
    """
    found = find_passages(docs, benchmark, size, short_items=False)
    hit = F.size("ranges") > 0
    covered = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, x: n + x["word_end"] - x["word"])
    kept = found.filter(~hit | (covered < F.col("n_words"))).withColumn("hit", hit)
    kept = kept.withColumn("text", F.when(F.col("hit"), F.expr(_CUT)).otherwise(F.col("text")))
    new = {"text": F.col("text"), "n_chars": F.when(F.col("hit"), F.length("text")).otherwise(F.col("doc.n_chars")) if "n_chars" in docs.columns else None}
    return kept.select(*[new[c].cast(docs.schema[c].dataType).alias(c) if c in new else F.col("doc").getField(c).alias(c) for c in docs.columns])


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats the benchmark: words, words hit, and the items that were found."""
    found = find_passages(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    hit = F.aggregate("ranges", F.lit(0).cast("long"), lambda n, x: n + x["word_end"] - x["word"])
    return found.select(
        F.col("doc.doc_id").alias("doc_id"),
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
