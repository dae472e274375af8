"""Exact similarity join of documents in the Jaccard metric over their word shingles.

The join works in regions around pivots. The widest useful pivots are the sets of a single shingle: a document lies
nearer to such a pivot than 1 only if it holds that shingle, and a document within the permitted distance must share
one of its first few shingles, in any order that all documents keep. That window of shingles decides into which regions
a document is copied. With rare shingles first, most documents end up alone in theirs.

Regions join twice. The first pass looks at the lowest part of the hash space only and leaves the documents that have
company there. These are dealt out again by all their shingles. In each region they are compared with one pivot
document; later comparisons are left out when both documents are linked already or when, by the triangle inequality,
their distances to a common pivot differ too much. Every other pair that may link is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhawk.llm.components import components
from tallyhawk.llm.store import frees_memory, in_filter, key_filter, saved
from tallyhawk.llm.words import BETWEEN_SPACES, hash_words, mix, text_blocks, text_sets


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block of texts: place of the first text, shingles, place of each text's first shingle, key of each set."""
    for begin, texts in text_blocks(batch.column("text")):
        values, first = text_sets(hash_words(texts, BETWEEN_SPACES), size)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values + np.uint64(size)), dtype=np.uint64)])
        yield begin, values, first, mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64))


def _window(n: np.ndarray, percent: int) -> np.ndarray:
    """How many shingles, the first in order, meet every document that is similar enough."""
    return n - -(-n * percent // 100) + 1


def _lists(values: np.ndarray, sizes: list[int]) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), pa.array(values.view(np.int64)))


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """doc_id, n (set size), key (hash of the set), low and tail (the first shingles by hash; copies in a task have none)."""
    limit = np.uint64(min((1 << 64) - 1, (1 << 64) * 2 * (100 - percent) // 100))

    @frees_memory
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for begin, values, first, keys in _sets(batch, size):
                n = np.diff(first)
                window, low, tail, parts = _window(n, percent), [], [], ([], [])
                for i, key in enumerate(keys.tolist()):
                    own = values[first[i] : first[i + 1]] if key not in seen else values[:0]
                    seen.add(key)
                    split = int(np.searchsorted(own, limit))
                    parts[0].append(own[:split])
                    parts[1].append(own[split : max(split, int(window[i]))])
                    low.append(split)
                    tail.append(len(parts[1][-1]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(begin, len(n)), pa.array(n, pa.int64()), pa.array(keys.view(np.int64)), _lists(np.concatenate(parts[0]), low), _lists(np.concatenate(parts[1]), tail)],
                    names=["doc_id", "n", "key", "low", "tail"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rows, f"doc_id {kind}, n long, key long, low array<long>, tail array<long>")


def _full_sets(docs: DataFrame, size: int, wanted: DataFrame) -> DataFrame:
    """key, n and all shingles of each distinct set whose key is wanted, and of a few others."""
    bits = docs.sparkSession.sparkContext.broadcast(key_filter(wanted, "key"))

    @frees_memory
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, values, first, keys in _sets(batch, size):
                chosen = []
                for i in np.flatnonzero((np.diff(first) > 0) & in_filter(bits.value, keys)):
                    if (key := int(keys[i])) not in seen:
                        seen.add(key)
                        chosen.append(i)
                if chosen:
                    parts = [values[first[i] : first[i + 1]] for i in chosen]
                    sizes = [len(x) for x in parts]
                    yield pa.RecordBatch.from_arrays([pa.array(keys[chosen].view(np.int64)), pa.array(sizes, pa.int64()), _lists(np.concatenate(parts), sizes)], names=["key", "n", "shingles"])

    return docs.select("text").mapInArrow(rows, "key long, n long, shingles array<long>").dropDuplicates(["key"])


def _regions(entries: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Of entries (key, shingle, place), those in their document's window that another entry shares: with n and place.

    sizes has key, n and ranked, the number of entries to be ordered from rare to frequent; these have no place yet.
    """
    shared = entries.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    found = entries.join(shared, "shingle").groupBy("key", "shingle").agg(F.first("holders").alias("holders"), F.first("place").alias("place"))
    own = Window.partitionBy("key", F.isnull("place"))
    rank = F.row_number().over(own.orderBy("holders", "shingle")) - 1 + F.col("ranked") - F.count("*").over(own)
    needed = F.col("n") - F.ceil(F.col("n") * percent / F.lit(100)) + 1
    return found.join(sizes, "key").withColumn("place", F.coalesce("place", rank)).filter(F.col("place") < needed).select("key", "shingle", "n", "place")


def _may_link(n: Column, place: Column, other_n: Column, other_place: Column, percent: int) -> Column:
    """Whether two documents can be similar enough if they share nothing before these places of their windows."""
    apart = F.least(n - place, other_n - other_place)
    return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & ((100 + percent) * apart >= percent * (n + other_n))


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Exact distance of each pair (a, b), and whether it links."""
    of = lambda name: sets.select(F.col("key").alias(name), F.col("n").alias(f"n_{name}"), F.col("shingles").alias(f"set_{name}"))
    common = F.size(F.array_intersect("set_a", "set_b"))
    return (
        pairs.join(of("a"), "a").join(of("b"), "b")
        .select("a", "b", "n_a", "n_b", common.alias("common"))
        .select("a", "b", (1 - F.col("common") / (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("distance"), (100 * F.col("common") >= percent * (F.col("n_a") + F.col("n_b") - F.col("common"))).alias("links"))
    )


def similar_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents that chains of similar pairs connect: doc_id, n_shingles, component_id.

    Two documents link when the Jaccard similarity of their sets of size-word shingles is percent / 100 or more. Words
    stand between ASCII white space, A-Z in lower case. A text with fewer words is one shingle; one without words (null,
    empty, blank) has none and links with nothing. component_id is the least doc_id of the group. Rows with a repeated
    or null doc_id are kept; null ids don't name a group unless it has no other. Other columns are ignored.
    Sets are told apart by 64-bit hashes: among ten billion distinct sets, about three pairs may be taken for one.
    """
    signed = saved(_signatures(docs, size, percent), "signatures")
    sizes = signed.groupBy("key").agg(F.max("n").alias("n"), F.max(F.size("low")).alias("ranked"))
    place = F.size("low") + F.col("at")
    low = signed.select("key", F.explode("low").alias("shingle"), F.lit(None).cast("int").alias("place"))
    tail = signed.filter(F.size("tail") > 0).select("key", "low", F.posexplode("tail").alias("at", "shingle")).select("key", "shingle", place.alias("place"))
    company = saved(_regions(low.unionByName(tail), sizes, percent).select("key").distinct(), "company")

    sets = saved(_full_sets(docs, size, company), "sets")
    entries = sets.select("key", F.explode("shingles").alias("shingle"), F.lit(None).cast("int").alias("place"))
    regions = saved(_regions(entries, sets.select("key", "n", F.col("n").alias("ranked")), percent), "regions")

    pivots = regions.groupBy("shingle").agg(F.min(F.struct("place", "key", "n")).alias("pivot"), F.count("*").alias("held")).filter("held > 1")
    near = _may_link(F.col("n"), F.col("place"), F.col("pivot.n"), F.col("pivot.place"), percent)
    to_pivots = regions.join(pivots, "shingle").filter(near & (F.col("key") != F.col("pivot.key"))).select(F.col("key").alias("a"), F.col("pivot.key").alias("b")).distinct()
    compared = saved(_compare(to_pivots, sets, percent), "compared")
    linked = compared.filter("links").select("a", "b")
    groups = components(linked)

    homes = compared.groupBy(F.col("a").alias("key")).agg(F.min(F.struct("distance", "b")).alias("home"))
    placed = (
        regions.join(groups.withColumnRenamed("node", "key"), "key", "left")
        .join(homes, "key", "left")
        .select("shingle", "key", "n", "place", F.coalesce("root", "key").alias("root"), F.col("home.b").alias("pivot"), F.col("home.distance").alias("distance"))
    )
    placed = saved(placed, "placed")
    mixed = placed.groupBy("shingle").agg(F.min("root").alias("least"), F.max("root").alias("most")).filter("least < most").select("shingle")
    open_rows = placed.join(mixed, "shingle", "left_semi")
    x, y = open_rows.alias("x"), open_rows.alias("y")
    apart = F.coalesce((F.col("x.pivot") == F.col("y.pivot")) & (F.abs(F.col("x.distance") - F.col("y.distance")) > 1 - percent / 100 + 1e-9), F.lit(False))
    rest = (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.root") != F.col("y.root")) & (F.col("x.key") < F.col("y.key")) & _may_link(F.col("x.n"), F.col("x.place"), F.col("y.n"), F.col("y.place"), percent) & ~apart)
        .select(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
        .distinct()
    )
    more = _compare(rest, sets, percent).filter("links").select("a", "b")
    groups = components(linked.unionByName(more)).withColumnRenamed("node", "key")

    labelled = signed.join(groups, "key", "left").select("doc_id", "n", F.coalesce("root", "key").alias("root"))
    names = saved(labelled.filter("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id")), "names")  # a large group's join can then be split
    return labelled.join(names, "root", "left").select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies in documents: groups of texts whose 3-word shingles are at least 90 % the same."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)
