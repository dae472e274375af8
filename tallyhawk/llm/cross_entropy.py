"""Score documents by how much better a target language model predicts them than a background model."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.store import frees_memory, release_memory, saved
from tallyhawk.llm.words import BETWEEN_SPACES, hash_words, mix, text_blocks

#: Weight of a word pair's own probability; the rest is the word's.
PAIR_WEIGHT = 0.7
#: Words and texts after which a chunk ends; a text is never cut.
CHUNK_WORDS = 1 << 20
#: Distinct words and pairs, summed over chunks, that are counted together.
BUCKET_GRAMS = 1 << 20

_CHUNK = "n_grams long, sizes binary, words binary, places binary"
_ASKED = "chunk long, bucket long, grams binary, n binary, m binary"
_COUNTS = "chunk long, bucket long, n binary, m binary, totals array<long>"


def _packed(values: np.ndarray) -> bytes:
    """Compress 64-bit values, with bytes of equal rank side by side."""
    return zstandard.compress(np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _unpacked(body: bytes, kind: type = np.int64) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(body), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).reshape(-1).view(kind)


def _chunks(docs: DataFrame) -> DataFrame:
    """Texts as chunks: doc_ids, words in each text, distinct words (hashes, ascending), and each word's place in these."""

    @frees_memory
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[pa.Array] = []
        sizes: list[np.ndarray] = []
        held: list[np.ndarray] = []

        def chunk() -> pa.RecordBatch:
            words, places = np.unique(np.concatenate(held), return_inverse=True)
            counts, own = np.concatenate(sizes), pa.concat_arrays(ids)
            n_grams = len(words) + len(_pairs(places, counts, len(words))[0])
            for x in (ids, sizes, held):
                x.clear()
            columns = [pa.array([n_grams], pa.int64()), *[pa.array([_packed(x)], pa.binary()) for x in (counts, words, places)]]
            return pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own), *columns], names=["doc_ids", "n_grams", "sizes", "words", "places"])

        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                words = hash_words(texts, BETWEEN_SPACES)
                ids.append(batch.column("doc_id").slice(begin, len(texts)))
                sizes.append(np.diff(words.first).astype(np.int64))
                held.append(words.hashes | np.uint64(1))
                if sum(map(len, held)) + sum(map(len, sizes)) >= CHUNK_WORDS:
                    yield chunk()
        if held:
            yield chunk()

    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text").mapInArrow(rows, f"doc_ids array<{kind}>, {_CHUNK}")
    return found.withColumn("chunk", F.monotonically_increasing_id())


def _pairs(places: np.ndarray, sizes: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of neighbours (first place times n_words plus second), the pair of each word that ends one, and which do."""
    ends = np.ones(len(places), bool)
    first = np.cumsum(sizes) - sizes
    ends[first[first < len(places)]] = False
    second = np.flatnonzero(ends)
    return *np.unique(places[second - 1] * n_words + places[second], return_inverse=True), ends


def _grams(words: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Hashes of words, which are odd, and then of pairs, which are even."""
    first, second = np.divmod(pairs, max(1, len(words)))
    return np.concatenate([words, mix(mix(words[first]) + words[second]) & ~np.uint64(1)])


def _with_chosen(chunks: DataFrame, target: DataFrame) -> DataFrame:
    """Chunks with the places of the texts that target names; only ids are moved to find them."""
    ids = target.select("doc_id").distinct()
    named = chunks.select("chunk", F.posexplode("doc_ids").alias("place", "doc_id")).join(ids, "doc_id", "left_semi")
    chosen = saved(named.groupBy("chunk").agg(F.collect_list("place").alias("chosen")), "chosen")
    return chunks.join(chosen, "chunk", "left")


def _is_chosen(chosen: pa.Scalar, n_texts: int) -> np.ndarray:
    found = np.zeros(n_texts, bool)
    if chosen.is_valid:
        found[chosen.values.to_numpy()] = True
    return found


def _asked(chunks: DataFrame, buckets: int) -> DataFrame:
    """What each chunk has for each bucket of hashes: its grams in ascending order, and how often all texts (n) and the chosen (m) have them."""

    @frees_memory
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                sizes, places = (_unpacked(batch.column(x)[k].as_py()) for x in ("sizes", "places"))
                words = _unpacked(batch.column("words")[k].as_py(), np.uint64)
                pairs, pair, ends = _pairs(places, sizes, len(words))
                grams = _grams(words, pairs)
                order = np.argsort(grams)
                grams = grams[order]
                chosen = np.repeat(_is_chosen(batch.column("chosen")[k], len(sizes)), sizes)
                n = np.concatenate([np.bincount(places, minlength=len(words)), np.bincount(pair, minlength=len(pairs))])[order]
                m = np.concatenate([np.bincount(places[chosen], minlength=len(words)), np.bincount(pair[chosen[ends]], minlength=len(pairs))])[order]
                edges = np.searchsorted((grams >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32), np.arange(buckets + 1, dtype=np.uint64))
                parts = [slice(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
                steps = [np.diff(grams[x], prepend=np.uint64(0)) for x in parts]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("chunk")[k].as_py()] * buckets, pa.int64()), pa.array(range(buckets), pa.int64()), pa.array(map(_packed, steps), pa.binary()), *[pa.array([_packed(counts[x]) for x in parts], pa.binary()) for counts in (n, m)]],
                    names=["chunk", "bucket", "grams", "n", "m"],
                )

    return chunks.select("chunk", "sizes", "words", "places", "chosen").mapInArrow(rows, _ASKED)


def _count(bucket: pa.Table) -> pa.Table:
    """Add up a bucket's grams over all chunks, and answer each chunk in its own order.

    Totals are the bucket's distinct words and their sums of n and m.
    """
    release_memory()  # of the bucket before
    held = [np.cumsum(_unpacked(x.as_py(), np.uint64), dtype=np.uint64) for x in bucket["grams"]]
    ends = np.cumsum([len(x) for x in held])
    grams, at = np.unique(np.concatenate(held), return_inverse=True)
    sums = np.zeros((2, len(grams)), np.int64)
    spans = [at[end - len(own) : end] for end, own in zip(ends, held, strict=True)]
    for total, name in zip(sums, ("n", "m"), strict=True):
        for counts, own in zip(bucket[name], spans, strict=True):
            total[own] += _unpacked(counts.as_py())
    word = grams & np.uint64(1) == 1
    totals = [int(word.sum()), *sums[:, word].sum(axis=1).tolist()]
    answers = [pa.array([_packed(x[own]) for own in spans], pa.binary()) for x in sums]
    return pa.Table.from_arrays([bucket["chunk"], bucket["bucket"], *answers, pa.array([totals] * len(spans), pa.list_(pa.int64()))], names=["chunk", "bucket", "n", "m", "totals"])


def _within(keys: np.ndarray, texts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """How often each key occurs in its own text, for the chosen ones; 0 for the others."""
    found = np.zeros(len(keys), np.int64)
    if chosen.any():
        both = texts[chosen] * (int(keys.max()) + 1) + keys[chosen]
        _, at, counts = np.unique(both, return_inverse=True, return_counts=True)
        found[chosen] = counts[at]
    return found


def _scores(chunk: pa.Table, counts: pa.Table) -> pa.Table:
    """Mean bits of each text of a chunk, given the counts of all its words and pairs."""
    release_memory()  # of the chunk before
    sizes, places = (_unpacked(chunk[x][0].as_py()) for x in ("sizes", "places"))
    words = _unpacked(chunk["words"][0].as_py(), np.uint64)
    pairs, pair, ends = _pairs(places, sizes, len(words))
    order = np.argsort(_grams(words, pairs))
    counts = counts.sort_by("bucket")
    distinct, *totals = np.sum(counts["totals"].to_pylist(), axis=0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    chosen = _is_chosen(chunk["chosen"][0], len(sizes))
    after = np.flatnonzero(ends)
    means = []
    for name, total in zip(("n", "m"), totals, strict=True):
        found = np.empty(len(order), np.int64)
        found[order] = np.concatenate([_unpacked(x.as_py()) for x in counts[name]])
        word, both, total = found[places], found[len(words) :][pair], np.full(len(sizes), total)
        if name == "m":  # a text of the target isn't predicted from itself
            word -= _within(places, text, chosen[text])
            both -= _within(pair, text[after], chosen[text[after]])
            total -= np.where(chosen, sizes, 0)
        chance = (word + 0.5) / (total + 0.5 * distinct)[text]
        before = word[after - 1]
        weight = np.where(before > 0, PAIR_WEIGHT, 0)  # a first word that was never seen tells nothing
        chance[after] = weight * both / np.maximum(before, 1) + (1 - weight) * chance[after]
        bits = -np.log2(chance)
        means.append(np.bincount(text, bits, len(sizes)) / np.maximum(sizes, 1))
    empty = sizes == 0
    columns = [pa.array(means[1], mask=empty), pa.array(means[0], mask=empty), pa.array(means[1] - means[0])]
    return pa.Table.from_arrays([chunk["doc_ids"].combine_chunks().flatten(), pa.array(sizes), *columns], names=["doc_id", "n_words", "target_bits", "background_bits", "difference"])


def score_documents(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Cross-entropy difference of each document: doc_id, n_words, target_bits, background_bits and difference.

    The target is every row of docs whose doc_id is among those of target. Its word-pair model and that of all docs share
    one vocabulary. Both have every word and every pair, however rare, but a text of the target is scored without its own
    words there. Bits are means per word; the lower difference is (target less background), the more a document is
    like the target. Texts without words (or null) have no bits and difference 0. Words stand between ASCII white space,
    A-Z in lower case. All texts are counted whole. An empty target makes every word equally likely there.

    No machine holds a model: chunks of texts send their distinct words and pairs to buckets by hash, where they are added
    up, and get the sums back. A common word reaches its bucket once from each chunk.
    """
    ours = _with_chosen(saved(_chunks(docs), "chunks"), target)
    buckets = 1 + ours.agg(F.coalesce(F.sum("n_grams"), F.lit(0))).first()[0] // BUCKET_GRAMS
    counts = _asked(ours, buckets).groupBy("bucket").applyInArrow(_count, _COUNTS)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return ours.groupBy("chunk").cogroup(counts.groupBy("chunk")).applyInArrow(_scores, f"doc_id {kind}, n_words long, target_bits double, background_bits double, difference double")


def likeness_to_good_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document reads like those that labels marks as good (quality 1)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    good = spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id").agg(F.min("quality").alias("quality")).filter("quality = 1")
    return score_documents(docs, good)
