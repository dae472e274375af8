"""Score texts for toxicity with a weighted lexicon that is learned from labelled documents."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.store import frees_memory

#: Labelled rows that are learned from at most, the first by a hash of doc_id; scores cover all documents.
MOST_LABELLED = 20_000
#: Documents whose words are counted together before the counts are passed on.
_DOCS_AT_A_TIME = 500
#: Lengths of the word beginnings that can be entries, besides whole words.
STEMS = (5, 7)

#: Cyrillic and Greek letters that look like Latin ones, in the order of these.
_LOOKALIKES = str.maketrans("аеорсухіјѕԁɡһкмтвнαοενρτυχκι", "aeopcyxijsdghkmtbhaoevptuxki")
#: Digits that stand for letters; l looks like them too.
_DIGITS = {ord("0"): "o", ord("1"): "i", ord("3"): "e", ord("4"): "a", ord("5"): "s", ord("7"): "t", ord("l"): "i"}
_FOLD = {c: " " for c in range(128) if not chr(c).isalnum()} | _LOOKALIKES | _DIGITS


def fold(text: str | None) -> str:
    """Lower case, look-alike letters and digits as the letters they stand for, other ASCII characters as spaces."""
    return f" {(text or '').lower().translate(_FOLD)} "


@dataclass
class Lexicon:
    """Entries begin with a space, whole words also end with one; an entry of weight 0 is an exception."""

    weights: dict[str, float]
    model: tuple[float, ...] = ()

    def matcher(self) -> ahocorasick.Automaton | None:
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        if not self.weights:
            return None
        automaton.make_automaton()
        return automaton


def features(matcher: ahocorasick.Automaton | None, text: str | None) -> tuple[float, float, float]:
    """Total weight, weight by length, and highest weight; where entries overlap, the longest counts."""
    folded = fold(text)
    best: dict[int, tuple[int, float]] = {}
    for end, (size, weight) in matcher.iter(folded) if matcher else ():
        start = end - size + 1
        if size > best.get(start, (0, 0.0))[0]:
            best[start] = (size, weight)
    total, covered = 0.0, 0
    for start in sorted(best):  # a phrase also covers the words in it
        size, weight = best[start]
        if start >= covered:
            total += weight
            covered = start + size - 1
    return math.log1p(total), 10 * total / math.sqrt(len(folded)), max((w for _, w in best.values()), default=0.0)


def _remainder(of: str | Column) -> Column:
    return F.crc32(F.coalesce(F.col(of).cast("string"), F.lit("")).cast("binary")) % 5


def _stems(text: str | None) -> set[str]:
    """All words and word beginnings of a text that can be entries."""
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:k]}" for w in words for k in STEMS if len(w) >= k}


def _phrases(matcher: ahocorasick.Automaton, text: str | None) -> set[str]:
    """All pairs of neighbouring words that hold an entry."""
    words = fold(text).split()
    hit = [any(weight for _, (_, weight) in matcher.iter(f" {w} ")) for w in words]
    return {f" {words[k]} {words[k + 1]} " for k in range(len(words) - 1) if hit[k] or hit[k + 1]}


def _entry_counts(labelled: DataFrame, entries: Callable[[str | None], set[str]]) -> DataFrame:
    """In how many toxic and other documents each entry occurs."""

    @frees_memory
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, _DOCS_AT_A_TIME):
                part = batch.slice(begin, _DOCS_AT_A_TIME)
                found = (Counter(), Counter())
                for text, toxic in zip(part.column("text"), part.column("toxic").to_pylist(), strict=True):
                    found[toxic].update(entries(text.as_py()))
                for toxic, counts in enumerate(found):
                    yield pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array([toxic] * len(counts), pa.int32()), pa.array(counts.values(), pa.int64())], names=["entry", "toxic", "docs"])

    sums = labelled.select("text", "toxic").mapInArrow(rows, "entry string, toxic int, docs long").groupBy("entry")
    return sums.agg(F.sum(F.col("docs") * F.col("toxic")).alias("toxic"), F.sum(F.col("docs") * (1 - F.col("toxic"))).alias("other"))


def _harmless_phrases(teach: DataFrame, weights: dict[str, float], odds: Column, doubt: Column) -> list[str]:
    """Word pairs that hold an entry, but are surely likelier in documents that aren't toxic."""
    shared, kept = teach.sparkSession.sparkContext.broadcast(Lexicon(weights)), []

    def phrases(text: str | None) -> set[str]:
        if not kept:
            kept.append(shared.value.matcher())
        return _phrases(kept[0], text)

    return [x["entry"] for x in _entry_counts(teach, phrases).filter(odds + 2.5 * doubt < 0).select("entry").collect()]


def learn_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = (), most_labelled: int = MOST_LABELLED) -> Lexicon:
    """Learn weights from documents that labels marks as toxic (1) or not (0).

    Rows whose crc32 of doc_id leaves no remainder by 5 are held out. Most others give the weights: how much likelier a
    word or word beginning is in toxic documents, less what chance can explain. Words that begin like an entry but occur
    as often elsewhere become exceptions, as do pairs of words that hold an entry but are likelier in harmless documents,
    and the phrases in exceptions. The lexicon is as large as the labelled rows make it. The rest, remainder 4, tell how weights and
    length make up a probability. Without toxic rows the lexicon is empty and every score 0.
    """
    known = labels.filter("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.filter(_remainder("doc_id") != 0).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labelled)
    labelled = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")
    teach = labelled.filter(_remainder("doc_id") != 4)
    sizes = dict(teach.groupBy("toxic").count().collect())
    if not sizes.get(1):
        return Lexicon({})
    odds = F.log((F.col("toxic") + 0.5) / (F.col("other") + 0.5)) + math.log((sizes.get(0, 0) + 1) / (sizes[1] + 1))
    doubt = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    counts = _entry_counts(teach, _stems).select("entry", odds.alias("odds"), (odds - 2.5 * doubt).alias("sure"))
    found = counts.filter("sure > 0 or (odds < 0.5 and entry like '% ')").persist()
    weights = {x["entry"]: x["sure"] for x in found.filter("sure > 0").collect()}
    stems = found.sparkSession.createDataFrame([(x,) for x in weights if x[-1] != " "], "stem string")
    begins = F.explode(F.array(*[F.substring("entry", 1, k + 1) for k in STEMS]))
    common = found.filter("odds < 0.5").select("entry", "odds", begins.alias("stem")).join(F.broadcast(stems), "stem", "left_semi")
    weights |= {x["entry"]: 0.0 for x in common.collect()}
    found.unpersist()
    if weights:
        weights |= dict.fromkeys(_harmless_phrases(teach, weights, odds, doubt), 0.0)
    weights |= {fold(x): 0.0 for x in exceptions}
    lexicon = Lexicon(weights)
    rows = _with_features(labelled.filter(_remainder("doc_id") == 4), lexicon, "toxic").toPandas()
    lexicon.model = _fit(np.array(rows["features"].tolist(), float).reshape(-1, 3), rows["toxic"].to_numpy(float))
    return lexicon


def _with_features(docs: DataFrame, lexicon: Lexicon, *columns: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("array<double>")
    @frees_memory
    def weigh(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = shared.value.matcher()
        for texts in parts:
            yield pa.array([features(matcher, x.as_py()) for x in texts], pa.list_(pa.float64()))

    return docs.select(*columns, weigh("text").alias("features"))


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, held back a little so that it is defined for any rows."""
    x = np.column_stack([np.ones(len(x)), x])
    beta, ridge = np.array([-2.0, 0.0, 0.0, 1.0]), np.diag([0.01, 0.1, 0.1, 0.1])
    start = beta.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, x.T @ (y - p) - ridge @ (beta - start))
        beta = beta + np.clip(step, -2, 2)
    return tuple(beta.tolist())


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add column toxicity, from 0 to 1, to docs; a text without entries (or null) gets the lowest score there is."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.arrow_udf("double")
    @frees_memory
    def score(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known, matcher = shared.value, shared.value.matcher()
        for texts in parts:
            if not known.model:
                yield pa.array(np.zeros(len(texts)))
                continue
            x = np.array([features(matcher, t.as_py()) for t in texts], float).reshape(-1, 3)
            yield pa.array(1 / (1 + np.exp(-np.clip(known.model[0] + x @ np.array(known.model[1:]), -30, 30))))

    return docs.withColumn("toxicity", score("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(docs, learn_lexicon(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return scored.select("doc_id", (_remainder("doc_id") == 0).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))
