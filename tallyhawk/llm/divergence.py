"""Audit how far the sources of a corpus differ in the words they use, language by language."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyhawk.llm.store import saved
from tallyhawk.llm.transducer import Transducer, build_transducer
from tallyhawk.llm.words import LETTERS_AND_DIGITS, Words, hash_words, mix, text_blocks

#: Word bytes: ASCII letters and everything beyond ASCII.
LETTERS = LETTERS_AND_DIGITS & ~((np.arange(256) >= 0x30) & (np.arange(256) <= 0x39))
#: Counts that a task holds before it passes them on.
HELD_COUNTS = 1_000_000
#: Bytes of terms in one transducer.
SLICE_BYTES = 1 << 20
#: Bytes of transducers that are broadcast at a time; for more terms the texts are read again.
BROADCAST_BYTES = 64 << 20
#: Counts (sources by terms) that are compared at a time.
CELLS = 1 << 15
#: A term's share is its part of this many, with so many occurrences added to each term.
SHARES, ADDED = 1_000_000_000, 5

_SLICE = "lang string, part int, place int, terms array<string>, edge binary, target binary, skip binary, final binary"


def _named(docs: DataFrame, *others: str) -> DataFrame:
    return docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", *others)])


def _distinct(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the distinct words of each owner (a number per word), and which of these each word is."""
    return np.unique(mix(hashes + mix(owner.astype(np.uint64))), return_index=True, return_inverse=True)[1:]


def _strings(words: Words, places: np.ndarray) -> pa.Array:
    """The words at places, as they stand in the text but in lower case."""
    begin, size = words.start[places], words.end[places] - words.start[places]
    ends = np.concatenate([[0], np.cumsum(size)])
    body = words.data[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], size)]
    return pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(ends), pa.py_buffer(body)).cast(pa.string())


def _document_counts(docs: DataFrame) -> DataFrame:
    """In how many documents of its language each term occurs."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in text_blocks(batch.column("text")):
                words = hash_words(texts, LETTERS)
                langs = batch.column("lang").slice(begin, len(texts)).dictionary_encode()
                text = np.repeat(np.arange(len(texts)), np.diff(words.first))
                once = _distinct(words.hashes, text)[0]
                lang = langs.indices.to_numpy()[text[once]]
                first, which = _distinct(words.hashes[once], lang)
                columns = [langs.dictionary.take(pa.array(lang[first])), _strings(words, once[first]), pa.array(np.bincount(which))]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "term", "docs"])

    return docs.mapInArrow(rows, "lang string, term string, docs long").groupBy("lang", "term").agg(F.sum("docs").alias("docs"))


def _slices(terms: DataFrame) -> DataFrame:
    """Transducers for the sorted terms of each language, in pieces of SLICE_BYTES; first is the ordinal of a piece's first term."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, place, lang, own, size = TaskContext.get().partitionId(), 0, None, [], 0

        def piece() -> pa.RecordBatch:
            built = build_transducer(x.encode() for x in own)
            arrays = [[x.tobytes()] for x in (built.edge, built.target, built.skip, built.final)]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in ([lang], [part], [place], [own], *arrays)], names=["lang", "part", "place", "terms", "edge", "target", "skip", "final"]).cast(kinds)

        kinds = pa.schema([("lang", pa.string()), ("part", pa.int32()), ("place", pa.int32()), ("terms", pa.list_(pa.string())), *[(x, pa.binary()) for x in ("edge", "target", "skip", "final")]])
        for batch in batches:
            for now, term in zip(batch.column("lang").to_pylist(), batch.column("term").to_pylist(), strict=True):
                if own and (now != lang or size > SLICE_BYTES):
                    yield piece()
                    place, own, size = place + 1, [], 0
                lang = now
                own.append(term)
                size += len(term.encode())
        if own:
            yield piece()

    ordered = terms.repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    built = saved(ordered.mapInArrow(rows, _SLICE), "transducers")
    before = Window.partitionBy("lang").orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)  # a row for each piece
    return built.withColumn("first", F.coalesce(F.sum(F.size("terms").cast("long")).over(before), F.lit(0).cast("long")))


def _recount(docs: DataFrame, pieces: list) -> DataFrame:
    """Stream all texts through transducers: how often each source of a language uses each of their terms."""
    shared = docs.sparkSession.sparkContext.broadcast([tuple(x) for x in pieces])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        maps: dict[str, list] = {}
        for lang, first, edge, target, skip, final in shared.value:
            own = Transducer(*[np.frombuffer(x, kind) for x, kind in ((edge, np.int64), (target, np.int32), (skip, np.int64), (final, bool))])
            maps.setdefault(lang, []).append((first, own))
        groups: dict[tuple, int] = {}
        keys, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)  # a group's number and a term's ordinal in one key

        def passed_on() -> pa.RecordBatch:
            names = list(groups)
            group = keys >> 40
            columns = [pa.array([x[k] for x in names], pa.string()).take(pa.array(group)) for k in (0, 1)]
            return pa.RecordBatch.from_arrays([*columns, pa.array(keys & ((1 << 40) - 1)), pa.array(sums)], names=["lang", "source", "ordinal", "n"])

        for batch in batches:
            named = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
            group = np.fromiter((groups.setdefault(x, len(groups)) for x in named), np.int64, batch.num_rows)
            langs = batch.column("lang").dictionary_encode()
            for begin, texts in text_blocks(batch.column("text")):
                words = hash_words(texts, LETTERS)
                text = begin + np.repeat(np.arange(len(texts)), np.diff(words.first))
                lang = langs.indices.to_numpy()[text]
                place, which = _distinct(words.hashes, lang)
                ordinal = np.full(len(place), -1, np.int64)
                for k in np.unique(lang[place]):
                    mine = np.flatnonzero(lang[place] == k)
                    for first, own in maps.get(langs.dictionary[int(k)].as_py(), ()):
                        found = own.ordinals(words.data, words.start[place[mine]], words.end[place[mine]])
                        ordinal[mine[found >= 0]] = first + found[found >= 0]
                ordinal = ordinal[which]
                fresh, n = np.unique((group[text] << 40 | ordinal)[ordinal >= 0], return_counts=True)
                keys, at = np.unique(np.concatenate([keys, fresh]), return_inverse=True)
                sums = np.bincount(at, np.concatenate([sums, n]), len(keys)).astype(np.int64)
                if len(keys) > HELD_COUNTS:
                    yield passed_on()
                    keys, sums = keys[:0], sums[:0]
        yield passed_on()

    return docs.mapInArrow(rows, "lang string, source string, ordinal long, n long")


def _shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(SHARES * n / total) by long division: exact for totals up to 9e17, where the product would not fit."""
    share, rest = np.zeros_like(n), n
    for _ in range(len(str(SHARES)) - 1):
        digit, rest = np.divmod(rest * 10, total)
        share = share * 10 + digit
    return share + 1


def _compare(most_terms: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(counts: pa.Table, sources: pa.Table) -> pa.Table:
        """Distances between the sources of a language over a block of terms, and the terms that each prefers."""
        sources = sources.sort_by("source")
        names, (n_terms, begin, width) = sources["source"].combine_chunks(), (sources[x][0].as_py() for x in ("n_terms", "begin", "width"))
        totals = sources["total"].to_numpy()
        n = np.zeros((len(names), width), np.int64)
        n[pa.compute.index_in(counts["source"], names).to_numpy(), counts["ordinal"].to_numpy() - begin] = counts["n"].to_numpy()
        p = _shares(n + ADDED, (totals + ADDED * n_terms)[:, None])
        more = p - _shares(n.sum(axis=0) + ADDED, np.int64(sources["all_total"][0].as_py() + ADDED * n_terms))
        found = []
        for k in range(len(names)):
            others = np.delete(np.arange(len(names)), k)
            best = np.flatnonzero((n[k] > 0) & (more[k] > 0))
            best = best[np.argsort(-more[k, best], kind="stable")][:most_terms]
            for part, item, ordinal, value in (("pair", names.take(pa.array(others)), None, np.abs(p[others] - p[k]).sum(axis=1)), ("term", None, best + begin, more[k, best])):
                size = len(value)
                columns = [pa.array([x] * size, pa.string()) for x in (sources["lang"][0].as_py(), names[k].as_py(), part)]
                columns += [pa.nulls(size, pa.string()) if item is None else item, pa.nulls(size, pa.int64()) if ordinal is None else pa.array(ordinal), pa.array(value)]
                found.append(pa.Table.from_arrays(columns, names=["lang", "source", "part", "item", "ordinal", "value"]))
        return pa.concat_tables(found)

    return compare


def source_divergence(docs: DataFrame, least_docs: int = 30, most_terms: int = 50) -> DataFrame:
    """Compare the sources of each language by the words of whole texts.

    A language keeps the terms that at least least_docs of its documents have: runs of letters (everything beyond ASCII
    counts as one), with A-Z in lower case. A source's share of a term is in billionths, with 5 occurrences added to each
    kept term. Returns lang, source, part, item, value and rank:

    - part pair: item is each other source of the language, value the sum of the differences of their shares;
    - part term: item is a term that the source uses more than the whole language does, value by how much; the first
      most_terms.

    Rank counts from 1, the highest value first and equal ones by item. Null lang, source and text read as empty. A
    source without terms still has its pairs; in a language without kept terms all their values are 0. Repeated rows
    count each time. No documents give no rows.
    """
    texts = _named(docs, "source", "text")
    kept = saved(_document_counts(texts.select("lang", "text")).filter(F.col("docs") >= least_docs), "terms")
    slices = _slices(kept)
    weight = F.sum(F.length("edge") + F.length("target") + F.length("skip")).over(Window.orderBy("lang", "first"))
    slices = saved(slices.withColumn("turn", F.floor(weight / BROADCAST_BYTES)), "vocabulary")
    counts = None
    for (turn,) in slices.select("turn").distinct().orderBy("turn").collect():
        own = _recount(texts, slices.filter(F.col("turn") == turn).select("lang", "first", "edge", "target", "skip", "final").collect())
        counts = own if counts is None else counts.unionByName(own)
    if counts is None:
        counts = docs.sparkSession.createDataFrame([], "lang string, source string, ordinal long, n long")
    counts = saved(counts.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")), "counts")

    sources = _named(docs, "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").fillna(0, "total")
    langs = sources.groupBy("lang").agg(F.count("*").alias("n_sources"), F.sum("total").alias("all_total"))
    langs = langs.join(slices.groupBy("lang").agg(F.sum(F.size("terms").cast("long")).alias("n_terms")), "lang", "left").fillna(0, "n_terms")
    langs = saved(langs.withColumn("step", F.greatest(F.lit(1), F.floor(CELLS / F.col("n_sources")))), "languages")
    begins = F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.col("n_terms") - 1, F.lit(0)), F.col("step"))).alias("begin")
    blocks = sources.join(langs.select("*", begins), "lang").withColumn("width", F.least("step", F.col("n_terms") - F.col("begin"))).drop("step")
    placed = counts.join(langs.select("lang", "step"), "lang").withColumn("begin", F.col("ordinal") - F.col("ordinal") % F.col("step")).drop("step")
    compared = placed.groupBy("lang", "begin").cogroup(blocks.groupBy("lang", "begin")).applyInArrow(_compare(most_terms), "lang string, source string, part string, item string, ordinal long, value long")

    sums = compared.groupBy("lang", "source", "part", "item", "ordinal").agg(F.sum("value").alias("value"))
    best = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "ordinal", "item")
    ranked = sums.withColumn("rank", F.row_number().over(best)).filter((F.col("part") == "pair") | (F.col("rank") <= most_terms))
    terms = slices.select("lang", "first", F.posexplode("terms").alias("k", "term")).select("lang", (F.col("first") + F.col("k")).alias("ordinal"), "term")
    return ranked.join(terms, ["lang", "ordinal"], "left").select("lang", "source", "part", F.coalesce("item", "term").alias("item"), "value", "rank")


def document_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of documents differ in their words, and which words each of them prefers."""
    return source_divergence(spark.read.parquet(f"{data_dir}/documents.parquet"))
