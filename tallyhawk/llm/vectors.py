"""Near-duplicate embeddings, found by counting collisions of one-dimensional projections."""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.components import components
from tallyhawk.llm.store import saved

PROJECTIONS = 24
#: Distinct vectors that are compared with as many others at a time.
BLOCK = 2048


@lru_cache
def calibrate(similarity: float, recall: float, projections: int = PROJECTIONS) -> tuple[float, int]:
    """Half width of the windows, and the collisions a pair needs so that recall of those just similar enough have them.

    On a random axis, two unit vectors of that similarity differ by a normal deviate whose spread is their distance.
    """
    width = 2 * math.sqrt(2 - 2 * similarity)
    hit = math.erf(2 / math.sqrt(2))
    reached, needed = 0.0, projections + 1
    while reached < recall and needed > 0:
        needed -= 1
        reached += math.comb(projections, needed) * hit**needed * (1 - hit) ** (projections - needed)
    return width, needed


def colliding_pairs(queries: np.ndarray, others: np.ndarray, width: float, needed: int, projections: int = PROJECTIONS) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit vectors that lie in each other's window on at least needed of the sorted projections."""
    axes = np.random.default_rng(11).standard_normal((queries.shape[1], projections))
    counts = np.zeros((len(queries), len(others)), np.uint8)
    for values, centres in zip((others @ axes).T, (queries @ axes).T, strict=True):
        order = np.argsort(values)
        ordered = values[order]
        begins, ends = np.searchsorted(ordered, centres - width), np.searchsorted(ordered, centres + width, side="right")
        for row, begin, end in zip(counts, begins.tolist(), ends.tolist(), strict=True):
            row[order[begin:end]] += 1
    return np.nonzero(counts >= needed)


def _stars(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The least node that each of size nodes reaches by links a-b."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link_vectors(vectors: DataFrame, similarity: float = 0.93, recall: float = 0.9999) -> DataFrame:
    """Link vectors (vec_id, embedding, label) of equal label whose cosine is similarity or more.

    Returns vec_id, n_links (other rows linked directly), component_id (the least vec_id that links reach) and kept
    (whether that is the row's own). Vectors that are null or zero, hold null or non-finite components, or have no label
    link with nothing; so do vectors of different lengths. No pair below similarity links, as each is computed in double
    precision; recall is the expected share of pairs at exactly that similarity that are found, and nearer ones are
    found more often. Equal vectors are compared once. The others of a label are compared block by block, so that the
    work grows with the square of the distinct vectors of a label, but neither memory nor rows do.
    """
    size = F.aggregate("embedding", F.lit(0.0), lambda n, x: n + x.cast("double") * x.cast("double"))
    sound = F.col("label").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (size > 0)
    rows = vectors.select("vec_id", F.when(sound, F.xxhash64("label", "embedding")).alias("node"), "label", "embedding")
    ids = saved(rows.select("vec_id", "node"), "vector-ids")
    copies = rows.filter("node is not null").groupBy("node").agg(F.first("label").alias("label"), F.first("embedding").alias("embedding"), F.count("*").alias("copies"))
    copies = saved(copies.withColumn("label", F.struct("label", F.size("embedding").alias("size"))), "vectors")

    blocks = copies.groupBy("label").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.shiftrightunsigned("node", 7), F.col("blocks")).cast("int")
    dealt = copies.join(F.broadcast(blocks), "label").withColumn("own", own)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("label", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "own", "node", "embedding", "copies")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        width, needed = calibrate(similarity, recall)
        x = np.array(group["embedding"].tolist(), float)
        x /= np.abs(x).max(axis=1, keepdims=True)
        x /= np.sqrt((x * x).sum(axis=1, keepdims=True))
        first = np.flatnonzero(group["own"] == group["a"])
        second = np.flatnonzero(group["own"] == group["b"])
        i, j = colliding_pairs(x[first], x[second], width, needed)
        i, j = first[i], second[j]
        if group["a"].iat[0] == group["b"].iat[0]:
            i, j = i[i < j], j[i < j]
        near = np.concatenate([np.einsum("ij,ij->i", x[i[k : k + 65536]], x[j[k : k + 65536]]) >= similarity for k in range(0, max(1, len(i)), 65536)])
        i, j = i[near], j[near]
        copies, links = group["copies"].to_numpy(), np.zeros(len(group), np.int64)
        np.add.at(links, i, copies[j])
        np.add.at(links, j, copies[i])
        nodes, linked = group["node"].to_numpy(), np.flatnonzero(links)
        return pd.DataFrame({"a": nodes[linked], "b": nodes[_stars(i, j, len(group))[linked]], "links": links[linked]})

    found = saved(dealt.groupBy("label", "a", "b").applyInPandas(compare, "a long, b long, links long"), "vector-links")
    roots = components(found.select("a", "b"))
    links = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    known = copies.select("node", "copies").join(links, "node", "left").join(roots, "node", "left")
    known = known.select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root"))
    labelled = ids.join(known, "node", "left")
    names = labelled.filter("root is not null").groupBy("root").agg(F.min("vec_id").alias("least"))
    done = labelled.join(names, "root", "left").withColumn("component_id", F.when(F.col("root").isNull(), F.col("vec_id")).otherwise(F.col("least")))
    return done.select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate vectors within each label of embeddings."""
    return link_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
