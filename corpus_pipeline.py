"""Turn raw documents into packed training sequences: filter, deduplicate, decontaminate, mask and pack.

Each stage takes (spark, docs, data_dir), works on all documents that the one before it kept, and returns a frame that
is written as Parquet before the next stage reads it. docs has to be read from Parquet files. All stages but the last
return the columns of docs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.decontaminate import remove_passages
from tallyhawk.llm.jaccard import similar_documents
from tallyhawk.llm.packing import pack_documents
from tallyhawk.llm.secrets import mask_secrets
from tallyhawk.llm.store import saved
from tallyhawk.llm.tokens import tokenizer_path
from tallyhawk.llm.toxicity import learn_lexicon, score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are toxic rather than not, judged by the labelled ones among them; null and empty texts stay."""
    lexicon = learn_lexicon(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    whole = docs.select(F.struct("*").alias("doc"), "text")  # docs may have a column toxicity of its own
    return score_toxicity(whole, lexicon).filter("toxicity < 0.5").select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the least doc_id of each group whose 5-word shingles are 80 % the same; repeated rows count as copies."""
    place = F.struct("doc_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    groups = similar_documents(docs.select(place.alias("doc_id"), "text"), size=5, percent=80)
    copies = groups.filter(F.col("doc_id") != F.col("component_id")).select("doc_id.file", "doc_id.row")
    placed = docs.select(*docs.columns, F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    return placed.join(copies, (F.col("_file") == copies["file"]) & (F.col("_row") == copies["row"]), "left_anti").select(*docs.columns)


def cut_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of ten or more words that the benchmark holds too."""
    return remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and other secrets."""
    return mask_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place what is left in sequences of 4,096 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_copy),
    ("decontamination", cut_benchmark),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in data_dir."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name)
    return docs
