"""Byte-level BPE with a vocabulary file of ranks: texts to token ids, and ids back to the bytes they stand for."""

from __future__ import annotations

import base64
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhawk.llm.tokens import tokenizer_path

#: Splits texts for the vocabulary byte_bpe_50k; tokens never cross a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters that a longer text is encoded in at a time.
SECTION = 100_000
#: White space this long is encoded apart: the split pattern looks back over all of it and exhausts its stack.
LONG_GAP = 10_000

_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_GAP = re.compile(f"[{_SPACE}]{{{LONG_GAP},}}")
_WORD_END = re.compile(f"[^{_SPACE}](?=[{_SPACE}])")


def sections(text: str) -> Iterator[tuple[str, bool]]:
    """Cut a long text where matches of the split pattern end anyway, and tell which sections are one match each.

    No match reaches from a character into the white space after it. Of long white space, the last character goes with
    the word that follows.
    """
    begin = 0
    for gap in _GAP.finditer(text) if len(text) >= LONG_GAP else ():
        yield from _prose(text, begin, gap.start())
        begin = gap.end() - (gap.end() < len(text))
        yield text[gap.start() : begin], True
    yield from _prose(text, begin, len(text))


def _prose(text: str, begin: int, stop: int) -> Iterator[tuple[str, bool]]:
    while stop - begin > SECTION and (cut := _WORD_END.search(text, begin + SECTION, stop)):
        yield text[begin : cut.end()], False
        begin = cut.end()
    if begin < stop:
        yield text[begin:stop], False


class ByteEncoder:
    """tiktoken encodings for the lines of a rank file (a token's bytes in base64, and its id)."""

    def __init__(self, body: bytes, pattern: str) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, body.splitlines())}
        self.split = tiktoken.Encoding("split", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str="(?s).+", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        ids = [np.array((self.whole if one else self.split).encode_ordinary(part), np.int32) for part, one in sections(text)]
        return np.concatenate(ids) if ids else np.zeros(0, np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.split.decode_bytes(ids.tolist())


@lru_cache(maxsize=1)
def _encoder(body: bytes, pattern: str) -> ByteEncoder:
    return ByteEncoder(body, pattern)


def byte_codec(spark: SparkSession, ranks: str, pattern: str = SPLIT_PATTERN) -> tuple[Callable[[str | Column], Column], Callable[[str | Column], Column]]:
    """Column functions encode (text to array<int>) and decode (array<int> to binary) for the rank file at path ranks.

    Whole texts are encoded without special tokens: their names are ordinary text. A null or empty text has no ids, and
    null or no ids decode to no bytes. Decoding gives back the text's UTF-8 bytes; bytes that aren't valid UTF-8 are read
    as U+FFFD. An id that the file lacks, or a null one, is an error.
    """
    body = spark.sparkContext.broadcast(Path(ranks).read_bytes())

    @F.arrow_udf("array<int>")
    def encode_texts(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(body.value, pattern)
        for texts in parts:
            ids = [encoder.encode(x.as_py() or "") for x in texts]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids) if ids else [], pa.int32()))

    @F.arrow_udf("binary")
    def decode_ids(parts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(body.value, pattern)
        for lists in parts:
            yield pa.array([encoder.decode(x.values.to_numpy()) if x.is_valid else b"" for x in lists], pa.binary())

    return lambda text: encode_texts(F.make_valid_utf8(text)), lambda ids: decode_ids(ids)


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again: the number of its ids, and digests of the ids and the decoded bytes."""
    encode, decode = byte_codec(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", encode("text").alias("ids"))
    return docs.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )
