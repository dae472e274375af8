"""Byte-level BPE against the tokenizer library on whole texts. All texts are made up for the tests."""

import pytest

from tallyhawk.llm import byte_bpe
from tallyhawk.llm.tokens import tokenizer_path

TEXTS = [
    "It's  two\n\n words, they'll say: 'sure'.", "", None, " ", "<|endoftext|>", "naïve 漢字かな 😀‍🔥   x", "a\tb\x1c\x85 c",
    " " * 12_000 + "end", "x" + "\n " * 9_000, "tab\t" * 3, "word's " * 40_000, "y" * 150_000 + " 12" * 60_000, "same", "same",
]


@pytest.fixture(scope="module")
def encoder():
    with open(tokenizer_path("byte_bpe_50k.tiktoken"), "rb") as ranks:
        return byte_bpe.ByteEncoder(ranks.read(), byte_bpe.SPLIT_PATTERN)


def test_round_trip_matches_whole_texts(spark, encoder):
    encode, decode = byte_bpe.byte_codec(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "ids long, text string")  # ids clashes with a usual name
    found = docs.select("ids", "text", encode("text").alias("tokens")).withColumn("body", decode("tokens")).orderBy("ids").collect()
    for row, text in zip(found, TEXTS, strict=True):
        assert row.tokens == encoder.split.encode_ordinary(text or ""), (text or "")[:20]
        assert row.body == (text or "").encode()
    assert docs.limit(0).select(decode(encode("text"))).count() == 0


@pytest.mark.parametrize("text", ["ab  cd  ef " * 50, "  lead", "trail   ", "a" * 90, "\n" * 90, "x" + " " * 30 + "y" + " " * 30])
def test_sections_never_change_ids(monkeypatch, encoder, text):
    monkeypatch.setattr(byte_bpe, "SECTION", 7)
    monkeypatch.setattr(byte_bpe, "LONG_GAP", 4)
    monkeypatch.setattr(byte_bpe, "_GAP", byte_bpe.re.compile(f"[{byte_bpe._SPACE}]{{4,}}"))
    assert "".join(part for part, _ in byte_bpe.sections(text)) == text
    assert encoder.encode(text).tolist() == encoder.split.encode_ordinary(text)


def test_endless_white_space_is_encoded(encoder):
    text = " " * 1_500_000 + "x"  # the split pattern alone fails on it
    assert encoder.decode(encoder.encode(text)) == text.encode()


def test_bytes_that_are_no_text(spark):
    encode, decode = byte_bpe.byte_codec(spark, tokenizer_path("byte_bpe_50k.tiktoken"))
    text = spark.range(1).selectExpr("cast(X'61FF62' as string) as text")
    assert text.select(decode(encode("text"))).first()[0] == "a�b".encode()
    nothing = spark.createDataFrame([(None,), ([],)], "ids array<int>")
    assert [x[0] for x in nothing.select(decode("ids")).collect()] == [b"", b""]
