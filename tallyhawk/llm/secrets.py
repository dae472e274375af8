"""Find secrets in texts: known forms by pattern, unknown ones by how random they look."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds in the order in which they are listed: pattern, the group that must have a length, and that length.
FORMS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRING = re.compile(r"[A-Za-z0-9+/_-]{20,}")

#: Alphabets of encodings; a string is in the first that has all its characters.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "upper_hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Place of each character in its alphabet, as one of eight equal groups.
_GROUPS = {name: {c: k * 8 // len(x) for k, c in enumerate(x)} for name, x in ALPHABETS.items()}
_GROUPS["base64"] |= {"-": 7, "_": 7}
#: Random strings of 20 characters and more stay below it in 99 of 100 cases (three squared normal deviates).
_MOST_DEVIATION = 13.0
#: How often letters occur in ordinary words, in thousandths.
_LETTERS = dict(zip("etaoinshrdlcumwfgypbvkjxqz", (125, 80, 80, 70, 75, 72, 65, 45, 65, 40, 42, 32, 30, 27, 16, 18, 22, 16, 20, 17, 12, 12, 5, 4, 3, 7), strict=True))
#: How ordinary paths, names and numbers go on after a lower-case letter, a capital, a digit and a sign (rows and columns).
_NEXT = {"l": (0.85, 0.05, 0.03, 0.07), "u": (0.65, 0.25, 0.03, 0.07), "d": (0.08, 0.05, 0.67, 0.2), "s": (0.6, 0.15, 0.2, 0.05)}
#: Chance that ordinary strings repeat one of the last four characters, for each, or take the next one of the alphabet.
_AGAIN = 0.05
#: Highest level; clearer strings are counted there.
_MOST_BITS = 200
Levels = dict[str, int]


def encoding_of(string: str) -> tuple[str, str]:
    """The first alphabet that has all characters, and the string without the dashes that only part groups of hex."""
    bare = string.replace("-", "")
    for name in ("hex", "upper_hex"):
        if bare and not bare.strip(ALPHABETS[name]) and set(bare) <= set(ALPHABETS[name]):
            return name, bare
    return ("base32" if set(string) <= set(ALPHABETS["base32"]) else "base64"), string


def deviation(string: str, encoding: str) -> float:
    """How far a string is from evenly drawn characters of its encoding, for its length: about 3 for random ones.

    Adds the squares of three normal deviates: of chi-squared for an even use of the alphabet, of the number of runs in its
    lower and upper half, and of the correlation between neighbours.
    """
    values = [_GROUPS[encoding][c] for c in string]
    n, high = len(values), sum(x > 3 for x in values)
    if high in (0, n):
        return math.inf
    chi = sum((values.count(k) - n / 8) ** 2 for k in range(8)) / (n / 8)
    even = max(0.0, ((chi / 7) ** (1 / 3) - (1 - 2 / 63)) / math.sqrt(2 / 63))
    pairs = list(zip(values[:-1], values[1:], strict=True))
    expected = 2 * high * (n - high) / n
    runs = (sum((a > 3) != (b > 3) for a, b in pairs) - expected) / math.sqrt(max(0.1, expected * (expected - 1) / (n - 1)))
    mean = sum(values) / n
    serial = (sum((a - mean) * (b - mean) for a, b in pairs) / sum((x - mean) ** 2 for x in values) + 1 / n) * math.sqrt(n)
    return even**2 + runs**2 + serial**2


def _kind(c: str) -> str:
    return "l" if c.islower() else "u" if c.isupper() else "d" if c.isdigit() else "s"


def _ordinary(c: str) -> float:
    """Chance of a character among those of its kind in ordinary strings."""
    return _LETTERS[c.lower()] / 1000 if c.isalpha() else 0.1 if c.isdigit() else 0.25


_CHANCE = {(a, c): _NEXT[a]["luds".index(_kind(c))] * _ordinary(c) for a in _NEXT for c in ALPHABETS["base64"] + "-_"}


def randomness(string: str, encoding: str) -> float:
    """Bits by which a string is likelier as random characters of its encoding than as a path, name, number or pattern.

    An ordinary string has an encoding and reaches k bits in it with a chance of at most 2 ** -k, whatever its length, as
    for any ratio of likelihoods. Strings without lower-case letters are judged as if they were written in these; one bit
    pays for that choice.
    """
    text = string if any(map(str.islower, string)) else string.lower()
    bits, before = -1 - math.log2(len(ALPHABETS[encoding])) * len(text), "s"
    for k, c in enumerate(text):
        last = text[max(0, k - 4) : k]
        again = last.count(c) + (last != "" and ord(c) == ord(last[-1]) + 1)
        bits -= math.log2((1 - 5 * _AGAIN) * _CHANCE[before, c] + _AGAIN * again)
        before = _kind(c)
    return bits


def _strings(text: str) -> Iterator[tuple[int, int, str, float]]:
    """Long strings: start, end, encoding, and how much likelier each is as a random one, in bits; 0 if it fails the tests."""
    for m in _STRING.finditer(text):
        encoding, bare = encoding_of(m[0])
        bits = randomness(bare, encoding)
        yield m.start(), m.end(), encoding, bits if bits > 0 and deviation(bare, encoding) < _MOST_DEVIATION else 0.0


def learn_levels(docs: DataFrame, false_share: float = 0.05) -> Levels:
    """The fewest bits of randomness with which strings of an encoding count as secrets.

    A string also has to pass tests for even use of its alphabet, runs and serial correlation, whose limits depend on its
    length. The chance that an ordinary string reaches a level is known, so the level keeps false finds to false_share of all finds
    (Benjamini-Hochberg) for any number of strings: a single key is found, and the more ordinary strings there are for each
    key, the clearer a key has to be. All documents are counted.
    """

    @F.pandas_udf("array<string>")
    def count(texts: pd.Series) -> pd.Series:
        found = Counter(f"{encoding} {max(0, min(_MOST_BITS, int(bits)))}" for x in texts if x for _, _, encoding, bits in _strings(x))
        listed = [f"{key} {n}" for key, n in found.items()]
        return pd.Series([listed if not i else [] for i in range(len(texts))])

    parts = F.split("line", " ")
    lines = docs.select(F.explode(count("text")).alias("line"))
    sums = lines.groupBy(parts[0].alias("encoding"), parts[1].cast("int").alias("bits")).agg(F.sum(parts[2].cast("long")).alias("n")).collect()
    levels: Levels = {}
    total = sum(x["n"] for x in sums)
    for encoding in {x["encoding"] for x in sums}:
        counts = {x["bits"]: x["n"] for x in sums if x["encoding"] == encoding}
        found = 0
        for level in range(_MOST_BITS, 0, -1):
            found += counts.get(level, 0)
            if total * 2.0**-level <= false_share * found:
                levels[encoding] = level
    return levels


def secret_spans(text: str | None, levels: Levels) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets by start; strings that only look random don't overlap those of a known form."""
    text = text or ""
    spans = []
    for kind, (pattern, group, least) in FORMS.items():
        spans += [(*m.span(), kind) for m in (_HEX if kind == "hex" else pattern).finditer(text) if len(m[group]) >= least]
    order = list(FORMS)
    spans.sort(key=lambda x: (x[0], order.index(x[2])))
    more = [(a, b, "random") for a, b, encoding, bits in _strings(text) if bits >= levels.get(encoding, math.inf)] if levels else []
    more = [x for x in more if not any(a < x[1] and x[0] < b for a, b, _ in spans)]
    return sorted([*spans, *more], key=lambda x: (x[0], [*order, "random"].index(x[2])))


def find_secrets(text: str | Column, levels: Levels) -> Column:
    """Spans of secrets in a text column, in code points, as an array of (start, end, kind); null and empty: none."""

    @F.pandas_udf("array<struct<start: long, end: long, kind: string>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("start", "end", "kind"), s, strict=True)) for s in secret_spans(x, levels)] for x in texts])

    return spans(text)


def mask_secrets(docs: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Put mask in the place of every secret in text. Returns the columns of docs; n_chars, if there, is counted anew."""
    levels = learn_levels(docs)

    @F.pandas_udf("string")
    def masked(texts: pd.Series) -> pd.Series:
        def one(text: str) -> str:
            end, kept = 0, []
            for a, b, _ in secret_spans(text, levels):
                if b > end:
                    kept += [text[end:a], mask] if a >= end else []
                    end = b
            return "".join([*kept, text[end:]])

        return pd.Series([x if x is None else one(x) for x in texts], dtype=object)

    done = docs.withColumn("text", masked("text"))
    if "n_chars" in docs.columns:
        done = done.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return done


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in each document: counts by form, a digest of the spans of known forms, and all spans."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = docs.select("doc_id", find_secrets("text", learn_levels(docs)).alias("found"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    counts = [F.expr(f"cast(size(filter(found, x -> x.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in FORMS]
    return found.select("doc_id", *counts, F.sha2(listed(F.filter("found", lambda x: x["kind"] != "random")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
