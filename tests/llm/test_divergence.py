"""Source divergence and its transducer against plain counting. All texts are made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyhawk.llm import divergence
from tallyhawk.llm.transducer import build_transducer


@pytest.mark.parametrize("terms", [[], [b""], [b"", b"a", b"ab", b"b"], sorted({bytes(random.Random(i).choices(b"abc", k=i % 7 + 1)) for i in range(300)})])
def test_transducer_gives_ordinals(terms):
    built = build_transducer(terms)
    asked = [*terms, b"zz", b"abca", b"", b"c" * 9]
    ends = np.cumsum([len(x) for x in asked])
    found = built.ordinals(np.frombuffer(b"".join(asked), np.uint8), ends - [len(x) for x in asked], ends)
    assert found.tolist() == [terms.index(x) if x in terms else -1 for x in asked]


def test_transducer_is_minimal():
    endings = [a + b for a in (b"walk", b"talk", b"jump") for b in (b"", b"ed", b"ing", b"s")]
    assert len(build_transducer(sorted(endings)).final) == 12  # start, 3 in walk and talk, 3 in jump, the end of a stem, 3 in ed and ing, the end
    with pytest.raises(ValueError):
        build_transducer([b"b", b"a"])


def expected(rows, least_docs, most_terms):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        found = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        counts[lang or "", source or ""].update(found)
        docs[lang or ""].update(set(found))
    want = set()
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept}
        own = {s: share(c) for (n, s), c in counts.items() if n == lang}
        whole = share(sum((c for (n, _), c in counts.items() if n == lang), Counter()))
        for source, p in own.items():
            pairs = sorted((-sum(abs(p[t] - own[o][t]) for t in kept), o.encode()) for o in own if o != source)
            terms = sorted((whole[t] - p[t], t.encode()) for t in kept if counts[lang, source][t] and p[t] > whole[t])[:most_terms]
            want |= {(lang, source, part, x.decode(), -v, k + 1) for part, found in (("pair", pairs), ("term", terms)) for k, (v, x) in enumerate(found)}
    return want


def corpus(rng):
    words = ["the", "The", "THE", "Straße", "straße", "ÉTÉ", "été", "x" * 300, "漢字", "of", "and", "rare", "a1b2"]
    return [
        (lang, source, " ".join(rng.choices(words, k=rng.choice([0, 1, 9, 400]))))
        for lang in ("en", None, "", "de\x00") for source in ("a", "b", None, "z" * 40, "é") for _ in range(rng.choice([1, 8]))
    ] + [("fr", "a", None), ("fr", "b", "1 2"), ("fr", None, ""), ("xx", "lone", "of of")] + [("en", "a", "the of")] * 5


@pytest.mark.parametrize(("slice_bytes", "broadcast_bytes", "cells"), [(1 << 20, 1 << 26, 1 << 18), (12, 300, 7)])
def test_sources_match_plain_counting(spark, monkeypatch, slice_bytes, broadcast_bytes, cells):
    for name, value in (("SLICE_BYTES", slice_bytes), ("BROADCAST_BYTES", broadcast_bytes), ("CELLS", cells)):
        monkeypatch.setattr(divergence, name, value)
    rows = corpus(random.Random(4))
    docs = spark.createDataFrame([(*x, 1, "t") for x in rows], "lang string, source string, text string, n int, term string")
    found = divergence.source_divergence(docs, least_docs=4, most_terms=3).collect()
    assert {tuple(x) for x in found} == expected(rows, 4, 3)
    assert len(found) == len(expected(rows, 4, 3))


def test_no_documents(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def test_shares_are_exact_for_huge_counts():
    n, total = [3 * 10**16 + 7, 5], 7 * 10**17 + 1
    assert divergence._shares(np.array(n), np.int64(total)).tolist() == [1 + 10**9 * x // total for x in n]
