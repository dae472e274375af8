"""Nested traces against a walk from span to span. All spans are made up for the tests."""

import datetime as dt
import random

from tallyhawk.operators.traces import span_tree

SPANS = "span_id string, parent_span_id string, start_ts timestamp, end_ts timestamp, status string, depth int"
START = dt.datetime(2025, 3, 1, 10, 59, 59)


def expected(rows):
    by_id = {r[0]: r for r in rows}
    out = {}
    for sid, parent, *_ in rows:
        path, at = [sid], parent
        while at in by_id and at not in path:
            path.append(at)
            at = by_id[at][1]
        out[sid] = None if at in by_id else path
    found = set()
    for sid, parent, begin, end, *_ in rows:
        path = out[sid]
        orphan = parent is not None and parent not in by_id
        if path is None:
            found.add((sid, orphan, None, None, None, None, None))
            continue
        below = [r for r in rows if out[r[0]] and sid in out[r[0]][1:]]
        ticks = range(int((end - begin).total_seconds() * 1000)) if begin and end else ()
        busy = [(int((r[2] - begin).total_seconds() * 1000), int((r[3] - begin).total_seconds() * 1000))
                for r in below if r[1] == sid and r[2] and r[3] and begin]
        own = sum(not any(a <= t < b for a, b in busy) for t in ticks)
        found.add((sid, orphan, len(path) - 1, path[-1], len(below), sum(r[4] == "error" for r in below), float(own)))
    return found


def test_tree_matches_a_walk(spark):
    rng = random.Random(11)
    rows = []
    for i in range(160):
        begin = START + dt.timedelta(milliseconds=rng.randrange(3000))
        parent = None if i % 9 == 0 else f"s{rng.randrange(max(1, i - 6), i + 1) - 1}" if i else None
        rows.append((f"s{i}", parent, begin, begin + dt.timedelta(milliseconds=rng.randrange(-5, 900)), rng.choice(["ok", "error", None]), 1))
    chain = [(f"c{i}", f"c{i - 1}" if i else None, START, START + dt.timedelta(milliseconds=9), "error", 0) for i in range(21)]
    odd = [("a", "b", START, START, "ok", 0), ("b", "a", START, START, "ok", 0), ("under", "a", START, START, "ok", 0), ("self", "self", START, START, "ok", 0),
           ("lost", "nobody", START, None, "ok", 0), ("kept", "lost", None, START, "error", 0)]
    rows += chain + odd
    got = span_tree(spark.createDataFrame(rows, SPANS)).collect()
    assert {tuple(r) for r in got} == expected(rows)
    assert len(got) == len(rows)


def test_no_spans(spark):
    assert span_tree(spark.createDataFrame([], SPANS)).count() == 0
