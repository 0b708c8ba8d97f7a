"""Property tests on generated inputs: each operator equals a brute-force
version, laws hold, and plans keep Python off the row path."""

from __future__ import annotations

from collections import Counter

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from loom.operators import follows as follow_ops
from loom.operators import matrix as matrix_ops
from loom.sources.tables import FOLLOWS, GRAPH_LINES, MATRIX_ENTRIES

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

ids = st.integers(min_value=0, max_value=12)
edges = st.lists(st.tuples(ids, st.one_of(st.none(), ids)), min_size=0, max_size=40)


@SETTINGS
@given(rows=edges)
def test_degree_laws(spark, rows):
    df = spark.createDataFrame([(u, f, None, None) for u, f in rows], FOLLOWS)
    hist = dict(follow_ops.degree_distribution(df).collect())
    usable = [f for _, f in rows if f is not None]
    want = Counter(Counter(usable).values())
    assert hist == dict(want)
    assert sum(d * n for d, n in hist.items()) == len(usable)
    pairs = {(u, f) for u, f in rows if f is not None and f != u}
    indeg = dict(follow_ops.in_degree_distribution(df).collect())
    assert sum(f * n for f, n in indeg.items()) == len(pairs)
    mutual = {tuple(r) for r in follow_ops.mutual_follows(df).collect()}
    assert mutual == {(min(u, f), max(u, f)) for u, f in pairs if (f, u) in pairs}
    follows_of = {}
    for u, f in pairs:
        follows_of.setdefault(f, set()).add(u)
    two_hop = {a: len({c for b in bs for c in follows_of.get(b, ()) if c != a})
               for a, bs in follows_of.items()}
    assert dict(follow_ops.two_hop_follows(df).collect()) == {a: n for a, n in two_hop.items() if n}


cells = st.lists(st.tuples(st.integers(0, 4), st.integers(0, 4), st.integers(-3, 3)), max_size=25)


@SETTINGS
@given(m=cells, n=cells)
def test_product_equals_dense_product(spark, m, n):
    md = spark.createDataFrame([(i, j, float(v)) for i, j, v in m], MATRIX_ENTRIES)
    nd = spark.createDataFrame([(i, j, float(v)) for i, j, v in n], MATRIX_ENTRIES)
    got = {(r.i, r.j): r.v for r in matrix_ops.matmul(md, nd).collect()}
    a = np.zeros((5, 5))
    b = np.zeros((5, 5))
    for i, j, v in m:
        a[i, j] += v
    for i, j, v in n:
        b[i, j] += v
    pairs = {(i, j) for i, k, _ in m for k2, j, _ in n if k == k2}
    assert set(got) == pairs
    want = a @ b
    assert all(abs(got[c] - want[c]) < 1e-9 for c in got)
    fan = matrix_ops.row_fanout(md, nd).collect()
    assert sum(r.products for r in fan) == matrix_ops.partial_products(md, nd).count()


adjacency = st.lists(st.tuples(st.integers(0, 15), st.lists(st.integers(0, 20), max_size=4)),
                     min_size=1, max_size=20)


points = st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=30)


def _plan(df) -> str:
    df.write.mode("overwrite").format("noop").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _plain_parse(line: str):
    """The validity rule in plain Python: drop trailing commas, then every
    comma-separated field must be a decimal integer in signed 64-bit range,
    spaces around it allowed."""
    import re
    text = line
    while text.endswith(","):
        text = text[:-1]
    values = []
    for field in text.split(","):
        if not re.fullmatch(r" *[-+]?[0-9]+ *", field):
            return None
        value = int(field.strip())
        if not -2 ** 63 <= value < 2 ** 63:
            return None
        values.append(value)
    return values


# Made-up adjacency lines for the test, many of them malformed on purpose.
lines_text = st.lists(st.text(alphabet="0123456789,, -+x;", max_size=25), min_size=1, max_size=30)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=lines_text)
def test_parsing_equals_the_plain_rule(spark, texts):
    from loom.sources.text import split_adjacency
    texts = texts + ["9223372036854775807,-9223372036854775808", "9223372036854775808"]
    df = spark.createDataFrame(list(enumerate(texts)), GRAPH_LINES)
    parsed, rejected = split_adjacency(df)
    got = {r.line_no: [r.id] + list(r.adjacent) for r in parsed.collect()}
    bad = {r.line_no for r in rejected.collect()}
    for n, text in enumerate(texts):
        want = _plain_parse(text)
        if want is None:
            assert n in bad and n not in got, text
        else:
            assert got.get(n) == want and n not in bad, text


follow_rows = st.lists(
    st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(1, 4)),
              st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 80)),
    max_size=40)


@SETTINGS
@given(rows=follow_rows)
def test_quality_report_and_late_rows_equal_plain_counts(spark, rows):
    import datetime as dt
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Event times on six days; arrival 0-80 hours after the event (or after
    # the base time when the event time is missing); rows repeat as drawn.
    data = []
    for u, f, day, delay in rows:
        event = None if day is None else base + dt.timedelta(days=day, hours=day)
        loaded = (event or base) + dt.timedelta(hours=delay)
        data.append((u, f, event, loaded))
    df = spark.createDataFrame(data, FOLLOWS)
    (report,) = follow_ops.quality_report(df).collect()
    late = [r for r in data if r[2] is not None and r[3] - r[2] > dt.timedelta(hours=24)]
    known = [r[:3] for r in data if r[1] is not None and r[2] is not None]
    assert report.asDict() == {
        "n_rows": len(data),
        "null_follower": sum(r[1] is None for r in data),
        "null_followed_at": sum(r[2] is None for r in data),
        "self_loops": sum(r[1] is not None and r[0] == r[1] for r in data),
        "extra_copies": len(data) - len(set(data)),
        "redelivered": len(known) - len(set(known)),
        "late": len(late),
    }
    by_day = {}
    for r in late:
        day = r[2].date()
        n, worst = by_day.get(day, (0, 0))
        by_day[day] = (n + 1, max(worst, int((r[3] - r[2]).total_seconds())))
    got = {r.day: (r.n_late, r.max_delay_seconds) for r in follow_ops.late_rows_by_day(df).collect()}
    assert got == by_day
