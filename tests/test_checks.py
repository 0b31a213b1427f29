"""Each check finds the violations planted in small tables and passes clean ones."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import checks as C


def rows(spark, data, schema):
    return spark.createDataFrame(data, schema)


def test_range_and_nulls(spark):
    df = rows(spark, [(1, 50.0), (2, 50.0001), (3, -50.0), (4, None), (5, -60.0)], "id int, r double")
    assert sorted(r["id"] for r in C.check_range(df, "r", -50, 50).collect()) == [2, 5]
    assert sorted(r["id"] for r in C.check_range(df, "r", -50, 50, inclusive=False).collect()) == [1, 2, 3, 5]


def test_at_least_one_tests_every_group(spark):
    df = rows(spark, [("A", None), ("A", None), ("B", 1)], "g string, v int")
    assert [(r["g"], r["rows"]) for r in C.check_at_least_one(df, "v", ["g"]).collect()] == [("A", 2)]


def test_frequencies_rowcounts_and_fewer_rows(spark):
    a = rows(spark, [("A",), ("A",), ("B",)], "symbol string")
    b = rows(spark, [("A",), ("B",), ("C",)], "symbol string")
    freq = sorted((r["side"], r["symbol"], r["n"]) for r in C.check_same_frequencies(a, "symbol", b).collect())
    assert freq == [("a_only", "A", 2), ("b_only", "A", 1), ("b_only", "C", 1)]
    diff = sorted((r["symbol"], r["a"], r["b"], r["diff"]) for r in C.check_equal_rowcount(a, b, ["symbol"]).collect())
    assert diff == [("A", 2, 1, 1), ("C", 0, 1, 1)]
    fewer = sorted((r["symbol"], r["excess"]) for r in C.check_fewer_rows(a, b, ["symbol"]).collect())
    assert fewer == [("A", 1), ("B", 1)]


def test_tables_equal_is_a_set_difference(spark):
    a = rows(spark, [("A",), ("A",), ("B",)], "s string")
    b = rows(spark, [("A",), ("C",)], "s string")
    got = sorted((r["side"], r["s"]) for r in C.check_tables_equal(a, b, ["s"]).collect())
    assert got == [("a_minus_b", "B"), ("b_minus_a", "C")]


def test_disjoint_ranges(spark):
    t = dt.datetime(2026, 1, 1)
    df = rows(spark, [("A", t, t + dt.timedelta(minutes=1)), ("A", t, t + dt.timedelta(minutes=1)),
                      ("A", t + dt.timedelta(minutes=1), t + dt.timedelta(minutes=2)),
                      ("A", t + dt.timedelta(minutes=5), t + dt.timedelta(minutes=4))],
              "g string, lo timestamp, hi timestamp")
    bad = C.check_disjoint_ranges(df, "lo", "hi", ["g"]).collect()
    assert sorted((r["lo"], r["hi"]) for r in bad) == [(t, t + dt.timedelta(minutes=1)),
                                                       (t + dt.timedelta(minutes=5), t + dt.timedelta(minutes=4))]


def test_forbidden_not_constant_blank_references(spark):
    df = rows(spark, [("UP",), ("up",), ("FLAT",), (None,), ("up",)], "v string")
    assert sorted(r["value"] for r in C.check_forbidden_values(df, "v", ["", "FLAT", "up"]).collect()) == ["FLAT", "up"]
    prices = rows(spark, [("A", 1.0), ("A", 1.0), ("A", None), ("B", 1.0), ("B", 2.0), ("C", None)], "s string, p double")
    assert [(r["s"], r["p"], r["rows"]) for r in C.check_not_constant(prices, "p", ["s"]).collect()] == [("A", 1.0, 3)]
    text = rows(spark, [(1, ""), (2, "  "), (3, " "), (4, None), (5, "x")], "id int, t string")
    assert sorted(r["id"] for r in C.check_not_empty_string(text, "t").collect()) == [1, 2]
    kids = rows(spark, [(1, 10), (2, 11), (3, 11), (4, None)], "id int, ref int")
    parents = rows(spark, [(10,)], "id int")
    assert sorted(r["id"] for r in C.check_references(kids, "ref", parents, "id").collect()) == [2, 3]


def test_null_share_recency_unique(spark):
    df = rows(spark, [("A", 1), ("A", None), ("B", 1)], "s string, v int")
    assert [(r["s"], r["share"]) for r in C.check_not_null_share(df, "v", 0.99, 1, ["s"]).collect()] == [("A", 0.5)]
    t = dt.datetime(2026, 11, 29)
    ev = rows(spark, [("A", t), ("B", t + dt.timedelta(days=1))], "s string, t timestamp")
    got = C.check_recency(ev, "t", F.lit(t + dt.timedelta(hours=12)), ["s"]).collect()
    assert [r["s"] for r in got] == ["A"]
    keys = rows(spark, [("A", 1), ("A", 1), ("A", 2)], "a string, b int")
    assert [(r["a"], r["b"], r["n"]) for r in C.check_unique_combination(keys, ["a", "b"]).collect()] == [("A", 1, 2)]


def test_sequential_gaps_and_repeats(spark):
    offs = [0, 1, 2, 5, 6, 6, 6, 9]
    df = rows(spark, [("t", 0, o) for o in offs] + [("t", 1, 3), ("t", 1, 4)], "topic string, p int, offset long")
    got = sorted((r["p"], r["offset"], r["previous_offset"]) for r in C.check_sequential(df, "offset", ["topic", "p"]).collect())
    assert got == [(0, 5, 2), (0, 6, 6), (0, 6, 6), (0, 9, 6)]


def brute_sequence(values):
    out, prev = [], None
    for v in sorted(values):
        if prev is not None and v != prev + 1:
            out.append((v, prev))
        prev = v
    return sorted(out)


def test_sequential_matches_ordered_scan(spark):
    import random
    rng = random.Random(3)
    values = [v for v in range(300) if rng.random() > 0.1] + [rng.randrange(300) for _ in range(15)]
    df = rows(spark, [("t", 0, v) for v in values], "topic string, p int, offset long")
    got = sorted((r["offset"], r["previous_offset"]) for r in C.check_sequential(df, "offset", ["topic", "p"]).collect())
    assert got == brute_sequence(values)


def brute_overlaps(rows, zero_length):
    """Ordered scan of (group, lo, hi) rows: a row fails when inverted, empty (unless allowed) or ending after the next start."""
    out = []
    groups = {}
    for g, lo, hi in rows:
        groups.setdefault(g, []).append((lo, hi))
    for g, spans in groups.items():
        spans.sort()
        for k, (lo, hi) in enumerate(spans):
            nxt = spans[k + 1][0] if k + 1 < len(spans) else None
            if lo > hi or (lo == hi and not zero_length) or (nxt is not None and hi > nxt):
                out.append((g, lo, hi))
    return sorted(out)


def test_disjoint_ranges_with_many_copies_matches_scan(spark):
    import random
    rng = random.Random(11)
    rows = []
    for g in ("A", "B"):
        for k in range(60):
            lo = k * 10 + rng.choice([0, 0, 5])
            hi = lo + rng.choice([10, 10, 12, 0, -1])
            rows += [(g, lo, hi)] * rng.choice([1, 1, 1, 3])
    df = spark.createDataFrame(rows, "g string, lo int, hi int")
    for zero_length in (True, False):
        got = sorted(tuple(r) for r in C.check_disjoint_ranges(df, "lo", "hi", ["g"], zero_length=zero_length).collect())
        assert got == brute_overlaps(rows, zero_length)


def test_explode_copies(spark):
    df = spark.createDataFrame([("a", 5), ("b", 0), ("c", 250)], "k string, n long")
    got = {r["k"]: r["count"] for r in C.explode_copies(df, "n", chunk=100).groupBy("k").count().collect()}
    assert got == {"a": 5, "c": 250}


def test_not_null_share_bounds(spark):
    rows = [(i, i if i < 5 else None, i if i < 9 else None) for i in range(10)]
    df = spark.createDataFrame(rows, "id int, point_5 int, point_9 int")
    assert C.check_not_null_share(df, "point_5", 0.5, 0.5).isEmpty()
    assert C.check_not_null_share(df, "point_9", 0.9, 0.9).isEmpty()
    assert C.check_not_null_share(df, "point_5", 0.51).count() == 1
    assert C.check_not_null_share(df, "point_9", 0.0, 0.89).count() == 1


def test_sequential_dates_and_times(spark):
    import datetime as dt
    days = [dt.date(2026, 1, d) for d in (1, 2, 3, 5, 6)]
    df = spark.createDataFrame([("A", d) for d in days], "g string, d date")
    got = [(r["d"], r["previous_d"]) for r in C.check_sequential(df, "d", ["g"]).collect()]
    assert got == [(dt.date(2026, 1, 5), dt.date(2026, 1, 3))]
    t0 = dt.datetime(2026, 1, 1, 10, 0)
    times = [t0, t0 + dt.timedelta(hours=1), t0 + dt.timedelta(hours=3), t0 + dt.timedelta(hours=3, minutes=30)]
    tf = spark.createDataFrame([("A", t) for t in times], "g string, t timestamp")
    got = sorted((r["t"], r["previous_t"]) for r in C.check_sequential(tf, "t", ["g"], unit="hour").collect())
    assert got == [(t0 + dt.timedelta(hours=3), t0 + dt.timedelta(hours=1)),
                   (t0 + dt.timedelta(hours=3, minutes=30), t0 + dt.timedelta(hours=3))]


def test_null_and_zero_length_ranges_are_reported(spark):
    rows = [("a", 1, 2), ("a", 3, None), ("b", None, 4), ("c", 5, 5), ("c", 5, 6), (None, 9, 8)]
    df = spark.createDataFrame(rows, "k string, lo int, hi int")
    found = {tuple(r) for r in C.check_disjoint_ranges(df, "lo", "hi", ["k"]).collect()}
    assert found == {("a", 3, None), ("b", None, 4), ("c", 5, 5), (None, 9, 8)}
    allowed = {tuple(r) for r in C.check_disjoint_ranges(df, "lo", "hi", ["k"], zero_length=True).collect()}
    assert allowed == found - {("c", 5, 5)}
