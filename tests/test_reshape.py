"""Unions, pivots, dedup, spines and numbering on small tables."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.numeric import haversine_distance, safe_difference, safe_sum
from tidemark.functions.ordering import global_row_number
from tidemark.operators import reshape as R


def test_union_fills_missing_columns_first_type_wins(spark):
    a = spark.createDataFrame([(1, "drew", "3")], "id int, name string, favorite_number string")
    b = spark.createDataFrame([(2, "blue", 7)], "id int, favorite_color string, favorite_number int")
    out = R.union_tables({"a": a, "b": b})
    assert out.columns == ["source_table", "id", "name", "favorite_number", "favorite_color"]
    assert dict(out.dtypes)["favorite_number"] == "string"
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [("a", 1, "drew", "3", None), ("b", 2, None, "7", "blue")]
    only = R.union_tables({"a": a, "b": b}, include=["ID"], source_column=None)
    assert only.columns == ["id"]


def test_union_matching_tables(spark):
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("alpha_scores")
    spark.createDataFrame([(2,)], "x int").createOrReplaceTempView("beta_scores")
    spark.createDataFrame([(3,)], "x int").createOrReplaceTempView("gamma_other")
    assert R.matching_tables(spark, "%_SCORES") == ["alpha_scores", "beta_scores"]
    got = sorted(tuple(r) for r in R.union_matching_tables(spark, "%_scores", exclude="beta%").collect())
    assert got == [("alpha_scores", 1)]


def test_deduplicate_keeps_first_in_order(spark):
    rows = [(1, "a", v) for v in (1, 3, 2)] + [(2, "b", None), (2, "b", 4)] + [(None, "n", 1), (None, "n", 2)]
    df = spark.createDataFrame(rows, "user_id int, event string, version int")
    got = sorted(((r["user_id"] or 0), r["version"]) for r in
                 R.deduplicate(df, ["user_id"], [F.col("version").desc_nulls_last()], salt_buckets=3).collect())
    assert got == [(0, 2), (1, 3), (2, 4)]


def test_dedup_bars_keeps_largest_volume(spark, odd):
    from tidemark.plans.reshape import dedup_bars
    from tidemark.sources.tables import read_table
    bars = read_table(spark, odd, "quote_bars")
    out = dedup_bars(spark, odd)
    keys = ["symbol", "bar_interval", "bar_time"]
    assert out.count() == bars.select(*keys).distinct().count()
    best = bars.groupBy(*keys).agg(F.max("volume").alias("mv"))
    joined = out.join(best, keys, "left")
    assert joined.filter(~F.col("volume").eqNullSafe(F.col("mv"))).isEmpty()


def test_pivot_absent_is_zero_and_unpivot_keeps_nulls(spark):
    df = spark.createDataFrame([("S", "red"), ("S", "blue"), ("M", "red")], "size string, color string")
    got = {r["size"]: (r["red"], r["blue"]) for r in R.pivot_values(df, ["size"], "color", ["red", "blue"]).collect()}
    assert got == {"S": (1, 1), "M": (1, 0)}
    wide = spark.createDataFrame([(1, True, None)], "id int, a boolean, b boolean")
    long = sorted((r["field_name"], r["value"]) for r in R.unpivot_columns(wide, ["id"]).collect())
    assert long == [("a", "true"), ("b", None)]


def test_date_spine_excludes_end_and_series(spark):
    spine = R.date_spine(spark, dt.date(2018, 1, 1), dt.date(2018, 1, 10))
    assert spine.count() == 9
    assert [r[0] for r in R.number_series(spark, 3).collect()] == [1, 2, 3]


def test_column_values_and_global_numbering(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("c",), ("a",)], "v string")
    got = [(r["v"], r["rows"], r["position"]) for r in R.column_values(df, "v").orderBy("position").collect()]
    assert got == [("a", 2, 1), ("b", 2, 2), ("c", 1, 3), (None, 1, 4)]
    nums = spark.range(0, 1000).repartition(7).withColumn("k", (F.col("id") * 7919) % 1000)
    numbered = global_row_number(nums, [F.col("k")])
    assert sorted((r["k"], r["position"]) for r in numbered.collect()) == [(k, k + 1) for k in range(1000)]


def test_numbering_has_no_repeats_or_gaps_on_coarse_partition_samples(spark):
    # With few sampled rows two sorts of the same table cut it at different values.
    setting = "spark.sql.execution.rangeExchange.sampleSizePerPartition"
    spark.conf.set(setting, "2")
    try:
        words = spark.range(200_000).select(F.sha2(F.col("id").cast("string"), 256).alias("word"), (F.col("id") % 7).alias("n"))
        numbered = global_row_number(words.repartition(9), [F.col("n"), F.col("word")])
        found = numbered.agg(F.countDistinct("position"), F.min("position"), F.max("position"), F.countDistinct("word")).first()
    finally:
        spark.conf.unset(setting)
    assert tuple(found) == (200_000, 1, 200_000, 200_000)


def test_blank_to_null_and_select_except(spark):
    df = spark.createDataFrame([(1, "", " ", 3)], "id int, a string, b string, c int")
    row = R.blank_to_null(df).first()
    assert (row["a"], row["b"], row["c"]) == (None, " ", 3)
    assert R.select_except(df, ["A", "c"], prefix="x_").columns == ["x_id", "x_b"]


def test_safe_arithmetic_and_distance(spark):
    df = spark.createDataFrame([(1, None, 3), (None, None, None)], "a int, b int, c int")
    rows = df.select(safe_sum("a", "b", "c").alias("s"), safe_difference("a", "b", "c").alias("d")).collect()
    assert [(r["s"], r["d"]) for r in rows] == [(4, -2), (0, 0)]
    geo = spark.createDataFrame([(48.864716, 2.349014, 52.379189, 4.899431)], "a double, b double, c double, d double")
    km = geo.select(haversine_distance(F.col("a"), F.col("b"), F.col("c"), F.col("d"), "km")).first()[0]
    assert round(km) == 430


def test_column_values_by_value_and_recency_threshold(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,)], "v string")
    got = [(r["v"], r["position"]) for r in R.column_values(df, "v", order_by="value").orderBy("position").collect()]
    assert got == [("a", 1), ("b", 2), (None, 3)]
    from tidemark.operators.checks import recency_threshold
    base = F.lit(dt.datetime(2026, 12, 1)).cast("timestamp")
    row = spark.range(1).select(recency_threshold(base, 2, "week").alias("w"),
                                recency_threshold(base, 3, "hour").alias("h")).first()
    assert row["w"] == dt.datetime(2026, 11, 17) and row["h"] == dt.datetime(2026, 11, 30, 21)


def test_append_results_stamps_ids_and_time(spark, tmp_path):
    from tidemark.sources.tables import append_results
    rows = spark.createDataFrame([("A",), ("B",)], "symbol string")
    path = append_results(rows, str(tmp_path), "log", F.lit(dt.datetime(2026, 12, 1)), 100, "generated_at", "m1")
    out = spark.read.parquet(path).collect()
    assert sorted(r["symbol"] for r in out) == ["A", "B"]
    assert len({r["id"] for r in out}) == 2 and min(r["id"] for r in out) >= 100
    assert {r["model"] for r in out} == {"m1"} and {r["generated_at"] for r in out} == {dt.datetime(2026, 12, 1)}


def test_date_spine_weeks_and_months(spark):
    weeks = [r[0] for r in R.date_spine(spark, dt.date(2026, 1, 1), dt.date(2026, 1, 20), "week").collect()]
    assert weeks == [dt.date(2026, 1, 1), dt.date(2026, 1, 8), dt.date(2026, 1, 15)]
    months = [r[0] for r in R.date_spine(spark, dt.date(2026, 1, 15), dt.date(2026, 4, 1), "month").collect()]
    assert months == [dt.date(2026, 1, 15), dt.date(2026, 2, 15), dt.date(2026, 3, 15)]


def test_union_casts_exclude_and_filter(spark):
    a = spark.createDataFrame([(1, "x", 2.5)], "id int, name string, score double")
    b = spark.createDataFrame([(2, "y", 7.0), (3, "z", 1.0)], "id int, name string, score double")
    out = R.union_tables({"a": a, "b": b}, exclude=["NAME"], casts={"score": "int"},
                         where=F.col("score") > 1)
    assert out.columns == ["source_table", "id", "score"] and dict(out.dtypes)["score"] == "int"
    assert sorted(tuple(r) for r in out.collect()) == [("a", 1, 2), ("b", 2, 7)]


def test_width_bucket_and_ratio_edges(spark):
    from tidemark.functions.numeric import safe_ratio, width_bucket_exact
    df = spark.createDataFrame([(0.0, 3.0), (4.999, 0.0), (5.0, None), (10.0, 2.0), (-0.001, 1.0)],
                               "x double, y double")
    rows = df.select(width_bucket_exact(F.col("x").cast("decimal(10,4)"), 0, 10, 2).alias("b"),
                     safe_ratio(F.col("x"), F.col("y")).alias("r")).collect()
    assert [r["b"] for r in rows] == [1, 1, 2, 3, 0]
    assert [r["r"] for r in rows] == [0.0, None, None, 5.0, -0.001]
    miles = spark.range(1).select(haversine_distance(F.lit(0.0), F.lit(0.0), F.lit(0.0), F.lit(1.0)).alias("m")).first()
    assert abs(miles["m"] - 69.13) < 0.1


def test_database_search_ignores_temporary_views(spark):
    import pytest
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("gamma_scores")
    with pytest.raises(ValueError):
        R.union_matching_tables(spark, "%_scores", database_pattern="def%")


def test_date_spine_hours_quarters_and_years(spark):
    hours = R.date_spine(spark, dt.datetime(2026, 1, 1, 22), dt.datetime(2026, 1, 2, 1), "hour").collect()
    assert [r[0].hour for r in hours] == [22, 23, 0]
    quarters = R.date_spine(spark, dt.date(2026, 1, 1), dt.date(2026, 10, 1), "quarter").collect()
    assert [r[0].month for r in quarters] == [1, 4, 7]
    years = R.date_spine(spark, dt.date(2024, 1, 1), dt.date(2026, 1, 2), "year").collect()
    assert [r[0].year for r in years] == [2024, 2025, 2026]


def test_pivot_with_comparison_and_distinct_values(spark):
    import operator
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("a", 3, "y"), ("b", 1, "z")], "k string, n int, who string")
    out = R.pivot_values(df, ["k"], "n", [2, 3], agg="count", then=F.col("who"), otherwise=None, prefix="from_",
                         compare=operator.ge, distinct=True)
    assert sorted(tuple(r) for r in out.collect()) == [("a", 2, 1), ("b", 0, 0)]


def test_every_stored_table_can_match(spark, odd):
    from tidemark.plans.reshape import stored_tables
    assert {"pages", "labels", "headline_scores"} <= set(stored_tables(spark, odd))
