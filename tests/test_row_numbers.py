"""Row numbers within groups equal a window's row numbers, also for a group that
holds most rows and spans many tasks, and for a null group key."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stationlake.operators import series
from stationlake.operators.series import row_number_in_groups


def test_hot_group_numbered_like_a_window(spark, monkeypatch):
    monkeypatch.setattr(series, "GROUP_ROWS", 5000)  # the hot group has 14,000 rows
    ids = spark.range(0, 20_000, numPartitions=6)
    group = (F.when(F.col("id") % 10 < 7, F.lit("hot"))
             .when(F.col("id") % 10 == 7, F.lit(None))
             .otherwise(F.concat(F.lit("s"), (F.col("id") % 13).cast("string"))))
    # Repeated order values (id % 5000) give exact copies within a group.
    df = ids.select(group.alias("g"), F.lit(5).alias("t"), (F.col("id") % 5000).alias("k"))
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    # Keep the range partitions apart so the hot group really spans several tasks.
    spark.conf.set(key, "false")
    try:
        got = row_number_in_groups(df, ("g", "t"), ("k",), "n")
        spans = (df.repartitionByRange("g", "t", "k").where(F.col("g") == "hot")
                 .select(F.spark_partition_id()).distinct().count())
        got_rows = sorted(got.collect(), key=repr)
    finally:
        spark.conf.set(key, previous)
    assert spans > 1
    want = df.withColumn(
        "n", F.row_number().over(Window.partitionBy("g", "t").orderBy("k")) - 1)
    assert got_rows == sorted(want.collect(), key=repr)
    assert len(got_rows) == 20_000


def test_cached_rows_with_a_column_more_lose_nothing(spark):
    # More rows than range sampling reads, so that other boundaries could come out each time.
    df = spark.range(0, 300_000, numPartitions=4).select((F.col("id") % 3).alias("g"), F.rand(7).alias("k"), F.uuid().alias("more")).cache()
    got = row_number_in_groups(df, ("g",), ("k",), "n")
    want = df.select("more", (F.row_number().over(Window.partitionBy("g").orderBy("k")) - 1).alias("want"))
    assert got.count() == 300_000
    assert got.join(want, "more").where("n <> want").isEmpty()
    df.unpersist()


@pytest.mark.parametrize("limit", [0, 40, 1000, series.GROUP_ROWS])
def test_small_and_large_groups_are_numbered_alike(spark, monkeypatch, limit):
    monkeypatch.setattr(series, "GROUP_ROWS", limit)
    # Groups of 1 to 90 rows and a group without a name; every order value comes twice or is null.
    df = spark.sql("SELECT nullif(floor(sqrt(id)), 44) AS g, 5 AS t, nullif(id div 2, 1000) AS k, id FROM range(2100)")
    df = df.unionByName(df.where("g = 43").withColumn("id", F.col("id") + 5000))
    got = row_number_in_groups(df, ("g", "t"), ("k",), "n")
    assert got.columns == [*df.columns, "n"] and dict(got.dtypes)["n"] == "bigint"
    assert sorted(r.id for r in got.collect()) == sorted(r.id for r in df.collect())
    want = df.withColumn("n", F.row_number().over(Window.partitionBy("g", "t").orderBy("k")) - 1)
    assert sorted(got.drop("id").collect(), key=repr) == sorted(want.drop("id").collect(), key=repr)


def test_small_groups_are_numbered_in_one_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("g"), F.col("id").alias("k"))
    plan = row_number_in_groups(df, ("g",), ("k",), "n")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
