"""Distributed numbering and running totals equal their single-task definitions."""

from pyspark.sql import Window, functions as F

from dnslens.operators.ordering import number_rows, running_totals


def test_number_rows_matches_row_number(spark):
    df = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") % 97).alias("count"), F.format_string("k%05d", F.col("id")).alias("key"))
    got = number_rows(df.repartition(5), [F.desc("count"), F.asc("key")], "rank")
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("count"), F.asc("key"))))
    assert sorted(map(tuple, got.select("rank", "key", "count").collect())) == \
        sorted(map(tuple, want.select("rank", "key", "count").collect()))


def test_running_totals_across_blocks(spark):
    df = spark.range(-50, 1000, numPartitions=3).select(F.col("id").alias("idx"), F.pmod(F.col("id"), F.lit(3)).alias("v"))
    got = {r.idx: r.v_cum for r in running_totals(df, "idx", ["v"], block=64).collect()}
    total, want = 0, {}
    for i in range(-50, 1000):
        total += i % 3
        want[i] = total
    assert got == want
