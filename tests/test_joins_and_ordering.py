from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from staycast.operators.joins import lookup_join
from staycast.operators.ordering import add_row_numbers, add_running_totals
from tests.builders import get_executed_plan


@pytest.fixture
def many_blocks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_lookup_join_to_aggregate_splits_skewed_partition(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    df = spark.range(30_000, numPartitions=8).select(
        skewed_key.alias("key"), F.sha1(F.col("id").cast("string")).alias("payload")
    )
    counts_df = df.groupBy("key").agg(F.count("payload").alias("size"))
    joined_df = lookup_join(df, counts_df, ["key"])
    assert "skew=true" in get_executed_plan(joined_df)
    assert joined_df.filter("size = 10000").count() == 10_000


def test_row_numbers_are_consecutive_across_partitions(spark, many_blocks):
    df = spark.range(1000).withColumn("group", F.col("id") % 3)
    numbered_rows = add_row_numbers(df, [F.desc("group"), "id"], "position").collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.group, row.id))
    assert [row.position for row in sorted_rows] == list(range(1000))


def test_running_totals_reset_per_group_across_partitions(spark, many_blocks):
    df = spark.range(1000).select(
        "id",
        (F.col("id") % 10 > 6).cast("int").alias("group"),
        (F.col("id") % 7).alias("amount"),
    )
    result = add_running_totals(
        df, ["amount"], [-F.col("id")], within=["group"]
    ).collect()
    assert len(result) == 1000
    for group in (0, 1):
        group_rows = sorted((row for row in result if row.group == group), reverse=True)
        expected = list(accumulate(row.amount for row in group_rows))
        assert [row.running_amount for row in group_rows] == expected
        assert {row.total_amount for row in group_rows} == {expected[-1]}


def test_row_numbers_and_running_totals_handle_empty_input(spark):
    empty_df = spark.range(5).filter("id < 0")
    assert add_row_numbers(empty_df, ["id"], "position").collect() == []
    assert add_running_totals(empty_df, ["id"], ["id"]).collect() == []
