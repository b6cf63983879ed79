"""Test the scalability properties that are visible in query plans."""

import re

import pytest
from pyspark.sql import functions as F

from millpond.operators.latest import keep_latest
from millpond.operators.running import running_count, with_running_aggregates
from millpond.operators.skew import MAX_GROUP_ROWS_SETTING, join_lookup
from millpond.queries.catalog import QUERIES
from millpond.session import scoped_conf

DISABLE_SMALL_DATA_OPTIMIZATIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.collect()
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which 90% of rows have key 0."""
    with scoped_conf(spark, DISABLE_SMALL_DATA_OPTIMIZATIONS_CONF):
        key = F.when(F.col("id") % 10 > 0, 0).otherwise(F.col("id") % 997)
        yield spark.range(0, 50_000, numPartitions=8).withColumn("key", key)


def test_lookup_uses_skew_join_between_aggregations(skewed, plan_of):
    counts_df = skewed.groupBy("key").count()
    joined_df = (
        join_lookup(skewed, counts_df, ["key"])
        .groupBy("key")
        .agg(F.max(F.col("id") / F.col("count")))
    )
    assert "skew=true" in plan_of(joined_df)


def test_running_aggregates_distribute_hot_key_across_partitions(spark, skewed):
    with scoped_conf(spark, {MAX_GROUP_ROWS_SETTING: "500"}):
        numbered_df = with_running_aggregates(
            skewed, ["key"], "id", {"number": running_count()}
        )
    partitions = (
        numbered_df.groupBy(F.spark_partition_id())
        .agg(F.count("*").alias("rows"), F.max("number"))
        .collect()
    )
    assert max(partition.rows for partition in partitions) < 0.25 * sum(
        partition.rows for partition in partitions
    )


@pytest.mark.parametrize(("copies", "shuffles"), [(100, 1), (40_000, 2)])
def test_keep_latest_limits_rows_before_shuffle_after_removing_heavy_duplicates(
    spark, plan_of, copies, shuffles
):
    df = (
        spark.range(1000 + copies)
        .select(F.least("id", F.lit(999)).alias("id"))
        .withColumn("key", F.col("id") % 2)
    )
    latest_df = keep_latest(df, ["key"], "id", capacity=2)
    assert sorted(row.id for row in latest_df.collect()) == [996, 997, 998, 999]
    plan = plan_of(latest_df)
    assert (
        "2, Partial" in plan
        and len(re.findall(r"\) ShuffleQueryStage", plan)) == shuffles
    )


@pytest.mark.parametrize(
    "name",
    [
        "first_seen_with_expiry",
        "delivery_reconciliation",
        "latency_audit",
        "source_continuity",
    ],
)
def test_offset_and_time_reports_prune_payload_and_avoid_python_udfs(
    spark, data_root, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, f"{data_root}/sf0.001"))
    scans = re.findall(r"ReadSchema: .*", plan)
    assert scans and not any("payload" in scan for scan in scans)
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


def test_retention_chain_filters_payloads_with_broadcast_join(
    spark, data_root, plan_of
):
    plan = plan_of(QUERIES["retention_chain"](spark, f"{data_root}/sf0.001"))
    assert "BroadcastHashJoin" in plan and not re.search("SortMergeJoin|Window", plan)
