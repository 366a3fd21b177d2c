from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickplay.llm.salting import salted_join


@pytest.fixture
def unaided(spark):
    """Return a session with automatic broadcast joins and AQE skew handling disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.mark.parametrize("hot_key", [7, None])
def test_distributes_hot_key_across_partitions(unaided, hot_key):
    key = F.when(F.col("id") % 2 == 0, hot_key).otherwise(F.col("id") % 1000)
    left_df = unaided.range(40_000).withColumn("key", key)
    right_df = unaided.range(900).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    key_counts_df = left_df.groupBy("key").agg(F.count("*").alias("rows"))
    salted_df = salted_join(left_df, right_df, ["key"], key_counts_df)
    actual = salted_df.select("*", F.spark_partition_id()).collect()
    expected_df = left_df.join(right_df, "key", "left")
    assert salted_df.columns == expected_df.columns
    assert Counter(row[:-1] for row in actual) == Counter(
        map(tuple, expected_df.collect())
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 5


def test_missing_or_incorrect_key_counts_do_not_affect_result(spark):
    left_df = spark.range(500).withColumn("key", F.col("id") % 3)
    right_df = spark.createDataFrame(
        [(0, "a"), (1, "b"), (9, "c")], "key long, value string"
    )
    expected = Counter(left_df.join(right_df, "key", "left").collect())
    for key_counts in ([], [(1, 10**12), (2, 5000), (9, 5000)]):
        key_counts_df = spark.createDataFrame(key_counts, "key long, rows long")
        assert (
            Counter(salted_join(left_df, right_df, ["key"], key_counts_df).collect())
            == expected
        )
        assert salted_join(left_df.limit(0), right_df, ["key"], key_counts_df).isEmpty()
