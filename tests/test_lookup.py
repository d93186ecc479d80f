import pytest
from pyspark.sql import functions as F

from adweir.operators.lookup import join_lookup
from adweir.session import default_settings


@pytest.mark.parametrize(
    "columns", [("key", "id"), ("key",)], ids=["distinct", "identical"]
)
def test_hot_key_rows_are_joined_across_multiple_tasks(spark, no_broadcasts, columns):
    skewed_df = (
        spark.range(6_400, numPartitions=32)
        .withColumn("key", F.col("id") < 0)
        .select(*columns)
    )
    lookup_df = spark.range(2).selectExpr("id = 1 key", "id + 1 value")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with default_settings(spark, settings):
        joined_df = join_lookup(skewed_df, lookup_df, ["key"]).withColumn(
            "task", F.spark_partition_id()
        )
        task_totals = [
            total for _, total in joined_df.groupBy("task").sum("value").collect()
        ]
    assert sum(task_totals) == 6_400 and len(task_totals) > 1
