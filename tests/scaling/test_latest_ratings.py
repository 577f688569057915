"""Test that rating log partitions stay bounded when selecting the latest ratings."""

from pyspark.sql import functions as F

from filmlake.model.queries import current_ratings
from tests.support import final_plan


def test_ratings_aggregated_per_task_are_bounded(spark, tmp_path, monkeypatch):
    ratings = spark.range(6_000, numPartitions=1).select(
        "id", F.lit(7).cast("bigint"), F.lit("4.0"), F.lit("100")
    )
    ratings.toDF("userid", "movieid", "rating", "timestamp").write.parquet(
        f"{tmp_path}/site_ratings.parquet"
    )
    monkeypatch.setattr("filmlake.session.ROWS_PER_TASK", 200, raising=False)
    result = current_ratings(spark, str(tmp_path))
    partition_sizes = [
        size for _, size in result.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6_000 and max(partition_sizes) < 300
    assert "Aggregate" not in final_plan(result).split("Exchange")[-1]
