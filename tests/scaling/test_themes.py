"""Test how much data topic modelling collects to the driver."""

from pyspark.sql import functions as F

from filmlake.learning.topics import infer_film_topics


def test_only_best_model_is_collected_to_driver(spark, monkeypatch):
    num_tags = 2_000
    num_topics = 6
    collected_tables = []
    tag_events = spark.range(3 * num_tags).select(
        "id", F.col("id") % 50, F.concat(F.lit("tag "), F.col("id") % num_tags)
    )
    original_to_arrow = type(tag_events).toArrow

    def to_arrow_spy(df):
        collected_tables.append(table := original_to_arrow(df))
        return table

    monkeypatch.setattr(type(tag_events), "toArrow", to_arrow_spy)
    assert (
        infer_film_topics(
            tag_events.toDF("userid", "movieid", "tag"), num_topics
        ).count()
        == 50 * num_topics
    )
    assert (
        sum(table.nbytes for table in collected_tables) < 2 * num_tags * num_topics * 8
    )
