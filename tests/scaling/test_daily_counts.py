"""Test that streaming daily counts avoid per-row state store reads and writes."""

from datetime import date

from filmlake.streaming.ratings import DailyFilmRatings
from tests.support import rows_of, source_rows


def test_deduplicates_across_batches_without_state_store(spark, tmp_path):
    batches = [
        [
            (1, 7, "4.0", "90000"),
            (1, 7, "4", "90000"),
            (None, 7, "1.0", "90000"),
            (1, 8, "2.0", "90000"),
        ],
        [(1, 7, "n/a", "90000")],
        [
            (1, 7, "4.00", "090000"),
            (None, 7, "1.0", "90000"),
            (2, 7, "4.0", "90001"),
            (3, 7, "5.0", "10"),
        ],
        [(2, 7, "4.0", "90001")],
    ]
    for rows in batches:
        source_rows(spark, "site_ratings", rows).write.parquet(
            f"{tmp_path}/inbox/site_ratings", mode="append"
        )
        job = DailyFilmRatings(spark, f"{tmp_path}/job")
        query = job.start(f"{tmp_path}/inbox")
        query.awaitTermination()
        assert not query.lastProgress.stateOperators
    first_day = date(1970, 1, 1)
    second_day = date(1970, 1, 2)
    assert rows_of(job.result()) == [
        (7, first_day, 1, 5.0),
        (7, second_day, 3, 3.0),
        (8, second_day, 1, 2.0),
    ]
