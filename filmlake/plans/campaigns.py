"""Purge throwaway accounts involved in rating bursts from the rating archive and the blended ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.analysis.activity import detect_rating_bursts
from filmlake.functions.times import utc_day
from filmlake.model.actions import valid_ratings
from filmlake.operators.relational import broadcast_if_small
from filmlake.plans.rating_archive import RatingArchive
from filmlake.plans.rating_ledger import RatingLedger
from filmlake.workspace import release_staged, staged


def find_campaign_accounts(site_ratings: DataFrame) -> DataFrame:
    """Return each ``userid`` whose valid ratings are all for one film, with at least one on a burst day."""
    ratings = valid_ratings(site_ratings).withColumn("day", utc_day("rated_at"))
    bursts = broadcast_if_small(
        detect_rating_bursts(ratings).select(
            "movieid", "day", F.lit(True).alias("in_flood")
        )
    )
    is_suspect = (F.min("movieid") == F.max("movieid")) & F.bool_or("in_flood")
    accounts = (
        ratings.join(bursts, ["movieid", "day"], "left")
        .groupBy("userid")
        .agg(is_suspect.alias("suspect"))
    )
    return accounts.filter("suspect").select("userid")


def purge_accounts(
    accounts: DataFrame, archive: RatingArchive, ledger: RatingLedger
) -> None:
    """Delete the accounts' rows from the archive and recompute the affected films in the ledger.

    The archive and ledger must contain the same ratings. The ledger is recomputed first, from the remaining
    rows, so an interrupted run is safe to retry. Once the rows are deleted, rerunning is a no-op.
    """
    archive.finish_stopped_rewrite()
    accounts = staged(accounts, "accounts")
    ratings = archive.read()
    accounts_to_purge = broadcast_if_small(accounts)
    affected_ids = staged(
        ratings.join(accounts_to_purge, "userid", "left_semi")
        .select("movieid")
        .distinct(),
        "films",
    )
    if not affected_ids.isEmpty():
        remaining_ratings = ratings.join(
            broadcast_if_small(affected_ids), "movieid", "left_semi"
        ).join(accounts_to_purge, "userid", "left_anti")
        ledger.restate(affected_ids, remaining_ratings)
        archive.delete_accounts(accounts)
    release_staged(accounts, affected_ids)
