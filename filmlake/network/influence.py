"""Compute PageRank centrality for people connected through shared titles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.network.credits import build_credit_edges
from filmlake.operators.adjacency import both_directions
from filmlake.workspace import checkpointed

ITERATIONS_PER_CHECKPOINT = 2


def influence(
    title_principals: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each person's number of ``titles`` and PageRank ``influence``. Scores sum to the number of people.

    All scores start at 1. Each iteration splits a person's score evenly among their titles, then splits each
    title's total evenly among its people. The new score is ``1 - damping`` plus ``damping`` times the sum of
    incoming contributions.
    """
    person_contribution = (F.col("influence") / F.col("titles")).alias("share")
    title_contribution = (F.col("takings") / F.col("people")).alias("share")
    updated_score = (1 - damping + damping * F.col("takings")).alias("influence")
    edges = build_credit_edges(title_principals)
    scores = edges.groupBy("nconst").agg(
        F.count("*").alias("titles"), F.lit(1.0).alias("influence")
    )
    with both_directions(edges, "nconst", "tconst") as (by_person, by_title):
        for remaining in reversed(range(iterations)):
            # Shuffle one value per edge, directly to the partition that holds the destination node's edges.
            messages_to_titles = by_person.attach(
                scores.select("nconst", person_contribution)
            )
            title_totals = by_title.sum_wide(
                messages_to_titles, {"people": F.lit(1), "takings": F.col("share")}
            )
            messages_to_people = by_title.attach(
                title_totals.select("tconst", title_contribution)
            )
            person_totals = by_person.sum_wide(
                messages_to_people, {"titles": F.lit(1), "takings": F.col("share")}
            )
            scores = person_totals.select("nconst", "titles", updated_score)
            if remaining % ITERATIONS_PER_CHECKPOINT == 0:
                scores = checkpointed(scores)
    return scores
