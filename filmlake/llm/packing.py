"""Best-fit bin packing of token pieces into training sequences, planned from a length histogram.

The planner uses only the piece count per length, so the plan size depends only on the sequence
length. Each piece is then assigned to a slot by its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmlake.llm.numbering import rank_by_key_hash, flatten_row_struct
from filmlake.operators.relational import create_literal_df
from filmlake.workspace import staged


class SlotAllocation(NamedTuple):
    """Slots for equal-length ``pieces`` starting at ``first_rank``, with ``per_sequence`` in each consecutive sequence."""

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    first_offset: int


class _OpenSequences(NamedTuple):
    """A run of consecutive sequences with the same layout and remaining capacity."""

    room: int
    first: int
    number: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotAllocation]:
    """Run best-fit decreasing on a length histogram, matching per-piece packing in one step per run of sequences.

    The best-fit sequence remains the best fit until no more pieces of that length fit, so sequences with the
    same remaining capacity receive the same number of pieces. Each length adds at most three runs.
    """
    if not all(length is not None and 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    plan = []
    runs = [_OpenSequences(capacity, 0, sum(histogram.values()))]
    for length in sorted(histogram, reverse=True):
        num_assigned = 0
        while num_remaining := histogram[length] - num_assigned:
            run = runs.pop(bisect_left(runs, (length,)))
            per_sequence = min(run.room // length, num_remaining)
            num_sequences = min(run.number, num_remaining // per_sequence)
            plan.append(
                SlotAllocation(
                    length,
                    num_assigned,
                    num_sequences * per_sequence,
                    run.first,
                    per_sequence,
                    capacity - run.room,
                )
            )
            num_assigned += num_sequences * per_sequence
            if run.room > per_sequence * length:
                insort(
                    runs,
                    _OpenSequences(
                        run.room - per_sequence * length, run.first, num_sequences
                    ),
                )
            if run.number > num_sequences:
                insort(
                    runs,
                    _OpenSequences(
                        run.room, run.first + num_sequences, run.number - num_sequences
                    ),
                )
    return plan


def pack_pieces(
    pieces_df: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Pack pieces by ``length``, adding a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    Each sequence holds at most ``capacity`` tokens and pieces are never split. Input columns are preserved,
    except those replaced by the two new ones. Equal-length pieces are ranked by key hash, so the result is
    deterministic. Null keys and duplicate rows are packed normally, and empty input produces empty output.
    Raises ``ValueError`` if a length is null or outside the range 1 to ``capacity``.
    """
    pieces_df = staged(pieces_df, "pieces")
    # Safe to collect: the histogram has at most one row per valid length, plus one for all invalid lengths.
    length = F.when(F.col("length").between(1, capacity), F.col("length").cast("long"))
    plan = plan_slots(dict(pieces_df.groupBy(length).count().collect()), capacity)
    slots_df = create_literal_df(
        pieces_df.sparkSession,
        plan,
        ", ".join(f"{name} long" for name in SlotAllocation._fields),
    )

    slot_index = F.col("rank") - F.col("first_rank")
    join_condition = (
        (F.col("group") == F.col("length"))
        & (slot_index >= 0)
        & (slot_index < F.col("pieces"))
    )
    assigned_df = rank_by_key_hash(
        pieces_df, keys, length, ranges_per_partition=2
    ).join(F.broadcast(slots_df), join_condition)
    sequence_id = F.col("first_sequence") + F.expr(
        "(rank - first_rank) div per_sequence"
    )
    offset = F.col("first_offset") + slot_index % F.col("per_sequence") * F.col(
        "length"
    )
    return flatten_row_struct(
        assigned_df, {"sequence_id": sequence_id, "offset": offset}
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    The offsets mark attention mask boundaries. The number of pieces in a sequence is bounded by its token count.
    """
    pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    columns = [
        token_ids.alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
    ]
    return packed_df.groupBy("sequence_id").agg(pieces).select("sequence_id", *columns)
