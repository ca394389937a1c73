"""Bin packing of document pieces into as few training sequences as possible.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999): find the combination of remaining pieces
that best fills a sequence, remove it, and repeat. Only piece lengths matter, and there are at most
``capacity`` distinct lengths. The plan for the whole corpus is therefore computed from its length
histogram, and Spark then assigns the actual pieces to the planned slots.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.llm.tasks import OutputSchema
from claimloom.operators.ranking import rank_rows
from claimloom.sources.scratch import materialize

# Each entry is a packing pattern (piece count per length) and the number of sequences that use it.
Plan = list[tuple[Counter[int], int]]


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and ``offset``, with no gaps between pieces.

    ``pieces`` must be unique on (``doc_id``, ``piece``) and have a ``length`` from 1 to
    ``capacity``, as returned by ``token_pieces``. Existing ``sequence_id`` and ``offset`` columns
    are replaced, and other columns are preserved. Pieces of equal length are assigned in ``doc_id``
    and ``piece`` order, so the result does not depend on partitioning. Empty input returns no rows.
    """
    pieces = materialize(
        pieces.drop("sequence_id", "offset"), "pieces", compression="zstd"
    )
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")
    output = OutputSchema(
        "length long, low long, high long, copies long, sequence long, place long"
    )
    columns = (
        np.array(list(_slots(plan_sequences(histogram, capacity))), np.int64)
        .reshape(-1, 6)
        .T
    )
    slots = pieces.sparkSession.createDataFrame(output.table(*columns), output.schema)
    assignments = (
        rank_rows(
            pieces.select("doc_id", "piece", "length"), ["length"], ["doc_id", "piece"]
        )
        # Safe to broadcast: each pattern nearly exhausts a length, so patterns < 3 * capacity.
        .join(F.broadcast(slots), "length")
        .filter("position BETWEEN low AND high")
        .selectExpr(
            "doc_id",
            "piece",
            "sequence + (position - low) DIV copies AS sequence_id",
            "place + (position - low) % copies * length AS offset",
        )
    )
    return pieces.join(assignments, ["doc_id", "piece"])


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``doc_ids`` and piece ``lengths``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.token_ids, X'', (ids, more) -> concat(ids, more)) AS token_ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> Plan:
    """Build a packing plan from a histogram of piece lengths.

    Greedily choosing exact fits can leave long pieces that cannot be combined with anything. If the
    plan exceeds the lower bound, also try the variant of Fleszar and Hindi (2002), which seeds each
    sequence with the longest remaining piece.
    """

    def count_sequences(plan: Plan) -> int:
        return sum(num_sequences for _, num_sequences in plan)

    total_tokens = sum(length * count for length, count in histogram.items())
    plan = _plan_minimum_slack(histogram, capacity, longest_first=False)
    if count_sequences(plan) == -(-total_tokens // capacity):
        return plan
    return min(
        plan,
        _plan_minimum_slack(histogram, capacity, longest_first=True),
        key=count_sequences,
    )


def _plan_minimum_slack(
    histogram: Mapping[int, int], capacity: int, longest_first: bool
) -> Plan:
    remaining = Counter(histogram)
    lengths = sorted(histogram)
    plan = []
    while lengths:
        seed = Counter(lengths[-1:] if longest_first else [])
        remaining.subtract(seed)
        pattern = seed + solve_subset_sum(lengths, remaining, capacity - sum(seed))
        remaining.update(seed)
        # Removing pieces cannot create a better pattern, so repeat this one as often as possible.
        num_sequences = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * num_sequences
            if not remaining[length]:
                lengths.remove(length)
        plan.append((pattern, num_sequences))
    return plan


def solve_subset_sum(
    lengths: list[int], counts: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Select the pieces with the largest total length that fits within ``capacity``.

    ``lengths`` must be sorted, and ``counts`` gives the number of pieces available per length.

    Solves subset sum with a bitset, where bit ``n`` is set if some subset sums to ``n``. Long
    pieces are tried first and the search stops at an exact fit, saving short pieces for later gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        for _ in range(min(counts[length], capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        if not (prev_reachable >> total) & 1:
            selected[length] += 1
            total -= length
    return selected


def _slots(plan: Plan) -> Iterator[tuple[int, ...]]:
    """Yield the range of piece ranks and their placement for each length in each pattern."""
    assigned, sequence_id = Counter(), 0
    for pattern, num_sequences in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            first_rank = assigned[length] + 1
            assigned[length] += count * num_sequences
            yield length, first_rank, assigned[length], count, sequence_id, offset
            offset += length * count
        sequence_id += num_sequences
