"""Exchange clustering (Kneser and Ney, 1993) for the class bigram model of Brown et al. (1992).

Each unit moves to the class that most increases the corpus likelihood. In each pass, tasks compute
the best move for all their units at once, following Uszkoreit and Brants (2008). Moves that help
individually can hurt when combined, so if the likelihood does not improve, the pass retries with
every third move, repeating down to the single best move. Only the class assignments and the class
bigram counts are sent to the tasks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, collect_list, inline, struct

from quotelake.llm.batches import Batches
from quotelake.llm.tallies import aggregate_partition_counts
from quotelake.workspace import materialize

# Unit 0 and class 0 are reserved for the end-of-text token.
BOUNDARY = 0
_MIN_GAIN = 1e-6
# A pass that discards most of its moves gains little, so one pass cannot establish convergence.
_PASSES_AVERAGED = 3


def cluster_units(
    bigrams: DataFrame, n_units: int, n_classes: int, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster units and return their class assignments and the class bigram counts.

    ``bigrams`` has a ``count`` for each distinct (``first``, ``second``) unit pair. Stops when no
    move improves the likelihood or recent passes gain under ``tolerance`` nats per token on average.
    """
    neighbours = materialize(_group_neighbours(bigrams, n_units))
    classes = np.append(BOUNDARY, 1 + np.arange(n_units - 1) % (n_classes - 1))
    counts = _count_class_bigrams(neighbours, classes, n_classes)
    gains = deque([np.inf], _PASSES_AVERAGED)
    while np.mean(gains) > tolerance and len(
        moves := _find_best_moves(neighbours, classes, counts)
    ):
        while True:
            new_classes = classes.copy()
            new_classes[moves["unit"].to_numpy()] = moves["target"].to_numpy()
            new_counts = _count_class_bigrams(neighbours, new_classes, n_classes)
            gain = log_likelihood(new_counts) - log_likelihood(counts)
            if gain > 0 or len(moves) == 1:
                break
            moves = moves[::3]
        classes, counts = new_classes, new_counts
        gains.append(gain / counts.sum())
    return classes, counts


def log_likelihood(class_bigrams: np.ndarray) -> float:
    """Compute the class-dependent part of the corpus log-likelihood."""
    return _n_log_n(class_bigrams).sum() - 2 * _n_log_n(class_bigrams.sum(axis=1)).sum()


def compute_move_gains(
    class_bigrams: np.ndarray,
    current: int,
    n_next: np.ndarray,
    n_prev: np.ndarray,
    n_self: float,
) -> np.ndarray:
    """Compute the :func:`log_likelihood` gain of moving a unit from ``current`` to each class.

    ``n_next`` and ``n_prev`` count its successors and predecessors by class, excluding the unit
    itself. ``n_self`` counts its bigrams with itself.
    """
    remaining = class_bigrams.copy()
    sizes = class_bigrams.sum(axis=1)
    unit_size = n_next.sum() + n_self
    sizes[current] -= unit_size
    remaining[current] -= n_next
    remaining[:, current] -= n_prev
    remaining[current, current] -= n_self

    def n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
        return _n_log_n(counts + increment) - _n_log_n(counts)

    is_successor = n_next > 0
    is_predecessor = n_prev > 0
    diagonal = remaining.diagonal()
    insertion_gains = (
        n_log_n_delta(remaining[:, is_successor], n_next[is_successor]).sum(axis=1)
        + n_log_n_delta(remaining[is_predecessor].T, n_prev[is_predecessor]).sum(axis=1)
        + n_log_n_delta(diagonal + n_next, n_prev + n_self)
        - n_log_n_delta(diagonal, n_prev)
        - 2 * n_log_n_delta(sizes, unit_size)
    )
    return insertion_gains - insertion_gains[current]


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _group_neighbours(bigrams: DataFrame, n_units: int) -> DataFrame:
    """Build one adjacency list row per unit, with predecessor ids offset by ``n_units``."""

    def make_edge(unit_col: str, other_col: str, offset: int) -> Column:
        return struct(
            col(unit_col).alias("unit"), (col(other_col) + offset).alias("other")
        )

    edge_pair = array(
        make_edge("first", "second", 0), make_edge("second", "first", n_units)
    )
    edges = bigrams.select(inline(edge_pair), "count").repartition("unit")
    adjacency = edges.groupBy("unit").agg(
        collect_list(struct("other", "count")).alias("all")
    )
    return adjacency.select("unit", "all.other", "all.count")


def _iter_neighbour_counts(
    batches: Batches, classes: np.ndarray, n_classes: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray, int]]:
    """Yield ``(unit, n_next, n_prev, n_self)``, with counts as in :func:`compute_move_gains`."""
    bins = np.concatenate([classes, classes + n_classes])
    for batch in batches:
        for unit, neighbours, counts in zip(
            batch["unit"].to_pylist(), batch["other"], batch["count"]
        ):
            neighbours = neighbours.values.to_numpy()
            counts = counts.values.to_numpy()
            class_counts = np.bincount(bins[neighbours], counts, 2 * n_classes).reshape(
                2, -1
            )
            n_self = counts[neighbours == unit].sum()
            class_counts[:, classes[unit]] -= n_self
            yield unit, *class_counts, n_self


def _count_class_bigrams(
    neighbours: DataFrame, classes: np.ndarray, n_classes: int
) -> np.ndarray:
    def accumulate_counts(batches: Batches, class_bigrams: np.ndarray) -> None:
        for unit, n_next, _, n_self in _iter_neighbour_counts(
            batches, classes, n_classes
        ):
            class_bigrams[classes[unit]] += n_next
            class_bigrams[classes[unit], classes[unit]] += n_self

    return aggregate_partition_counts(
        neighbours, accumulate_counts, (n_classes, n_classes)
    )


def _find_best_moves(
    neighbours: DataFrame, classes: np.ndarray, class_bigrams: np.ndarray
) -> pa.Table:
    """Return the best move per ``unit`` where it improves the likelihood, by descending ``gain``."""

    def propose_moves(batches: Batches) -> Batches:
        moves = []
        for unit, *neighbour_counts in _iter_neighbour_counts(
            batches, classes, len(class_bigrams)
        ):
            gains = compute_move_gains(class_bigrams, classes[unit], *neighbour_counts)
            target = 1 + int(gains[1:].argmax())
            if unit != BOUNDARY and gains[target] > _MIN_GAIN:
                moves.append({"unit": unit, "target": target, "gain": gains[target]})
        if moves:
            yield pa.RecordBatch.from_pylist(moves)

    moves = neighbours.mapInArrow(
        propose_moves, "unit long, target long, gain double"
    ).toArrow()
    return moves.sort_by([("gain", "descending"), ("unit", "ascending")])
