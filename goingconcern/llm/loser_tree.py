"""A k-way merge using a loser (tournament) tree, with one comparison per level for each item."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

T = TypeVar("T")

_EXHAUSTED = object()


def merge_runs(runs: Iterable[Iterable[T]]) -> Iterator[T]:
    """Merge sorted runs into one sorted stream, buffering one item per run.

    Each internal node stores the run that lost its comparison. When the winning run advances to its
    next item, only the comparisons on the path from its leaf to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, _EXHAUSTED) for iterator in iterators]
    num_runs = len(iterators)
    if not num_runs:
        return

    def precedes(run: int, other: int) -> bool:
        if heads[run] is _EXHAUSTED or heads[other] is _EXHAUSTED:
            return heads[other] is _EXHAUSTED
        return heads[run] < heads[other]

    # Node n has children 2n and 2n + 1, and the leaf for run r is at index num_runs + r.
    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left = winners[2 * node]
        right = winners[2 * node + 1]
        winners[node], losers[node] = (
            (right, left) if precedes(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not _EXHAUSTED:
        yield heads[winner]
        heads[winner] = next(iterators[winner], _EXHAUSTED)
        node = (num_runs + winner) // 2
        while node:
            if precedes(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2
