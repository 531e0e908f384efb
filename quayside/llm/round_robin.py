"""Deficit round-robin scheduling over token queues, able to start from any window.

Based on Shreedhar and Varghese, "Efficient Fair Queuing Using Deficit Round-Robin" (1996). For each window,
a queue is credited its quantum, sends as many whole tokens as its credit allows, and carries the remainder
over as its deficit. The deficit is the queue's cumulative quota minus the tokens it has sent. Both can be
computed for any output position from the queue lengths alone, so each task can start with exactly the
deficits that the previous task ends with, without waiting for it.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from fractions import Fraction

import numpy as np


class Mixture:
    """A schedule that drains queues of the given ``lengths`` in proportion to their ``weights``.

    When a queue is exhausted, its share is redistributed to the others. Zero-weight queues are drained last.
    """

    def __init__(self, lengths: Sequence[int], weights: Sequence[Fraction]):
        queues = list(zip(lengths, weights))
        finish_times = sorted({length / weight for length, weight in queues if weight})
        sent_at_finish = (
            [min(length, int(time * weight)) for length, weight in queues]
            for time in finish_times
        )
        self._milestones = np.array(
            [[0] * len(queues), *sent_at_finish, lengths], np.int64
        )
        self._reached = self._milestones.sum(axis=1).tolist()
        self.total = sum(lengths)

    def _phase(self, position: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Return tokens sent per queue before and during the constant-rate phase at ``position``, and the offset into it."""
        phase = min(bisect_right(self._reached, position), len(self._reached) - 1) - 1
        sent_before, sent_after = self._milestones[phase : phase + 2]
        return (
            sent_before,
            sent_after - sent_before,
            min(position, self.total) - self._reached[phase],
        )

    def due(self, position: int) -> np.ndarray:
        """Return each queue's exact fractional quota of the first ``position`` output tokens."""
        sent_before, shares, offset = self._phase(position)
        return sent_before + shares * (offset / max(shares.sum(), 1))

    def sent(self, position: int) -> np.ndarray:
        """Return ``due`` rounded to whole tokens. The counts sum to ``position`` and never decrease as it grows."""
        sent_before, shares, offset = self._phase(position)
        sent = sent_before.copy()
        remaining = int(shares.sum())
        for queue, share in enumerate(shares.tolist()):
            if share:
                allocated = (2 * offset * share + remaining) // (2 * remaining)
                sent[queue] += allocated
                offset = offset - allocated
                remaining = remaining - share
        return sent

    def grants(self, start: int, end: int, window_size: int) -> np.ndarray:
        """Return token allocations per window (row) and queue (column) between output positions ``start`` and ``end``."""
        quota, sent = self.due(start), self.sent(start)
        deficits = quota - sent
        backlog = self.sent(end) - sent
        allocations = []
        for position in range(start, end, window_size):
            capacity = min(window_size, end - position)
            prev_quota = quota
            quota = self.due(position + capacity)
            deficits += quota - prev_quota
            allocations.append(_allocate_window_tokens(capacity, deficits, backlog))
            deficits -= allocations[-1]
            backlog -= allocations[-1]
        return np.array(allocations)


def _allocate_window_tokens(
    capacity: int, deficits: np.ndarray, backlog: np.ndarray
) -> np.ndarray:
    """Allocate the whole tokens each deficit covers, then adjust in order of remaining deficit to match ``capacity``."""
    grants = np.clip(np.floor(deficits).astype(np.int64), 0, backlog)
    while remaining := capacity - grants.sum():
        step = np.sign(remaining)
        eligible = np.flatnonzero(grants < backlog if remaining > 0 else grants > 0)
        grants[
            eligible[
                np.argsort(step * (grants - deficits)[eligible], kind="stable")[
                    : abs(remaining)
                ]
            ]
        ] += step
    return grants
