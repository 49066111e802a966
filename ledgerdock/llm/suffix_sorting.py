"""Non-recursive suffix array construction by grouping (GSACA).

Based on Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016). A *group* is a
contiguous range of the suffix array whose suffixes start with the same Lyndon word, identified by its first slot.
Both phases process groups strictly in order. Consecutive independent groups are batched into one vectorized NumPy
step, so millions of bytes of prose take a few thousand steps.
"""

import numpy as np

from ledgerdock.llm.arrays import runs

_MIN_LOOKAHEAD = 256


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array in lexicographic suffix order."""
    groups = _SuffixGroups(text)
    stop, batch_size = len(text), 0
    while stop:
        batch_size = groups.complete_below(stop, _MIN_LOOKAHEAD + 3 * batch_size // 2)
        groups.append_to_previous(
            np.sort(groups.order[stop - batch_size : stop]).astype(np.intp)
        )
        stop -= batch_size
    return groups.emit()


class _SuffixGroups:
    """Suffixes grouped by first byte, then refined by longest Lyndon prefix in descending group order.

    Unprocessed suffixes form a doubly linked list in text order. By the time a suffix is processed, all greater
    suffixes have been unlinked, so ``previous`` and ``next`` point to its previous and next smaller suffixes. The
    extra trailing array entry is a sentinel for both ends of the text.
    """

    def __init__(self, text: np.ndarray):
        size = len(text)
        counts = np.bincount(text, minlength=256).astype(np.int32)
        ends = np.cumsum(counts, dtype=np.int32)
        self.order = np.argsort(text, kind="stable").astype(np.int32)
        self.slot = np.empty(size, np.int32)
        self.slot[self.order] = np.arange(size, dtype=np.int32)
        self.group = np.append((ends - counts)[text], np.int32(-1))
        self.group_end = np.empty(size, np.int32)
        self.group_end[(ends - counts)[counts > 0]] = ends[counts > 0]
        self.previous = np.arange(-1, size, dtype=np.int32)
        self.next = np.arange(1, size + 2, dtype=np.int32)
        # Number of additional consecutive copies of each suffix's Lyndon prefix. ``next`` points past them.
        self.repeats = np.zeros(size, np.int32)

    def complete_below(self, stop: int, lookahead: int) -> int:
        """Count the slots just below ``stop`` that hold complete, independent groups (at least the highest group)."""
        start = min(max(stop - lookahead, 0), self.group[self.order[stop - 1]])
        suffixes = self.order[start:stop][::-1].astype(np.intp)
        group_ids = self.group.take(suffixes)
        previous_group_ids = self.group.take(self.previous.take(suffixes))
        previous_group_ids[previous_group_ids == group_ids] = -1
        slots = np.arange(stop - 1, start - 1, -1, dtype=np.int32)
        return (
            int(
                (
                    (group_ids == slots)
                    & (np.maximum.accumulate(previous_group_ids) < slots)
                ).nonzero()[0][-1]
            )
            + 1
        )

    def append_to_previous(self, suffixes: np.ndarray) -> None:
        """Append each suffix's prefix to that of its previous smaller suffix. Expects whole groups in text order."""
        previous = self.previous.take(suffixes)
        is_repeat = previous[1:] == suffixes[:-1]
        run_heads = suffixes
        if is_repeat.any():
            starts, run_lengths = runs(np.concatenate(([0], np.cumsum(~is_repeat))))
            last_idx = np.repeat(starts + run_lengths - 1, run_lengths)
            self.repeats[suffixes] = last_idx - np.arange(len(suffixes))
            self.next[suffixes] = self.next.take(suffixes[last_idx])
            run_heads = suffixes[starts]
            previous = previous[starts]
            extension_ranks = self.group.take(run_heads) + run_lengths - 1
        else:
            extension_ranks = self.group.take(run_heads)
        parents = previous.astype(np.intp)
        successors = self.next.take(run_heads)
        self.next[parents] = successors
        self.previous[successors.astype(np.intp)] = previous
        if parents[0] < 0:
            parents = parents[1:]
            extension_ranks = extension_ranks[1:]
        self._split_off(parents, extension_ranks)

    def _split_off(self, suffixes: np.ndarray, extension_ranks: np.ndarray) -> None:
        """Move suffixes into new groups at the end of their current groups, ordered by ``extension_ranks``."""
        keys = self.group.take(suffixes).astype(np.int64) << 32 | extension_ranks
        sort_order = keys.argsort()
        keys = keys.take(sort_order)
        suffixes = suffixes.take(sort_order)
        old_group_ids = keys >> 32
        starts, sizes = runs(old_group_ids)
        split_group_ids = old_group_ids.take(starts)
        self.group_end[split_group_ids] = ends = (
            self.group_end.take(split_group_ids) - sizes
        )
        target_slots = (ends - starts).repeat(sizes) + np.arange(len(keys))

        free_slots = self.slot.take(suffixes)
        free_slots = free_slots[free_slots < ends.repeat(sizes)]
        self.slot[suffixes] = -1
        displaced = self.order.take(target_slots).astype(np.intp)
        displaced = displaced[self.slot.take(displaced) >= 0]
        self.order[free_slots.astype(np.intp)], self.slot[displaced] = (
            displaced,
            free_slots,
        )
        self.order[target_slots], self.slot[suffixes] = suffixes, target_slots

        starts, sizes = runs(keys)
        new_group_ids = target_slots.take(starts)
        self.group[suffixes], self.group_end[new_group_ids] = (
            new_group_ids.repeat(sizes),
            new_group_ids + sizes,
        )

    def emit(self) -> np.ndarray:
        """Sort each group, lowest first, and return the suffix array. Already ranked successors break prefix ties."""
        order, rank = self.order, self.group
        group_ids = rank[order]
        successors = self.next[order]
        prefix_ranks = group_ids + self.repeats[order]
        max_dependency_rank = np.maximum.accumulate(rank[successors])
        start = np.int32(0)
        while start < len(order):
            first_blocked = max_dependency_rank.searchsorted(start)
            stop = (
                group_ids[first_blocked] if first_blocked < len(order) else len(order)
            )
            keys = (prefix_ranks[start:stop].astype(np.int64) << 32) + rank.take(
                successors[start:stop]
            )
            order[start:stop] = order[start:stop].take(keys.argsort())
            rank[order[start:stop].astype(np.intp)] = np.arange(
                start, stop, dtype=np.int32
            )
            start = stop
        return order
