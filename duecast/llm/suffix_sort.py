"""Suffix array construction by grouping on Lyndon prefixes, without recursion or renaming.

Implements Baier, "Linear-time suffix sorting: a new approach for suffix array construction"
(CPM 2016). The algorithm processes one group at a time, which would be slow in Python, so it is
vectorized across independent texts: each NumPy call performs the same step for all of them.
"""

import numpy as np

from duecast.llm.arrays import lengths_to_offsets, concat_ranges, find_runs


def suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build the suffix array of each byte string concatenated in ``data``.

    Returns positions in ``data``: the first text's suffixes in ascending order, then the second's,
    and so on. Suffixes never cross text boundaries. All texts must be non-empty.
    """
    # Prepend a sentinel to each text to terminate its chains of left pointers.
    sentinels = lengths_to_offsets(lengths + 1)
    text_ids = np.repeat(np.arange(len(lengths)), lengths)
    positions = np.arange(len(data)) + text_ids + 1
    groups = _LyndonGroups(sentinels, positions, text_ids * 256 + data)
    previous_smaller = _refine_groups(groups, sentinels)
    return (
        _emit_groups(groups.of, previous_smaller, sentinels)[positions] - text_ids - 1
    )


class _LyndonGroups:
    """Groups of suffixes that share a Lyndon prefix, stored as intervals of the suffix array.

    A group's id is the first slot of its interval, so ids sort in group order. Members are appended
    to ``_pool`` when the group is created, and any that have since moved are skipped on read.

    Attributes:
        of: The group id of each position; -1 for sentinels.
        below: Maps each group's exclusive end slot to its id.
    """

    def __init__(
        self, sentinels: np.ndarray, positions: np.ndarray, first_symbols: np.ndarray
    ):
        num_slots = sentinels[-1] + 1
        self.of = np.full(num_slots, -1)
        self.below, self._size, self._listed_at, self._listed = np.zeros(
            (4, num_slots), np.int64
        )
        self._pool = np.empty(2 * num_slots, np.int64)
        self._pool_used = 0
        order = np.argsort(first_symbols, kind="stable")
        self._found(positions[order], first_symbols[order], positions)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the current members of the given groups (one group per text), in position order."""
        entries = self._pool[
            concat_ranges(self._listed_at[groups], self._listed[groups])
        ]
        return entries[self.of[entries] == np.repeat(groups, self._listed[groups])]

    def extend(self, positions: np.ndarray, repeats: np.ndarray) -> None:
        """Move positions whose Lyndon prefix grew to new groups just above their old one, ordered by ``repeats``."""
        keys = self.of[positions] << 32 | repeats
        order = np.argsort(keys, kind="stable")
        positions, keys = positions[order], keys[order]
        run_starts, n_moved = find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self._size[old_groups] = n_remaining = self._size[old_groups] - n_moved
        self.below[(old_groups + n_remaining)[n_remaining > 0]] = old_groups[
            n_remaining > 0
        ]
        self._found(positions, keys, concat_ranges(old_groups + n_remaining, n_moved))

    def _found(
        self, positions: np.ndarray, keys: np.ndarray, slots: np.ndarray
    ) -> None:
        run_starts, sizes = find_runs(keys)
        groups = slots[run_starts]
        self.of[positions] = np.repeat(groups, sizes)
        self.below[groups + sizes] = groups
        self._size[groups] = self._listed[groups] = sizes
        self._listed_at[groups] = self._pool_used + run_starts
        self._pool[self._pool_used : self._pool_used + len(positions)] = positions
        self._pool_used += len(positions)


def _refine_groups(groups: _LyndonGroups, sentinels: np.ndarray) -> np.ndarray:
    """Refine groups in descending order until the suffixes in each share the same longest Lyndon prefix.

    Unprocessed positions form a doubly linked list. A member's nearest left neighbour in that list
    outside its own group is its previous smaller suffix, whose Lyndon prefix is extended by the
    member's. Returns the previous-smaller-suffix pointers.
    """
    left = np.arange(-1, sentinels[-1])
    right = np.arange(1, sentinels[-1] + 2)
    previous_smaller = np.zeros_like(left)
    lower_bounds = sentinels[:-1] + 1
    upper_bounds = sentinels[1:]
    while len(upper_bounds):
        current_groups = groups.below[upper_bounds]
        members = groups.members(current_groups)
        is_run_start = np.ones(len(members) + 1, bool)
        is_run_start[1:-1] = left[members[1:]] != members[:-1]
        bounds = np.flatnonzero(is_run_start)
        repeats = bounds[1:] - bounds[:-1]
        predecessors = left[members[bounds[:-1]]]
        successors = right[members[bounds[1:] - 1]]
        right[predecessors], left[successors] = successors, predecessors
        previous_smaller[members] = np.repeat(predecessors, repeats)
        can_extend = groups.of[predecessors] >= 0
        groups.extend(predecessors[can_extend], repeats[can_extend])
        unfinished = current_groups > lower_bounds
        lower_bounds = lower_bounds[unfinished]
        upper_bounds = current_groups[unfinished]
    return previous_smaller


def _emit_groups(
    group_ids: np.ndarray, previous_smaller: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Induce the final order, filling each group's interval from the front while scanning the suffix array.

    Members of a group differ only in the suffix after their shared Lyndon prefix. Each scanned suffix
    therefore places all suffixes whose prefix ends just before it, by following previous-smaller pointers.
    """
    order = np.zeros(len(group_ids), np.int64)
    next_slot = np.arange(len(group_ids))
    placed = group_ids < 0
    cursor = sentinels[:-1].copy()
    last = sentinels[1:] - 1
    chain = last.copy()
    while len(chain):
        pending = np.flatnonzero(~placed[chain])
        positions = chain[pending]
        groups = group_ids[positions]
        order[next_slot[groups]] = positions
        next_slot[groups] += 1
        placed[positions] = True
        chain[pending] = previous_smaller[positions]
        exhausted = np.flatnonzero(placed[chain])
        cursor[exhausted] += 1
        chain[exhausted] = order[cursor[exhausted]] - 1
        if (finished := cursor == last).any():
            chain = chain[~finished]
            cursor = cursor[~finished]
            last = last[~finished]
    return order
