"""Non-recursive suffix array construction by grouping (Baier, "Linear-time Suffix Sorting", CPM 2016).

Phase 1 processes suffix groups in descending order. Each member points to the nearest suffix on its left that is in a
smaller group, and those suffixes are promoted into new groups. Afterwards, two suffixes share a group if and only if
their longest Lyndon prefixes are equal. Phase 2 processes the groups in ascending order. The suffix following a
member's Lyndon prefix is smaller, so its rank is already known and serves as the sort key within the group.

The algorithm is sequential within a text, so it is vectorised across texts: each step processes the next group of
every text with the same few array operations.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quotemill.llm.arrays import find_equal_runs, concat_ranges, runs


def build_suffix_arrays(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts ``data[offsets[i]:offsets[i + 1]]``, as positions in ``data``."""
    # Insert a sentinel, smaller than any byte, before each text and after the last one.
    sentinel_positions = offsets + np.arange(len(offsets))
    text_ids = np.arange(len(offsets)).repeat(np.append(np.diff(sentinel_positions), 1))
    symbols = np.insert(np.frombuffer(data, np.uint8).astype(np.int16) + 1, offsets, 0)

    ranks = np.zeros(len(symbols), np.int32)
    suffix_array = np.arange(len(symbols), dtype=np.int32)
    for step in reversed(
        _group_descending(_SuffixGroups(text_ids << 9 | symbols), sentinel_positions)
    ):
        members = step.members[
            np.argsort(step.tiers.astype(np.int64) << 32 | ranks[step.followers])
        ]
        slots = concat_ranges(step.groups, step.sizes)
        ranks[members], suffix_array[slots] = slots, members
    return np.delete(suffix_array - text_ids - 1, sentinel_positions)


@dataclass(frozen=True)
class _Step:
    """The groups finalised in one iteration, one per text.

    Each member starts with one or more repetitions of its group's Lyndon word, and ``followers`` holds the suffix after
    them. Members sort by ascending repetition count (encoded in ``tiers``), then by the rank of that following suffix.
    """

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    tiers: np.ndarray
    followers: np.ndarray


class _SuffixGroups:
    """An ordered partition of suffixes. Each group covers a range of suffix array slots; its id is the first slot.

    When a group is created, its members are appended to a log in text order. Reads skip members that have since been
    promoted. A suffix is promoted once per child, so the log holds at most twice as many entries as there are suffixes.
    """

    def __init__(self, first_symbols: np.ndarray) -> None:
        n_suffixes = len(first_symbols)
        self.ending_at, self.sizes, self._group_of, self._log_start, self._log_size = (
            np.zeros((5, n_suffixes), np.int32)
        )
        self._log = np.zeros(2 * n_suffixes, np.int32)
        self._logged = 0
        order = np.sort(first_symbols * n_suffixes + np.arange(n_suffixes)) % n_suffixes
        starts, sizes = find_equal_runs(first_symbols[order])
        self._make(starts, order, starts, sizes)

    def members(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the members of the given groups in text order, along with each member's group id."""
        sizes = self._log_size[group_ids]
        logged_members = self._log[
            concat_ranges(self._log_start[group_ids], sizes)
        ].astype(np.intp)
        member_group_ids = group_ids.repeat(sizes)
        is_current = self._group_of[logged_members] == member_group_ids
        return logged_members[is_current], member_group_ids[is_current]

    def promote(self, suffixes: np.ndarray, weights: np.ndarray) -> None:
        """Move suffixes to the end of their groups, creating one new group per weight in ascending weight order."""
        group_ids = self._group_of[suffixes].astype(np.intp)
        movable_indices = (self.sizes[group_ids] > 1).nonzero()[0]
        sort_keys = group_ids[movable_indices] << 32 | weights[movable_indices]
        order = sort_keys.argsort(kind="stable")
        suffixes = suffixes[movable_indices[order]]
        sort_keys = sort_keys[order]

        group_starts, n_promoted = find_equal_runs(sort_keys >> 32)
        old_group_ids = sort_keys[group_starts] >> 32
        n_remaining = self.sizes[old_group_ids] - n_promoted
        # If a group becomes empty, the lowest new group reuses its id and overwrites these entries.
        (
            self.sizes[old_group_ids],
            self.ending_at[old_group_ids + np.maximum(n_remaining, 1) - 1],
        ) = (n_remaining, old_group_ids)
        starts, sizes = find_equal_runs(sort_keys)
        self._make(
            concat_ranges(old_group_ids + n_remaining, n_promoted)[starts],
            suffixes,
            starts,
            sizes,
        )

    def _make(
        self,
        group_ids: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self._group_of[members] = group_ids.repeat(sizes)
        self.sizes[group_ids], self.ending_at[group_ids + sizes - 1] = sizes, group_ids
        self._log_start[group_ids], self._log_size[group_ids] = (
            self._logged + starts,
            sizes,
        )
        self._log[self._logged : self._logged + len(members)] = members
        self._logged += len(members)


def _group_descending(
    groups: _SuffixGroups, sentinel_positions: np.ndarray
) -> list[_Step]:
    """Finalise the suffix groups in descending order (phase 1).

    Unprocessed suffixes form a linked list, so the previous smaller suffix of a run of members is its left neighbour.
    """
    positions = np.arange(sentinel_positions[-1] + 1, dtype=np.int32)
    left, right = positions - 1, positions + 1
    lower_bounds = sentinel_positions[:-1]
    upper_bounds = sentinel_positions[1:] - 1
    steps = []
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        group_ids = groups.ending_at[upper_bounds[is_active]].astype(np.intp)
        members, member_group_ids = groups.members(group_ids)
        predecessors = left[members]
        run_starts, run_lengths = runs(predecessors[1:] != members[:-1], len(members))
        run_ends = run_starts + run_lengths - 1
        parents = predecessors[run_starts].astype(np.intp)
        successors = right[members[run_ends]]
        right[parents], left[successors] = successors, parents

        tiers = (
            member_group_ids + run_ends.repeat(run_lengths) - np.arange(len(members))
        ).astype(np.int32)
        steps.append(
            _Step(
                group_ids,
                groups.sizes[group_ids],
                members.astype(np.int32),
                tiers,
                successors.repeat(run_lengths),
            )
        )
        groups.promote(parents, run_lengths)
        upper_bounds = group_ids - 1
    return steps
