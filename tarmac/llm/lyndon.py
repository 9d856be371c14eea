"""Lyndon array construction using the first phase of Baier's suffix sorting algorithm, and periodic run detection.

A Lyndon word is lexicographically smaller than all of its proper suffixes. Every run repeats one, its Lyndon root.
Under either the alphabet order or its reverse, that root is the longest Lyndon word at each of its positions in the
run. See Baier, "Linear-time Suffix Sorting" (2016), and Bannai et al., "The Runs Theorem" (2017).

The functions take multiple texts as one array of symbols, with a ``SENTINEL`` before and after each text.
"""

from collections import defaultdict

import numpy as np

from tarmac.llm.arrays import sizes_to_offsets, concat_ranges, group_offsets

SENTINEL = -1

_COMPARISON_BATCH_SIZE = 1 << 20


def lyndon_groups(
    symbols: np.ndarray, reverse: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longest Lyndon word's length at each position, and a group id shared by equal words within a text.

    Suffixes are first grouped by their leading symbol, which is their initial context. Groups are then finalised in
    descending order. Each member's context is appended to that of the nearest preceding suffix in a smaller group.
    Suffixes with the same extended context move to a new group directly above their old one. A finalised group's
    context is its Lyndon word.
    """
    is_sentinel = symbols == SENTINEL
    ranks = symbols.max() - symbols if reverse else symbols
    keys = np.where(
        is_sentinel, np.arange(-len(symbols), 0), np.cumsum(is_sentinel) << 32 | ranks
    )
    suffixes = np.argsort(keys)
    offsets = group_offsets(keys[suffixes])
    slots = np.empty_like(suffixes)
    sizes = np.zeros_like(suffixes)
    slots[suffixes], sizes[offsets[:-1]] = np.arange(len(symbols)), np.diff(offsets)
    groups = np.repeat(offsets[:-1], np.diff(offsets))[slots]
    previous = np.arange(-1, len(symbols) - 1)
    ends = np.arange(1, len(symbols) + 1)
    _close_groups(
        *map(memoryview, (suffixes, slots, groups, sizes, previous, ends)),
        lowest=int(is_sentinel.sum()),
    )
    return ends - np.arange(len(symbols)), groups


def _close_groups(suffixes, slots, groups, sizes, previous, ends, lowest: int) -> None:
    """Finalise the groups in place, in descending order.

    A group is a contiguous range of ``suffixes``, identified by its first slot. ``ends`` holds each context's end.
    """
    last_slot = len(suffixes) - 1
    while last_slot >= lowest:
        member = suffixes[last_slot]
        current_group = groups[member]
        # Fast path: most groups in natural-language text are singletons, which need no repeat counting.
        if current_group == last_slot:
            parent = previous[member]
            end = ends[parent] = ends[member]
            previous[end] = parent
            old_group = groups[parent]
            if remaining := sizes[old_group] - 1:
                new_group = old_group + remaining
                old_slot = slots[parent]
                displaced = suffixes[old_slot] = suffixes[new_group]
                slots[displaced] = old_slot
                suffixes[new_group], slots[parent], groups[parent] = (
                    parent,
                    new_group,
                    new_group,
                )
                sizes[old_group], sizes[new_group] = remaining, 1
        else:
            extended_parents = defaultdict(list)
            for member in suffixes[current_group : last_slot + 1]:
                parent = previous[member]
                if (old_group := groups[parent]) != current_group:
                    end, repeats = ends[member], 1
                    while groups[end] == current_group:
                        end, repeats = ends[end], repeats + 1
                    ends[parent], previous[end] = end, parent
                    extended_parents[repeats, old_group].append(parent)
            for (_, old_group), parents in sorted(
                extended_parents.items(), reverse=True
            ):
                remaining = sizes[old_group] = sizes[old_group] - len(parents)
                new_group = old_group + remaining
                sizes[new_group] = len(parents)
                for slot, parent in enumerate(parents, new_group):
                    old_slot = slots[parent]
                    displaced = suffixes[old_slot] = suffixes[slot]
                    slots[displaced] = old_slot
                    suffixes[slot], slots[parent], groups[parent] = (
                        parent,
                        slot,
                        new_group,
                    )
        last_slot = current_group - 1


def longest_common_extensions(
    symbols: np.ndarray, left: np.ndarray, right: np.ndarray, step: int
) -> np.ndarray:
    """Count matching symbols from each pair of positions, forwards (``step`` 1) or backwards (-1), up to a sentinel.

    All pairs are compared at once in windows of doubling width, so the work is linear in the total match length.
    """
    lengths, active_pairs, width = (
        np.zeros(len(left), np.int64),
        np.arange(len(left)),
        1,
    )
    while len(active_pairs):
        offsets = step * (lengths[active_pairs, None] + np.arange(width))
        left_window, right_window = (
            symbols.take(pos[active_pairs, None] + offsets, mode="clip")
            for pos in (left, right)
        )
        matched = np.logical_and.accumulate(
            (left_window == right_window) & (left_window != SENTINEL), axis=1
        ).sum(axis=1)
        lengths[active_pairs] += matched
        active_pairs = active_pairs[matched == width]
        width = min(2 * width, 1 + _COMPARISON_BATCH_SIZE // (1 + len(active_pairs)))
    return lengths


def find_runs(symbols: np.ndarray, min_repeats: float = 2) -> np.ndarray:
    """Return all maximal runs of at least ``min_repeats`` periods, as sorted (start, smallest period, length) rows.

    Such a run contains a chain of at least ``int(min_repeats) - 1`` equal Lyndon roots, and only the first root of each
    long enough chain is extended. With four or more repeats these chains are cubes, whose total length is O(n log n).
    """
    runs = []
    for reverse in (False, True):
        periods, groups = lyndon_groups(symbols, reverse)
        roots = np.flatnonzero(symbols != SENTINEL)
        has_next_repeat, is_repeat = np.zeros((2, len(symbols)), bool)
        has_next_repeat[roots] = groups[roots] == groups[roots + periods[roots]]
        is_repeat[np.flatnonzero(has_next_repeat) + periods[has_next_repeat]] = True
        roots = roots[~is_repeat[roots]]
        for i in range(int(min_repeats) - 2):
            roots = roots[has_next_repeat[roots + i * periods[roots]]]

        period = periods[roots]
        left_extension = longest_common_extensions(
            symbols, roots - 1, roots + period - 1, -1
        )
        length = (
            left_extension
            + period
            + longest_common_extensions(symbols, roots, roots + period, 1)
        )
        runs.append(
            np.column_stack([roots - left_extension, period, length])[
                length >= min_repeats * period
            ]
        )
    return np.unique(np.concatenate(runs), axis=0)


def add_sentinels(
    symbols: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add sentinels around concatenated texts of the given sizes. Return the padded array and each text's start."""
    starts = sizes_to_offsets(sizes + 1) + 1
    padded = np.full(starts[-1], SENTINEL, np.int64)
    padded[concat_ranges(starts[:-1], sizes)] = symbols
    return padded, starts[:-1]
