"""T-occurrence search: which sets share at least T members with a given one?

The sets of a group are held as inverted lists. For each query the longest
lists are set aside; the short ones are merged, and a set that occurs there
often enough is looked up in the long lists by binary search (DivideSkip).
"""

from __future__ import annotations

import numpy as np

#: Weight of a binary search against a merge step when lists are divided.
PROBE_WEIGHT = 0.01


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """The component of each set (the index of one of its members).

    Sets are sorted arrays without repeats. Two are linked when 100 times
    their intersection is at least `percent` times their union. Sets that are
    already in one component are not compared again.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    root = np.arange(len(sets))  # by position in `order`
    members = np.concatenate([sets[i] for i in order])
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_member = np.argsort(members, kind="stable")
    postings = owner[by_member]  # the inverted lists, each in ascending order
    ordered = members[by_member]
    list_starts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    list_sizes = np.diff(np.append(list_starts, len(ordered)))
    list_of = np.empty(len(members), np.int64)
    list_of[by_member] = np.repeat(np.arange(len(list_starts)), list_sizes)
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    for query in range(1, len(sets)):
        if (root == root[0]).all():
            break
        lists = list_of[offsets[query] : offsets[query + 1]]
        lists = lists[list_sizes[lists] > 1]
        # Only smaller sets are looked for; none smaller than this can match.
        needed = -(-percent * int(sizes[query]) // 100)
        if len(lists) < needed:
            continue
        lists = lists[np.argsort(-list_sizes[lists], kind="stable")]
        longest = int(list_sizes[lists[0]])
        long = min(needed - 1, int(needed / (PROBE_WEIGHT * np.log2(longest + 1) + 1)))
        found, times = _merge(postings, list_starts[lists[long:]], list_sizes[lists[long:]])
        able = (times >= needed - long) & (found < query) & (root[found] != root[query])
        found, times = found[able], times[able]
        for one in lists[:long]:
            if not len(found):
                break
            entries = postings[list_starts[one] : list_starts[one] + list_sizes[one]]
            at = np.minimum(np.searchsorted(entries, found), len(entries) - 1)
            times = times + (entries[at] == found)
        linked = 100 * times >= percent * (sizes[query] + sizes[found] - times)
        for other in np.unique(root[found[linked]]):
            root[root == other] = root[query]
    result = np.empty(len(sets), np.int64)
    result[order] = order[root]
    return result


def _merge(postings: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sets that occur in the given lists, and how often."""
    shift = np.repeat(starts - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
    return np.unique(postings[shift + np.arange(len(shift))], return_counts=True)
