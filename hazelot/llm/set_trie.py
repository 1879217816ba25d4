"""A trie of ordered sets for finding those that meet a Jaccard similarity threshold with a probe set."""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, groupby, repeat
from operator import attrgetter
from typing import NamedTuple


class OrderedSet(NamedTuple):
    """A set of ``size`` shingles that stores only those it may share with another set.

    Shingles are grouped into ``runs``, sorted in the global order. A run's weight is its number of shingles,
    and any other set contains either all of them or none.
    """

    name: int
    size: int
    runs: list[int]
    weights: list[int]


class _Node(NamedTuple):
    """A trie node covering the sorted sets in ``[first, stop)``. Sets before ``first_longer`` end at this node."""

    edge: list[int]
    first: int
    first_longer: int
    stop: int
    least_size: int
    most_remaining: int
    children: list["_Node"]


class SetTrie:
    """A path-compressed trie of non-empty sets, where sets with a common prefix share a path."""

    def __init__(self, sets: Iterable[OrderedSet], percent: int) -> None:
        self._sets = sorted(sets, key=attrgetter("runs"))
        self._percent = percent
        self._top: list[_Node] = []
        sizes = [s.size for s in self._sets]
        total_weights = [sum(s.weights) for s in self._sets]

        stack = [(self._top, range(len(self._sets)), 0, 0)]
        while stack:
            siblings, set_indices, depth, prefix_weight = stack.pop()
            for _, group in groupby(
                set_indices, lambda i, position=depth: self._sets[i].runs[position]
            ):
                group = list(group)
                first, stop = group[0], group[-1] + 1
                first_set = self._sets[first]
                end = _common_prefix_length(
                    first_set.runs, self._sets[stop - 1].runs, depth
                )
                first_longer = first + sum(
                    len(self._sets[i].runs) == end for i in group
                )
                bounds = (
                    min(sizes[first:stop]),
                    max(total_weights[first:stop]) - prefix_weight,
                )
                siblings.append(
                    _Node(
                        first_set.runs[depth:end],
                        first,
                        first_longer,
                        stop,
                        *bounds,
                        []
                    )
                )
                path_weight = prefix_weight + sum(first_set.weights[depth:end])
                stack.append(
                    (siblings[-1].children, range(first_longer, stop), end, path_weight)
                )

    def pairs(self) -> Iterator[tuple[OrderedSet, OrderedSet, int]]:
        """Yield every pair of similar sets with its intersection size."""
        for probe_index, probe_set in enumerate(self._sets):
            for match_index, overlap in self._earlier_matches(
                probe_index, lambda first, stop: False
            ):
                yield self._sets[match_index], probe_set, overlap

    def spanning_pairs(self) -> Iterator[tuple[OrderedSet, OrderedSet, int]]:
        """Yield a spanning forest of `pairs`. Sets with the same name are treated as already connected.

        Subtrees that lie entirely within the probe's connected component are skipped, so a cluster of
        near-duplicates takes about one comparison per set.
        """
        components = [s.name for s in self._sets]
        for probe_index, probe_set in enumerate(self._sets):

            def is_connected(
                first: int, stop: int, probe_index: int = probe_index
            ) -> bool:
                return (
                    components[first:stop].count(components[probe_index])
                    == stop - first
                )

            for match_index, overlap in self._earlier_matches(
                probe_index, is_connected
            ):
                probe_component, match_component = (
                    components[probe_index],
                    components[match_index],
                )
                if probe_component != match_component:
                    components[:] = [
                        match_component if c == probe_component else c
                        for c in components
                    ]
                    yield self._sets[match_index], probe_set, overlap
                if is_connected(0, probe_index):
                    break

    def _earlier_matches(
        self, probe_index: int, should_skip: Callable[[int, int], bool]
    ) -> Iterator[tuple[int, int]]:
        """Yield (index, overlap) for similar sets before ``probe_index``, except in ranges where ``should_skip`` is true.

        The overlap along a path is computed once for all sets below it. A subtree is pruned when that overlap
        plus the smaller of the two suffix weights cannot meet the threshold, even for its smallest set.
        """
        _, size, runs, weights = self._sets[probe_index]
        get_weight = dict(zip(runs, weights, strict=True)).get
        suffix_weights = list(accumulate(reversed(weights), initial=0))[::-1]

        def meets_threshold(overlap: int, other_size: int) -> bool:
            return 100 * overlap >= self._percent * (size + other_size - overlap)

        stack = [(self._top, 0)]
        while stack:
            siblings, prefix_overlap = stack.pop()
            for (
                edge,
                first,
                first_longer,
                stop,
                min_size,
                max_suffix_weight,
                children,
            ) in siblings:
                if first >= probe_index:
                    break
                max_overlap = prefix_overlap + min(
                    max_suffix_weight, suffix_weights[bisect_left(runs, edge[0])]
                )
                if not meets_threshold(max_overlap, min_size) or should_skip(
                    first, min(stop, probe_index)
                ):
                    continue
                overlap = prefix_overlap + sum(map(get_weight, edge, repeat(0)))
                for set_index in range(first, min(first_longer, probe_index)):
                    if meets_threshold(overlap, self._sets[set_index].size):
                        yield set_index, overlap
                stack.append((children, overlap))


def _common_prefix_length(left: list[int], right: list[int], start: int) -> int:
    """Return the common prefix length of two sorted lists. Assumes ``left <= right`` and the first ``start`` items match."""
    if left is right:
        return len(left)
    return next((i for i in range(start, len(left)) if left[i] != right[i]), len(left))
