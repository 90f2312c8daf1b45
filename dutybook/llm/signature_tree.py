"""Set similarity matching by dual-tree traversal of signature trees.

Each node stores the bitwise OR of its subtree's token bitmaps and the range of their set sizes.
These bound the overlap between any two sets under a pair of nodes, so most node pairs are pruned.
Every token that two sets could share has a dedicated bit, so the bound is exact for two leaves.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from dutybook.llm.batches import sizes_to_offsets


@dataclass(frozen=True, slots=True)
class Member:
    """A set of distinct ``tokens``. Members with the same ``label`` are already connected."""

    label: int
    tokens: np.ndarray


@dataclass(slots=True)
class Node:
    """A subtree's signature and size bounds; ``reach`` is the maximum shareable tokens per set."""

    bitmap: int
    smallest: int
    largest: int
    reach: int
    label: int
    is_linked: bool = True
    children: tuple["Node", ...] = ()


def may_match(overlap, one, other, percent: int):
    """Check whether sets in two size ranges can reach a Jaccard ``percent`` given ``overlap``.

    ``one`` and ``other`` must expose ``smallest`` and ``largest`` sizes, as numbers or columns.
    """
    return (
        (overlap * (100 + percent) >= (one.smallest + other.smallest) * percent)
        & (one.largest * 100 >= other.smallest * percent)
        & (other.largest * 100 >= one.smallest * percent)
    )


def link_similar(
    left: Sequence[Member], right: Sequence[Member] | None, percent: int
) -> Iterator[tuple[int, int]]:
    """Pair each non-root label with its root, the lowest label in its connected component.

    Two members are linked if their Jaccard similarity is at least ``percent``. ``left`` is compared
    with ``right``, or with itself if ``right`` is None. Already connected pairs are skipped, so a
    cluster of near-duplicates takes about one comparison per member.
    """
    union_find = _UnionFind()
    _compare(left, right, percent, union_find)
    return ((label, union_find.root(label)) for label in list(union_find.parents))


def list_similar(
    left: Sequence[Member], right: Sequence[Member] | None, percent: int
) -> list[tuple[int, int, float]]:
    """Like ``link_similar``, but return every match as (lower label, higher label, similarity)."""
    collector = _PairCollector()
    _compare(left, right, percent, collector)
    return collector.found


class _PairCollector:
    """Collects every matching pair of labels."""

    def __init__(self):
        self.found = []

    def add(self, one: Node, other: Node, overlap: int) -> None:
        union_size = one.smallest + other.smallest - overlap
        self.found.append((*sorted((one.label, other.label)), overlap / union_size))

    def connects(self, one: Node, other: Node) -> bool:
        return one.is_linked and other.is_linked and one.label == other.label


class _UnionFind:
    """Merges matching labels into disjoint sets, each rooted at its lowest label."""

    def __init__(self):
        self.parents = {}

    def root(self, label: int) -> int:
        while (parent := self.parents.get(label)) is not None:
            self.parents[label] = self.parents.get(parent, parent)
            label = self.parents[label]
        return label

    def add(self, one: Node, other: Node, _overlap: int) -> None:
        lower, higher = sorted((self.root(one.label), self.root(other.label)))
        self.parents[higher] = lower

    def connects(self, one: Node, other: Node) -> bool:
        return (
            one.is_linked
            and other.is_linked
            and self.root(one.label) == self.root(other.label)
        )


def _compare(
    left: Sequence[Member],
    right: Sequence[Member] | None,
    percent: int,
    matches: _UnionFind | _PairCollector,
) -> None:
    leaves_by_side = _build_leaves([left] if right is None else [left, right], percent)
    if all(leaves_by_side):
        roots = list(map(_build_tree, leaves_by_side))
        _traverse(roots[0], roots[-1], percent, matches)


def _build_leaves(sides: list[Sequence[Member]], percent: int) -> list[list[Node]]:
    """Build each side's leaves, skipping members with too few shareable tokens to match."""
    members = [
        (side_idx, member) for side_idx, side in enumerate(sides) for member in side
    ]
    offsets = sizes_to_offsets([len(member.tokens) for _, member in members])
    tokens = np.concatenate([member.tokens for _, member in members])
    _, codes, token_counts = np.unique(tokens, return_inverse=True, return_counts=True)
    left_counts = np.bincount(
        codes[: offsets[len(sides[0])]], minlength=len(token_counts)
    )
    is_shareable = (
        token_counts > 1
        if len(sides) == 1
        else (left_counts > 0) & (left_counts < token_counts)
    )
    bit_positions = np.cumsum(is_shareable) - 1
    num_bits = is_shareable.sum()

    leaves = [[] for _ in sides]
    for (side_idx, member), member_codes in zip(
        members, np.split(codes, offsets[1:-1])
    ):
        shareable_codes = member_codes[is_shareable[member_codes]]
        if 100 * len(shareable_codes) >= percent * len(member_codes) > 0:
            flags = np.zeros(num_bits, bool)
            flags[bit_positions[shareable_codes]] = True
            bitmap = int.from_bytes(np.packbits(flags))
            leaves[side_idx].append(
                Node(
                    bitmap,
                    len(member_codes),
                    len(member_codes),
                    len(shareable_codes),
                    member.label,
                )
            )
    return leaves


def _build_tree(leaves: list[Node]) -> Node:
    """Merge adjacent nodes bottom-up. Sorting by bitmap groups sets that share tokens."""
    level = sorted(leaves, key=lambda leaf: leaf.bitmap)
    while len(level) > 1:
        unpaired = level[len(level) // 2 * 2 :]
        level = [*map(_merge_nodes, level[::2], level[1::2]), *unpaired]
    return level[0]


def _merge_nodes(one: Node, other: Node) -> Node:
    return Node(
        bitmap=one.bitmap | other.bitmap,
        smallest=min(one.smallest, other.smallest),
        largest=max(one.largest, other.largest),
        reach=max(one.reach, other.reach),
        label=one.label,
        is_linked=False,
        children=(one, other),
    )


def _traverse(
    one: Node, other: Node, percent: int, matches: _UnionFind | _PairCollector
) -> None:
    if one is other:
        if one.children:
            first, second = one.children
            for pair in ((first, first), (second, second), (first, second)):
                _traverse(*pair, percent, matches)
            one.is_linked = matches.connects(first, second)
        return

    overlap = min((one.bitmap & other.bitmap).bit_count(), one.reach, other.reach)
    if not may_match(overlap, one, other, percent) or matches.connects(one, other):
        return
    if not one.children:
        one, other = other, one
    if one.children:
        for child in one.children:
            _traverse(other, child, percent, matches)
        one.is_linked = matches.connects(*one.children)
    else:
        matches.add(one, other, overlap)
