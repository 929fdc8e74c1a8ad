"""Token bitmap trees for set similarity joins within or between bounded collections of sets."""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from tillroll.llm.arrays import segment_ids, run_start_mask

FANOUT = 4
# Maximum number of 64-bit bitmap words compared per traversal step.
STEP_WORDS = 1 << 18

_LEFT_CHILD, _RIGHT_CHILD = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)


class TokenSets(NamedTuple):
    """Token sets flattened into one array. Pruning works best when they are sorted by size."""

    tokens: np.ndarray
    sizes: np.ndarray


class _TreeLevel(NamedTuple):
    """For each node, the bitwise OR of its subtree's bitmaps and its min and max set sizes."""

    bitmaps: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray


def similar_sets(
    left: TokenSets, right: TokenSets | None, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for all sets with Jaccard similarity of at least ``threshold``.

    If ``right`` is None, self-join ``left`` and yield each pair once. Both trees are traversed
    together, and a node pair is pruned when the upper bound on its overlap is too small. Every
    shared token has a dedicated bit, so the check is exact at the leaves.
    """
    is_self_join = right is None
    right = left if is_self_join else right
    vocabulary = (
        _repeated_tokens(left.tokens)
        if is_self_join
        else _common(left.tokens, right.tokens)
    )
    height = 1
    while FANOUT ** (height - 1) < max(len(left.sizes), len(right.sizes)):
        height += 1
    left_tree = _build_tree(left, vocabulary, height)
    right_tree = left_tree if is_self_join else _build_tree(right, vocabulary, height)
    batch_size = max(1, STEP_WORDS // (FANOUT * FANOUT * left_tree[0].bitmaps.shape[1]))

    root = np.zeros(1, np.int64)
    stack = [(height - 1, root, root)]
    while stack:
        level, a, b = stack.pop()
        is_candidate = _may_reach_threshold(
            left_tree[level], a, right_tree[level], b, threshold
        )
        if level == 0 and is_self_join:
            is_candidate &= a != b
        a, b = a[is_candidate], b[is_candidate]
        if level == 0:
            yield a, b
            continue
        for start in range(0, len(a), batch_size):
            children_a = (
                a[start : start + batch_size, None] * FANOUT + _LEFT_CHILD
            ).ravel()
            children_b = (
                b[start : start + batch_size, None] * FANOUT + _RIGHT_CHILD
            ).ravel()
            is_valid = children_a < len(left_tree[level - 1].largest)
            is_valid &= children_b < len(right_tree[level - 1].largest)
            if is_self_join:
                is_valid &= children_a <= children_b
            stack.append((level - 1, children_a[is_valid], children_b[is_valid]))


def _may_reach_threshold(
    left_level: _TreeLevel,
    a: np.ndarray,
    right_level: _TreeLevel,
    b: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    shared = np.bitwise_count(left_level.bitmaps[a] & right_level.bitmaps[b]).sum(
        axis=1, dtype=np.int64
    )
    overlap = np.minimum(
        shared, np.minimum(left_level.largest[a], right_level.largest[b])
    )
    sizes = np.maximum(left_level.smallest[a], overlap) + np.maximum(
        right_level.smallest[b], overlap
    )
    return threshold.denominator * overlap >= threshold.numerator * (sizes - overlap)


def _build_tree(
    sets: TokenSets, vocabulary: np.ndarray, height: int
) -> list[_TreeLevel]:
    """Build a bitmap tree and return its levels, leaves first."""
    token_indices, bits = _find(vocabulary, sets.tokens)
    bitmaps = np.zeros((len(sets.sizes), len(vocabulary) // 64 + 1), np.uint64)
    word_indices = (
        segment_ids(sets.sizes)[token_indices] * bitmaps.shape[1] + bits // 64
    )
    # Tokens are unique within a set, so adding bits is equivalent to OR-ing them, and faster.
    np.add.at(
        bitmaps.ravel(), word_indices, np.uint64(1) << (bits % 64).astype(np.uint64)
    )
    levels = [_TreeLevel(bitmaps, sets.sizes, sets.sizes)]
    while len(levels) < height:
        child_level = levels[-1]
        group_starts = np.arange(0, len(child_level.largest), FANOUT)
        levels.append(
            _TreeLevel(
                np.bitwise_or.reduceat(child_level.bitmaps, group_starts),
                np.minimum.reduceat(child_level.smallest, group_starts),
                np.maximum.reduceat(child_level.largest, group_starts),
            )
        )
    return levels


def _find(vocabulary: np.ndarray, tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the tokens found in a sorted vocabulary, and their positions in it."""
    positions = np.searchsorted(vocabulary, tokens)
    in_bounds = np.flatnonzero(positions < len(vocabulary))
    matched = in_bounds[vocabulary[positions[in_bounds]] == tokens[in_bounds]]
    return matched, positions[matched]


def _repeated_tokens(tokens: np.ndarray) -> np.ndarray:
    sorted_tokens = np.sort(tokens)
    duplicates = sorted_tokens[~run_start_mask(sorted_tokens)]
    return duplicates[run_start_mask(duplicates)]


def _common(left_tokens: np.ndarray, right_tokens: np.ndarray) -> np.ndarray:
    smaller, larger = sorted([np.sort(left_tokens), np.sort(right_tokens)], key=len)
    smaller = smaller[run_start_mask(smaller)]
    return smaller[_find(larger, smaller)[0]]
