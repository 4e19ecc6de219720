"""Class-based hierarchical softmax over a binary tree, with hashed weights for the decision at each node.

Every word seen in training has its own leaf. The path to it selects the word's suffix bucket, then its frequency
band, and then the word within that class. Each suffix bucket has one extra leaf for out-of-vocabulary words.
A path or node is encoded as a leading 1 bit followed by one bit per branch taken.

Weight lookups cost more than all the arithmetic, so the weight table is laid out for CPU cache locality.
Paths are traversed in segments of four levels. Nodes under the same segment root have adjacent weights, each
subtree has its own region of the table, and tokens are processed in subtree order.
"""

import heapq
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd

from contentrec.llm.words import mix64

NUM_SUFFIX_BUCKETS = 128
# A word's band is the bit length of its count, or 0 if unseen. Its class is ``suffix_bucket * NUM_BANDS + band``.
NUM_BANDS = 64
# A leaf ID is ``heap_index * NUM_CLASSES + class``. The n words of a class have binary heap indices n to 2n - 1.
NUM_CLASSES = NUM_SUFFIX_BUCKETS * NUM_BANDS

LEVELS_PER_SEGMENT = 4
# The first, second, third and remaining segments each get a quarter of the table, partitioned into regions by a
# path prefix of this many levels.
REGION_LEVELS = (0, 4, 8, 8)

_MAX_DEPTH = 64
_CACHE_LINE_BYTES = 64
_TOKENS_PER_BATCH = 2**11


class ClassTree(NamedTuple):
    """The path code of each class and the count-based prior log odds of each branch on that path."""

    codes: np.ndarray
    odds: np.ndarray


def _build_huffman_paths(masses: pd.Series) -> dict[int, list[tuple[int, float]]]:
    """Return each key's Huffman path as (bit, log odds) pairs, ordered from root to leaf."""
    paths = {key: [] for key in masses.index}
    heap = sorted((mass, [key]) for key, mass in masses.items())
    while len(heap) > 1:
        pair = heapq.heappop(heap), heapq.heappop(heap)
        for bit, (mass, keys) in enumerate(pair):
            for key in keys:
                paths[key].insert(0, (bit, math.log(mass / pair[1 - bit][0])))
        heapq.heappush(heap, (pair[0][0] + pair[1][0], pair[0][1] + pair[1][1]))
    return paths


def build_class_tree(masses: dict[int, float], unseen_mass: float) -> ClassTree:
    """Build a two-stage Huffman tree (suffix bucket, then band) in which likelier classes have shorter paths."""
    masses = pd.Series(
        masses | dict.fromkeys(range(0, NUM_CLASSES, NUM_BANDS), unseen_mass)
    ).sort_index()
    by_suffix = masses.groupby(masses.index // NUM_BANDS)
    codes = np.ones(NUM_CLASSES, np.int64)
    prior_log_odds = np.zeros((NUM_CLASSES, _MAX_DEPTH), np.float32)
    for suffix_bucket, suffix_path in _build_huffman_paths(by_suffix.sum()).items():
        for word_class, band_path in _build_huffman_paths(
            by_suffix.get_group(suffix_bucket)
        ).items():
            for depth, (bit, log_odds) in enumerate(suffix_path + band_path):
                codes[word_class], prior_log_odds[word_class, depth] = (
                    2 * codes[word_class] + bit,
                    log_odds,
                )
    return ClassTree(codes, prior_log_odds)


def _code_lengths(codes: np.ndarray) -> np.ndarray:
    return np.searchsorted(1 << np.arange(_MAX_DEPTH - 1), codes, side="right") - 1


def aligned_zeros(size: int, dtype: type) -> np.ndarray:
    """Return a zero-filled array aligned to a cache line boundary."""
    padded = np.zeros(size + _CACHE_LINE_BYTES, dtype)
    return padded[-padded.ctypes.data % _CACHE_LINE_BYTES // padded.itemsize :][:size]


def _get_path_segment(
    codes: np.ndarray, number: int, table_size: int
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the region size, weight slots and branch signs for segment ``number`` of the given paths.

    Slots and signs are indexed by level, then path. The sign is 0 past the end of a path.
    """
    quarter = min(number, len(REGION_LEVELS) - 1)
    remaining_depth = _code_lengths(codes) - number * LEVELS_PER_SEGMENT
    num_regions = 2 ** REGION_LEVELS[quarter]
    segment_root = codes >> remaining_depth
    region_size = table_size // len(REGION_LEVELS) // num_regions
    region = (
        quarter * num_regions
        + (segment_root >> number * LEVELS_PER_SEGMENT - REGION_LEVELS[quarter])
        - num_regions
    )
    base_slot = region * region_size + (
        mix64(segment_root).view(np.int64) & region_size - 1
    )
    slots = np.empty((LEVELS_PER_SEGMENT, len(codes)), np.int32)
    signs = np.empty((LEVELS_PER_SEGMENT, len(codes)), np.int8)
    for level in range(LEVELS_PER_SEGMENT):
        child = 2 * codes >> np.maximum(remaining_depth - level, 0)
        slots[level] = base_slot ^ (1 << level | child >> 1 & (1 << level) - 1)
        signs[level] = (remaining_depth > level) * (2 * (child & 1) - 1)
    return region_size, slots, signs


class PathDecisions:
    """The binary decisions along the root-to-leaf path of every token in a sequence.

    ``places`` holds each token's index into ``leaves``. ``context_hashes`` holds, for each feature, a hash of the
    context preceding each token, and is reordered in place.
    """

    def __init__(
        self,
        tree: ClassTree,
        leaves: np.ndarray,
        places: np.ndarray,
        context_hashes: np.ndarray,
    ):
        heap_index, word_class = np.divmod(leaves, NUM_CLASSES)
        codes = (tree.codes[word_class] - 1 << _code_lengths(heap_index)) + heap_index
        subtree = (codes << REGION_LEVELS[-1] >> _code_lengths(codes)).astype(np.uint8)
        self._order, word_order = (
            np.argsort(keys, kind="stable").astype(np.int32)
            for keys in (subtree[places], subtree)
        )
        self._odds = tree.odds
        self._codes = codes[word_order]
        self._classes = word_class[word_order]
        self._words = np.argsort(word_order).astype(np.int32)[places][self._order]
        self._histories = context_hashes
        for feature_hashes in context_hashes:
            feature_hashes[:] = feature_hashes[self._order]

    def _batches(self, weights: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield token indices and their per-level slots, branch signs and log odds for each segment and batch."""
        depths = _code_lengths(self._codes)
        for segment in range(-(-depths.max() // LEVELS_PER_SEGMENT)):
            is_active = depths > segment * LEVELS_PER_SEGMENT
            region_size, node_slots, path_signs = _get_path_segment(
                self._codes[is_active], segment, len(weights)
            )
            priors = self._odds.T[
                segment * LEVELS_PER_SEGMENT : (segment + 1) * LEVELS_PER_SEGMENT
            ].take(self._classes[is_active], axis=1)
            tokens = np.flatnonzero(is_active[self._words]).astype(np.int32)
            word_to_path = np.cumsum(is_active) - 1
            for batch in np.split(
                tokens, range(_TOKENS_PER_BATCH, len(tokens), _TOKENS_PER_BATCH)
            ):
                path_indices = word_to_path.take(self._words.take(batch))
                context_hashes = self._histories.take(batch, axis=1) & region_size - 1
                slots = context_hashes.astype(np.intp)[:, None] ^ node_slots.take(
                    path_indices, axis=1
                ).astype(np.intp)
                signs = path_signs.take(path_indices, axis=1).astype(np.float32)
                yield batch, slots, signs, priors.take(
                    path_indices, axis=1
                ) + signs * weights.take(slots).sum(axis=0)

    def log_chances(self, weights: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each token."""
        sorted_log_probs, log_probs = np.zeros((2, len(self._order)), np.float32)
        for tokens, _, signs, log_odds in self._batches(weights):
            sorted_log_probs[tokens] += (
                np.abs(signs)
                * (np.minimum(log_odds, 0) - np.log1p(np.exp(-np.abs(log_odds))))
            ).sum(axis=0)
        log_probs[self._order] = sorted_log_probs
        return log_probs / np.log(10)

    def add_errors(self, weights: np.ndarray, errors: np.ndarray) -> None:
        """Accumulate each decision's error in its slots: signed in the real part, absolute in the imaginary part."""
        for _, slots, signs, log_odds in self._batches(weights):
            signed_errors = (signs * (1 - np.tanh(log_odds / 2)) / 2).ravel()
            packed_errors = (
                np.stack([signed_errors, np.abs(signed_errors)], axis=1)
                .view(np.complex64)
                .ravel()
            )
            for feature_slots in slots:
                np.add.at(errors, feature_slots.ravel(), packed_errors)
