"""A MinHash LSH forest (Bawa et al., WWW 2005) over word shingles, local to a single task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from closebook.llm.arrays import (
    TextBuffer,
    SlidingWindows,
    mix64,
    dictionary_encode_lists,
    counts_to_offsets,
    counts_to_parent_indices,
)

_COMPARISON_BATCH_WORDS = 1 << 18


@dataclass(frozen=True)
class LSHForest:
    """Similarity settings and prefix trie search for near-duplicate texts.

    Two texts are linked if their sets of `shingle_words` consecutive lowercased words have a
    Jaccard similarity of at least `threshold`. A text with fewer words is a single shingle. In each
    of the `trees`, a text's label is a signature of `depth` MinHash values, so texts of similarity
    s share a prefix of d values with probability s ** d.
    """

    threshold: float = 0.8
    recall: float = 0.9999
    shingle_words: int = 5
    trees: int = 32
    depth: int = 8

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or self.missed(self.threshold, 1) > 1 - self.recall
        ):
            raise ValueError(
                f"{self.trees} trees cannot reach this recall at this threshold"
            )

    def missed(self, similarity: np.ndarray | float, depth: int) -> np.ndarray | float:
        """Return the probability that two texts share no prefix of `depth` values in any tree."""
        return (1 - similarity**depth) ** self.trees

    def labels(self, texts: pa.Array) -> np.ndarray:
        """Return MinHash signatures with shape (trees, depth, texts)."""
        words = TextBuffer(pc.utf8_lower(texts)).words()
        shingles = SlidingWindows(
            words.hashes(), words.counts, self.shingle_words, pad=True
        )
        # Odd factors permute the odd numbers, and the shingle hashes are already well mixed.
        hashes = shingles.hashes().astype(np.uint32) | 1
        factors = mix64(np.arange(self.trees * self.depth)).astype(np.uint32) | 1
        offsets = counts_to_offsets(shingles.counts)[:-1]
        minhashes = [
            np.minimum.reduceat(hashes * factor, offsets) for factor in factors
        ]
        return np.reshape(minhashes, (self.trees, self.depth, len(texts)))

    def subtrees(self, texts: pa.Array) -> np.ndarray:
        """Return LSH bucket keys with shape (texts, trees).

        Each key hashes the longest signature prefix that meets the target recall at the threshold.
        """
        depth = self.depth
        while self.missed(self.threshold, depth) > 1 - self.recall:
            depth -= 1
        labels = self.labels(texts)
        prefixes = mix64(np.arange(self.trees))[:, None]
        for level in range(depth):
            prefixes = mix64(prefixes + labels[:, level])
        return prefixes.T.astype(np.int64)

    def links(self, texts: pa.Array, pair_mask: np.ndarray) -> np.ndarray:
        """Return the exact Jaccard similarity of linked pairs in `pair_mask`, and 0 elsewhere.

        The mask and the result are symmetric matrices. Each text's search starts at its leaves and
        shortens the prefixes one value at a time, verifying new candidates. It stops once the
        expected number of missed links is at most 1 - `recall`. The estimate includes one
        hypothetical link at the threshold and, for each link found, the expected misses at the same
        similarity. A text with many weak links therefore searches shorter prefixes than one with a
        few close duplicates.
        """
        tries = _PrefixTries(self.labels(texts))
        sets = _ShingleSets(texts, self.shingle_words)
        similarities = np.zeros(pair_mask.shape)
        unverified = np.triu(pair_mask, 1)
        active = np.arange(len(texts))
        for depth in range(self.depth, 0, -1):
            candidates = np.zeros_like(unverified)
            candidates[active] = tries.neighbours(active, depth)
            left, right = np.nonzero((candidates | candidates.T) & unverified)
            unverified[left, right] = False
            scores = sets.jaccard(left, right)
            similarities[left, right] = np.where(scores >= self.threshold, scores, 0)

            left, right = np.nonzero(similarities)
            miss_probability = self.missed(similarities[left, right], depth)
            miss_odds = np.tile(miss_probability / (1 - miss_probability), 2)
            expected_misses = np.bincount(
                np.concatenate([left, right]), miss_odds, len(texts)
            )
            expected_misses = expected_misses + self.missed(self.threshold, depth)
            active = active[expected_misses[active] > 1 - self.recall]
            if not len(active) or not unverified.any():
                break
        return similarities + similarities.T

    def in_core(self, texts: pa.Array, is_reference: np.ndarray) -> np.ndarray:
        """Return a mask of texts close enough to the consensus that any two of them are linked.

        The consensus is the n shingles present in a majority of the reference texts. Two texts that
        lack m and m' of them and have e and e' extra shingles have an intersection of at least
        n - m - m' and a union of at most n + e + e'. A text is in the core if it uses less than
        half of the slack allowed by the threshold.
        """
        text_indices, shingles = _distinct_shingles(texts, self.shingle_words)
        consensus = (
            2 * np.bincount(shingles, is_reference[text_indices]) > is_reference.sum()
        )
        n_shared = np.bincount(text_indices, consensus[shingles])
        n_missing = consensus.sum() - n_shared
        n_extra = np.bincount(text_indices) - n_shared
        slack = (1 - self.threshold) * consensus.sum()
        return n_missing + self.threshold * n_extra < slack / 2 - 1e-6


def _distinct_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (text index, shingle id) pairs. Ids are dictionary-encoded, not hashed."""
    words, counts, _ = dictionary_encode_lists(
        pc.ascii_split_whitespace(pc.utf8_lower(texts))
    )
    windows = SlidingWindows(words + 1, counts, width, pad=True)
    packed = np.sort(
        counts_to_parent_indices(windows.counts) << 32
        | windows.numbers(across_texts=True)
    )
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return packed >> 32, packed & 0xFFFFFFFF


class _PrefixTries:
    """Prefix tries stored as sorted labels. Each node is a run of labels that share a prefix."""

    def __init__(self, labels: np.ndarray) -> None:
        order = np.lexsort(labels.transpose(1, 0, 2)[::-1])
        sorted_labels = np.take_along_axis(labels, order[:, None, :], axis=2)
        equals_previous = sorted_labels == np.roll(sorted_labels, 1, axis=2)
        self._shared_with_previous = np.logical_and.accumulate(
            equals_previous, axis=1
        ).sum(axis=1)
        self._places = np.argsort(order, axis=1)

    def neighbours(self, query_indices: np.ndarray, depth: int) -> np.ndarray:
        """Return, per query text, a mask of texts sharing its `depth`-value prefix in any tree."""
        nodes = np.cumsum(self._shared_with_previous < depth, axis=1, dtype=np.int32)
        shares_prefix = np.zeros((len(query_indices), nodes.shape[1]), bool)
        for node_ids in np.take_along_axis(nodes, self._places, axis=1):
            shares_prefix |= node_ids[query_indices, None] == node_ids
        return shares_prefix


class _ShingleSets:
    """Exact shingle sets. Shingles that occur in multiple texts are stored in per-text bitsets."""

    def __init__(self, texts: pa.Array, width: int) -> None:
        text_indices, shingles = _distinct_shingles(texts, width)
        self._sizes = np.bincount(text_indices)

        is_shared = np.bincount(shingles) > 1
        mask = is_shared[shingles]
        bits = (np.cumsum(is_shared) - 1)[shingles[mask]]
        self._bits = np.zeros((len(texts), is_shared.sum() // 64 + 1), np.uint64)
        flat_index = text_indices[mask] * self._bits.shape[1] + (bits >> 6)
        np.add.at(
            self._bits.reshape(-1),
            flat_index,
            np.uint64(1) << (bits & 63).astype(np.uint64),
        )

    def jaccard(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_shared = np.empty(len(left), np.int64)
        batch_size = max(1, _COMPARISON_BATCH_WORDS // self._bits.shape[1])
        for start in range(0, len(left), batch_size):
            batch = slice(start, start + batch_size)
            intersection = self._bits[left[batch]] & self._bits[right[batch]]
            n_shared[batch] = np.bitwise_count(intersection).sum(axis=1)
        return n_shared / (self._sizes[left] + self._sizes[right] - n_shared)
