"""MinHash signatures of word shingles, Bayesian pruning of candidate pairs, and exact Jaccard verification."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash

from blendbook.llm.arrays import (
    Words,
    extend_hash,
    mix64,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    split_words,
    concat_ranges,
    to_binary_array,
)

SHINGLE_BATCH_SIZE = 1024
# Signatures store one byte per MinHash value, so distinct values collide with this probability.
COLLISION_PROBABILITY = 1 / 256
POSTERIOR_STEPS = 2000


def _shingle_counts(words: Words, size: int) -> np.ndarray:
    """Count the shingles per text. A text with fewer than `size` words has one; a text with no words has none."""
    return np.maximum(words.per_text - size + 1, words.per_text > 0)


def _shingle_words(words: Words, size: int) -> Iterator[np.ndarray]:
    """Yield the word ids of all shingles, one position at a time. The padding id is the vocabulary size."""
    counts = _shingle_counts(words, size)
    shingle_starts = concat_ranges(lengths_to_offsets(words.per_text)[:-1], counts)
    text_lengths = np.repeat(words.per_text, counts)
    for position in range(size):
        yield np.where(
            position < text_lengths,
            words.ids.take(shingle_starts + position, mode="clip"),
            len(words.vocabulary),
        )


class ShingleSets:
    """Exact shingle sets for a small batch of texts. Shingles are dictionary-encoded rather than hashed."""

    def __init__(self, texts: pa.ChunkedArray, size: int):
        words = split_words(texts)
        word_ids = np.column_stack(list(_shingle_words(words, size)))
        shingles = to_binary_array(
            word_ids.ravel(), size * np.arange(len(word_ids) + 1)
        ).dictionary_encode()
        text_shingle_keys = np.sort(
            parent_indices(_shingle_counts(words, size)).astype(np.int64) << 32
            | shingles.indices.to_numpy()
        )
        text_shingle_keys = text_shingle_keys[run_starts(text_shingle_keys)]
        self.sizes = np.bincount(text_shingle_keys >> 32, minlength=len(texts))
        self._members, self._offsets = text_shingle_keys.astype(
            np.int32
        ), lengths_to_offsets(self.sizes)
        self._marked = np.zeros(len(shingles.dictionary), bool)

    def shared(self, query_index: int, candidates: np.ndarray) -> np.ndarray:
        """Count the shingles the query text shares with each candidate. Candidates must have at least one word."""
        query_shingles = self._members[
            self._offsets[query_index] : self._offsets[query_index + 1]
        ]
        self._marked[query_shingles] = True
        is_shared = self._marked[
            self._members[
                concat_ranges(self._offsets[candidates], self.sizes[candidates])
            ]
        ]
        self._marked[query_shingles] = False
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH settings that control the near-duplicate threshold and recall.

    Two texts are near-duplicates if the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `threshold`. They become a candidate pair if they match in any of `bands` bands of `band_rows` MinHash values;
    with the defaults, a pair exactly at the threshold is missed with probability 1.3e-7. Signatures are then
    compared `batch` values at a time, and a pair is pruned once its posterior probability of reaching the threshold
    falls below `miss_probability` divided by the number of batches (Satuluri and Parthasarathy, "Bayesian Locality
    Sensitive Hashing", 2012).
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 5
    batch: int = 40
    miss_probability: float = 1e-7

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_rows, self.batch) < 1:
            raise ValueError("Shingles, bands and batches need a size of at least 1.")
        if not (0 < self.threshold < 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "The threshold and the miss probability must lie between 0 and 1."
            )

    @property
    def size(self) -> int:
        return self.bands * self.band_rows

    def reaches_threshold(
        self, numerator: np.ndarray, denominator: np.ndarray
    ) -> np.ndarray:
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return numerator * ratio.denominator >= denominator * ratio.numerator

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute each text's distinct shingle count, 128-bit shingle set digest and MinHash signature."""
        words = split_words(batch["text"])
        word_hashes = np.append(words.vocabulary_hashes(), np.uint64(0))
        shingle_hashes = reduce(
            extend_hash,
            (word_hashes[ids] for ids in _shingle_words(words, self.shingle_words)),
        )
        multipliers = (
            mix64(np.arange(1, self.size + 1, dtype=np.uint64)).astype(np.uint32)[
                :, None
            ]
            | 1
        )
        minhashes = np.full((len(batch), self.size), 2**32 - 1, np.uint32)
        set_sizes, digests = [], []
        for doc_minhashes, (start, stop) in zip(
            minhashes,
            pairwise(lengths_to_offsets(_shingle_counts(words, self.shingle_words))),
        ):
            doc_shingles = np.sort(shingle_hashes[start:stop])
            doc_shingles = doc_shingles[run_starts(doc_shingles)]
            set_sizes.append(len(doc_shingles))
            digests.append(xxhash.xxh3_128_digest(doc_shingles))
            for offset in range(0, len(doc_shingles), SHINGLE_BATCH_SIZE):
                permuted = multipliers * (
                    doc_shingles[offset : offset + SHINGLE_BATCH_SIZE].astype(np.uint32)
                    | 1
                )
                np.minimum(doc_minhashes, permuted.min(axis=1), out=doc_minhashes)
        signatures = mix64(minhashes.ravel().astype(np.uint64)).astype(np.uint8)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(set_sizes, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
                "signature": to_binary_array(
                    signatures, self.size * np.arange(len(batch) + 1)
                ),
            }
        )

    @cached_property
    def checkpoints(self) -> list[tuple[int, int]]:
        """Pruning thresholds per batch, as (MinHash values compared so far, minimum matches to keep a pair).

        Uses a uniform prior on the similarity and integrates the posterior over a grid.
        """
        similarity = (np.arange(POSTERIOR_STEPS) + 0.5) / POSTERIOR_STEPS
        match_prob = similarity + (1 - similarity) * COLLISION_PROBABILITY
        meets_threshold = similarity + 0.5 / POSTERIOR_STEPS > self.threshold
        batch_ends = [*range(self.batch, self.size, self.batch), self.size]
        min_matches = []
        for n_compared in batch_ends:
            matches = np.arange(n_compared + 1)[:, None]
            log_likelihood = matches * np.log(match_prob) + (
                n_compared - matches
            ) * np.log1p(-match_prob)
            posterior = np.exp(
                log_likelihood - log_likelihood.max(axis=1, keepdims=True)
            )
            tail_prob = posterior[:, meets_threshold].sum(axis=1) / posterior.sum(
                axis=1
            )
            min_matches.append(
                int(np.argmax(tail_prob >= self.miss_probability / len(batch_ends)))
            )
        return list(zip(batch_ends, min_matches))

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `signatures` row index pairs that pass every checkpoint. Most dissimilar pairs fail the first."""
        matches, start = np.zeros(len(left), np.int64), 0
        for stop, min_matches in self.checkpoints:
            signature_slice = np.ascontiguousarray(signatures[:, start:stop])
            matches += (
                signature_slice.take(left, axis=0)
                == signature_slice.take(right, axis=0)
            ).sum(axis=1, dtype=np.int32)
            keep_mask = matches >= min_matches
            left = left[keep_mask]
            right = right[keep_mask]
            matches = matches[keep_mask]
            start = stop
        return left, right

    def first_shared_band(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        is_match = signatures[left] == signatures[right]
        return (
            is_match.reshape(len(left), self.bands, self.band_rows)
            .all(axis=2)
            .argmax(axis=1)
        )
