"""An n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates of all orders.
The weights depend on the token's bucket, defined by the order and frequency of its longest context seen in
training. They are fitted by expectation-maximisation on leave-one-out counts: each training document is held out in
turn, and its tokens are predicted from the counts of all other training documents.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct

from blendbook.llm.arrays import (
    Groups,
    extend_hash,
    lengths_to_offsets,
    parent_indices,
    run_starts,
    split_words,
)
from blendbook.llm.blocks import (
    PartialAggregate,
    aggregate_across_blocks,
    partition_into_blocks,
    decode_replies,
    cogroup_blocks,
)
from blendbook.llm.corpus import documents

BLOCK_BYTES = 6 << 20
MAX_ORDER = 8
BEGIN, END = 1, 2
# Counts and probabilities are quantised to their base-2 logarithm, which fits in this many bits.
LEVEL_BITS = 6
LEVELS = 1 << LEVEL_BITS
EM_TOLERANCE = 1e-9

EVENTS_SCHEMA = "cell long, n_tokens long, n_types double"
PARAMETERS_SCHEMA = (
    "train_tokens long, vocabulary long, buckets array<int>, weights array<double>"
)
SCORES_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class InterpolatedModel(NamedTuple):
    """Per-document `scores` and one row of `parameters`: token count, vocabulary size and flattened bucket weights."""

    scores: DataFrame
    parameters: DataFrame


class _TokenBlock:
    """The flattened tokens of a block of documents: each document's words followed by an end token."""

    def __init__(self, rows: pa.Table, order: int, key_bits: int):
        words = split_words(rows["text"])
        self.order, self.spare_bits = order, 64 - key_bits
        self.lengths = words.per_text + 1
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        self.tokens = np.insert(
            words.vocabulary_hashes()[words.ids], np.cumsum(words.per_text), END
        )
        self.training = np.repeat(~rows["held_out"].to_numpy(), self.lengths)

    def _previous(self, values: np.ndarray, fill_value) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    @cached_property
    def words(self) -> Groups:
        return Groups(self.tokens)

    def _grams(self) -> Iterator[Groups]:
        """Yield the n-grams ending at each token, grouped by hash, for n from 1 to `order`."""
        yield self.words
        hashes = self.tokens
        for _ in range(1, self.order):
            hashes = extend_hash(self._previous(hashes, BEGIN), self.tokens)
            yield Groups(hashes >> self.spare_bits << self.spare_bits)

    def tallies(self) -> list[PartialAggregate]:
        """Return the block's training n-gram counts for each order from 0. The single 0-gram counts all tokens."""
        train_mask = self.training.astype(np.int32)
        zero_gram_counts = np.zeros(1, np.uint64), train_mask.sum(keepdims=True)
        return [
            zero_gram_counts,
            *(
                (ngrams.keys, ngrams.reduce(np.add.reduceat, train_mask))
                for ngrams in self._grams()
            ),
        ]

    def _in_own_document(self, ngrams: Groups) -> np.ndarray:
        """Count each token's n-gram within its document. Relies on a stable sort to keep those occurrences adjacent."""
        is_run_start = np.zeros(len(self.tokens) + 1, bool)
        is_run_start[run_starts(parent_indices(self.lengths).take(ngrams.order))] = (
            is_run_start[ngrams.starts]
        ) = is_run_start[-1] = True
        run_lengths = np.diff(np.flatnonzero(is_run_start)).astype(np.int32)
        return ngrams.unsorted(
            run_lengths.take(np.cumsum(is_run_start[:-1], dtype=np.int32) - 1)
        )

    def counts(
        self, global_counts: Sequence[np.ndarray], deleted: bool
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the training counts of each token's n-gram and its context, for each order.

        If `deleted` is true, exclude the token's own document from the counts (leave-one-out).
        """
        context_count = global_counts[0] - deleted * self.training * np.repeat(
            self.lengths, self.lengths
        )
        for n, ngrams in enumerate(self._grams(), 1):
            count = global_counts[n].take(ngrams.index)
            if deleted:
                count -= self.training * self._in_own_document(ngrams)
            yield count, context_count
            if n == 1:
                n_documents = count[self.starts + self.lengths - 1]
            # Every n-gram occurrence that does not end a document is the context of exactly one (n+1)-gram.
            context_count = self._previous(count, n_documents)


def _rebucket(bucket: np.ndarray, n: int, context_count: np.ndarray) -> None:
    """Reassign tokens whose order-`n` context was seen to the bucket for that order and frequency, in place."""
    np.copyto(bucket, n * LEVELS + np.frexp(context_count)[1], where=context_count > 0)


def _count_held_out_events(
    rows: pa.Table, replies: pa.Table, order: int, key_bits: int
) -> pa.Table:
    """Count training tokens by `cell`, a key that packs their bucket and their estimates rounded to powers of two.

    Each occurrence of a word adds 1 / frequency to `n_types`, so the sum over all cells is the vocabulary size.
    """
    block = _TokenBlock(rows, order, key_bits)
    global_counts = decode_replies(replies)
    bucket, cell = np.zeros((2, len(block.tokens)), np.int64)
    for n, (count, context_count) in enumerate(
        block.counts(global_counts, deleted=True), 1
    ):
        _rebucket(bucket, n, context_count)
        is_seen = (count > 0) & (count <= context_count)
        level = np.frexp(np.sqrt(2) * context_count / np.maximum(count, 1))[1]
        cell |= (is_seen * level).astype(np.int64) << LEVEL_BITS * (n - 1)
    type_weights = block.training / np.maximum(global_counts[1], 1).take(
        block.words.index
    )
    cell_groups = Groups(cell | bucket << LEVEL_BITS * order)
    return pa.table(
        {
            "cell": cell_groups.keys,
            "n_tokens": cell_groups.reduce(
                np.add.reduceat, block.training.astype(np.int64)
            ),
            "n_types": cell_groups.reduce(np.add.reduceat, type_weights),
        }
    )


def _uniform_weights(order: int) -> np.ndarray:
    """Return equal weights per bucket over the uniform distribution and the orders whose context was seen."""
    is_active = (
        np.arange(order + 1) <= np.arange((order + 1) * LEVELS)[:, None] // LEVELS
    )
    return is_active / is_active.sum(axis=1, keepdims=True)


def fit_mixture_weights(
    bucket: np.ndarray, estimates: np.ndarray, n_tokens: np.ndarray, prior: np.ndarray
) -> np.ndarray:
    """Fit the per-bucket mixture weights that maximise the events' likelihood, using expectation-maximisation.

    `prior` adds a pseudocount of one token per bucket, so no active component's weight drops to zero.
    """
    weights, prev_objective = prior, -np.inf
    while True:
        responsibilities = weights[bucket] * estimates
        mixture_probs = responsibilities.sum(axis=1)
        objective = n_tokens @ np.log(mixture_probs) + prior[prior > 0] @ np.log(
            weights[prior > 0]
        )
        if objective - prev_objective <= EM_TOLERANCE * n_tokens.sum():
            return weights
        responsibilities *= (n_tokens / mixture_probs)[:, None]
        expected_counts = prior + np.column_stack(
            [np.bincount(bucket, resp, len(prior)) for resp in responsibilities.T]
        )
        weights = expected_counts / expected_counts.sum(axis=1, keepdims=True)
        prev_objective = objective


def _fit_parameters(events: pa.Table, order: int) -> pa.Table:
    events = events.sort_by("cell")
    cell = events["cell"].to_numpy()
    n_tokens = events["n_tokens"].to_numpy()
    vocab_size = round(events["n_types"].to_numpy().sum())
    levels = cell[:, None] >> LEVEL_BITS * np.arange(order) & LEVELS - 1
    estimates = np.column_stack(
        [
            np.full(len(cell), 1 / (vocab_size + 1)),
            np.where(levels, 0.5 ** (levels - 1), 0),
        ]
    )
    bucket = cell >> LEVEL_BITS * order
    weights = fit_mixture_weights(bucket, estimates, n_tokens, _uniform_weights(order))
    used_buckets = np.unique(bucket[n_tokens > 0])
    return pa.table(
        {
            "train_tokens": [int(n_tokens.sum())],
            "vocabulary": [vocab_size],
            "buckets": pa.array([used_buckets], pa.list_(pa.int64())).cast(
                pa.list_(pa.int32())
            ),
            "weights": pa.array(
                [weights[used_buckets].ravel()], pa.list_(pa.float64())
            ),
        }
    )


def _score(rows: pa.Table, replies: pa.Table, order: int, key_bits: int) -> pa.Table:
    block = _TokenBlock(rows, order, key_bits)
    model = rows["model"][0].as_py()
    weights = _uniform_weights(order)
    weights[model["buckets"]] = np.reshape(model["weights"], (-1, order + 1))
    n_outcomes = model["vocabulary"] + 1

    bucket = np.zeros(len(block.tokens), np.int64)
    estimates = [1 / n_outcomes]
    for n, (count, context_count) in enumerate(
        block.counts(decode_replies(replies), deleted=False), 1
    ):
        _rebucket(bucket, n, context_count)
        estimates.append(np.minimum(count / np.maximum(context_count, 1), 1))
        if n == 1:
            n_known = np.add.reduceat(count > 0, block.starts, dtype=np.int64)
            base_score = np.add.reduceat(
                np.log10((count + 0.5) / (context_count + 0.5 * n_outcomes)),
                block.starts,
            )
    probability = sum(
        weights[bucket, n] * estimate for n, estimate in enumerate(estimates)
    )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "held_out": rows["held_out"],
            "n_tokens": block.lengths,
            "n_known": n_known,
            "train_tokens": np.full(len(rows), model["train_tokens"], np.int64),
            "base_score": base_score,
            "score": np.add.reduceat(np.log10(probability), block.starts),
        }
    )


def fit_interpolated_model(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    error_bits: int = 20,
    block_bytes: int = BLOCK_BYTES,
) -> InterpolatedModel:
    """Train on the documents where `held_out` is false or null, and score every document.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. Each row of scores has
    `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, the log10 probability `score`,
    and `base_score`, a unigram baseline with add-0.5 smoothing. Out-of-vocabulary words share one outcome. A null
    or empty text has only the end token, and every occurrence of a duplicate row counts in training. With no
    training documents, every token is out of vocabulary and has probability 1.

    No pruning or sampling is applied. Words are identified by 64-bit hashes, and longer n-grams by fingerprints
    whose width grows with the corpus, so about one lookup in 2 ** `error_bits` hits a hash collision. Only the
    cell counts are gathered in a single task, and that table's size depends on the logarithms of the counts.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {MAX_ORDER}.")
    blocks = partition_into_blocks(
        documents(docs, held_out.eqNullSafe(True).alias("held_out")), block_bytes
    )
    # Assume roughly one token per eight bytes of text.
    ngram_kwargs = {
        "order": order,
        "key_bits": min(
            64, (blocks.count * blocks.size // 8).bit_length() + error_bits
        ),
    }

    global_counts = aggregate_across_blocks(
        blocks,
        lambda rows: _TokenBlock(rows, **ngram_kwargs).tallies(),
        [np.add.reduceat],
        lambda _, n: n,
    )
    parameters = (
        cogroup_blocks(
            blocks.rows,
            global_counts,
            partial(_count_held_out_events, **ngram_kwargs),
            EVENTS_SCHEMA,
        )
        .groupBy("cell")
        .agg(F.sum("n_tokens").alias("n_tokens"), F.sum("n_types").alias("n_types"))
        .groupBy()
        .applyInArrow(lambda events: _fit_parameters(events, order), PARAMETERS_SCHEMA)
    )
    docs_with_model = blocks.rows.withColumn(
        "model", parameters.select(struct("*")).scalar()
    )
    return InterpolatedModel(
        cogroup_blocks(
            docs_with_model,
            global_counts,
            partial(_score, **ngram_kwargs),
            SCORES_SCHEMA,
        ),
        parameters,
    )
