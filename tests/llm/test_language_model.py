import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from blendbook.llm import blocks
from blendbook.llm.language_model import (
    LEVELS,
    fit_interpolated_model,
    fit_mixture_weights,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    random_text,
    normalize_rows,
    with_edge_case_rows,
    split_words,
)
from tests.support import assert_same_rows
from tests.support import rows as records


def ngrams_per_token(text: str, order: int) -> list[list[tuple]]:
    """Return the n-grams ending at each token, using 0 and None as the start and end markers."""
    tokens = [0, *split_words(text), None]
    return [
        [tuple(tokens[max(0, pos - n) : pos + 1]) for n in range(order)]
        for pos in range(1, len(tokens))
    ]


def compute_reference_scores(
    rows, is_held_out, parameters: dict, order: int = 3
) -> list[dict]:
    train_ngrams = [
        ngrams
        for doc_id, text in normalize_rows(rows)
        if not is_held_out(doc_id)
        for ngrams in ngrams_per_token(text, order)
    ]
    ngram_counts = Counter(
        (n, ngram) for ngrams in train_ngrams for n, ngram in enumerate(ngrams)
    )
    context_counts = Counter(
        (n, ngram[:-1]) for ngrams in train_ngrams for n, ngram in enumerate(ngrams)
    )
    vocab_size = len({ngrams[0] for ngrams in train_ngrams}) + 1
    weights_by_bucket = dict(
        zip(parameters["buckets"], np.reshape(parameters["weights"], (-1, order + 1)))
    )

    def compute_probability(ngrams):
        observed_counts = [
            (ngram_counts[n, ngram], context_counts[n, ngram[:-1]])
            for n, ngram in enumerate(ngrams)
            if context_counts[n, ngram[:-1]]
        ]
        estimates = [
            1 / vocab_size,
            *(count / context_count for count, context_count in observed_counts),
        ]
        weights = weights_by_bucket.get(
            len(observed_counts) * LEVELS + observed_counts[-1][1].bit_length(),
            [1 / len(estimates)] * len(estimates),
        )
        return sum(weight * estimate for weight, estimate in zip(weights, estimates))

    results = []
    for doc_id, text in normalize_rows(rows):
        doc_ngrams = ngrams_per_token(text, order)
        unigram_counts = [ngram_counts[0, ngrams[0]] for ngrams in doc_ngrams]
        results.append(
            {
                "doc_id": doc_id,
                "held_out": is_held_out(doc_id),
                "n_tokens": len(doc_ngrams),
                "n_known": sum(count > 0 for count in unigram_counts),
                "train_tokens": len(train_ngrams),
                "base_score": sum(
                    math.log10((count + 0.5) / (len(train_ngrams) + 0.5 * vocab_size))
                    for count in unigram_counts
                ),
                "score": sum(
                    math.log10(compute_probability(ngrams)) for ngrams in doc_ngrams
                ),
            }
        )
    return results


def random_phrase_texts(rng: random.Random, n_documents: int) -> list[str]:
    phrases = [random_text(rng, 4) for _ in range(40)]
    return [
        " ".join(rng.choices(phrases, k=rng.randint(1, 12))) + " " + random_text(rng, 2)
        for _ in range(n_documents)
    ]


@pytest.mark.parametrize(("order", "fan_out"), [(3, 1024), (2, 3)])
def test_scores_match_reference_implementation(spark, monkeypatch, order, fan_out):
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    rng = random.Random(1)
    rows = with_edge_case_rows(
        assign_doc_ids(
            [*EDGE_CASE_TEXTS, *random_phrase_texts(rng, 150), random_text(rng, 30_000)]
        )
    )
    model = fit_interpolated_model(
        create_corpus_df(spark, rows), pmod("doc_id", lit(4)) == 1, order, error_bits=40
    )
    (parameters,) = records(model.parameters)
    assert_same_rows(
        records(model.scores),
        compute_reference_scores(
            rows, lambda doc_id: doc_id % 4 == 1, parameters, order
        ),
    )
    assert np.reshape(parameters["weights"], (-1, order + 1)).sum(
        axis=1
    ) == pytest.approx(1)


def test_context_improves_held_out_scores_only_for_dependent_tokens(spark):
    def compute_gain_per_token(texts):
        scores_df = fit_interpolated_model(
            create_corpus_df(spark, list(enumerate(texts))), col("doc_id") % 5 == 1
        ).scores
        return (
            scores_df.filter("held_out")
            .agg(F.sum(col("score") - col("base_score")) / F.sum("n_tokens"))
            .first()[0]
        )

    rng = random.Random(2)
    assert compute_gain_per_token(random_phrase_texts(rng, 400)) > 0.8
    assert (
        abs(
            compute_gain_per_token(
                [" ".join(map(str, rng.choices(range(50), k=60))) for _ in range(400)]
            )
        )
        < 0.01
    )


def test_all_tokens_are_out_of_vocabulary_without_training_documents(spark):
    (row,) = records(
        fit_interpolated_model(
            create_corpus_df(spark, [(1, "some words")]), lit(True)
        ).scores
    )
    assert (
        row["n_tokens"],
        row["n_known"],
        row["train_tokens"],
        row["base_score"],
        row["score"],
    ) == (3, 0, 0, 0, 0)


def test_expectation_maximization_recovers_mixture_weights_per_bucket():
    components = np.array([[0.7, 0.1], [0.2, 0.3], [0.1, 0.6]])
    true_weights = np.array([[0.25, 0.75], [0.9, 0.1]])
    n_tokens = 1e6 * (true_weights @ components.T).ravel()
    fitted_weights = fit_mixture_weights(
        np.repeat([0, 1], 3),
        np.tile(components, (2, 1)),
        n_tokens,
        np.full((2, 2), 0.5),
    )
    assert fitted_weights == pytest.approx(true_weights, abs=2e-3)
