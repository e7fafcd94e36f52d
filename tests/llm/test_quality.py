import random

import numpy as np
import pyarrow as pa
import pytest

from blendbook.llm.quality import (
    QualityModel,
    fit_quality_model,
    score_quality,
    term_vectors,
    filter_by_quality,
)
from blendbook.session import create_literal_df
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, random_text
from tests.support import collect_sorted_tuples

LABEL_SCHEMA = "doc_id long, quality int"


def random_low_quality_text(rng: random.Random) -> str:
    """Generate synthetic, deliberately low-quality text."""
    words = random_text(rng, 60).split()
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join(sorted(words[:4] * 15))]
    )


@pytest.fixture(scope="module")
def labelled() -> list[tuple[int, str]]:
    rng = random.Random(1)
    return [
        (doc_id, random_text(rng, 60) if doc_id % 3 else random_low_quality_text(rng))
        for doc_id in range(400)
    ]


@pytest.fixture(scope="module")
def model(spark, labelled) -> QualityModel:
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)] + [
        (1, 1),
        (301, None),
        (None, 1),
        (999, 0),
    ]
    docs_df = create_corpus_df(spark, [*labelled, labelled[0]])
    return fit_quality_model(
        docs_df, create_literal_df(spark, labels, LABEL_SCHEMA), max_examples=200
    )


def test_classifies_unlabelled_documents_from_bounded_training_sample(
    spark, labelled, model
):
    docs_df = create_corpus_df(spark, labelled[300:])
    filtered_df = filter_by_quality(docs_df, model)
    assert len(model.labels) == 200
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(filtered_df, "doc_id") == [
        (doc_id,) for doc_id in range(300, 400) if doc_id % 3
    ]


def test_score_depends_only_on_full_text(spark, model):
    rng = random.Random(2)
    high_quality_prefix = random_text(rng, 300)
    texts = [
        *EDGE_CASE_TEXTS,
        high_quality_prefix,
        high_quality_prefix + " " + " | ".join(random_text(rng, 100_000).split()),
    ]
    rows = [*enumerate(texts), *enumerate(texts, 100), (0, None), (None, "no id")]
    scored_rows = collect_sorted_tuples(
        score_quality(create_corpus_df(spark, rows), model)
    )
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) - 1
    assert all(
        0 <= scores[n] <= 1 and scores[n] == pytest.approx(scores[n + 100])
        for n in range(len(texts))
    )
    assert scores[0] == scores[1] == pytest.approx(model.labels.mean())
    assert scores[len(texts) - 2] > 0.5 > scores[len(texts) - 1]


def test_votes_match_brute_force_cosine_knn():
    rng = np.random.default_rng(3)
    points = rng.normal(size=(5300, 6))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    examples = points[:5000]
    queries = points[5000:]
    labels = rng.integers(0, 2, 5000).astype(float)
    expected = []
    for similarities in queries @ examples.T:
        nearest = np.argsort(similarities)[-7:]
        expected.append(np.average(labels[nearest], weights=similarities[nearest]))
    assert QualityModel(np.eye(6), examples, labels, 7).vote(queries) == pytest.approx(
        expected
    )


def test_vote_includes_all_tied_neighbours():
    model = QualityModel(
        np.eye(1), np.ones((4, 1)), np.array([1.0, 0, 0, 0]), neighbours=1
    )
    assert model.vote(np.ones((1, 1))) == pytest.approx([0.25])


def test_terms_do_not_cross_document_boundaries():
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    assert np.array_equal(
        term_vectors(pa.array(texts)),
        np.vstack([term_vectors(pa.array([text])) for text in texts]),
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = create_corpus_df(spark, [(1, "some text"), (2, None)])
    model = fit_quality_model(docs_df, create_literal_df(spark, [], LABEL_SCHEMA))
    assert collect_sorted_tuples(score_quality(docs_df, model)) == [(1, 0.5), (2, 0.5)]
