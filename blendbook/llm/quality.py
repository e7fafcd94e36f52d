"""Document quality classifier using similarity-weighted k-nearest neighbours in a latent semantic (LSA) space."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, coalesce, col, lit, xxhash64

from blendbook.llm.arrays import (
    parent_indices,
    slices,
    split_words,
    to_binary_array,
    flatten_strings,
)
from blendbook.llm.corpus import documents
from blendbook.session import broadcast

# ASCII character classes. Two extra classes cover the remaining ASCII characters and all non-ASCII bytes.
CHARACTER_CLASSES = (
    ascii_lowercase,
    ascii_uppercase,
    digits,
    " \t",
    "\n\r",
    ".,;:?'\"()-",
)
N_CHARACTER_CLASSES = len(CHARACTER_CLASSES) + 2
WORD_TERMS = 480
DISTANCE_TERMS = 32
N_TERMS = N_CHARACTER_CLASSES**3 + WORD_TERMS + DISTANCE_TERMS
PRODUCTS_PER_BATCH = 1 << 20
# Tolerance for rounding error when comparing cosine similarities.
EPSILON = 1e-9


def _count_matrix(
    rows: np.ndarray, terms: np.ndarray, n_rows: int, n_terms: int
) -> np.ndarray:
    return np.bincount(rows * n_terms + terms, minlength=n_rows * n_terms).reshape(
        n_rows, n_terms
    )


def _shape_trigram_counts(texts: pa.Array) -> np.ndarray:
    """Count the byte trigrams in each text after mapping every byte to its character class."""
    byte_to_class = np.full(256, N_CHARACTER_CLASSES - 2, np.int16)
    byte_to_class[128:] = N_CHARACTER_CLASSES - 1
    for class_id, characters in enumerate(CHARACTER_CLASSES):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = flatten_strings(texts)
    class_ids = byte_to_class.take(data)
    rows = parent_indices(np.diff(offsets))
    trigrams = (
        class_ids[:-2] * N_CHARACTER_CLASSES + class_ids[1:-1]
    ) * N_CHARACTER_CLASSES + class_ids[2:]
    same_text = rows[:-2] == rows[2:]
    return _count_matrix(
        rows[2:][same_text], trigrams[same_text], len(texts), N_CHARACTER_CLASSES**3
    )


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count hashed words and log2-bucketed distances between repeats of a word (bucket 0 for a first occurrence)."""
    words = split_words(texts)
    rows = parent_indices(words.per_text)
    hash_buckets = (words.vocabulary_hashes() % WORD_TERMS).astype(np.int32)[words.ids]
    sorted_keys = np.sort(words.ids.astype(np.int64) << 32 | np.arange(len(rows)))
    word_id = sorted_keys >> 32
    position = sorted_keys.astype(np.int32)
    row = rows[position]
    distance = np.zeros(len(rows), np.int32)
    distance[1:] = np.diff(position) * (
        (word_id[1:] == word_id[:-1]) & (row[1:] == row[:-1])
    )
    return (
        _count_matrix(rows, hash_buckets, len(texts), WORD_TERMS),
        _count_matrix(row, np.frexp(distance)[1], len(texts), DISTANCE_TERMS),
    )


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return one row per text: the square roots of its relative term frequencies in each of three feature groups."""
    feature_groups = _shape_trigram_counts(texts), *_word_counts(texts)
    frequencies = [
        counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
        for counts in feature_groups
    ]
    return np.sqrt(np.hstack(frequencies), dtype=np.float32)


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), EPSILON)


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN model: the LSA `projection` of term vectors, and the training set's unit `vectors` and `labels`."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def embed(self, texts: pa.Array) -> np.ndarray:
        return _l2_normalise(term_vectors(texts) @ self.projection)

    def vote(self, vectors: np.ndarray) -> np.ndarray:
        """Return the similarity-weighted mean label of the nearest examples, found by brute-force cosine search."""
        if not len(self.labels):
            return np.full(len(vectors), 0.5)
        scores = np.full(len(vectors), self.labels.mean())
        kth = -min(self.neighbours, len(self.labels))
        batch_size = max(1, PRODUCTS_PER_BATCH // len(self.labels))
        for start in range(0, len(vectors), batch_size):
            similarities = vectors[start : start + batch_size] @ self.vectors.T
            cutoff = np.maximum(
                np.partition(similarities, kth, axis=1)[:, kth] - EPSILON, EPSILON
            )
            row, example = np.divmod(
                np.flatnonzero(similarities >= cutoff[:, None]), len(self.labels)
            )
            weights = similarities[row, example]
            total_weight = np.bincount(row, weights, len(similarities))
            weighted_sum = np.bincount(
                row, weights * self.labels[example], len(similarities)
            )
            np.divide(
                weighted_sum,
                total_weight,
                out=scores[start : start + batch_size],
                where=total_weight > 0,
            )
        return scores


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most `max_examples` labelled documents by id hash and return their labels and term vectors."""

    def vectorise(batch: pa.RecordBatch) -> pa.RecordBatch:
        terms = to_binary_array(
            term_vectors(batch["text"]).ravel(), N_TERMS * np.arange(len(batch) + 1)
        )
        return batch.select(["doc_id", "label"]).append_column("terms", terms)

    texts = documents(docs)
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy(col("doc_id").cast("long").alias("doc_id"))
        .agg(avg("quality").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .mapInArrow(
            lambda batches: map(vectorise, slices(batches)),
            "doc_id long, label double, terms binary",
        )
    )


def _fit_latent_space(examples: pa.Table, dimensions: int) -> pa.Table:
    """Fit the LSA projection and return the serialised `QualityModel` arrays as a single row."""
    examples = examples.sort_by("doc_id")
    terms = flatten_strings(examples["terms"])[0].view(np.float32).reshape(-1, N_TERMS)
    idf = (1 + np.log((1 + len(terms)) / (1 + np.count_nonzero(terms, axis=0)))).astype(
        np.float32
    )
    tfidf = _l2_normalise(terms * idf)
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    projection = idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(terms))]
    arrays = {
        "projection": projection,
        "vectors": _l2_normalise(terms @ projection),
        "labels": examples["label"].to_numpy(),
    }
    return pa.table({name: [array.tobytes()] for name, array in arrays.items()})


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 8192,
    dimensions: int = 48,
    neighbours: int = 15,
) -> QualityModel:
    """Train on at most `max_examples` documents that are labelled 0 or 1 in `labels` (`doc_id`, `quality`).

    The latent space is spanned by the leading singular vectors of the examples' TF-IDF matrix. The model's size
    is bounded by the parameters: 3.6 MB with the defaults. Other label values, nulls and labels for unknown
    documents are ignored. A document with multiple labels counts once, using its mean label.
    """
    fitted = (
        _sample_examples(docs, labels, max_examples)
        .groupBy()
        .applyInArrow(
            lambda examples: _fit_latent_space(examples, dimensions),
            "projection binary, vectors binary, labels binary",
        )
    )
    (model_row,) = fitted.collect() or [(b"", b"", b"")]
    projection, vectors, train_labels = map(np.frombuffer, model_row)
    n_dims = len(projection) // N_TERMS
    return QualityModel(
        projection.reshape(N_TERMS, n_dims),
        vectors.reshape(len(train_labels), n_dims),
        train_labels,
        neighbours,
    )


def _score(docs: DataFrame, model: QualityModel) -> Column:
    bc_model = broadcast(docs.sparkSession, model)

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        batches = slices([pa.record_batch({"text": texts})])
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        bc_model.value.vote(bc_model.value.embed(batch["text"]))
                        for batch in batches
                    ),
                ]
            )
        )

    return score(coalesce("text", lit("")))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return `doc_id` and a quality `score` in [0, 1] for each row, based only on its text.

    Examples tied with the k-th neighbour are included. A text with no similar examples, such as a null or empty one,
    gets the mean training label. A model with no examples returns 0.5. No shuffle is required.
    """
    return documents(docs).select("doc_id", _score(docs, model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the documents that score at least `threshold`, preserving the input columns."""
    return docs.filter(col("doc_id").isNotNull() & (_score(docs, model) >= threshold))
