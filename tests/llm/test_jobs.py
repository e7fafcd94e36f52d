"""Test the jobs and the pipeline on the sample tables against SQL and brute-force references."""

import hashlib
import struct
import zlib
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from blendbook.llm import jobs, jobs_sql
from blendbook.llm.tokens import tokenizer_file
from tests.llm import brute_force
from tests.support import sample_dir, collect_sorted_tuples

JOBS = [
    jobs.exact_dedup,
    jobs.best_fit_packing,
    jobs.suffix_array_dedup,
    jobs.lm_scoring,
    jobs.nearest_neighbours,
    jobs.line_dedup,
    jobs.sentencepiece_round_trip,
    jobs.quality_classifier,
    jobs.minhash_near_dedup,
    jobs.token_binary_output,
    corpus_pipeline.run,
]


def sample(table_name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    table = pq.read_table(
        Path(sample_dir(scale), f"{table_name}.parquet"), columns=list(columns)
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_reference_sql(sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{sample_dir('sf0.001')}/documents.parquet"
        ).create_view("documents")
        return sorted(connection.execute(sql).fetchall())


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    return sorted(sample("documents", "doc_id", "text"))


@pytest.fixture
def result(spark):
    return lambda job, *columns: collect_sorted_tuples(
        job(spark, sample_dir("sf0.001")), *columns
    )


def test_exact_dedup(result, docs):
    assert (
        result(jobs.exact_dedup)
        == brute_force.exact_duplicate_groups(docs)
        == run_reference_sql(jobs_sql.EXACT_DUPLICATE_GROUPS_SQL)
    )


def test_line_dedup(result, docs):
    expected = [
        (*row, sha256(cleaned_text.encode()))
        for *row, cleaned_text in brute_force.kept_lines(docs)
    ]
    assert (
        result(jobs.line_dedup)
        == expected
        == run_reference_sql(jobs_sql.KEPT_LINES_SQL)
    )


def test_suffix_array_dedup(result, docs):
    assert result(jobs.suffix_array_dedup) == [
        (
            doc_id,
            n_bytes,
            n_bytes - len(cleaned_bytes),
            len(spans),
            sha256(cleaned_bytes),
        )
        for doc_id, n_bytes, spans, cleaned_bytes in brute_force.remove_duplicate_windows(
            docs
        )
    ]


def test_minhash_near_dedup(result, docs):
    expected = brute_force.near_duplicate_components(docs, 4)
    assert (
        result(jobs.minhash_near_dedup)
        == expected
        == run_reference_sql(jobs_sql.NEAR_DUPLICATE_COMPONENTS_SQL)
    )


def test_token_binary_output(result, docs):
    expected = brute_force.token_store_rows(docs)
    assert result(jobs.token_binary_output) == [
        (*row, zlib.crc32(pack_ids(ids))) for *row, ids in expected
    ]


def test_best_fit_packing(result, docs):
    ids_by_doc = {
        doc_id: ids for doc_id, *_, ids in brute_force.token_store_rows(docs, end_id=0)
    }
    chunks = result(
        jobs.best_fit_packing, "doc_id", "start", "length", "ids_crc32", "sequence_id"
    )
    assert all(
        crc == zlib.crc32(pack_ids(ids_by_doc[doc_id][start:][:length]))
        for doc_id, start, length, crc, _ in chunks
    )
    assert (total_tokens := sum(chunk[2] for chunk in chunks)) == sum(
        map(len, ids_by_doc.values())
    )
    assert len({chunk[-1] for chunk in chunks}) <= total_tokens / 2048 + 2


def test_sentencepiece_round_trip(result, docs):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(jobs.PIECE_MODEL))
    encoded = [
        (doc_id, tokenizer.encode(text, add_bos=True, add_eos=True))
        for doc_id, text in docs
    ]
    assert result(jobs.sentencepiece_round_trip) == [
        (
            doc_id,
            len(ids),
            sha256(pack_ids(ids)),
            sha256(tokenizer.decode(ids).encode()),
        )
        for doc_id, ids in encoded
    ]


def test_nearest_neighbours(result):
    expected = brute_force.top_k_neighbours(
        sample("embeddings", "vec_id", "embedding"), set(range(0, 10**4, 20)), 20
    )
    actual = set(result(jobs.nearest_neighbours, "query_id", "vec_id", "score"))
    assert len(actual) == len(expected)
    assert sum(
        (query_id, vec_id, score) in actual for query_id, _, vec_id, score in expected
    ) >= 0.9 * len(expected)


def test_lm_scoring_outperforms_unigram_baseline_on_held_out_documents(spark):
    held_out = collect_sorted_tuples(
        jobs.lm_scoring(spark, sample_dir("sf0.01")).filter("held_out"),
        "doc_id",
        "score",
        "base_score",
    )
    assert all(zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, *_ in held_out)
    assert sum(score - base_score for _, score, base_score in held_out) > 0


def test_quality_classifier_has_high_per_class_recall_on_held_out_labels(spark):
    labels = dict(sample("labels", "doc_id", "quality", scale="sf0.1"))
    predictions = collect_sorted_tuples(
        jobs.quality_classifier(spark, sample_dir("sf0.1")).filter("held_out"),
        "doc_id",
        "predicted",
    )
    for label in 0, 1:
        is_correct = [
            prediction == label
            for doc_id, prediction in predictions
            if labels.get(doc_id) == label
        ]
        assert sum(is_correct) > 0.9 * len(is_correct)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_produce_empty_results(spark, tmp_path, job):
    for table_name in "documents", "labels", "embeddings":
        schema = pq.read_schema(Path(sample_dir("sf0.001"), f"{table_name}.parquet"))
        pq.write_table(schema.empty_table(), tmp_path / f"{table_name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []
