import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

import corpus_pipeline
from blendbook.llm.jobs import read_table
from blendbook.session import materialize
from tests.llm import brute_force
from tests.llm.support import EDGE_CASE_TEXTS, create_corpus_df, unpack_ids
from tests.support import sample_dir, collect_sorted_tuples


def test_each_stage_processes_previous_stage_output(spark):
    input_dir = sample_dir("sf0.001")
    sample_df = read_table(spark, input_dir, "documents")
    high_quality_rows = collect_sorted_tuples(
        sample_df.join(
            read_table(spark, input_dir, "labels").filter("quality = 1"), "doc_id"
        ),
        "doc_id",
        "text",
    )
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, high_quality_rows[0][1]),
        high_quality_rows[1],
        (2000, " ".join(text for _, text in high_quality_rows)),
    ]
    docs_df = sample_df.unionByName(
        create_corpus_df(spark, edge_case_rows), allowMissingColumns=True
    )

    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    input_rows, filtered_rows, line_deduped_rows, near_deduped_rows, cleaned_rows = (
        collect_sorted_tuples(df, "doc_id", "text") for df in stage_dfs[:-1]
    )

    assert (
        set(high_quality_rows) <= set(filtered_rows) < set(input_rows)
        and (1000, None) in cleaned_rows
    )
    assert [(doc_id, text or "") for doc_id, text in line_deduped_rows] == [
        (doc_id, cleaned_text)
        for doc_id, _, _, cleaned_text in brute_force.kept_lines(filtered_rows)
    ]
    retained_ids = {
        doc_id
        for doc_id, _, _, is_retained in brute_force.near_duplicate_components(
            line_deduped_rows, 5
        )
        if is_retained
    }
    assert near_deduped_rows == [
        (doc_id, text)
        for doc_id, text in dict(line_deduped_rows).items()
        if doc_id in retained_ids
    ]
    for (_, text), (_, _, spans, cleaned_bytes) in zip(
        cleaned_rows,
        brute_force.remove_duplicate_windows(near_deduped_rows),
        strict=True,
    ):
        assert 0 <= len((text or "").encode()) - len(cleaned_bytes) <= 6 * len(spans)
    assert stage_dfs[-2].filter(col("n_chars") != F.length("text")).isEmpty()
    assert collect_sorted_tuples(stage_dfs[-1].filter("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id, _ in cleaned_rows
    ]


def test_run_returns_packed_chunks(spark):
    packed_df = corpus_pipeline.run(spark, sample_dir("sf0.001"))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert 100 < packed_df.filter("piece = 0").count() < 200


def test_failed_run_resumes_and_sequences_match_cleaned_texts(
    spark, tmp_path, monkeypatch
):
    def simulate_failure(*args):
        raise OSError("simulated stop")

    def write_with_failing_stage(stage_name: str):
        with monkeypatch.context() as patch:
            stages = [
                (name, simulate_failure if name == stage_name else stage)
                for name, stage in corpus_pipeline.STAGES
            ]
            patch.setattr(corpus_pipeline, "STAGES", stages)
            return corpus_pipeline.write_sequences(
                spark, sample_dir("sf0.001"), str(tmp_path)
            )

    with pytest.raises(OSError, match="simulated stop"):
        write_with_failing_stage("line_dedup")
    assert [path.name for path in tmp_path.iterdir()] == ["quality_classifier.parquet"]
    output_rows = collect_sorted_tuples(
        write_with_failing_stage("quality_classifier"), "sequence_id", "ids"
    )
    sequences = {sequence_id: unpack_ids(ids) for sequence_id, ids in output_rows}
    assert max(map(len, sequences.values())) <= 2048

    cleaned_df, plan_df = (
        read_table(spark, str(tmp_path), name)
        for name, _ in corpus_pipeline.STAGES[-2:]
    )
    expected = {
        doc_id: ids
        for doc_id, *_, ids in brute_force.token_store_rows(
            collect_sorted_tuples(cleaned_df, "doc_id", "text"), end_id=0
        )
    }
    reconstructed = {doc_id: [] for doc_id in expected}
    for doc_id, _, sequence_id, offset, length in collect_sorted_tuples(
        plan_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        reconstructed[doc_id] += sequences[sequence_id][offset : offset + length]
    assert reconstructed == expected
    assert sum(map(len, sequences.values())) == sum(map(len, expected.values()))
