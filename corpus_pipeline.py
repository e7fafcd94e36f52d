"""Pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last
preserve their input columns, whatever their names. Rows with a null `doc_id` are dropped. Null text is treated as
empty and stays null. Stages that shorten texts keep every document and recompute `n_chars`. Duplicate rows are
removed along with the near duplicates. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from argparse import ArgumentParser
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, zeroifnull

from blendbook.llm.jobs import (
    build_packing_plan,
    planned_sequences,
    train_quality_model,
    read_table,
)
from blendbook.llm.line_dedup import deduplicate_lines
from blendbook.llm.minhash import MinHash
from blendbook.llm.near_dedup import drop_near_duplicates
from blendbook.llm.quality import filter_by_quality
from blendbook.llm.substring_dedup import deduplicate_substrings
from blendbook.session import build_session, materialize, scratch_scope
from blendbook.sources.files import FileSystemClient


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", zeroifnull(length("text")).cast(docs.schema["n_chars"].dataType)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the `labels` table in `sf_dir` and drop the documents that score below 0.5."""
    return filter_by_quality(docs, train_quality_model(docs, sf_dir))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines of at least 20 characters found in three or more documents, keeping them in the last document."""
    return _recompute_n_chars(deduplicate_lines(docs, min_length=20, min_documents=3))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, MinHash(shingle_words=5, threshold=0.8))


def drop_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of at least 50 bytes that occur in an earlier document, respecting character boundaries."""
    return _recompute_n_chars(deduplicate_substrings(docs, min_length=50))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk a position in a 2048-token sequence."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", drop_shared_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", drop_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, materializing each intermediate result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch_scope(spark) as retain:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return retain(final_stage(spark, docs, sf_dir))


def _load_or_compute(
    spark: SparkSession, output_dir: str, name: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Read the table `name`, computing it first if it is missing. The output is staged and renamed once complete."""
    fs = FileSystemClient(spark)
    table_path = f"{output_dir}/{name}.parquet"
    if not fs.exists(table_path):
        staging_dir = fs.new_folder(output_dir, "_draft-")
        try:
            with scratch_scope(spark):
                compute().write.parquet(f"{staging_dir}/{name}")
            fs.rename(f"{staging_dir}/{name}", table_path)
        finally:
            fs.discard(staging_dir)
    return spark.read.parquet(table_path)


def write_sequences(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the stages as `run` does, save each result in `output_dir`, and write the token ids as `sequences`.

    Returns that table: one row per `sequence_id` with its `ids` and the `doc_ids` and `lengths` of its chunks. An
    interrupted run resumes after its last completed stage, so every corpus needs its own output folder.
    """
    results = [read_table(spark, sf_dir, "documents")]
    for name, stage in STAGES:
        results.append(
            _load_or_compute(
                spark, output_dir, name, partial(stage, spark, results[-1], sf_dir)
            )
        )
    cleaned_docs, packing_plan = results[-2:]
    return _load_or_compute(
        spark,
        output_dir,
        "sequences",
        partial(planned_sequences, cleaned_docs, packing_plan),
    )


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output_dir", help="where each stage's result and the sequences go"
    )
    arguments = parser.parse_args()
    write_sequences(build_session(), arguments.data_dir, arguments.output_dir)
