import random
from pathlib import Path

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from blendbook.llm.jobs import BYTE_VOCABULARY
from blendbook.llm.token_store import read_tokens, write_tokens
from blendbook.llm.tokens import tokenizer_file
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    random_text,
    unpack_ids,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples

END_ID = 2


def read_token_rows(spark, store_dir, predicate=None) -> list[tuple]:
    return [
        (*row, unpack_ids(ids))
        for *row, ids in collect_sorted_tuples(
            read_tokens(spark, str(store_dir), predicate)
        )
    ]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory) -> tuple[Path, list[tuple]]:
    rng = random.Random(1)
    store_dir = tmp_path_factory.mktemp("tokens") / "my store"
    rows = with_edge_case_rows(
        assign_doc_ids(
            [
                *EDGE_CASE_TEXTS,
                *(random_text(rng, 20) for _ in range(600)),
                random_text(rng, 40_000),
            ]
        )
    )
    write_tokens(
        create_corpus_df(spark, rows),
        str(store_dir),
        tokenizer_file(BYTE_VOCABULARY),
        END_ID,
        shard_bytes=4000,
    )
    return store_dir, brute_force.token_store_rows(rows)


def test_round_trip_returns_all_documents_with_offsets(spark, store):
    store_dir, expected = store
    assert read_token_rows(spark, store_dir) == expected


def test_reads_selected_documents_via_index(spark, store):
    store_dir, expected = store
    doc_ids = [3, 4, 6, 400]
    assert read_token_rows(spark, store_dir, col("doc_id").isin(doc_ids)) == [
        row for row in expected if row[0] in doc_ids
    ]


def test_shards_are_standard_zstd_frames_ordered_by_doc_id(store):
    store_dir, expected = store
    shards = sorted(store_dir.glob("shards/*"))
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict((store_dir / "dictionary").read_bytes())
    )
    stream = decompressor.stream_reader(
        b"".join(path.read_bytes() for path in shards), read_across_frames=True
    )
    assert len(shards) > 8
    assert np.frombuffer(stream.readall(), "<u2").tolist() == [
        token for *_, ids in expected for token in ids
    ]


def test_dictionary_improves_compression_of_short_documents(spark, store):
    store_dir, expected = store
    size_without_dict = sum(
        len(zstandard.compress(np.array(ids, "<u2")))
        for *_, ids in expected
        if len(ids) < 200
    )
    size_with_dict = (
        spark.read.parquet(f"{store_dir}/index")
        .filter("n_tokens < 200")
        .agg(F.sum("n_bytes"))
        .first()[0]
    )
    assert size_with_dict < 0.85 * size_without_dict


def test_small_store_with_wide_ids_rejects_overwrite_and_modified_dictionary(
    spark, tmp_path
):
    store_dir = tmp_path / "store"
    docs_df = create_corpus_df(spark, [(5, "a")])
    write_tokens(
        docs_df, str(store_dir), tokenizer_file(BYTE_VOCABULARY), end_id=70_000
    )
    assert read_token_rows(spark, store_dir) == [(5, 0, 2, [64, 70_000])]
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(store_dir), tokenizer_file(BYTE_VOCABULARY), END_ID)

    (store_dir / ".dictionary.crc").unlink()
    (store_dir / "dictionary").write_bytes(b"another dictionary")
    with pytest.raises(ValueError, match="dictionary"):
        read_tokens(spark, str(store_dir))
