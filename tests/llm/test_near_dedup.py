import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from blendbook.llm import near_dedup
from blendbook.llm.arrays import flatten_strings
from blendbook.llm.minhash import MinHash
from blendbook.llm.near_dedup import find_near_duplicates, drop_near_duplicates
from blendbook.session import create_literal_df
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    apply_random_edits,
    assign_doc_ids,
    random_text,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples


def number_range_text(start: int, stop: int) -> str:
    return " ".join(map(str, range(start, stop)))


@pytest.mark.parametrize(
    ("slice_shingles", "links_per_task"), [(400_000, 1_000_000), (6000, 20)]
)
def test_connected_components_match_brute_force(
    spark, monkeypatch, slice_shingles, links_per_task
):
    monkeypatch.setattr(near_dedup, "LINKS_PER_TASK", links_per_task)
    monkeypatch.setattr(near_dedup, "SLICE_SHINGLES", slice_shingles)
    rng = random.Random(1)
    base_text = random_text(rng, 120)
    other_text = random_text(rng, 100)
    header = random_text(rng, 60)
    long_text = random_text(rng, 20_000)
    suffixes = [random_text(rng, 25) for _ in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *[base_text, base_text.upper()] * 10,
        *(apply_random_edits(rng, base_text, 1) for _ in range(50)),
        # Most of these pairs are just below the similarity threshold, and a few just above it.
        *(apply_random_edits(rng, other_text, 3) for _ in range(60)),
        *(
            f"{header} {variant}"
            for suffix in suffixes
            for variant in (suffix, apply_random_edits(rng, suffix, 1))
        ),
        *(number_range_text(start, start + 93) for start in range(0, 200, 10)),
        *(number_range_text(start, start + 92) for start in range(1000, 1100, 10)),
        long_text,
        apply_random_edits(rng, long_text, 300),
        long_text[: len(long_text) * 3 // 4],
    ]
    rows = with_edge_case_rows(assign_doc_ids(texts))
    result_df = find_near_duplicates(
        create_corpus_df(spark, rows), MinHash(shingle_words=4)
    )
    assert collect_sorted_tuples(result_df) == brute_force.near_duplicate_components(
        rows, 4
    )


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    text = number_range_text(0, 100)
    docs_df = create_corpus_df(
        spark,
        [(1, text), (1, text), (2, text + " more"), (3, None), (4, None), (5, "other")],
    )
    cleaned_df = drop_near_duplicates(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (1, text),
        (3, None),
        (4, None),
        (5, "other"),
    ]


def test_tiles_are_bounded_and_cover_all_cross_component_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "SLICE_SHINGLES", 20 * near_dedup.ROW_SHINGLES)
    component_by_doc = {
        doc_id: 0 if doc_id < 300 else doc_id // 2 for doc_id in range(360)
    }
    members_df = create_literal_df(
        spark, component_by_doc.items(), "doc_id long, component long"
    ).withColumns({"bucket": lit(7), "band": lit(0), "n_shingles": lit(0)})
    tiles = defaultdict(list)
    for tile, *row in collect_sorted_tuples(
        near_dedup._remaining_tiles(members_df), "tile", "doc_id", "left", "right"
    ):
        tiles[tile].append(row)
    candidate_pairs = {
        frozenset([a, b])
        for rows in tiles.values()
        for a, is_left, _ in rows
        if is_left
        for b, _, is_right in rows
        if is_right
    }
    assert all(
        {a, b} in candidate_pairs
        for a, b in combinations(component_by_doc, 2)
        if component_by_doc[a] != component_by_doc[b]
    )
    assert not any(max(pair) < 300 for pair in candidate_pairs)
    assert max(map(len, tiles.values())) < 100


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def count_retained_pairs(shift):
        texts = [
            number_range_text(start + offset, start + offset + 90)
            for start in range(0, 300_000, 300)
            for offset in (0, shift)
        ]
        sketch = minhash.sketch(
            pa.record_batch({"doc_id": range(len(texts)), "text": texts})
        )
        signatures = flatten_strings(sketch["signature"])[0].reshape(len(texts), -1)
        left_indices = np.arange(0, len(texts), 2)
        return len(minhash.prune(signatures, left_indices, left_indices + 1)[0])

    minhash = MinHash(shingle_words=1)
    assert count_retained_pairs(shift=10) == 1000
    assert count_retained_pairs(shift=35) == 0
