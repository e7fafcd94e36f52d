import random
from collections import Counter, defaultdict
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from blendbook.llm.bin_packing import (
    best_fit_decreasing,
    pack_histogram,
    reduce_instance,
)
from blendbook.llm.jobs import BYTE_VOCABULARY
from blendbook.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from blendbook.llm.tokens import tokenizer_file
from blendbook.session import create_literal_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    random_text,
    normalize_rows,
    unpack_ids,
    with_edge_case_rows,
)
from tests.support import collect_sorted_tuples


@cache
def fewest_bins(items: tuple[int, ...], capacity: int, room: int = 0) -> int:
    """Return the minimum number of new bins over all item orderings, given `room` free space in the open bin."""
    bin_counts = []
    for item in set(items):
        remaining = items[: items.index(item)] + items[items.index(item) + 1 :]
        fits = item <= room
        bin_counts.append(
            (not fits)
            + fewest_bins(remaining, capacity, (room if fits else capacity) - item)
        )
    return min(bin_counts, default=0)


def count_packed_items(plan) -> Counter:
    return sum(
        (
            Counter({length: count_per_bin * bins.count})
            for bins in plan
            for length, count_per_bin in bins.contents
        ),
        Counter(),
    )


@settings(deadline=None, database=None, max_examples=600)
@given(st.lists(st.integers(1, 30) | st.integers(7, 15), max_size=9))
def test_reduction_preserves_optimal_bin_count(items):
    fixed_bins, remaining = reduce_instance(Counter(items), 30)
    assert count_packed_items(fixed_bins) + Counter(remaining) == Counter(items)
    assert all(bins.free >= 0 for bins in fixed_bins)
    total_bins = sum(bins.count for bins in fixed_bins) + fewest_bins(
        tuple(sorted(Counter(remaining).elements())), 30
    )
    assert total_bins == fewest_bins(tuple(sorted(items)), 30)


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 25)))
def test_histogram_best_fit_matches_per_item_best_fit(histogram):
    free_per_bin = []
    for item in sorted(Counter(histogram).elements(), reverse=True):
        best_fit_free = min((free for free in free_per_bin if free >= item), default=40)
        if best_fit_free < 40:
            free_per_bin.remove(best_fit_free)
        free_per_bin.append(best_fit_free - item)
    plan = best_fit_decreasing(histogram, 40)
    assert sorted(bins.free for bins in plan for _ in range(bins.count)) == sorted(
        free_per_bin
    )
    assert count_packed_items(plan) == Counter(histogram)


def test_reduction_fixes_bins_of_one_two_and_three_items():
    fixed_bins, remaining = reduce_instance(
        {100: 2, 70: 1, 30: 1, 40: 1, 31: 1, 29: 1}, 100
    )
    assert {(bins.contents, bins.count) for bins in fixed_bins} == {
        (((100, 1),), 2),
        (((70, 1), (30, 1)), 1),
        (((40, 1), (31, 1), (29, 1)), 1),
    }
    assert not remaining


def test_plan_size_does_not_grow_with_item_count():
    rng = random.Random(1)
    histogram = {length: rng.randrange(10**11 // length) for length in range(1, 2049)}
    plan = pack_histogram(histogram, 2048)
    assert len(plan) <= 3 * 2048
    assert (
        sum(bins.count for bins in plan)
        < 1.001 * sum(length * n for length, n in histogram.items()) / 2048
    )


def test_sequences_contain_every_token_once_without_gaps(spark, many_partitions):
    rng = random.Random(2)
    capacity = 64
    tokenizer_path = tokenizer_file(BYTE_VOCABULARY)
    boundary_texts = [" a" * n for n in (62, 63, 64, 127, 128)]
    rows = with_edge_case_rows(
        assign_doc_ids(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                *(random_text(rng, n % 30) for n in range(150)),
                random_text(rng, 5000),
            ]
        )
    )
    tokenizer = Tokenizer.from_file(tokenizer_path)
    expected = []
    for doc_id, text in normalize_rows(rows):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for chunk_idx, stop in enumerate(range(len(ids), 0, -capacity)[::-1]):
            expected.append(
                (
                    doc_id,
                    chunk_idx,
                    start := max(0, stop - capacity),
                    stop - start,
                    ids[start:stop],
                )
            )

    packed_df = pack_pieces(
        chunk_documents(
            create_corpus_df(spark, rows), tokenizer_path, capacity, end_id=0
        ),
        capacity,
    )
    actual = collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "doc_id", "piece", "start", "length", "ids"
    )
    assert sorted((*row[2:-1], unpack_ids(row[-1])) for row in actual) == sorted(
        expected
    )
    sequences = defaultdict(bytes)
    for sequence_id, offset, *_, ids in actual:
        assert offset == len(sequences[sequence_id]) // 4 <= capacity - len(ids) // 4
        sequences[sequence_id] += ids
    assert list(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(row[3] for row in expected) / capacity + 3
    assert (
        dict(collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids"))
        == sequences
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            create_literal_df(
                spark, [(1, 0, length)], "doc_id long, piece int, length long"
            ),
            8,
        )
