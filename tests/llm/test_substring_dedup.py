import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from blendbook.llm import blocks, substring_dedup
from blendbook.llm.substring_dedup import (
    remove_repeats,
    find_repeat_groups,
    deduplicate_substrings,
)
from blendbook.llm.suffix_array import NO_BYTE, ByteText, find_maximal_repeats
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    apply_random_edits,
    assign_doc_ids,
    random_text,
    with_edge_case_rows,
)
from tests.support import rows as records
from tests.support import collect_sorted_tuples


def collect_removals(result_df) -> list[tuple]:
    return sorted(
        (
            row["doc_id"],
            row["n_bytes"],
            [tuple(span.values()) for span in row["spans"]],
            row["kept"],
        )
        for row in records(result_df)
    )


def repetitive_texts(rng: random.Random) -> list[str]:
    base_text = random_text(rng, 300)
    passage = random_text(rng, 25)
    excerpts = [
        base_text[(start := rng.randrange(1500)) : start + rng.randint(35, 300)]
        for _ in range(40)
    ]
    return [
        *[base_text] * 3,
        *(apply_random_edits(rng, base_text, 4) for _ in range(8)),
        *(
            f"{random_text(rng, rng.randrange(12))}{passage}{random_text(rng, rng.randrange(12))}"
            for _ in range(60)
        ),
        *(random_text(rng, 5) + excerpt + rng.choice(excerpts) for excerpt in excerpts),
        *excerpts[:10],
        *(
            pattern * rng.randint(10, 90)
            for pattern in ("a", "ab", "é", "\x00", "word ")
            for _ in range(3)
        ),
        *("".join(rng.choices("ab", weights=[9, 1], k=200)) for _ in range(15)),
        passage[:30],
        passage[30:],
    ]


@pytest.mark.parametrize(
    ("length", "crowd", "fan_out"), [(50, 1000, 1024), (50, 5, 1024), (17, 20, 3)]
)
def test_repeat_removal_matches_brute_force(spark, monkeypatch, length, crowd, fan_out):
    monkeypatch.setattr(substring_dedup, "SMALLEST_CROWD", crowd)
    monkeypatch.setattr(blocks, "MAX_FAN_OUT", fan_out)
    rows = with_edge_case_rows(
        assign_doc_ids([*EDGE_CASE_TEXTS, *repetitive_texts(random.Random(crowd))])
    )
    result_df = remove_repeats(create_corpus_df(spark, rows), length, block_bytes=2500)
    assert collect_removals(result_df) == brute_force.remove_duplicate_windows(
        rows, length
    )


def test_finds_repeats_at_end_of_long_texts(spark):
    rng = random.Random(3)
    long_text = random_text(rng, 60_000)
    rows = [
        (1, long_text),
        (2, apply_random_edits(rng, long_text, 3)),
        (3, random_text(rng, 60_000) + long_text[-70:]),
    ]
    assert collect_removals(
        remove_repeats(create_corpus_df(spark, rows))
    ) == brute_force.remove_duplicate_windows(rows)


def test_texts_below_min_repeat_length_are_unchanged(spark):
    rows = [(1, None), (2, ""), (3, "x" * 49), (4, "x" * 49)]
    assert collect_removals(
        remove_repeats(create_corpus_df(spark, rows))
    ) == brute_force.remove_duplicate_windows(rows)


def test_partial_repeat_groups_include_all_occurrences(spark):
    rows = assign_doc_ids(repetitive_texts(random.Random(4)))
    texts = {doc_id: text.encode() for doc_id, text in rows}
    groups = defaultdict(list)
    for group_id, first_doc_id, doc_id, start, length in collect_sorted_tuples(
        find_repeat_groups(create_corpus_df(spark, rows), in_parts=True)
    ):
        groups[group_id, first_doc_id, length].append((doc_id, start))
    windows = defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        for start in range(len(text) - 49):
            windows[text[start : start + 50]].append((doc_id, start))

    assert len(groups) > 100
    for (_, first_doc_id, length), occurrences in groups.items():
        repeat = texts[occurrences[0][0]][occurrences[0][1] :][:length]
        assert occurrences == [
            (doc_id, offset)
            for doc_id, offset in windows[repeat[:50]]
            if texts[doc_id].startswith(repeat, offset)
        ]
        assert len(occurrences) > 1 and first_doc_id == occurrences[0][0]


def test_groups_match_brute_force_maximal_repeats(spark):
    rng = random.Random(5)
    rows = with_edge_case_rows(
        assign_doc_ids(
            [
                *EDGE_CASE_TEXTS,
                *(text for text in repetitive_texts(rng) if "aaaa" not in text),
            ]
        )
    )
    groups = defaultdict(list)
    for group_id, _, doc_id, start, length in collect_sorted_tuples(
        find_repeat_groups(create_corpus_df(spark, rows))
    ):
        groups[group_id, length].append((doc_id, start))
    assert sorted(
        (length, occurrences) for (_, length), occurrences in groups.items()
    ) == brute_force.maximal_repeats(rows)


def test_deduplication_preserves_utf8_characters_and_schema(spark):
    passage = random_text(random.Random(6), 20)
    # In UTF-8, "ä" and "Ĥ" share their last byte, and "é" and "è" share their first.
    docs_df = create_corpus_df(
        spark, [(1, f"ä{passage}é"), (2, f"Ĥ{passage}è"), (3, None), (4, passage)]
    )
    cleaned_df = deduplicate_substrings(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text") == [
        (1, f"ä{passage}é"),
        (2, "Ĥè"),
        (3, None),
        (4, ""),
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([b"aaaaaaa", b"abcabca", b"b", b"\x00\x00"]),
        min_size=6,
        max_size=16,
    )
)
def test_interval_scan_finds_exactly_the_maximal_repeats(parts):
    text, min_length = b"".join(parts), 13
    occurrences = defaultdict(list)
    for start in range(len(text)):
        for stop in range(start + min_length, len(text) + 1):
            occurrences[text[start:stop]].append(start)
    expected = {
        (len(repeat), tuple(starts))
        for repeat, starts in occurrences.items()
        if len({text[:start][-1:] for start in starts}) > 1
        and len({text[start + len(repeat) :][:1] for start in starts}) > 1
    }

    data = np.frombuffer(text, np.uint8)
    starts = np.arange(max(0, len(text) - min_length + 1))
    preceding_bytes = np.where(starts > 0, data[starts - 1].astype(int), NO_BYTE)
    suffix_order, repeats = find_maximal_repeats(
        ByteText(data), starts, len(text) - starts, preceding_bytes, min_length
    )
    assert {
        (length, tuple(sorted(suffix_order[first : first + size])))
        for first, size, length in zip(*repeats)
    } == expected
