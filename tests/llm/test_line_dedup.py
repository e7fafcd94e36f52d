import random

import pytest

from blendbook.llm.line_dedup import (
    apply_bitmaps,
    build_keep_bitmaps,
    deduplicate_lines,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    assign_doc_ids,
    random_text,
    with_edge_case_rows,
)
from tests.support import rows as records
from tests.support import collect_sorted_tuples

BOILERPLATE_LINE = "all rights are reserved"


@pytest.mark.parametrize("owner", [max, min])
def test_frequent_line_removal_matches_brute_force(spark, owner):
    rng = random.Random(2)
    line_pool = [random_text(rng, 6) for _ in range(150)] + [
        "x" * 19,
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        "ü " + BOILERPLATE_LINE,
    ]

    def generate_text(n_lines):
        lines = [
            BOILERPLATE_LINE if rng.random() < 0.4 else rng.choice(line_pool)
            for _ in range(n_lines)
        ]
        return "\n".join(
            rng.choice([line, line.upper(), f"\t{line} \r"]) for line in lines
        )

    sparse_boilerplate_text = "\n".join(
        BOILERPLATE_LINE if i in (63, 64, 700) else f"line {i}" for i in range(1000)
    )
    rows = with_edge_case_rows(
        assign_doc_ids(
            [
                *EDGE_CASE_TEXTS,
                *(generate_text(4) for _ in range(120)),
                generate_text(200),
                sparse_boilerplate_text,
            ]
        )
    )
    rows.append((rows[20][0], f"another text under the same id\n{BOILERPLATE_LINE}"))
    docs_df = create_corpus_df(spark, rows)
    result_df = apply_bitmaps(
        docs_df, build_keep_bitmaps(docs_df, keep_in_largest=owner is max)
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_lines", "n_dropped", "kept"
    ) == brute_force.kept_lines(rows, owner)


def test_line_frequency_counts_distinct_documents(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (1, "\n".join([BOILERPLATE_LINE] * 5)),
            (2, BOILERPLATE_LINE),
            (2, BOILERPLATE_LINE),
        ],
    )
    assert build_keep_bitmaps(docs_df).isEmpty()


def test_bitmaps_store_only_words_with_dropped_lines(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (1, "\n" * 100_000 + BOILERPLATE_LINE),
            (2, BOILERPLATE_LINE),
            (3, BOILERPLATE_LINE),
        ],
    )
    bitmaps = {
        row["doc_id"]: row["keep"] for row in records(build_keep_bitmaps(docs_df))
    }
    assert bitmaps == {
        1: [{"word": 1562, "bits": ~(1 << 32)}],
        2: [{"word": 0, "bits": ~1}],
    }


def test_deduplication_preserves_schema_and_nulls(spark):
    docs_df = create_corpus_df(
        spark,
        [
            (1, f"own\n{BOILERPLATE_LINE}"),
            (2, BOILERPLATE_LINE),
            (3, BOILERPLATE_LINE),
            (4, None),
        ],
    )
    cleaned_df = deduplicate_lines(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [(1, "own"), (2, ""), (3, BOILERPLATE_LINE), (4, None)]
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "row") == [
        (*row, "row") for row in expected
    ]
