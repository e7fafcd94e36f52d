import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from blendbook.llm import tokens
from blendbook.llm.jobs import BYTE_VOCABULARY, PIECE_MODEL
from blendbook.llm.sentence_pieces import (
    AgendaEncoder,
    decode_pieces,
    encode_pieces,
    merge_symbols,
)
from blendbook.llm.tokens import LibraryEncoder, tokenizer_file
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

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 '.,1aZéß×漢▁😀",
    "  ",
    "'s",
    "'ll",
    "the",
    "ing",
    "<|endoftext|>",
]
edge_case_texts = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2)).map("".join),
    max_size=5,
)


def encode_to_lists(encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, offsets[1:])[:-1]]


@pytest.mark.parametrize("vocabulary", [BYTE_VOCABULARY, "word_bpe_49k.json"])
def test_splitting_into_fragments_preserves_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_FRAGMENTS", 50)
    encoder = LibraryEncoder(tokenizer_file(vocabulary))
    reference = Tokenizer.from_file(tokenizer_file(vocabulary))

    @settings(deadline=None, database=None, max_examples=400)
    @given(edge_case_texts)
    def assert_matches_reference(texts):
        assert encode_to_lists(encoder, texts) == [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]

    assert_matches_reference()


def test_agenda_encoder_matches_sentencepiece():
    encoder = AgendaEncoder(Path(tokenizer_file(PIECE_MODEL)).read_bytes())

    @settings(deadline=None, database=None, max_examples=400)
    @given(edge_case_texts)
    def assert_matches_reference(texts):
        normalized_texts = [encoder.library.normalize(text) for text in texts]
        assert encode_to_lists(encoder, normalized_texts) == [
            encoder.library.encode(text) for text in texts
        ]

    assert_matches_reference()


def test_merges_lowest_cost_pair_first_and_leftmost_on_ties():
    assert merge_symbols("abc", {"ab": 2, "bc": 1}) == ["a", "bc"]
    assert merge_symbols("aaa", {"aa": 1}) == ["aa", "a"]
    assert merge_symbols("abcd", {"ab": 3, "bc": 1, "abc": 5, "bcd": 4}) == ["a", "bcd"]


def test_mismatch_with_sentencepiece_raises_error():
    encoder = AgendaEncoder(Path(tokenizer_file(PIECE_MODEL)).read_bytes())
    del encoder._costs["▁the"]
    with pytest.raises(ValueError, match="differ"):
        encode_to_lists(encoder, ["▁the"])


def test_document_encoding_and_decoding_match_sentencepiece(spark):
    rng = random.Random(1)
    model_path = tokenizer_file(PIECE_MODEL)
    rows = with_edge_case_rows(
        assign_doc_ids(
            [*EDGE_CASE_TEXTS, random_text(rng, 400_000), "ab" * 20_000, " " * 1000]
        )
    )
    reference = SentencePieceProcessor(model_file=model_path)
    expected = [
        (doc_id, reference.encode(text, add_bos=True, add_eos=True))
        for doc_id, text in normalize_rows(rows)
    ]
    actual = collect_sorted_tuples(
        decode_pieces(
            encode_pieces(create_corpus_df(spark, rows), model_path), model_path
        )
    )
    assert [
        (doc_id, n_tokens, unpack_ids(ids), text)
        for doc_id, n_tokens, ids, text in actual
    ] == sorted(
        (doc_id, len(ids), ids, reference.decode(ids)) for doc_id, ids in expected
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    # Synthetic corrupt input: the byte 0xFF is deliberately invalid UTF-8.
    docs_df = spark.range(1).select(
        col("id").alias("doc_id"), lit(b"a\xffb").cast("string").alias("text")
    )
    model_path = tokenizer_file(PIECE_MODEL)
    assert collect_sorted_tuples(
        decode_pieces(encode_pieces(docs_df, model_path), model_path), "text"
    ) == [("a�b",)]
