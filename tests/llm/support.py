"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import struct
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from blendbook.session import create_literal_df

Corpus = list[tuple[int | None, str | None]]

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row block range key content hash keep kept lines edition component tile score ids length offset start piece "
    "rank place shard model held_out label quality digest n_tokens"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c",
    "a",
    "A",
    "two  words ",
    "nul\x00byte and \x1f separators",
    "no break em\u0085next　wide    end",
    "ÄÖÜ straße İstanbul K",
    "漢字とかな 😀👍🏽 é",
    "it's they'll 'quoted' 'S 12ab3 ... !?",
    "before<|endoftext|> after <s></s><unk>",
    "▁under▁▁score  \U0010fffd �",
]


def create_corpus_df(
    spark: SparkSession, rows: Corpus, num_partitions: int = 3
) -> DataFrame:
    """Create a corpus DataFrame with extra columns to expose column name conflicts in the operators."""
    docs_df = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        num_partitions
    )
    return docs_df.withColumns(
        {name: lit(name) for name in [*COLLIDING_COLUMNS, "dotted.name"]}
    )


def assign_doc_ids(texts: Iterable[str | None], seed: int = 0) -> Corpus:
    """Assign unique, shuffled ids to the texts, including negative values and the int64 bounds."""
    texts = list(texts)
    ids = [-(2**63), 2**63 - 1, *range(-3, len(texts))][: len(texts)]
    random.Random(seed).shuffle(ids)
    return list(zip(ids, texts))


def with_edge_case_rows(rows: Corpus) -> Corpus:
    """Append a row with a null id and duplicates of the longest and first rows."""
    longest = max(rows, key=lambda row: len(row[1] or ""))
    return [*rows, (None, longest[1]), longest, rows[0]]


def normalize_rows(rows: Corpus) -> list[tuple[int, str]]:
    return [(doc_id, text or "") for doc_id, text in rows if doc_id is not None]


def random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi né su tr ße an or"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def unpack_ids(packed_ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(packed_ids) // 4}I", packed_ids))
