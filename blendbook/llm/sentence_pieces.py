"""SentencePiece BPE encoding, using a priority queue of adjacent symbol pairs ordered by score."""

from collections.abc import Iterator
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, lit
from sentencepiece import SentencePieceProcessor

from blendbook.llm.arrays import slices, to_binary_array, flatten_strings
from blendbook.llm.tokens import ID_TYPE, FragmentEncoder, sanitise_utf8
from blendbook.session import broadcast

# A private-use character that appears in no vocabulary piece, so it prevents merges across fragments.
SEPARATOR = "\U0010fffd"
ENCODED_SCHEMA = "doc_id long, n_tokens long, ids binary"


def merge_symbols(text: str, costs: dict[str, float]) -> list[str]:
    """Split `text` into characters and repeatedly merge the lowest-cost adjacent pair, leftmost first on ties.

    Each symbol is stored at the index of its first character. A heap entry is skipped as stale if either of its
    symbols has since been merged with another.
    """
    get_cost, n_chars = costs.get, len(text)
    symbols = [*text, ""]
    previous = list(range(-1, n_chars))
    heap = [
        (costs[pair], left, pair)
        for left, pair in enumerate(map(add, text, text[1:]))
        if pair in costs
    ]
    heapify(heap)
    while heap:
        _, left, piece = heappop(heap)
        right = left + len(symbols[left])
        end = left + len(piece)
        if right == left or right + len(symbols[right]) != end or right == end:
            continue
        symbols[left], symbols[right], previous[end] = piece, "", left
        if (
            left
            and (cost := get_cost(pair := symbols[previous[left]] + piece)) is not None
        ):
            heappush(heap, (cost, previous[left], pair))
        if (
            end < n_chars
            and (cost := get_cost(pair := piece + symbols[end])) is not None
        ):
            heappush(heap, (cost, left, pair))
    return list(filter(None, symbols))


class AgendaEncoder(FragmentEncoder):
    """Encodes normalised text using a BPE model with byte fallback.

    The sentencepiece library provides the vocabulary and the normaliser. Each batch of new fragments is validated
    against the library's own encoding, and any mismatch raises a `ValueError`.
    """

    def __init__(self, model: bytes):
        super().__init__()
        self._model = model
        processor = SentencePieceProcessor(model_proto=model)
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        regular_ids = [
            piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        ]
        self._ids = {
            processor.id_to_piece(piece_id): piece_id for piece_id in regular_ids
        }
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        if processor.unk_id() in self._byte_ids:
            raise ValueError("The model must have byte fallback.")

        # Text can be split at a character boundary if no vocabulary piece contains the byte pair that spans it.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            self._separable[pair] = False

    @cached_property
    def library(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return self._separable.ravel().take(data[:-1].astype(np.uint16) << 8 | data[1:])

    def _merged_ids(self, fragment: str) -> list[int]:
        ids = []
        for symbol in merge_symbols(fragment, self._costs):
            if symbol in self._ids:
                ids.append(self._ids[symbol])
            else:
                ids += [self._byte_ids[byte] for byte in symbol.encode()]
        return ids

    def _encode_fragments(self, fragments: list[str]) -> list[list[int]]:
        encoded = list(map(self._merged_ids, fragments))
        separator_ids = self._merged_ids(SEPARATOR)
        joined_ids = self._merged_ids(self.library.normalize(SEPARATOR))
        for ids in encoded:
            joined_ids += ids + separator_ids
        if joined_ids != self.library.encode(SEPARATOR.join(["", *fragments, ""])):
            raise ValueError(
                "The ids differ from the sentencepiece library's. Is the model of the merge type?"
            )
        return encoded

    def encode_batch(
        self, batch: pa.RecordBatch, add_bos: bool, add_eos: bool
    ) -> pa.RecordBatch:
        normalised = pa.array(
            map(self.library.normalize, batch["text"].to_pylist()), pa.large_string()
        )
        bos_id = self.library.bos_id() if add_bos else None
        eos_id = self.library.eos_id() if add_eos else None
        ids, offsets = self.encode(normalised, bos_id, eos_id)
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(offsets),
                "ids": to_binary_array(ids, offsets),
            }
        )


def encode_pieces(
    docs: DataFrame, model_path: str, add_bos: bool = True, add_eos: bool = True
) -> DataFrame:
    """Return `doc_id`, `n_tokens` and token `ids` for each row, matching sentencepiece with sampling disabled.

    A null or empty text produces only the BOS and EOS ids, if enabled. No shuffle is required.
    """
    encoder = broadcast(docs.sparkSession, AgendaEncoder(Path(model_path).read_bytes()))
    return sanitise_utf8(docs).mapInArrow(
        lambda batches: (
            encoder.value.encode_batch(batch, add_bos, add_eos)
            for batch in slices(batches)
        ),
        ENCODED_SCHEMA,
    )


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `ids` and the decoded `text` for each row. Null `ids` are treated as empty."""
    model = Path(model_path).read_bytes()

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in slices(batches, "ids"):
            data, offsets = flatten_strings(batch["ids"])
            texts = [
                processor.decode(data[start:stop].view(ID_TYPE).tolist())
                for start, stop in pairwise(offsets)
            ]
            yield batch.append_column(
                "text", pa.array([text or "" for text in texts], pa.string())
            )

    ids = coalesce("ids", lit(b""))
    n_tokens = (length(ids) / ID_TYPE.itemsize).cast("long")
    df = encoded.select(
        col("doc_id").cast("long"), n_tokens.alias("n_tokens"), ids.alias("ids")
    )
    return df.mapInArrow(decode_batches, f"{ENCODED_SCHEMA}, text string")
