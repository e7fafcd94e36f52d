"""Text tokenization. An `ids` column is binary and holds packed little-endian unsigned 32-bit token ids.

Tokenizers spend nearly all their time re-encoding words they have already seen. To avoid that, texts are split at
boundaries no token can span, and each distinct fragment is encoded once and cached.
"""

import hashlib
import json
import os
import struct
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from blendbook.llm.arrays import to_binary_array, flatten_strings
from blendbook.llm.corpus import documents

ID_TYPE = np.dtype("<u4")
REMEMBERED_FRAGMENTS = 650_000
LONGEST_REMEMBERED = 48
FRAGMENTS_AT_ONCE = 4096


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def sanitise_utf8(docs: DataFrame) -> DataFrame:
    """Return `documents(docs)` with invalid UTF-8 sequences replaced by U+FFFD."""
    return documents(docs).withColumn("text", make_valid_utf8("text"))


def serialise_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class FragmentEncoder(ABC):
    """Base encoder with a fragment cache. When it is broadcast, each Python worker reuses its cache across tasks."""

    def __init__(self):
        self._known: dict[bytes, bytes] = {}

    @abstractmethod
    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask over `data[1:]` that is true where splitting before the byte leaves the token ids unchanged."""

    @abstractmethod
    def _encode_fragments(self, fragments: list[str]) -> list[list[int]]:
        """Encode each fragment independently and return its token ids."""

    def _fragment_ids(self, fragments: np.ndarray) -> pa.Array:
        ids = list(map(self._known.get, fragments))
        cache_misses = [idx for idx, cached in enumerate(ids) if cached is None]
        if len(self._known) + len(cache_misses) > REMEMBERED_FRAGMENTS:
            # Evict the newest entries, since frequent fragments tend to be cached early.
            self._known = dict(
                islice(self._known.items(), REMEMBERED_FRAGMENTS * 3 // 4)
            )
        for start in range(0, len(cache_misses), FRAGMENTS_AT_ONCE):
            indices = cache_misses[start : start + FRAGMENTS_AT_ONCE]
            batch = fragments[indices]
            for idx, fragment, encoded in zip(
                indices, batch, self._encode_fragments(list(map(bytes.decode, batch)))
            ):
                ids[idx] = serialise_ids(encoded)
                if len(fragment) <= LONGEST_REMEMBERED:
                    self._known[fragment] = ids[idx]
        return pa.array(ids, pa.large_binary())

    def encode(
        self, texts: pa.Array, begin: int | None = None, end: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids and per-text offsets, wrapping each text in `begin` and `end` ids if given."""
        data, offsets = flatten_strings(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._cuts(texts, data, offsets)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, boundaries).dictionary_encode()
        encoded_fragments = self._fragment_ids(
            fragments.dictionary.to_numpy(zero_copy_only=False)
        )
        id_bytes, byte_offsets = flatten_strings(
            encoded_fragments.take(fragments.indices)
        )
        ids = id_bytes.view(ID_TYPE)
        offsets = byte_offsets[np.searchsorted(boundaries, offsets)] // ID_TYPE.itemsize
        if begin is not None:
            ids = np.insert(ids, offsets[:-1], begin)
            offsets = offsets + np.arange(len(offsets))
        if end is not None:
            ids = np.insert(ids, offsets[1:], end)
            offsets = offsets + np.arange(len(offsets))
        return ids, offsets


class LibraryEncoder(FragmentEncoder):
    """Encoder that matches the `tokenizers` library's output for a JSON vocabulary with `add_special_tokens=False`.

    Texts are split into fragments only for byte-level vocabularies with the standard split pattern. Otherwise they
    are encoded whole, as is any text that contains an added token.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, encoding="utf-8") as file:
            self._definition = file.read()
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._is_byte_level = (
            not config["normalizer"]
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added = [token["content"] for token in config["added_tokens"]]
        self.sha256 = hashlib.sha256(self._definition.encode()).hexdigest()

    def largest_id(self) -> int:
        return max(Tokenizer.from_str(self._definition).get_vocab().values())

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Mark where the split pattern ends a match: after a word's last letter and before its leading space."""
        if not self._is_byte_level:
            return np.zeros_like(data[1:], bool)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        # 0xC3 to 0xDF are the lead bytes of two-byte characters from U+00C0 onwards, none of which is whitespace.
        is_visible = ((data > 0x20) & (data < 0x7F)) | ((data >= 0xC3) & (data <= 0xDF))
        can_split = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        can_split[:-1] |= (data[1:-1] == ord(" ")) & is_visible[2:]
        for token in self._added:
            for row in np.flatnonzero(pc.match_substring(texts, token)):
                can_split[offsets[row] : offsets[row + 1]] = False
        return can_split

    def _encode_fragments(self, fragments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                fragments, add_special_tokens=False
            )
        ]
