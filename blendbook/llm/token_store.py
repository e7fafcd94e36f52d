"""On-disk storage for token ids, compressed per document with a shared Zstandard dictionary.

A store is a folder with this layout:

    dictionary      the compression dictionary; empty if the corpus had too few short documents to train one
    shards/*.zst    one frame per document; document ids ascend by file name and then by offset
    index/          Parquet: doc_id, shard, byte_offset, n_bytes, token_offset (within the shard), n_tokens
    shard_starts/   Parquet: shard, shard_start (the total token count of all earlier shards)
    manifest.json   the SHA-256 of the dictionary and the tokenizer, the token id dtype and the end token id

Frames hold little-endian token ids: 16-bit if the vocabulary fits, otherwise 32-bit. The dictionary makes short
documents compress about as well as long ones, and the index provides random access to each document. The manifest
is written last, so a store without one is incomplete.
"""

import hashlib
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from blendbook.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    run_starts,
    slices,
    to_binary_array,
)
from blendbook.llm.tokens import ID_TYPE, LibraryEncoder, sanitise_utf8
from blendbook.operators.ordered import with_running_totals
from blendbook.session import broadcast, materialize, get_shuffle_partitions
from blendbook.sources.files import FileSystemClient, resolve_arrow_location

SHARD_BYTES = 32 << 20
DICTIONARY_BYTES = 110 << 10
# Maximum text size for dictionary training. A dictionary mainly helps short frames, which have little history.
SHORT_TEXT_BYTES = 8 << 10

INDEX_SCHEMA = "doc_id long, shard string, byte_offset long, n_bytes long, token_offset long, n_tokens long"
SHARD_STARTS_SCHEMA = "shard string, shard_start long"
DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

Location = tuple[FileSystem, str]


def _encode_texts(
    encoder: LibraryEncoder, texts: pa.Array, manifest: dict
) -> list[np.ndarray]:
    ids, offsets = encoder.encode(texts, end=manifest["end_id"])
    return np.split(ids.astype(manifest["id_type"]), offsets[1:-1])


def _train_dictionary(
    texts: DataFrame, encoder: Broadcast, manifest: dict, n_documents: int
) -> bytes:
    def serialise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            arrays = _encode_texts(encoder.value, batch["text"], manifest)
            yield pa.record_batch({"ids": [ids.tobytes() for ids in arrays]})

    hashed = texts.filter(octet_length("text") <= SHORT_TEXT_BYTES).select(
        xxhash64("doc_id").alias("draw"), "text"
    )
    # Pre-sample at twice the required fraction to keep the sort input small.
    fraction = min(1.0, 2 * n_documents / max(texts.count(), 1))
    sample = (
        hashed.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw", "text")
        .limit(n_documents)
    )
    arrays = sorted(
        bytes(row.ids) for row in sample.mapInArrow(serialise, "ids binary").collect()
    )
    dictionary_size = min(DICTIONARY_BYTES, sum(map(len, arrays)) // 10)
    try:
        return zstandard.train_dictionary(
            dictionary_size, arrays, k=200, d=6
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compress_documents(
    batches: Iterator[pa.RecordBatch],
    encoder: LibraryEncoder,
    manifest: dict,
    compressor: zstandard.ZstdCompressor,
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Encode and compress documents, yielding one list of (doc_id, n_tokens, frame) tuples per shard."""
    shard, shard_size = [], 0
    for batch in slices(batches):
        for doc_id, ids in zip(
            batch["doc_id"].to_pylist(), _encode_texts(encoder, batch["text"], manifest)
        ):
            shard.append((doc_id, len(ids), frame := compressor.compress(ids)))
            shard_size += len(frame)
            if shard_size >= manifest["shard_bytes"]:
                yield shard
                shard, shard_size = [], 0
    if shard:
        yield shard


def _write_shards(
    batches: Iterator[pa.RecordBatch],
    shards: Location,
    encoder: Broadcast,
    manifest: dict,
    dictionary: bytes,
) -> Iterator[pa.RecordBatch]:
    """Write a sorted partition and yield its index rows. Retries are idempotent: same file names, same bytes."""
    fs, root = shards
    fs.create_dir(root)
    compressor = zstandard.ZstdCompressor(
        manifest["level"],
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
    )
    for shard_idx, shard in enumerate(
        _compress_documents(batches, encoder.value, manifest, compressor)
    ):
        doc_ids, n_tokens, frames = zip(*shard)
        name = f"{TaskContext.get().partitionId():07d}-{shard_idx:05d}.zst"
        tmp_path = f"{root}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=SLICE_BYTES
        ) as file:
            file.writelines(frames)
        fs.move(tmp_path, f"{root}/{name}")
        n_bytes = list(map(len, frames))
        yield pa.record_batch(
            {
                "doc_id": doc_ids,
                "shard": [name] * len(shard),
                "byte_offset": lengths_to_offsets(n_bytes)[:-1],
                "n_bytes": n_bytes,
                "token_offset": lengths_to_offsets(n_tokens)[:-1],
                "n_tokens": n_tokens,
            }
        )


def write_tokens(
    docs: DataFrame,
    store_dir: str,
    tokenizer_path: str,
    end_id: int,
    dictionary_sample_size: int = 4000,
    compression_level: int = 3,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize every document, append `end_id`, and write a new store to `store_dir`, which must not exist.

    The dictionary is trained on the full token arrays of at most `dictionary_sample_size` short documents, sampled
    by a hash of `doc_id`. It affects file size, never the decompressed content. A null or empty text is stored as
    just `end_id`. Rows with the same `doc_id` are all stored, ordered by text. Executors write the shards through
    Arrow's file systems.
    """
    spark = docs.sparkSession
    fs = FileSystemClient(docs.sparkSession)
    if fs.exists(store_dir):
        raise FileExistsError(store_dir)
    tokenizer = LibraryEncoder(tokenizer_path)
    manifest = {
        "id_type": "<u2" if max(tokenizer.largest_id(), end_id) < 2**16 else "<u4",
        "end_id": end_id,
        "level": compression_level,
        "shard_bytes": shard_bytes,
        "tokenizer_sha256": tokenizer.sha256,
    }
    texts = sanitise_utf8(docs)
    encoder = broadcast(spark, tokenizer)
    dictionary = _train_dictionary(texts, encoder, manifest, dictionary_sample_size)
    fs.create(f"{store_dir}/dictionary", dictionary)

    shards = resolve_arrow_location(fs.qualified(f"{store_dir}/shards"))
    write_partition = partial(
        _write_shards,
        shards=shards,
        encoder=encoder,
        manifest=manifest,
        dictionary=dictionary,
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    index = materialize(
        sorted_texts.mapInArrow(write_partition, INDEX_SCHEMA), f"{store_dir}/index"
    )
    shard_totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("n_tokens"))
    with_running_totals(
        shard_totals, [], ["shard"], {"through": col("n_tokens")}
    ).select(
        "shard", (col("through") - col("n_tokens")).alias("shard_start")
    ).write.parquet(
        f"{store_dir}/shard_starts"
    )
    fs.create_json(
        f"{store_dir}/manifest.json",
        {**manifest, "dictionary_sha256": hashlib.sha256(dictionary).hexdigest()},
    )


def _read_frames(
    batches: Iterator[pa.RecordBatch], shards: Location, id_type: str, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    """Read and decompress the frames for the given index rows, coalescing adjacent frames into one read."""
    fs, root = shards
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    for batch in filter(len, batches):
        shard = batch["shard"].dictionary_encode().indices.to_numpy()
        offsets, sizes, n_tokens = (
            batch[name].to_numpy() for name in ("byte_offset", "n_bytes", "n_tokens")
        )
        read_starts = run_starts(
            shard,
            offsets - lengths_to_offsets(sizes)[:-1],
            np.cumsum(n_tokens) // SLICE_BYTES,
        )
        for start, stop in pairwise([*read_starts, len(batch)]):
            bounds = lengths_to_offsets(sizes[start:stop])
            with fs.open_input_file(f"{root}/{batch['shard'][start]}") as file:
                buffer = file.read_at(bounds[-1], offsets[start])
            arrays = [
                np.frombuffer(decompressor.decompress(buffer[a:b]), id_type)
                for a, b in pairwise(bounds)
            ]
            lengths = list(map(len, arrays))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][start:stop],
                    "start": batch["start"][start:stop],
                    "n_tokens": lengths,
                    "ids": to_binary_array(
                        np.concatenate(arrays, dtype=ID_TYPE),
                        lengths_to_offsets(lengths),
                    ),
                }
            )


def read_tokens(
    spark: SparkSession, store_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read one row per stored document: `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    `predicate` filters the index, for example to a list of `doc_id` values, so only matching documents are read.
    Fails if the dictionary doesn't match the manifest or a frame doesn't match its checksum.
    """
    fs = FileSystemClient(spark)
    manifest = fs.read_json(f"{store_dir}/manifest.json")
    dictionary = fs.read(f"{store_dir}/dictionary")
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"The dictionary in {store_dir} is not the one that its documents were compressed with."
        )
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{store_dir}/index")
    shards = resolve_arrow_location(fs.qualified(f"{store_dir}/shards"))
    read_partition = partial(
        _read_frames, shards=shards, id_type=manifest["id_type"], dictionary=dictionary
    )
    return (
        (index if predicate is None else index.filter(predicate))
        .repartition(get_shuffle_partitions(spark), "shard")
        .join(
            spark.read.schema(SHARD_STARTS_SCHEMA).parquet(f"{store_dir}/shard_starts"),
            "shard",
        )
        .withColumn("start", col("shard_start") + col("token_offset"))
        .sortWithinPartitions("shard", "byte_offset")
        .mapInArrow(read_partition, DOCUMENTS_SCHEMA)
    )
