"""Jobs that run each operator with its production settings on a full table in a data directory.

The jobs return digests instead of texts and token ids, so results are cheap to compare across runs or systems. Call
the operators directly to get the texts, spans, ids and files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from blendbook.llm.corpus import assign_fold
from blendbook.llm.exact_dedup import find_exact_duplicates
from blendbook.llm.language_model import fit_interpolated_model
from blendbook.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from blendbook.llm.minhash import MinHash
from blendbook.llm.near_dedup import find_near_duplicates
from blendbook.llm.neighbours import build_index, search_index
from blendbook.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from blendbook.llm.quality import QualityModel, fit_quality_model, score_quality
from blendbook.llm.sentence_pieces import decode_pieces, encode_pieces
from blendbook.llm.substring_dedup import remove_repeats
from blendbook.llm.token_store import read_tokens, write_tokens
from blendbook.llm.tokens import tokenizer_file
from blendbook.session import new_scratch_folder

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
HELD_OUT_FOLD = 1
QUALITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring whitespace. Keep the longest document, breaking ties by smallest id."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def _chunk_corpus(docs: DataFrame) -> DataFrame:
    return chunk_documents(
        docs, tokenizer_file(BYTE_VOCABULARY), SEQUENCE_TOKENS, end_id=0
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence, and include a checksum of its token ids."""
    return pack_pieces(
        _chunk_corpus(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def planned_sequences(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Assemble token sequences from the `build_packing_plan` output for `docs`. Each `doc_id` must be unique."""
    placements = plan.select("doc_id", "piece", "sequence_id", "offset")
    return assemble_sequences(_chunk_corpus(docs).join(placements, ["doc_id", "piece"]))


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents, each terminated by EOS id 0, into 2048-token sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of at least 50 bytes that also occur in a document with a smaller id."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on four of five folds."""
    held_out = assign_fold(LANGUAGE_MODEL_FOLDS) == HELD_OUT_FOLD
    return fit_interpolated_model(
        read_table(spark, data_dir, "documents"), held_out
    ).scores


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding the query itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(vectors), vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents, keeping them only in the one with the largest id."""
    docs = read_table(spark, data_dir, "documents")
    bitmaps = build_keep_bitmaps(
        docs, min_length=20, min_documents=3, keep_in_largest=True
    )
    return apply_bitmaps(docs, bitmaps).select(
        "doc_id", "n_lines", "n_dropped", sha2("kept", 256).alias("kept_sha256")
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with BOS and EOS tokens, then decode it back to text."""
    model = tokenizer_file(PIECE_MODEL)
    return decode_pieces(
        encode_pieces(read_table(spark, data_dir, "documents"), model), model
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train a quality classifier on `docs`, excluding the labels of the held-out fold (one of three)."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return fit_quality_model(
        docs, labels.filter(assign_fold(QUALITY_FOLDS) != HELD_OUT_FOLD)
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality and flag the held-out fold for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, train_quality_model(docs, data_dir)).select(
        "doc_id",
        (assign_fold(QUALITY_FOLDS) == HELD_OUT_FOLD).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates into connected components, linking pairs with 4-word shingle Jaccard similarity >= 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"),
        MinHash(shingle_words=4, threshold=0.8),
    )


def token_binary_output(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Write all documents, each terminated by EOS id 2, to a token store, then read it back and return checksums."""
    output_dir = store_dir or new_scratch_folder(spark)
    write_tokens(
        read_table(spark, data_dir, "documents"),
        output_dir,
        tokenizer_file(BYTE_VOCABULARY),
        end_id=2,
    )
    return read_tokens(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )
