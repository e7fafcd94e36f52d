"""Nearest-neighbour search by inner product, using vantage-point trees built per shard.

Input tables have an integer `vec_id` and an `embedding`; other columns are ignored. A row is skipped if its id or
vector is null, or if the vector is all zeros or contains a null or non-finite value. Shorter vectors are
zero-padded. Rows that share an id are deduplicated by keeping the lexicographically smallest vector.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)

from blendbook.llm.vantage_tree import TreeSearch, VantageTree, build_trees
from blendbook.session import materialize, get_shuffle_partitions

# Target number of values (vectors x dimensions) per index shard and per query block.
SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 17

TREES_SCHEMA = "shard long, ids array<long>, vectors array<double>, vantages array<long>, shells array<double>"
MATCHES_SCHEMA = "query_id long, vec_id long, score double"


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _plan_partitions(
    vectors: DataFrame, values_per_partition: int
) -> tuple[int, Column]:
    """Return the partition count and a partition id expression. Hashing `vec_id` avoids skew from identical vectors."""
    n_partitions = math.ceil(
        (vectors.agg(F.sum(size("embedding"))).first()[0] or 1) / values_per_partition
    )
    return n_partitions, pmod(xxhash64("vec_id"), lit(n_partitions))


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and a matrix of their zero-padded vectors."""
    ids = table["vec_id"].to_numpy()
    embeddings = table["embedding"].combine_chunks()
    lengths = embeddings.value_lengths().to_numpy()
    vectors = np.zeros((len(ids), lengths.max()))
    vectors[np.arange(lengths.max()) < lengths[:, None]] = (
        embeddings.flatten().to_numpy()
    )
    unique_ids, first_indices = np.unique(ids, return_index=True)
    if len(unique_ids) < len(ids):
        order = np.lexsort(vectors.T[::-1])
        first_indices = order[np.unique(ids[order], return_index=True)[1]]
    return unique_ids, vectors[first_indices]


def build_index(
    vectors: DataFrame, leaf_size: int = 128, shard_values: int = SHARD_VALUES
) -> DataFrame:
    """Index all valid vectors. The result has one row per tree and can be saved and reused across searches."""
    if leaf_size < 2:
        raise ValueError("A leaf must have room for two vectors.")

    def build_shard(table: pa.Table) -> pa.Table:
        trees = build_trees(*_to_matrix(table), leaf_size)
        columns = {
            name: [getattr(tree, name).ravel() for tree in trees]
            for name in VantageTree._fields
        }
        return pa.table({"shard": table["shard"][: len(trees)], **columns})

    valid_vectors = _filter_valid_vectors(vectors)
    _, shard = _plan_partitions(valid_vectors, shard_values)
    return materialize(
        valid_vectors.withColumn("shard", shard)
        .groupBy("shard")
        .applyInArrow(build_shard, TREES_SCHEMA)
    )


def _search_tile(
    trees: pa.Table, query_block: pa.Table, k: int, relaxation: float
) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    if not len(query_block):
        return schema.empty_table()
    (query_ids, queries), matches = _to_matrix(query_block), []
    for row in range(len(trees)):
        ids, vectors, vantages, shells = (
            trees[name][row].values.to_numpy() for name in VantageTree._fields
        )
        vectors = vectors.reshape(len(ids), -1)
        n_dims = max(queries.shape[1], vectors.shape[1])
        padded_queries, vectors = (
            np.pad(matrix, [(0, 0), (0, n_dims - matrix.shape[1])])
            for matrix in (queries, vectors)
        )
        tree = VantageTree(ids, vectors, vantages, shells.reshape(-1, 2))
        top_k = TreeSearch(
            tree, query_ids, np.asfortranarray(padded_queries), k, relaxation
        )
        columns = [
            np.repeat(query_ids, top_k.found.sum(axis=1)),
            top_k.ids[top_k.found],
            top_k.scores[top_k.found],
        ]
        matches.append(pa.record_batch(columns, schema))
    return pa.Table.from_batches(matches, schema)


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    relaxation: float = 1.0,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return each query's top `k` matches by inner product: `query_id`, `rank` (1-based), `vec_id` and `score`.

    The row with the query's own id is excluded. Scores are exact, and ties go to the smaller id. A `relaxation`
    of 1 gives the exact neighbours; larger values prune more subtrees and may miss some (see `recall`).

    Each task searches one shard for one block of queries, so neither side is broadcast or has to fit in memory.
    """
    if k < 1 or relaxation < 1:
        raise ValueError("Both k and the relaxation must be at least 1.")
    valid_queries = _filter_valid_vectors(queries)
    n_blocks, block = _plan_partitions(valid_queries, block_values)
    n_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1

    def group_by_tile(df: DataFrame, replica_col: str, n_replicas: int):
        replicated = df.withColumn(
            replica_col, explode(sequence(lit(0).cast("long"), lit(n_replicas - 1)))
        )
        return replicated.repartition(
            get_shuffle_partitions(index.sparkSession), "shard", "block"
        ).groupBy("shard", "block")

    tiles = group_by_tile(index, "block", n_blocks).cogroup(
        group_by_tile(valid_queries.withColumn("block", block), "shard", n_shards)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        tiles.applyInArrow(
            lambda trees, query_block: _search_tile(trees, query_block, k, relaxation),
            MATCHES_SCHEMA,
        )
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the exact neighbours that were retrieved, or 1 if `exact` is empty."""
    joined = exact.join(
        retrieved.select("query_id", "vec_id", lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]
