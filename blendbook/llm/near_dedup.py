"""Near-duplicate detection: connected components of the similarity graph over shingle sets.

Candidates are documents that share an LSH bucket, i.e. one band of their MinHash signatures. A skewed bucket can
hold a third of the corpus, so its pairs are never materialized:

1. Documents with identical shingle sets are linked to the one with the smallest id, which represents them all.
2. Each bucket member is compared with the bucket leader. This connects a large near-duplicate cluster in linear time.
3. Pairs within a bucket that are still in different components are compared, so that no edge is missed.

Comparisons run in tiles of bounded size. Each tile prunes pairs by signature, fetches text only for rows that are
still in a candidate pair, and emits one edge for each pair of components it merges.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from blendbook.llm.arrays import (
    parent_indices,
    run_starts,
    slices,
    concat_ranges,
    flatten_strings,
    rebatch_by_key,
)
from blendbook.llm.corpus import documents, unwrap_with_text, wrap_documents
from blendbook.llm.minhash import MinHash, ShingleSets
from blendbook.operators.components import connected_components
from blendbook.operators.joins import lookup_join
from blendbook.session import materialize, scratch_scope

# A tile compares two slices of about SLICE_SHINGLES each. A fixed per-row overhead bounds the pairs per tile.
SLICE_SHINGLES = 400_000
ROW_SHINGLES = 500
PAIRS_AT_ONCE = 1 << 16
ANY_BAND = -1
LINKS_PER_TASK = 1_000_000

SKETCHES = "doc_id long, n_shingles long, digest binary, signature binary"
LINKS = "one long, other long"


def _bucket_members(representatives: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the non-leader members of each bucket, along with its `leader` (the smallest `doc_id`)."""
    band = col("band")
    bucket = xxhash64(
        band, substring("signature", band * minhash.band_rows + 1, minhash.band_rows)
    )
    banded = representatives.withColumn(
        "band", explode(sequence(lit(0), lit(minhash.bands - 1)))
    ).select(bucket.alias("bucket"), "band", "doc_id", "n_shingles")
    leaders = banded.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), count("*").alias("size")
    )
    shared_buckets = leaders.filter(col("size") > 1).drop("size")
    return lookup_join(banded, shared_buckets, ["bucket"], "inner").filter(
        col("doc_id") != col("leader")
    )


def _slice_count(n_shingles: Column) -> Column:
    return greatest(ceil(n_shingles / SLICE_SHINGLES), lit(1)).cast("long")


def _leader_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair a leader (left) with a slice of the members of all its buckets (right)."""
    leader_pairs = members.select("leader", "doc_id", "n_shingles").distinct()
    leaders = leader_pairs.groupBy("leader").agg(
        _slice_count(F.sum(col("n_shingles") + ROW_SHINGLES)).alias("slices")
    )
    right = lookup_join(leader_pairs, leaders, ["leader"], "inner").select(
        "leader", "doc_id", pmod(xxhash64("doc_id"), "slices").alias("slice")
    )
    left = leaders.select(
        "leader",
        col("leader").alias("doc_id"),
        explode(sequence(lit(0), col("slices") - 1)).alias("slice"),
    )
    return left.unionByName(right).select(
        xxhash64("leader", "slice").alias("tile"),
        lit(ANY_BAND).alias("band"),
        "doc_id",
        col("doc_id").alias("component"),
        (col("doc_id") == col("leader")).alias("left"),
        (col("doc_id") != col("leader")).alias("right"),
    )


def _remaining_tiles(members: DataFrame) -> DataFrame:
    """Build tiles covering all pairs in each bucket, except pairs within its largest component.

    Members outside the largest component are hashed into the first `outer` slices. The largest component's slices
    start at the last outer slice. Each pair of slices that includes an outer slice forms a tile.
    """
    weight = col("weight")
    buckets = (
        members.groupBy("bucket", "component")
        .agg(F.sum(col("n_shingles") + ROW_SHINGLES).alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(struct(weight, "component")).alias("largest"),
            (F.sum(weight) - F.max(weight)).alias("rest"),
        )
        .filter(col("rest") > 0)
        .select(
            "bucket",
            col("largest.component").alias("largest"),
            _slice_count(col("rest")).alias("outer"),
            _slice_count(col("largest.weight")).alias("inner"),
        )
    )
    n_outer, n_inner, own_slice, partner_slice = map(
        col, ("outer", "inner", "own", "partner")
    )
    is_outer = col("component") != col("largest")
    id_hash = xxhash64("doc_id")
    n_partners = when(is_outer, n_outer + n_inner - 1).otherwise(n_outer)
    return (
        lookup_join(members, buckets, ["bucket"], "inner")
        .withColumn(
            "own",
            when(is_outer, pmod(id_hash, n_outer)).otherwise(
                n_outer - 1 + pmod(id_hash, n_inner)
            ),
        )
        .withColumn("partner", explode(sequence(lit(0), n_partners - 1)))
        .select(
            xxhash64(
                "bucket",
                least(own_slice, partner_slice),
                greatest(own_slice, partner_slice),
            ).alias("tile"),
            "band",
            "doc_id",
            "component",
            (is_outer & (own_slice <= partner_slice)).alias("left"),
            (own_slice >= partner_slice).alias("right"),
        )
    )


def _candidate_pairs(
    tiles: pa.Table, minhash: MinHash
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the (left, right) row indices of the candidate pairs in each tile, ordered by left index."""
    tile, band, component, is_left, is_right, size = (
        tiles[name].to_numpy()
        for name in ("tile", "band", "component", "left", "right", "n_shingles")
    )
    signatures = flatten_strings(tiles["signature"])[0].reshape(
        len(tiles), minhash.size
    )
    left_rows = np.flatnonzero(is_left)
    right_rows = np.flatnonzero(is_right)
    right_starts = np.searchsorted(tile[right_rows], tile[left_rows])
    counts = np.searchsorted(tile[right_rows], tile[left_rows], "right") - right_starts
    for start, stop in pairwise(
        [*run_starts(np.cumsum(counts) // PAIRS_AT_ONCE), len(left_rows)]
    ):
        left = left_rows[start + parent_indices(counts[start:stop])]
        right = right_rows[concat_ranges(right_starts[start:stop], counts[start:stop])]
        is_reverse_pair = is_right[left] & is_left[right] & (right < left)
        size_ok = minhash.reaches_threshold(
            np.minimum(size[left], size[right]), np.maximum(size[left], size[right])
        )
        is_candidate = (
            (component[left] != component[right]) & size_ok & ~is_reverse_pair
        )
        left, right = minhash.prune(signatures, left[is_candidate], right[is_candidate])
        # A pair that shares several buckets is compared only in the first one.
        should_compare = (band[left] == ANY_BAND) | (
            band[left] == minhash.first_shared_band(signatures, left, right)
        )
        yield left[should_compare], right[should_compare]


def _filter_candidate_rows(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        is_candidate = np.zeros(len(tiles), bool)
        for left, right in _candidate_pairs(tiles, minhash):
            is_candidate[left] = is_candidate[right] = True
        yield from tiles.filter(is_candidate).to_batches()


def _spanning_edges(tile: pa.Table, minhash: MinHash) -> Iterator[tuple[int, int]]:
    """Yield edges verified by exact Jaccard similarity, skipping pairs already connected within the tile."""
    shingle_sets = ShingleSets(tile["text"], minhash.shingle_words)
    labels = tile["component"].to_numpy().copy()
    for left, right in _candidate_pairs(tile, minhash):
        for start, stop in pairwise([*run_starts(left), len(left)]):
            row, candidates = left[start], right[start:stop]
            candidates = candidates[labels[candidates] != labels[row]]
            overlap = shingle_sets.shared(row, candidates)
            is_similar = minhash.reaches_threshold(
                overlap,
                shingle_sets.sizes[row] + shingle_sets.sizes[candidates] - overlap,
            )
            merged_labels = np.unique(labels[candidates[is_similar]])
            yield from ((labels[row], label) for label in merged_labels)
            labels[np.isin(labels, merged_labels)] = labels[row]


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], minhash: MinHash
) -> Iterator[pa.RecordBatch]:
    for tiles in rebatch_by_key(batches, "tile"):
        edges = []
        for start, stop in pairwise(
            [*run_starts(tiles["tile"].to_numpy()), len(tiles)]
        ):
            edges += _spanning_edges(tiles.slice(start, stop - start), minhash)
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["one", "other"]
        )


def _find_similarity_edges(
    tiles: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return edges (`one`, `other`) between the components of the similar pairs in `tiles`."""

    def enrich_and_partition(rows: DataFrame, *columns: str) -> DataFrame:
        enriched = rows.join(candidates.select("doc_id", *columns), "doc_id")
        return enriched.repartition("tile").sortWithinPartitions("tile")

    with_signatures = enrich_and_partition(tiles, "n_shingles", "signature")
    pruned = with_signatures.mapInArrow(
        lambda batches: _filter_candidate_rows(batches, minhash), with_signatures.schema
    )
    return enrich_and_partition(pruned, "text").mapInArrow(
        lambda batches: _verify_candidates(batches, minhash), LINKS
    )


def _compress_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge from each node to the smallest node in its local component."""
    edges = np.concatenate(
        [
            np.zeros((0, 2), np.int64),
            *(np.column_stack(batch.columns) for batch in batches),
        ]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    parent = np.arange(len(nodes))
    while len(edges := edges[parent[edges[:, 0]] != parent[edges[:, 1]]]):
        np.minimum.at(parent, parent[edges].max(axis=1), parent[edges].min(axis=1))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
    yield pa.record_batch({"one": nodes, "other": nodes[parent]})


def _find_components(edges: DataFrame) -> DataFrame:
    """Compute connected components, compressing paths within each partition first to reduce global iterations."""
    edges = materialize(edges)
    n_tasks = max(math.ceil(edges.count() / LINKS_PER_TASK), 1)
    return connected_components(
        edges.repartition(n_tasks).mapInArrow(_compress_paths, LINKS), "one", "other"
    )


def _relabel_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each row's `component` with the component it was merged into, if any."""
    mapping = components.select(
        col("node").alias("component"), col("component").alias("merged")
    )
    label = coalesce("merged", "component")
    return (
        rows.join(mapping, "component", "left")
        .withColumn("component", label)
        .drop("merged")
    )


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's smallest id) and a `kept` flag for each row.

    Text is split into words on ASCII whitespace, and only A-Z is lowercased. A text with fewer words than the
    shingle size forms a single shingle. A null, empty or blank text has no shingles and matches nothing. Rows that
    share an id form one node, with the edges of all their texts.

    Edges between different shingle sets are verified on the full sets, so there are no false positives; see `MinHash`
    for the false negative rate. Cost is quadratic only among documents that share a bucket but are not connected.
    """
    with scratch_scope(docs.sparkSession) as keep:
        texts = documents(docs)
        sketches = materialize(
            texts.mapInArrow(
                lambda batches: map(minhash.sketch, slices(batches)), SKETCHES
            )
        )
        non_empty = sketches.filter(col("n_shingles") > 0)
        id_bounds = non_empty.groupBy("digest").agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        exact_duplicates = materialize(
            lookup_join(
                non_empty.select("digest", "doc_id"),
                id_bounds.filter(col("first") < col("last")),
                ["digest"],
                "inner",
            )
            .filter(col("doc_id") != col("first"))
            .drop("last")
        )
        representatives = non_empty.join(
            exact_duplicates, ["doc_id", "digest"], "left_anti"
        )

        members = materialize(_bucket_members(representatives, minhash))
        candidate_ids = members.select(
            explode(array("doc_id", "leader")).alias("doc_id")
        ).distinct()
        candidates = materialize(
            representatives.join(candidate_ids, "doc_id")
            .join(texts, "doc_id")
            .distinct()
        )

        initial_edges = _find_similarity_edges(
            _leader_tiles(members), candidates, minhash
        ).union(exact_duplicates.select("doc_id", "first"))
        initial_components = _find_components(initial_edges)
        labelled = materialize(
            _relabel_components(
                members.withColumn("component", col("doc_id")), initial_components
            )
        )
        merged_components = _find_components(
            _find_similarity_edges(_remaining_tiles(labelled), candidates, minhash)
        )

        rows = sketches.select("doc_id", "n_shingles", col("doc_id").alias("component"))
        component = col("component")
        return keep(
            _relabel_components(
                _relabel_components(rows, initial_components), merged_components
            ).select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                (component == col("doc_id")).alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep the first row of each near-duplicate cluster, ordered by id and then text, preserving the input columns."""
    duplicate_ids = (
        find_near_duplicates(docs, minhash).filter(~col("kept")).select("doc_id")
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    ranked = (
        wrap_documents(docs)
        .join(duplicate_ids, "doc_id", "left_anti")
        .withColumn("place", row_number)
    )
    return unwrap_with_text(ranked.filter(col("place") == 1), col("text"))
