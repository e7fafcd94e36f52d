"""Pairwise correlation within one tile (the series of two bands of nodes), using dense matrix multiplication."""

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from blendbook.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Expressions summed over the shared keys of nodes a and b, whose values are x and y respectively.
SUM_EXPRESSIONS = {
    "n": "1D",
    "x": "x",
    "y": "y",
    "xx": "x * x",
    "yy": "y * y",
    "xy": "x * y",
}
PAIR_SCHEMA = ", ".join(
    ["a bigint, b bigint", *(f"{name} double" for name in SUM_EXPRESSIONS)]
)
NEIGHBOUR_SCHEMA = "node bigint, joined_to bigint, n_linked bigint"
KEYS_AT_ONCE = 2048

Numbers = Column | np.ndarray


def covariation(sums: Mapping[str, Numbers], left: str, right: str) -> Numbers:
    return sums[left + right] - sums[left] * sums[right] / sums["n"]


class LinkRule(NamedTuple):
    """Thresholds that two nodes must meet to be linked."""

    min_shared: int
    min_correlation: float

    def holds(self, sums: Mapping[str, Numbers]) -> Numbers:
        """Apply the rule to fully aggregated sums (arrays or columns). Variance within rounding error counts as zero."""
        with np.errstate(invalid="ignore"):
            xx, yy, xy = (
                covariation(sums, *variables) for variables in ("xx", "yy", "xy")
            )
            both_vary = (xx > 1e-12 * sums["xx"] + 1e-24) & (
                yy > 1e-12 * sums["yy"] + 1e-24
            )
            return (
                (sums["n"] >= self.min_shared)
                & both_vary
                & (xy >= self.min_correlation * (xx * yy) ** 0.5)
            )


def _iter_dense_blocks(
    n_rows: int, rows: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield a dense value matrix and presence mask per block of keys. Skip single-row keys, which form no pairs."""
    order = np.argsort(keys)
    counts = np.unique(keys, return_counts=True)[1]
    order = order[np.repeat(counts > 1, counts)]
    columns = np.repeat(np.arange((counts > 1).sum()), counts[counts > 1])
    for block in np.split(
        np.arange(len(order)), np.flatnonzero(np.diff(columns // KEYS_AT_ONCE)) + 1
    ):
        indices = rows[order[block]], columns[block] % KEYS_AT_ONCE
        matrices = np.zeros((2, n_rows, indices[1].max(initial=0) + 1))
        matrices[0][indices], matrices[1][indices] = values[order[block]], 1
        yield matrices


def _mask_pairs_in_other_tiles(nodes: pa.Table) -> np.ndarray:
    """Return a mask of the pairs that share a cohort. In a cohort's own tile, only earlier cohorts count."""
    rows, cohorts = (
        pc.list_parent_indices(nodes["cohorts"]).to_numpy(),
        pc.list_flatten(nodes["cohorts"]).to_numpy(),
    )
    if "cohort" in nodes.column_names:
        is_earlier = cohorts < nodes["cohort"][0].as_py()
        rows, cohorts = rows[is_earlier], cohorts[is_earlier]
    return (
        sum(
            present @ present.T
            for _, present in _iter_dense_blocks(len(nodes), rows, cohorts, cohorts)
        )
        > 0
    )


def _compute_pair_sums(
    tile: pa.Table,
) -> tuple[pa.Table, np.ndarray, dict[str, np.ndarray]]:
    """Return the sorted distinct nodes, a mask of the pairs assigned to this tile, and the sums for all pairs."""
    _, first_series, node_of_series = np.unique(
        tile["node"], return_index=True, return_inverse=True
    )
    _, ticker_of_series = np.unique(tile["ticker_id"], return_inverse=True)
    series_indices = pc.list_parent_indices(tile["points"]).to_numpy()
    days, values = (
        column.to_numpy() for column in pc.list_flatten(tile["points"]).flatten()
    )
    keys = days.astype(np.int64) * len(tile) + ticker_of_series[series_indices]
    n_shared, sum_x, sum_xx, sum_xy = sum(
        np.stack(
            [
                present @ present.T,
                matrix @ present.T,
                matrix**2 @ present.T,
                matrix @ matrix.T,
            ]
        )
        for matrix, present in _iter_dense_blocks(
            len(first_series), node_of_series[series_indices], keys, values
        )
    )
    nodes = tile.drop_columns("points").take(first_series)
    bands = nodes["band"].to_numpy()
    tile_mask = np.triu(
        (bands[:, None] != bands) | (tile["low_band"][0] == tile["high_band"][0]), 1
    )
    sums = dict(
        zip(SUM_EXPRESSIONS, [n_shared, sum_x, sum_x.T, sum_xx, sum_xx.T, sum_xy])
    )
    return nodes, tile_mask & ~_mask_pairs_in_other_tiles(nodes), sums


def _build_pair_table(
    nodes: pa.Table, pair_mask: np.ndarray, sums: dict[str, np.ndarray]
) -> pa.Table:
    a, b = np.nonzero(pair_mask)
    return pa.table(
        {"a": nodes["node"].take(a), "b": nodes["node"].take(b)}
        | {name: sums[name][a, b] for name in SUM_EXPRESSIONS}
    )


def partial_sums(tile: pa.Table) -> pa.Table:
    """Return sums for overlapping pairs in a tile with a subset of tickers, excluding pairs that share a cohort."""
    nodes, tile_mask, sums = _compute_pair_sums(tile)
    return _build_pair_table(nodes, tile_mask & (sums["n"] > 0), sums)


def links(rule: LinkRule, tile: pa.Table) -> pa.Table:
    """Return the sums for linked pairs in a tile that contains all of its nodes' tickers."""
    nodes, tile_mask, sums = _compute_pair_sums(tile)
    return _build_pair_table(nodes, tile_mask & rule.holds(sums), sums)


def neighbours(rule: LinkRule, tile: pa.Table) -> pa.Table:
    """Summarise a tile's links as one row per node, with its linked user count and lowest reachable node id."""
    nodes, tile_mask, sums = _compute_pair_sums(tile)
    adjacency = tile_mask & rule.holds(sums)
    adjacency |= adjacency.T
    labels = np.arange(len(nodes))
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels
        labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        labels = labels[labels]
    ids = nodes["node"]
    return pa.table(
        {
            "node": ids,
            "joined_to": ids.take(labels),
            "n_linked": adjacency @ nodes["n_users"].to_numpy(),
        }
    )
