"""Near-duplicate vector detection using LSH collision counting over 1-D random projections.

Nearby unit vectors stay close in almost every random projection. Each projection is sorted, and a
vector collides with those inside a window centred on it. Cosine similarity is only computed for
pairs with enough collisions (Huang et al., "Query-Aware Locality-Sensitive Hashing", 2015).

To avoid an all-pairs comparison within a large label, random hyperplane cuts partition it into
cells. The two sides of a cut overlap, so a close pair shares the cell containing its midpoint, and
only that cell counts the pair. Cells that are still oversized are handled by ``vector_tiles``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, count
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from colsieve.llm.linking import (
    TILE_SUMMARY_SCHEMA,
    assign_groups,
    deduplicate_by_digest,
    summarize_tile,
)
from colsieve.llm.ragged import lengths_to_offsets, to_lists
from colsieve.llm.vector_tiles import (
    CELL_KEY,
    NO_CLIQUE,
    SPACE_KEY,
    tile_cells,
    normalize_rows,
)
from colsieve.operators.joins import MaterializedLookup
from colsieve.sources.shared import materialize

_NORMAL = NormalDist()
_WINDOW_RADII = 1.5
_SHARE_PER_SIDE = 0.62
_QUERIES_AT_ONCE = 128
_TILE = (*CELL_KEY, "cuts", "low_slice", "high_slice")


@dataclass(frozen=True)
class CollisionPlan:
    """LSH parameters that achieve the target ``recall`` for a pair at ``threshold``.

    The false-negative budget is split evenly between collision counting and the hyperplane cuts.
    Recall is higher for more similar pairs.
    """

    threshold: float = 0.98
    recall: float = 0.9999
    projections: int = 32
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1
            and 0 < self.recall < 1
            and 0 < self.projections < 256
        ):
            raise ValueError(
                f"a threshold, recall or number of projections out of range: {self}"
            )

    @property
    def radius(self) -> float:
        """Euclidean distance between unit vectors at the threshold.

        This is also the standard deviation of their projected difference.
        """
        return max(math.sqrt(2 - 2 * self.threshold), 1e-6)

    @property
    def least_collisions(self) -> int:
        """Minimum collisions for a candidate pair: the highest cutoff that meets the recall target."""
        p = 2 * _NORMAL.cdf(_WINDOW_RADII) - 1
        n = self.projections
        binomial_cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= (1 - self.recall) / 2 for probability in binomial_cdf)

    def overlap(self, cuts: int) -> float:
        """Return the margin each side extends past a cut so that ``cuts`` cuts rarely split a pair."""
        midpoint_density = _NORMAL.pdf(0) / math.sqrt((1 + self.threshold) / 2)
        for z in count(0, 0.05):
            overshoot = self.radius * (_NORMAL.pdf(z) - z * _NORMAL.cdf(-z))
            if 2 * midpoint_density * overshoot * cuts <= (1 - self.recall) / 2:
                return z * self.radius / 2

    def project(self, unit_vectors: np.ndarray, cuts: int) -> list[np.ndarray]:
        """Return the collision projections and the cut projections, with one row per direction."""
        shape = (self.projections + cuts, unit_vectors.shape[1])
        directions = np.random.default_rng(self.seed).standard_normal(shape)
        return np.split(directions @ unit_vectors.T, [self.projections])


def group_near_duplicate_vectors(
    vectors: DataFrame, plan: CollisionPlan = CollisionPlan(), cell_size: int = 2048
) -> DataFrame:
    """Group vectors within each label whose double-precision cosine similarity meets the threshold.

    Reads ``vec_id``, ``embedding`` and ``label`` and ignores other columns. Returns one row per
    input row: ``vec_id``, ``n_links`` (number of directly linked vectors), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether that is the row's own id).

    Pairs below the threshold are never linked, and vectors of different dimensions are not
    compared. A row has no links if its id, label or vector is null, or if the vector is empty, zero
    or has a null or non-finite element. Otherwise, duplicate rows and identical vectors are always
    linked. Empty input gives an empty result. A task compares at most about four times
    ``cell_size`` vectors at once.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("id"), "label", "embedding"
    )
    rows = rows.withColumn("digest", F.when(_is_valid_vector(), _digest()))
    distinct_vectors = materialize(deduplicate_by_digest(rows, "label", "embedding"))

    def summarize(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("slice")
        return summarize_tile(tile, _links(tile, plan))

    tiles, cliques = tile_cells(
        _assign_cells(distinct_vectors, plan, cell_size), plan.threshold, 2 * cell_size
    )
    summaries = (
        tiles.groupBy(*_TILE)
        .applyInArrow(summarize, TILE_SUMMARY_SCHEMA)
        .unionByName(cliques)
    )
    return assign_groups(
        rows.select("id", "digest"), distinct_vectors, summaries
    ).selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def _is_valid_vector() -> Column:
    # Spark sorts NaN above infinity, so the min/max bounds also reject NaN.
    return F.expr(
        """id IS NOT NULL AND label IS NOT NULL AND forall(embedding, x -> x IS NOT NULL)
        AND array_max(embedding) < double('inf') AND array_min(embedding) > double('-inf')
        AND (array_max(embedding) > 0 OR array_min(embedding) < 0)"""
    )


def _digest() -> Column:
    halves = (
        F.lpad(F.hex(F.xxhash64(F.lit(salt), "label", "embedding")), 16, "0")
        for salt in (1, 2)
    )
    return F.unhex(F.concat(*halves))


def _assign_cells(vectors: DataFrame, plan: CollisionPlan, cell_size: int) -> DataFrame:
    """Return one row per distinct vector and ``cell`` containing it. Larger labels get more ``cuts``."""
    vectors = vectors.withColumn("dimension", F.size("embedding"))
    cuts = F.expr(f"int(ceil(log({_SHARE_PER_SIDE}, {cell_size} / count(*)))) AS cuts")
    cuts_lookup = MaterializedLookup(
        vectors.groupBy(*SPACE_KEY).agg(cuts).where("cuts > 0"), SPACE_KEY
    )

    @F.arrow_udf("array<long>")
    def cell_ids_udf(embeddings: pa.Array, cuts: pa.Array) -> pa.Array:
        shapes = np.column_stack([embeddings.value_lengths(), cuts])
        assignments = []
        for shape in np.unique(shapes, axis=0):
            indices = np.flatnonzero((shapes == shape).all(axis=1))
            members, cells = _compute_cell_ids(
                normalize_rows(embeddings.take(indices)), plan, int(shape[1])
            )
            assignments.append([indices[members], cells])
        members, cells = np.hstack(assignments)
        return to_lists(
            cells[np.argsort(members)], lengths_to_offsets(np.bincount(members))
        )

    with_cuts = cuts_lookup.attach(vectors, "left").fillna({"cuts": 0})
    return with_cuts.withColumn(
        "cell", F.explode_outer(cell_ids_udf("embedding", "cuts"))
    )


def _compute_cell_ids(
    unit_vectors: np.ndarray, plan: CollisionPlan, cuts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return vector indices and their cell ids. Each bit of a cell id encodes the side of one cut."""
    members = np.arange(len(unit_vectors))
    cells = np.zeros(len(unit_vectors), np.int64)
    overlap = plan.overlap(cuts)
    for bit, projection in enumerate(plan.project(unit_vectors, cuts)[1]):
        below = projection[members] <= overlap
        above = projection[members] > -overlap
        members = np.concatenate([members[below], members[above]])
        cells = np.concatenate([cells[below], cells[above] | 1 << bit])
    return members, cells


def _links(
    tile: pa.Table, plan: CollisionPlan
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Verify a tile's candidate pairs and yield those whose midpoint lies in its cell.

    Pairs within the same clique are skipped because they have already been counted.
    """
    *_, cell, cuts, low_slice, high_slice = (tile[name][0].as_py() for name in _TILE)
    unit_vectors = normalize_rows(tile["embedding"].combine_chunks())
    clique = tile["clique"].to_numpy()
    collision_projections, cut_projections = plan.project(unit_vectors, cuts)
    split_index = (
        None
        if low_slice == high_slice
        else int(tile["slice"].to_numpy().searchsorted(high_slice))
    )
    for queries, points, is_candidate in _candidates(
        collision_projections, plan, split_index
    ):
        left, right = np.nonzero(
            is_candidate
            & (unit_vectors[queries] @ unit_vectors[points].T >= plan.threshold)
        )
        left, right = queries[left], points[right]
        is_uncounted = (clique[left] != clique[right]) | (clique[left] == NO_CLIQUE)
        left = left[is_uncounted]
        right = right[is_uncounted]
        for bit, projection in enumerate(cut_projections):
            on_cell_side = (projection[left] + projection[right] > 0) == bool(
                cell >> bit & 1
            )
            left = left[on_cell_side]
            right = right[on_cell_side]
        yield left, right


def _candidates(
    projections: np.ndarray, plan: CollisionPlan, split_index: int | None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of query indices, earlier point indices and a mask of pairs with enough collisions.

    If ``split_index`` is given, the vectors before it are the points and the rest are the queries.
    """
    n_vectors = projections.shape[1]
    min_collisions = plan.least_collisions
    half_width = _WINDOW_RADII * plan.radius
    rank_dtype = np.min_scalar_type(n_vectors)
    windows = []
    for projection in projections:
        order = np.argsort(projection)
        lower = projection[order].searchsorted(projection - half_width)
        upper = projection[order].searchsorted(projection + half_width, "right")
        windows.append(
            [
                ranks.astype(rank_dtype)
                for ranks in (np.argsort(order), lower, upper - lower)
            ]
        )

    for start in range(split_index or 0, n_vectors, _QUERIES_AT_ONCE):
        queries = np.arange(start, min(start + _QUERIES_AT_ONCE, n_vectors))
        n_points = queries[-1] if split_index is None else split_index
        collisions = np.zeros((len(queries), n_points), np.uint8)
        for rank, lower, width in windows:
            # Unsigned subtraction wraps around for ranks below the window, so one comparison suffices.
            in_window = rank[:n_points] - lower[queries, None] < width[queries, None]
            collisions += in_window.view(np.uint8)
        is_candidate = (collisions >= min_collisions) & (
            np.arange(n_points) < queries[:, None]
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        points = np.flatnonzero(is_candidate.any(axis=0))
        yield queries[rows], points, is_candidate[np.ix_(rows, points)]
