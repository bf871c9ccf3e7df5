"""Near-duplicate embedding detection using Euclidean p-stable LSH (Datar et al., 2004).

For unit vectors, a cosine similarity of at least c means a distance of at most sqrt(2 - 2c). Each
hash table buckets the unit vectors by several quantised Gaussian projections, and bucket members
are compared by exact cosine similarity. A pair is counted only in the first table where it
collides, so links are counted without being materialised. Identical vectors are deduplicated first,
and large buckets are compared in tiles.

Vectors are large and there are many tables, so each tile is prefiltered with a 32-byte signature
per member: the sign bits of additional projections. A full vector is shuffled to a tile only if it
has a candidate match there, and only for the first table that yields that exact candidate set.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import mix64, compute_spanning_edges
from shelfmart.llm.batches import Batches, map_batches, map_groups, map_group_batches
from shelfmart.llm.grouping import find_min_reachable_nodes, relabel_column
from shelfmart.llm.staging import settled, stage_to_parquet
from shelfmart.llm.tiles import TILE_COLUMNS, compute_block_count, assign_tiles
from shelfmart.operators.joins import lookup

# The bucket width is four times the maximum linked distance. At that distance, a pair collides
# in a single projection with the probability below.
_BUCKET_WIDTH_FACTOR = 4.0
_COLLISION_PROBABILITY = 0.8005
_ROWS_PER_BATCH = 512
_SIGNATURE_WORDS = 4
_SIGNATURE_BITS = 64 * _SIGNATURE_WORDS
# Share of the false-negative budget given to the signature filter; the hash tables get the rest.
_SIGNATURE_MISS_RATE = 0.001
# Quantising to this scale makes dot products exact, so every task computes the same buckets.
_QUANTISATION_SCALE = 2.0**20


@dataclass(frozen=True)
class HashFamily:
    """LSH family of `tables` hash functions, each of `projections` projections binned by `width`."""

    tables: int
    projections: int
    width: float
    seed: int = 0

    @classmethod
    def for_recall(cls, threshold: float, recall: float, num_rows: int) -> "HashFamily":
        """Choose enough projections to limit random collisions and enough tables for `recall`."""
        projections = max(math.ceil(math.log(max(num_rows, 1), 3)), 4)
        miss_rate = (1 - recall) * (1 - _SIGNATURE_MISS_RATE)
        tables = math.ceil(
            math.log(miss_rate) / math.log1p(-(_COLLISION_PROBABILITY**projections))
        )
        return cls(
            tables,
            projections,
            _BUCKET_WIDTH_FACTOR * math.sqrt(max(2 - 2 * threshold, 1e-6)),
        )

    def planes(self, dimensions: int) -> tuple[np.ndarray, np.ndarray]:
        """Generate the directions and offsets of all projections."""
        rng = np.random.default_rng(self.seed)
        count = self.tables * self.projections
        directions = (
            np.rint(rng.standard_normal((dimensions, count)) * _QUANTISATION_SCALE)
            / _QUANTISATION_SCALE
        )
        return directions, rng.uniform(0, self.width, count)

    def buckets(
        self, vectors: np.ndarray, planes: tuple, num_tables: int
    ) -> np.ndarray:
        """Return each vector's bucket in each of the first `num_tables` tables."""
        directions, offsets = (
            part[..., : num_tables * self.projections] for part in planes
        )
        unit_vectors = (
            np.rint(
                vectors
                / np.linalg.norm(vectors, axis=1, keepdims=True)
                * _QUANTISATION_SCALE
            )
            / _QUANTISATION_SCALE
        )
        bins = np.floor((unit_vectors @ directions + offsets) / self.width).astype(
            np.int64
        )
        multipliers = mix64(mix64(np.arange(1, self.projections + 1, dtype=np.uint64)))
        return bins.reshape(
            len(unit_vectors), num_tables, self.projections
        ) @ multipliers.view(np.int64)


def find_embedding_duplicate_groups(
    embeddings: DataFrame,
    threshold: float = 0.93,
    recall: float = 0.999,
    block_size: int = 1024,
) -> DataFrame:
    """Group same-label vectors that are linked by a cosine similarity of at least `threshold`.

    Takes `vec_id`, `embedding` and `label`. For each row, returns `vec_id`, `n_links` (links to
    other vectors), `component_id` (the minimum reachable id) and `kept` (whether the row has that
    id). A pair exactly at the threshold is found with probability `recall` at any table size, and
    closer pairs with higher probability. Pairs below the threshold are never linked.

    A row is kept with no links if its id or label is null, or if its vector is null, empty, zero
    or has a null or non-finite component. Vectors of different lengths are not compared. Rows with
    a duplicate id are treated as copies of one vector and share its result. Other columns are
    ignored, and empty input returns no rows.
    """
    if not (0 < threshold < 1 and 0 < recall < 1):
        raise ValueError("threshold and recall must lie between 0 and 1")
    vectors = _with_digests(embeddings)
    distinct_vectors = stage_to_parquet(
        vectors.where("digest IS NOT NULL")
        .dropDuplicates(["vec_id"])
        .groupBy("digest", "space", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    family = HashFamily.for_recall(threshold, recall, distinct_vectors.count())
    sketches = _compute_sketches(distinct_vectors, family)
    max_distance = max_hamming_distance(threshold, (1 - recall) * _SIGNATURE_MISS_RATE)
    candidates = _find_candidates(
        _build_tiles(sketches, block_size), sketches, max_distance
    )
    tiles = lookup(candidates, distinct_vectors.drop("digest"), "node", on_miss="drop")
    compare = partial(_compare_tile, family, {}, threshold)
    schema = "node long, lowest long, links long"
    matches = settled(
        map_groups(tiles, ["bucket", "table", "space", *TILE_COLUMNS], compare, schema)
    )

    link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
    components = find_min_reachable_nodes(
        matches.selectExpr("node AS a", "lowest AS b")
    )
    results = lookup(
        distinct_vectors.select("digest", "node", "copies"), link_counts, "node"
    )
    results = lookup(
        vectors.select("vec_id", "digest"),
        relabel_column(results, "node", components),
        "digest",
    )
    component_id = F.coalesce("node", "vec_id")
    return results.select(
        "vec_id",
        F.expr("coalesce(copies - 1, 0) + coalesce(links, 0)").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def max_hamming_distance(cosine: float, misses: float) -> int:
    """Return the Hamming distance that pairs at `cosine` exceed with probability at most `misses`."""
    flip_prob = math.acos(cosine) / math.pi
    tail_prob = 0.0
    for distance in range(_SIGNATURE_BITS, 0, -1):
        tail_prob += (
            math.comb(_SIGNATURE_BITS, distance)
            * flip_prob**distance
            * (1 - flip_prob) ** (_SIGNATURE_BITS - distance)
        )
        if tail_prob > misses:
            return distance
    return 0


def _with_digests(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id`, `vector`, `space` (length and label) and `digest` (null for invalid rows)."""
    df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.col("embedding").alias("vector"),
        F.concat(F.size("embedding"), F.lit(":"), F.col("label").cast("string")).alias(
            "space"
        ),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = is_finite & F.exists("vector", lambda value: value != 0)
    digest = F.unhex(F.sha2(F.concat("space", F.col("vector").cast("string")), 256))
    return df.withColumn("digest", F.when(is_valid & F.isnotnull("vec_id"), digest))


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix, scaled exactly so squares cannot overflow."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _compute_sketches(distinct_vectors: DataFrame, family: HashFamily) -> DataFrame:
    """Return each `node` with its `space`, its `buckets` in all tables and its signature, `signs`."""

    def sketch_batches(batches: Batches) -> Iterator[list]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                same_length = batch.filter(lengths == length)
                planes = family.planes(length)
                normals = np.random.default_rng(family.seed + 1).standard_normal(
                    (length, _SIGNATURE_BITS)
                )
                for offset in range(0, same_length.num_rows, _ROWS_PER_BATCH):
                    chunk = same_length.slice(offset, _ROWS_PER_BATCH)
                    vectors = _to_scaled_matrix(chunk["vector"])
                    buckets = family.buckets(vectors, planes, family.tables)
                    signatures = np.packbits(vectors @ normals > 0).view(np.int64)
                    yield [
                        chunk["node"],
                        chunk["space"],
                        pa.FixedSizeListArray.from_arrays(
                            buckets.ravel(), family.tables
                        ),
                        pa.FixedSizeListArray.from_arrays(signatures, _SIGNATURE_WORDS),
                    ]

    schema = "node long, space string, buckets array<long>, signs array<long>"
    return stage_to_parquet(
        map_batches(
            distinct_vectors.select("node", "space", "vector"), sketch_batches, schema
        )
    )


def _build_tiles(sketches: DataFrame, block_size: int) -> DataFrame:
    """Build tiles for every bucket with more than one member."""
    exploded = sketches.select(
        "node", "space", F.posexplode("buckets").alias("table", "slots")
    )
    entries = exploded.select(
        "node", "table", F.xxhash64("space", "table", "slots").alias("bucket")
    )
    bucket_sizes = (
        entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    )
    layout = {
        "settled": F.lit(False),
        "open_blocks": compute_block_count(F.col("size"), block_size),
        "settled_blocks": F.lit(0),
    }
    members = lookup(entries, bucket_sizes, "bucket", on_miss="drop").withColumns(
        layout
    )
    return assign_tiles(members, "node", ["bucket", "table"])


def _find_candidates(
    tiles: DataFrame, sketches: DataFrame, max_distance: int
) -> DataFrame:
    """Return tile members with candidate matches, keeping the first table per candidate set.

    In the first table where a pair collides, both nodes gain a new candidate, so both are retained.
    """
    location_cols = ["table", "bucket", *TILE_COLUMNS, "block"]

    def filter_by_signature(
        members: pa.RecordBatch, tile_sizes: np.ndarray
    ) -> Iterator[list]:
        node_hashes = members["mark"].to_numpy()
        set_hashes = np.zeros_like(node_hashes)
        has_candidate = np.zeros(len(node_hashes), bool)
        for left, right in _iter_candidate_pairs(members, tile_sizes, max_distance):
            set_hashes[left] += node_hashes[right]
            set_hashes[right] += node_hashes[left]
            has_candidate[left] = has_candidate[right] = True
        yield [
            set_hashes[has_candidate],
            *members.select(["node", *location_cols]).filter(has_candidate).columns,
        ]

    signatures = sketches.select("node", "signs", F.xxhash64("node").alias("mark"))
    schema = "partners long, node long, table int, bucket long, low_block int, high_block int, block int"
    members = lookup(tiles, signatures, "node", on_miss="drop")
    candidates = map_group_batches(
        members, ["bucket", "table", *TILE_COLUMNS], filter_by_signature, schema
    )
    first_seen = candidates.groupBy("node", "partners").agg(
        F.min(F.struct(*location_cols)).alias("first")
    )
    return first_seen.select("node", "first.*")


def _iter_candidate_pairs(
    members: pa.RecordBatch, tile_sizes: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each tile's row pairs within the Hamming distance limit, vectorised across tiles."""
    signatures = (
        members["signs"]
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(-1, _SIGNATURE_WORDS)
    )
    blocks, low, high = (members[name].to_numpy() for name in ("block", *TILE_COLUMNS))
    tile_ends = np.repeat(np.cumsum(tile_sizes), tile_sizes)
    left = np.arange(len(signatures))
    for offset in range(1, tile_sizes.max()):
        left = left[left + offset < tile_ends[left]]
        right = left + offset
        is_candidate = (
            np.bitwise_count(signatures[left] ^ signatures[right]).sum(axis=1)
            <= max_distance
        )
        is_candidate &= (low[left] == high[left]) | (blocks[left] != blocks[right])
        yield left[is_candidate], right[is_candidate]


def _compare_tile(
    family: HashFamily, planes: dict, threshold: float, tile: pa.RecordBatch
) -> list[np.ndarray]:
    """Return each node with new links in this tile, its lowest neighbour and its new link count."""
    vectors = _to_scaled_matrix(tile["vector"])
    nodes = tile["node"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    adjacency = vectors @ vectors.T / np.outer(norms, norms) >= threshold
    np.fill_diagonal(adjacency, False)
    if not adjacency.any():
        return [nodes[:0].copy()] * 3
    if tile["low_block"][0] != tile["high_block"][0]:
        blocks = tile["block"].to_numpy()
        adjacency &= blocks[:, None] != blocks

    dimensions = vectors.shape[1]
    if dimensions not in planes:
        planes[dimensions] = family.planes(dimensions)
    left, right = np.nonzero(adjacency)
    for earlier_buckets in family.buckets(
        vectors, planes[dimensions], tile["table"][0].as_py()
    ).T:
        no_collision = earlier_buckets[left] != earlier_buckets[right]
        left = left[no_collision]
        right = right[no_collision]
        if not len(left):
            break
    link_counts = np.bincount(
        left, tile["copies"].to_numpy()[right], len(nodes)
    ).astype(np.int64)
    indices, lowest = compute_spanning_edges(nodes, left, right)
    return [nodes[indices], lowest, link_counts[indices]]
