"""Near-duplicate detection with MinHash and an LSH forest (Bawa, Condie and Ganesan, 2005).

A document's signature is split into `NUM_TREES` keys of `MAX_DEPTH` one-byte MinHash values, and
each tree is the corpus sorted by one of these keys. A *region* is a bucket of tree entries that
share a key prefix. Prefix length is adaptive: `MIN_DEPTH` where the tree is sparse, longer where it
is dense.

1. Deduplicate documents with identical shingle sets.
2. Compare each document with its longest-common-prefix neighbours. This takes linear work and
   already connects most of each duplicate cluster.
3. Within each region, compare documents that are still in different components. The comparison is
   tiled, so there is no cap on the number of candidates.

Step 3 is quadratic only in documents that share a full key but are below the similarity threshold.

Every edge is verified against the full shingle sets. The probability that a pair with similarity
0.8 shares no region is 3 in a million where the forest is sparse, and 3 in a thousand if all its
regions are dense; at 0.9, both probabilities are below one in ten million.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import (
    run_start_mask,
    find_runs,
    mix64,
    compute_spanning_edges,
)
from shelfmart.llm.batches import (
    Batches,
    map_batches,
    map_groups,
    map_text_chunks,
    select_texts,
)
from shelfmart.llm.grouping import (
    find_min_reachable_nodes,
    compose_mappings,
    relabel_column,
)
from shelfmart.llm.staging import (
    settled,
    filter_by_ids,
    exclude_by_ids,
    stage_to_parquet,
)
from shelfmart.llm.tiles import TILE_COLUMNS, compute_block_count, assign_tiles
from shelfmart.llm.words import split_words
from shelfmart.operators.joins import lookup, anti_join

NUM_TREES = 32
MAX_DEPTH = 8
MIN_DEPTH = 5

_NUM_HASHES = NUM_TREES * MAX_DEPTH
_PERMUTATIONS = (
    np.random.default_rng(0).integers(1 << 32, size=_NUM_HASHES, dtype=np.uint32) | 1
)
_SHINGLES_PER_BATCH = 512
# A document adds one unit of load to its block per this many shingles, with a minimum of one.
_SHINGLES_PER_LOAD = 2_000
# Prune a pair only if its signature similarity is this many standard errors below the threshold.
_SCREEN_ERRORS = 5


def find_near_duplicate_groups(
    documents: DataFrame, words: int = 5, percent: int = 80, region_size: int = 256
) -> DataFrame:
    """Find connected components of documents with a Jaccard similarity of at least `percent`.

    Documents are compared on their distinct shingles of `words` words, with A-Z lowercased; a
    shorter text is a single shingle. For each (`doc_id`, `text`) row, returns `doc_id`,
    `n_shingles`, `component_id` (the component's lowest id) and `kept` (whether it has that id).

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing
    and are kept. Rows with the same id are treated as copies of one document and each get its
    result. Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    if words < 1 or not 0 < percent <= 100:
        raise ValueError("words must be positive and percent between 1 and 100")
    texts = select_texts(documents)
    schema = "doc_id long, n_shingles long, digest binary, keys array<long>"
    sketches = stage_to_parquet(
        map_text_chunks(
            texts, partial(_compute_sketches, words), schema, piece_bytes=1 << 21
        )
    )
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")

    exact_duplicates = _find_exact_duplicates(eligible)
    load = F.greatest(F.lit(1.0), F.col("n_shingles") / _SHINGLES_PER_LOAD).alias(
        "load"
    )
    distinct = anti_join(
        eligible.select("doc_id", "keys", load), exact_duplicates, {"doc_id": "node"}
    )
    forest = _build_lsh_forest(distinct)

    verify = partial(_verify_candidates, texts, distinct, words, percent, region_size)
    components = find_min_reachable_nodes(verify(_build_neighbourhoods(forest)))
    regions = _assign_regions(forest, region_size).withColumn(
        "component", F.col("doc_id")
    )
    candidates = _find_candidates(
        relabel_column(regions, "component", components), distinct, percent, region_size
    )
    new_edges = relabel_column(
        relabel_column(verify(candidates), "a", components), "b", components
    )
    components = compose_mappings(components, find_min_reachable_nodes(new_edges))

    result = sketches.select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    result = relabel_column(
        relabel_column(result, "component_id", exact_duplicates),
        "component_id",
        components,
    )
    return result.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 80
) -> DataFrame:
    """Return the full rows that `find_near_duplicate_groups` keeps, deduplicated by id."""
    groups = find_near_duplicate_groups(documents, words, percent).where(
        "doc_id IS NOT NULL"
    )
    status_by_id = groups.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("n")
    )
    affected = stage_to_parquet(status_by_id.where("NOT kept OR n > 1"))
    unaffected = exclude_by_ids(documents, affected)
    duplicate_ids = affected.where("kept")
    if duplicate_ids.isEmpty():
        return unaffected
    return unaffected.union(
        filter_by_ids(documents, duplicate_ids).dropDuplicates(["doc_id"])
    )


def _iter_shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes."""
    tokens, counts = split_words(texts)
    tokens = tokens.dictionary_encode()
    vocab_hashes = map(
        xxhash.xxh3_64_intdigest, tokens.dictionary.to_numpy(zero_copy_only=False)
    )
    token_hashes = np.fromiter(vocab_hashes, np.uint64)[tokens.indices.to_numpy()]
    for doc_hashes in np.split(token_hashes, np.cumsum(counts)[:-1]):
        num_shingles = max(len(doc_hashes) - words + 1, 1)
        shingles = doc_hashes[:num_shingles]
        for offset in range(1, min(words, len(doc_hashes))):
            shingles = mix64(shingles) + doc_hashes[offset : offset + num_shingles]
        shingles = np.sort(shingles)
        yield shingles[run_start_mask(shingles)]


def _compute_sketches(words: int, piece: pa.RecordBatch) -> list:
    sizes, digests = [], []
    min_hashes = np.full(
        (piece.num_rows, _NUM_HASHES), np.iinfo(np.uint32).max, np.uint32
    )
    for minima, shingles in zip(min_hashes, _iter_shingle_sets(piece["text"], words)):
        sizes.append(len(shingles))
        digests.append(xxhash.xxh3_128_digest(shingles.tobytes()))
        hashes32 = shingles.astype(np.uint32)[:, None] | 1
        for start in range(0, len(hashes32), _SHINGLES_PER_BATCH):
            permuted = hashes32[start : start + _SHINGLES_PER_BATCH] * _PERMUTATIONS
            np.minimum(minima, permuted.min(axis=0), out=minima)
    signatures = (mix64(min_hashes.astype(np.uint64)) >> np.uint64(56)).astype(np.uint8)
    keys = pa.FixedSizeListArray.from_arrays(
        signatures.view(np.int64).ravel(), NUM_TREES
    )
    return [piece["doc_id"], sizes, digests, keys]


def _find_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Map each duplicate's id (`node`) to the lowest id with the same shingle set (`lowest`)."""
    digest_groups = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("lowest"), F.count("*").alias("n")
    )
    duplicates = lookup(
        sketches.select("doc_id", "digest"),
        digest_groups.where("n > 1"),
        "digest",
        "drop",
    )
    duplicates = duplicates.where("lowest < doc_id").selectExpr(
        "doc_id AS node", "lowest"
    )
    return stage_to_parquet(duplicates.distinct())


def _node(depth: Column) -> Column:
    """Return a tree node id: a hash of `tree`, `depth` and the first `depth` bytes of `key`."""
    prefix = F.call_function("shiftright", F.col("key"), (MAX_DEPTH - depth) * 8)
    return F.xxhash64("tree", depth, prefix)


def _with_group_sizes(entries: DataFrame) -> DataFrame:
    """Add the `size` of each entry's `group` and drop singleton groups."""
    sizes = entries.groupBy("group").agg(F.count("*").alias("size")).where("size > 1")
    return lookup(entries, sizes, "group", on_miss="drop")


def _build_lsh_forest(sketches: DataFrame) -> DataFrame:
    """Bucket (`tree`, `key`, `doc_id`) entries by `MIN_DEPTH` prefix as `group`; drop singletons."""
    entries = sketches.select("doc_id", F.posexplode("keys").alias("tree", "key"))
    return settled(
        _with_group_sizes(entries.withColumn("group", _node(F.lit(MIN_DEPTH))))
    )


def _assign_regions(forest: DataFrame, region_size: int) -> DataFrame:
    """Assign each entry to a region, returning `group` and `doc_id`.

    The region is the shortest prefix with at most `region_size` entries, or else the full key.
    """
    depths = F.explode(F.sequence(F.lit(MIN_DEPTH + 1), F.lit(MAX_DEPTH))).alias(
        "depth"
    )
    dense = forest.where(F.col("size") > region_size).select(
        "tree", "key", "doc_id", depths
    )
    subdivided = (
        _with_group_sizes(dense.withColumn("group", _node(F.col("depth"))))
        .where((F.col("size") <= region_size) | (F.col("depth") == MAX_DEPTH))
        .groupBy("tree", "doc_id")
        .agg(F.min_by("group", "depth").alias("group"))
    )
    sparse = forest.where(F.col("size") <= region_size)
    return sparse.select("group", "doc_id").union(subdivided.select("group", "doc_id"))


def _build_neighbourhoods(forest: DataFrame) -> DataFrame:
    """Group each document with its highest-scoring longest-prefix neighbour (its `hub`)."""
    sort_cols = ["tree", "key", "doc_id"]
    trees = (
        forest.select(sort_cols)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(sort_cols)
    )
    neighbours = map_batches(
        trees, _find_prefix_neighbours, "doc_id long, hub long, shared int"
    )
    scores = neighbours.groupBy("doc_id", "hub").agg(F.sum("shared").alias("shared"))
    # A single short prefix match is usually a random collision; leave it to region screening.
    best_matches = (
        scores.where(F.col("shared") >= MAX_DEPTH)
        .groupBy("doc_id")
        .agg(F.min_by("hub", F.struct(-F.col("shared"), "hub")).alias("hub"))
    )
    members_expr = "stack(2, doc_id, 1L, hub, 0L) AS (doc_id, component)"
    return best_matches.selectExpr("hub AS `group`", members_expr).distinct()


def _find_prefix_neighbours(batches: Batches) -> Iterator[list]:
    """Match each sorted entry to the lower id with the longest common prefix, the lowest on ties."""
    for batch in batches:
        trees, keys, ids = (column.to_numpy() for column in batch.columns)
        hub_ids, prefix_lengths = ids.copy(), np.zeros(len(ids), np.int32)
        for depth in range(MIN_DEPTH, MAX_DEPTH + 1):
            is_start = run_start_mask(keys >> 8 * (MAX_DEPTH - depth)) | run_start_mask(
                trees
            )
            min_ids = np.minimum.reduceat(ids, np.flatnonzero(is_start))[
                np.cumsum(is_start) - 1
            ]
            has_match = min_ids < ids
            hub_ids[has_match], prefix_lengths[has_match] = min_ids[has_match], depth
        yield [column[prefix_lengths > 0] for column in (ids, hub_ids, prefix_lengths)]


def _build_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Tile the (`group`, `doc_id`, `component`, `load`) rows of groups with multiple components.

    If a group needs more than one block, its highest-load component is not compared with itself.
    """
    component_loads = members.groupBy("group", "component").agg(
        F.sum(F.ceil("load")).alias("load")
    )
    largest_component = F.max(F.struct("load", "component")).alias("main")
    groups = component_loads.groupBy("group").agg(
        F.sum("load").alias("total"), largest_component
    )
    is_oversized = F.col("total") > block_size
    excluded_load = F.when(is_oversized, F.col("main.load")).otherwise(0)
    block_cols = {
        "settled": is_oversized & (F.col("component") == F.col("main.component")),
        "open_blocks": compute_block_count(F.col("total") - excluded_load, block_size),
        "settled_blocks": compute_block_count(excluded_load, block_size),
    }
    multi_component = lookup(
        members, groups.where("main.load < total"), "group", on_miss="drop"
    )
    return assign_tiles(
        multi_component.withColumns(block_cols), "doc_id", ["group", "component"]
    )


def _find_candidates(
    regions: DataFrame, sketches: DataFrame, percent: int, block_size: int
) -> DataFrame:
    """Group documents that share a region and have similar signatures but different components.

    Each group is keyed by its lowest id, so candidates found in several trees are verified once.
    """
    threshold = percent / 100
    min_matches = _NUM_HASHES * threshold - _SCREEN_ERRORS * np.sqrt(
        _NUM_HASHES * threshold * (1 - threshold)
    )

    def screen_tile(tile: pa.RecordBatch) -> list[np.ndarray]:
        ids = tile["doc_id"].to_numpy()
        components = tile["component"].to_numpy()
        signatures = (
            tile["keys"]
            .flatten()
            .to_numpy()
            .view(np.uint8)
            .reshape(len(ids), _NUM_HASHES)
        )
        _, component_idx, sizes = np.unique(
            components, return_inverse=True, return_counts=True
        )
        is_candidate = np.zeros((len(ids), len(ids)), bool)
        for row in np.flatnonzero(component_idx != sizes.argmax()):
            matches = (signatures == signatures[row]).sum(axis=1, dtype=np.uint16)
            is_candidate[row] = (matches >= min_matches) & (
                component_idx != component_idx[row]
            )
        rows, min_ids = compute_spanning_edges(ids, *np.nonzero(is_candidate))
        return [min_ids, ids[rows], components[rows]]

    tiles = _build_tiles(settled(regions).withColumn("load", F.lit(1)), block_size)
    tiles = lookup(tiles, sketches.select("doc_id", "keys"), "doc_id", on_miss="drop")
    schema = "`group` long, doc_id long, component long"
    return map_groups(tiles, ["group", *TILE_COLUMNS], screen_tile, schema).distinct()


def _verify_candidates(
    texts: DataFrame,
    sketches: DataFrame,
    words: int,
    percent: int,
    block_size: int,
    candidates: DataFrame,
) -> DataFrame:
    """Check exact Jaccard similarity within each group; return edges (`a`, `b`) spanning matches."""

    def verify_tile(tile: pa.RecordBatch) -> list[np.ndarray]:
        shingle_sets = list(_iter_shingle_sets(tile["text"], words))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        overlap = _count_shared_shingles(shingle_sets, sizes)
        is_similar = 100 * overlap >= percent * (sizes[:, None] + sizes - overlap)
        ids = tile["doc_id"].to_numpy()
        rows, min_ids = compute_spanning_edges(
            ids, *np.nonzero(np.triu(is_similar, 1) & (overlap > 0))
        )
        return [ids[rows], min_ids]

    candidates = settled(
        lookup(candidates, sketches.select("doc_id", "load"), "doc_id", "drop")
    )
    candidate_texts = filter_by_ids(texts, candidates)
    tiles = lookup(
        _build_tiles(candidates, block_size), candidate_texts, "doc_id", on_miss="drop"
    )
    return settled(
        map_groups(tiles, ["group", *TILE_COLUMNS], verify_tile, "a long, b long")
    )


def _count_shared_shingles(
    shingle_sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for each pair of different sets via incidence matrix products."""
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    _, doc_freqs = find_runs(shingles[order])
    doc_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order][
        np.repeat(doc_freqs > 1, doc_freqs)
    ]
    doc_freqs = doc_freqs[doc_freqs > 1]
    overlap = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    chunk_size = (1 << 21) // len(shingle_sets) + 1
    for start in range(0, len(doc_freqs), chunk_size):
        counts = doc_freqs[start : start + chunk_size]
        rows, doc_indices = np.split(doc_indices, [counts.sum()])
        incidence = np.zeros((len(shingle_sets), len(counts)), np.float32)
        incidence[rows, np.repeat(np.arange(len(counts)), counts)] = 1
        overlap += (incidence @ incidence.T).astype(np.int64)
    return overlap
