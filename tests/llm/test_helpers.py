from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmart.llm.arrays import chunk_by_size, merge_spans, compute_spanning_edges
from shelfmart.llm.grouping import find_min_reachable_nodes
from shelfmart.llm.staging import settled, filter_by_ids, exclude_by_ids
from shelfmart.llm.tiles import assign_tiles
from shelfmart.llm.words import split_words
from tests.comparing import to_sorted_rows
from tests.llm.corpus import naive_connected_components, table

PAIRS = st.lists(st.tuples(st.integers(0, 11), st.integers(0, 11)))
no_deadline = settings(deadline=None)


@no_deadline
@given(st.permutations(range(12)), PAIRS)
def test_spanning_edges_point_to_min_reachable_id(ids, pairs):
    rows, min_ids = compute_spanning_edges(
        np.array(ids), *np.array(pairs, int).reshape(-1, 2).T
    )
    expected = naive_connected_components(ids, [(ids[a], ids[b]) for a, b in pairs])
    assert dict(zip(rows, min_ids)) == {
        row: expected[ids[row]] for pair in pairs for row in pair
    }


@no_deadline
@given(PAIRS)
def test_merged_spans_preserve_coverage_and_do_not_touch(pairs):
    starts, lengths = np.array(pairs, int).reshape(-1, 2).T
    merged_starts, merged_ends = merge_spans(starts, starts + lengths + 1)
    covered = {
        pos for start, length in pairs for pos in range(start, start + length + 1)
    }
    assert {
        pos for span in zip(merged_starts, merged_ends) for pos in range(*span)
    } == covered
    assert all(merged_starts[1:] > merged_ends[:-1])


def test_oversized_item_gets_its_own_chunk():
    assert list(chunk_by_size(np.array([2, 3, 9, 0, 1, 5]), 5)) == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


@no_deadline
@given(st.lists(st.text("aZÉ \t\n\x0b\x0c\r\x1c\x85\xa0"), min_size=2))
def test_splits_words_on_ascii_whitespace_only(texts):
    words, counts = split_words(pa.array([text.encode() for text in texts])[1:])
    expected = [text.encode().lower().split() for text in texts[1:]]
    assert (words.to_pylist(), list(counts)) == (
        sum(expected, []),
        list(map(len, expected)),
    )


def test_tiles_cover_each_pair_once_unless_both_are_settled(spark):
    members_df = spark.range(60).selectExpr(
        "id", "id >= 25 AS settled", "3 AS open_blocks", "4 AS settled_blocks"
    )
    tiles = defaultdict(list)
    for row in assign_tiles(members_df, "id", []).orderBy("id").collect():
        tiles[row.low_block, row.high_block].append(row)
    pair_counts = Counter(
        (a.id, b.id)
        for block_pair, rows in tiles.items()
        for a, b in combinations(rows, 2)
        if {a.block, b.block} == set(block_pair)
    )
    assert pair_counts == Counter(
        pair for pair in combinations(range(60), 2) if pair[0] < 25
    )


@pytest.mark.parametrize("contractions", [1, 4])
def test_chain_and_star_graphs_each_form_one_component(spark, contractions):
    chain = [n * 7 % 13 for n in range(13)]
    edges = [*zip(chain, chain[1:]), *[(100, n) for n in range(90, 110)], (50, 50)]
    components_df = find_min_reachable_nodes(
        spark.createDataFrame(edges, "a long, b long"), contractions
    )
    assert to_sorted_rows(components_df) == [(n, 0) for n in range(1, 13)] + [
        (n, 90) for n in range(91, 110)
    ]


@pytest.mark.parametrize("limit", [0, 10])
def test_id_filters_match_with_and_without_broadcast(spark, limit):
    documents_df = table(
        spark, [("a", 1), ("b", 2), ("c", None)], "text string, doc_id long"
    )
    ids_df = table(spark, [(2, ""), (2, ""), (None, "")])
    assert to_sorted_rows(filter_by_ids(documents_df, ids_df, limit), "text") == [
        ("b",)
    ]
    assert to_sorted_rows(exclude_by_ids(documents_df, ids_df, limit), "text") == [
        ("a",),
        ("c",),
    ]
    assert exclude_by_ids(documents_df, ids_df, limit).columns == documents_df.columns


def test_materialized_rows_survive_shuffle_cleanup(spark):
    counts_df = settled(
        spark.range(100).selectExpr("id % 2 AS parity").groupBy("parity").count()
    )
    assert to_sorted_rows(counts_df) == to_sorted_rows(counts_df) == [(0, 50), (1, 50)]
