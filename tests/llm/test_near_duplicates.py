import random
from itertools import combinations

import pytest

from shelfmart.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    collect_concurrently,
    naive_connected_components,
    generate_text,
    replace_random_words,
    table,
)

BASE = generate_text(0, 120)
TEMPLATE = generate_text(1, 70)
LONG = generate_text(2, 60_000)
NUMBERED_WORDS = [f"w{n}" for n in range(400)]
TEXTS = [
    *[None, "", " \n", "", "One", "one", "É", "é", "one two", "ONE\ttwo ", "two one"],
    *[" ".join(NUMBERED_WORDS[300:end]) for end in (311, 309, 307)],
    *[" ".join(NUMBERED_WORDS[start : start + 100]) for start in range(0, 100, 8)],
    *[BASE] * 40,
    *[replace_random_words(BASE, 1 + seed % 9, seed) for seed in range(120)],
    *[f"{TEMPLATE} {generate_text(100 + n, n)}" for n in range(60)],
    *[generate_text(200 + n, 50) for n in range(60)],
    *[
        LONG,
        replace_random_words(LONG, 100, 0),
        f"{LONG[: len(LONG) // 2]} {generate_text(3, 30_000)}",
    ],
]
ROWS = list(zip(random.Random(0).sample(range(-500, 500), len(TEXTS)), TEXTS))


def brute_force_clusters(shingle_size: int) -> list[tuple]:
    def build_shingles(text: str | None) -> set:
        tokens = (text or "").encode().lower().split()
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    def meets_jaccard_threshold(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and 100 * overlap >= 80 * (len(a) + len(b) - overlap)

    shingles = {doc_id: build_shingles(text) for doc_id, text in ROWS}
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if meets_jaccard_threshold(shingles[a], shingles[b])
    ]
    return sorted(
        (n, len(shingles[n]), min_id, min_id == n)
        for n, min_id in naive_connected_components(shingles, edges).items()
    )


@pytest.fixture(scope="module")
def results(spark):
    edge_case_rows = [
        (1, BASE),
        (1, BASE),
        (2, BASE),
        (2, BASE),
        (None, BASE),
        (3, None),
        (4, None),
    ]
    cases = {
        "crowded": lambda: find_near_duplicate_groups(
            table(spark, ROWS), words=2, region_size=8
        ),
        "sparse": lambda: find_near_duplicate_groups(table(spark, ROWS)),
        "odd": lambda: drop_near_duplicates(table(spark, edge_case_rows)),
    }
    return collect_concurrently(spark, cases)


@pytest.mark.parametrize(("case", "words"), [("crowded", 2), ("sparse", 5)])
def test_groups_match_brute_force(results, case, words):
    assert sorted(map(tuple, results[case])) == brute_force_clusters(words)


def test_keeps_one_row_per_group_with_all_columns(results):
    actual = sorted((row.doc_id or 0, row.text, row.kept) for row in results["odd"])
    assert actual == [
        (0, BASE, "extra"),
        (1, BASE, "extra"),
        (3, None, "extra"),
        (4, None, "extra"),
    ]
