"""All benchmark items in this file are synthetic test data."""

import random

import pytest

from shelfmart.llm.decontamination import (
    MatchTolerance,
    find_benchmark_matches,
    flag_contaminated,
)
from tests.comparing import to_sorted_rows
from tests.llm.corpus import generate_text, table

ITEM_SCHEMA = "item_id long, text string"
QUESTION = generate_text(1, 40)
OTHER = generate_text(2, 40)


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance from the pattern to any substring, using unpruned DP."""
    costs = [0] * (len(text) + 1)
    for i, pattern_char in enumerate(pattern, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (pattern_char != text_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def add_typos(text: str, num_edits: int, rng: random.Random) -> str:
    for _ in range(num_edits):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", text[pos] + "x"]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("block_segments", [3, 1000])
def test_finds_all_matches_within_max_edit_distance(spark, block_segments):
    rng = random.Random(0)
    tolerance = MatchTolerance(window=30, error_rate=0.14, q=4, min_length=20)

    def random_text(length: int) -> str:
        return "".join(rng.choices("abc", k=length))

    items = [random_text(length) for length in (20, 25, 30, 30)] + ["ab" * 15]
    leaks = [add_typos(rng.choice(items), n % 8, rng) for n in range(200)]
    texts = [
        random_text(rng.choice([0, 1, 30])) + leak + random_text(rng.choice([0, 9]))
        for leak in leaks
    ]
    texts += [items[2][:15], items[2][15:], "", "a"]
    documents_df = table(spark, enumerate(texts))
    benchmark_df = table(spark, enumerate(items), ITEM_SCHEMA)
    matches_df = find_benchmark_matches(
        documents_df, benchmark_df, tolerance, block_segments
    )
    assert to_sorted_rows(matches_df, "doc_id", "item_id", "edits") == [
        (doc_id, item_id, edits)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (edits := substring_edit_distance(item, text)) <= int(0.14 * len(item))
    ]


def test_matches_every_window_of_long_item_within_max_edit_distance(spark):
    rng = random.Random(1)
    tolerance = MatchTolerance(window=20, error_rate=0.1, q=5, min_length=20)
    item = "".join(rng.choices("abcd", k=200))
    windows = [item[start : start + 20] for start in range(len(item) - 19)]
    texts = [add_typos(window, i % 4, rng) for i, window in enumerate(windows)]
    documents_df = table(spark, enumerate(texts))
    benchmark_df = table(spark, [(1, item)], ITEM_SCHEMA)
    assert to_sorted_rows(
        find_benchmark_matches(documents_df, benchmark_df, tolerance), "doc_id", "edits"
    ) == [
        (doc_id, edits)
        for doc_id, text in enumerate(texts)
        if (edits := min(substring_edit_distance(window, text) for window in windows))
        <= 2
    ]


def test_finds_single_window_passage_at_any_offset(spark):
    item = generate_text(6, 100)
    texts = [
        f"{generate_text(start, 5)} {item[start : start + 64]}"
        for start in range(len(item) - 63)
    ]
    matches_df = find_benchmark_matches(
        table(spark, enumerate(texts)), table(spark, [(1, item)], ITEM_SCHEMA)
    )
    assert matches_df.count() == len(texts)


def test_flags_leak_variants_but_not_clean_documents(spark):
    leaks = [
        f"📚é {QUESTION} and more",
        QUESTION.upper().replace(" ", " ,\n"),
        add_typos(QUESTION, 8, random.Random(0)),
        f"{generate_text(3, 20)} {QUESTION[50:150]}",
        f"{generate_text(4, 150_000)} {QUESTION}",
    ]
    clean_texts = [None, "", "?!", "too short", QUESTION[:40], generate_text(5, 5000)]
    rows = [
        *enumerate(leaks + clean_texts),
        (0, leaks[0]),
        (None, QUESTION),
        (50, f"{OTHER} {QUESTION}"),
    ]
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, OTHER),
        (3, None),
        (4, ""),
        (5, "too short"),
    ]
    actual = flag_contaminated(
        table(spark, rows), table(spark, items, ITEM_SCHEMA)
    ).collect()
    assert len(actual) == len(rows)
    assert {row.doc_id: row.n_items for row in actual if row.contaminated} == {
        **dict.fromkeys(range(len(leaks)), 1),
        50: 2,
    }
    (match,) = next(row.matches for row in actual if row.doc_id == 0)
    assert (leaks[0][match.start : match.end], match.edits) == (QUESTION, 0)


def test_empty_inputs_flag_no_contamination(spark):
    documents_df = table(spark, [(1, QUESTION)])
    benchmark_df = table(spark, [(1, QUESTION)], ITEM_SCHEMA)
    assert to_sorted_rows(flag_contaminated(documents_df, benchmark_df.limit(0))) == [
        (1, False, 0, [])
    ]
    assert flag_contaminated(documents_df.limit(0), benchmark_df).isEmpty()


def test_rejects_tolerance_without_qgram_bound():
    with pytest.raises(ValueError, match="bound"):
        MatchTolerance(error_rate=0.2)
