from collections import Counter

import pytest

from shelfmart.llm.mixing import mix_documents, build_mix_report
from tests.llm.corpus import collect_concurrently, generate_text, table

SOURCED = "doc_id long, text string, source string"
WEIGHT = "source string, weight double"
# Sources are listed in code point order, so their weights are 1, 2, 3, 1, 2, 3.
SOURCE_SIZES = {"": 40, "Z": 300, "a": 4, "é": 60, "📚": 20, None: 50}
ROWS = [
    (n, generate_text(n, 10), source)
    for n, source in enumerate(
        name for name, size in SOURCE_SIZES.items() for _ in range(size)
    )
]
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, " \t", "a"),
    *[(3, "x\xa0y z", "b")] * 2,
    (None, "x", "b"),
]


@pytest.fixture(scope="module")
def results(spark):
    documents_df = table(spark, ROWS, SOURCED)
    weights_df = table(
        spark, [("Z", 3.0), (None, 1.0), ("é", 0.0), ("gone", 5.0)], WEIGHT
    )
    cases = {
        "report": lambda: build_mix_report(documents_df),
        "mix": lambda: mix_documents(
            documents_df.union(documents_df), weights_df, budget=2000
        ),
        "odd": lambda: build_mix_report(
            table(spark, [*EDGE_CASE_ROWS, (4, generate_text(0, 99_998), "c")], SOURCED)
        ),
        "empty": lambda: build_mix_report(table(spark, [], SOURCED)),
    }
    return collect_concurrently(spark, cases)


def test_redistributes_excess_budget_from_capped_sources(results):
    capped_targets = {"a": 120, "📚": 600, None: 1500}
    share = (4740 - sum(capped_targets.values())) / 4
    targets = {row.source: row.target for row in results["report"]}
    assert targets == pytest.approx(
        capped_targets | {"": share, "Z": 2 * share, "é": share}
    )


def test_each_source_is_sampled_within_one_document_of_target(results):
    for source, size in SOURCE_SIZES.items():
        rows = [row for row in results["report"] if row.source == source]
        assert {row.source_size for row in rows} == {10 * size}
        assert abs(sum(row.taken for row in rows) - rows[0].target) <= 10
        repeat_counts = {row.taken / row.size for row in rows}
        assert max(repeat_counts) <= 3 and max(repeat_counts) - min(repeat_counts) <= 1


def test_mix_is_independent_of_partitioning(spark, results, many_partitions):
    report_df = build_mix_report(table(spark, reversed(ROWS), SOURCED).repartition(7))
    assert "Python" not in report_df._jdf.queryExecution().executedPlan().toString()
    assert sorted(report_df.collect()) == sorted(results["report"])


def test_every_mix_prefix_preserves_source_proportions(results):
    mixed_rows = sorted(results["mix"], key=lambda row: row.word_offset)
    word_counts = Counter()
    for row in mixed_rows:
        assert row.word_offset == word_counts.total()
        assert (row.text, row.size) == (ROWS[row.doc_id][1], "extra")
        word_counts[row.source] += 10
        assert abs(word_counts["Z"] / 3 - word_counts[None]) <= 10
    assert word_counts == {"Z": 1500, None: 500}
    sampled_ids = [row.doc_id for row in mixed_rows if row.source == "Z"]
    assert sampled_ids != sorted(sampled_ids)


def test_reports_sizes_for_edge_case_rows(results):
    actual = sorted(
        (row.doc_id, row.size, row.target, row.taken) for row in results["odd"]
    )
    assert actual == [
        (1, 0, 0, 0),
        (2, 0, 0, 0),
        (3, 2, 6, 6),
        (4, 99_998, 99_994, 99_998),
    ]
    assert not results["empty"]
