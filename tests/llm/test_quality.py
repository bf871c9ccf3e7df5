"""All low-quality texts and URLs in this file are synthetic test data."""

import pytest
from pyspark.sql import functions as F

from shelfmart.llm.quality import score_quality, url_host, url_section
from shelfmart.llm.queries import quality_scores, read_table
from tests.comparing import to_sorted_rows
from tests.llm.corpus import collect_concurrently, generate_text, table

SITED = "doc_id long, text string, url string"
LABEL = "doc_id long, quality int"
# (document count, positive rate) per section. Texts are identical, so the URL is the only signal.
SECTIONS = {
    "good.example/news": (60, 0.95),
    "good.example/forum": (60, 0.3),
    "fine.example/news": (60, 0.9),
    "spam.example/news": (60, 0.05),
    "spam.example/shop": (60, 0.05),
    "tiny.example/news": (1, 0.0),
}
UNLABELLED = [*SECTIONS, "spam.example/new", "fine.example/new", "new.example/new"]
EDGE_CASE_ROWS = [
    (1, None, None),
    (2, " ", "no url"),
    (None, "a", None),
    (3, generate_text(1, 100_000), ""),
]


@pytest.fixture(scope="module")
def results(spark):
    def score_rows(rows, labels):
        documents_df = table(spark, rows, SITED)
        labels_df = table(spark, labels, LABEL)
        return score_quality(
            documents_df, labels_df, url_host("url"), url_section("url")
        )

    section_labels = [
        (section, int(k < n * rate))
        for section, (n, rate) in SECTIONS.items()
        for k in range(n)
    ]
    doc_sections = [*UNLABELLED, *[section for section, _ in section_labels]]
    rows = [
        (n, generate_text(0, 40), f"https://{section}/{n}")
        for n, section in enumerate(doc_sections)
    ]
    labels = [
        (n, label) for n, (_, label) in enumerate(section_labels, len(UNLABELLED))
    ]
    cases = {
        "sites": lambda: score_rows(rows, labels),
        "odd": lambda: score_rows(
            EDGE_CASE_ROWS * 2, [(3, 1), (3, 1), (1, None), (None, 0), (99, 7)]
        ),
        "empty": lambda: score_rows([], []),
    }
    return collect_concurrently(spark, cases)


def test_sections_back_off_to_host_and_sparse_hosts_to_corpus_prior(results):
    scores_by_id = {row.doc_id: row.score for row in results["sites"]}
    scores = {section: scores_by_id[n] for n, section in enumerate(UNLABELLED)}
    assert scores["good.example/news"] > 0.85 > 0.4 > scores["good.example/forum"]
    assert scores["spam.example/new"] < 0.15 and scores["fine.example/new"] > 0.8
    assert scores["new.example/new"] == pytest.approx(0.45, abs=0.02)
    assert (
        scores["spam.example/news"]
        < scores["tiny.example/news"]
        < scores["new.example/new"]
    )


def test_scores_every_edge_case_row(results):
    assert len(results["odd"]) == 2 * len(EDGE_CASE_ROWS) and not results["empty"]
    keep_flags = {row.doc_id: row.kept for row in results["odd"]}
    assert keep_flags == {1: False, 2: False, None: True, 3: True}
    assert all(0 <= row.score <= 1 for row in results["odd"])


def test_parses_host_and_section_from_url(spark):
    urls_df = spark.sql(
        "VALUES ('https://WWW.a.example/x/y?z'), ('http://b.example'), ('%') t(url)"
    )
    parsed_df = urls_df.select(url_host("url"), url_section("url"))
    assert to_sorted_rows(parsed_df) == [
        (None, None),
        ("a.example", "x"),
        ("b.example", ""),
    ]


def test_classifies_held_out_sample_documents_accurately(spark, sample):
    scores_df = quality_scores(spark, sample("sf0.1")).where("held_out")
    labelled_df = scores_df.join(read_table(spark, sample("sf0.1"), "labels"), "doc_id")
    keep_rates = dict(
        to_sorted_rows(
            labelled_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int")))
        )
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.05
