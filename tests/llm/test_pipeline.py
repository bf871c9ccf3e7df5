"""All insults, credentials and benchmark items in this file are synthetic test data."""

import pytest

import corpus_pipeline
from tests.comparing import to_sorted_rows
from tests.llm.corpus import (
    collect_concurrently,
    generate_text,
    replace_random_words,
    table,
)
from tests.llm.test_toxicity import insulting

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ORIGINAL = generate_text(1, 300)
QUESTION = generate_text(2, 30)
CLEAN = {n: generate_text(n, 60) for n in range(100, 300)} | {
    1: None,
    2: "",
    3: generate_text(3, 50_000),
}
TOXIC = {n: insulting(n) for n in range(300, 330)} | {
    10: f"{ORIGINAL} wretchwit quaxling"
}
PLANTED = {
    11: ORIGINAL,
    12: ORIGINAL,
    13: replace_random_words(ORIGINAL, 2, 0),
    20: f"{generate_text(4, 30)} {QUESTION}",
    30: f"{generate_text(5, 30)} password=madeup123",
}


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [*(CLEAN | TOXIC | PLANTED).items(), (100, CLEAN[100]), (None, "nameless")]
    rows = [
        (n, text, None, "a" if (n or 0) % 2 else None, len(text or ""))
        for n, text in texts
    ]
    labels = [(n, int(n in TOXIC)) for n in range(100, 330)]
    tables = {
        "documents": table(spark, rows, DOCUMENT_SCHEMA),
        "labels": table(spark, labels, "doc_id long, toxic int"),
        "benchmark": table(spark, [(1, QUESTION)], "item_id long, text string"),
    }
    for name, input_df in tables.items():
        input_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    mix_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))

    def read_output(stage: str):
        return spark.read.parquet(str(tmp_path / "out" / stage))

    expected, dropped_by_stage = dict(texts), {
        "toxicity": TOXIC,
        "near_duplicates": [12, 13],
    }
    for stage, ids in {**dropped_by_stage, "decontamination": [20]}.items():
        expected = {n: text for n, text in expected.items() if n not in ids}
        assert read_output(stage).dtypes == tables["documents"].dtypes
        assert dict(to_sorted_rows(read_output(stage), "doc_id", "text")) == expected

    expected[30] = expected[30].replace("password=madeup123", "[SECRET]")
    masked_rows = to_sorted_rows(read_output("secrets"), "doc_id", "text")
    assert (dict(masked_rows), len(masked_rows)) == (expected, len(expected))
    assert read_output("secrets").where("n_chars <> length(text)").isEmpty()
    assert (
        set(masked_rows)
        >= set(to_sorted_rows(mix_df, "doc_id", "text"))
        >= {(30, expected[30])}
    )


@pytest.fixture(scope="module")
def from_nothing(spark, sample):
    empty_df = table(spark, [], DOCUMENT_SCHEMA)
    stages = dict(corpus_pipeline.STAGES)
    cases = {
        name: lambda s=s: s(spark, empty_df, sample("sf0.001"))
        for name, s in stages.items()
    }
    return collect_concurrently(spark, cases)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_every_stage_accepts_empty_input(from_nothing, name):
    assert from_nothing[name] == []
