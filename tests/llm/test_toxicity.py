"""The insults in this file are made up for the tests."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmart.llm.crf import fit_tagger, tokenize
from shelfmart.llm.labelled import sample_labelled_documents
from shelfmart.llm.queries import read_table, toxicity_scores
from shelfmart.llm.toxicity import (
    drop_toxic,
    label_spans,
    score_toxicity,
    train_toxicity,
)
from tests.comparing import to_sorted_rows
from tests.llm.corpus import generate_text, replace_random_words, table

LABEL_SCHEMA = "doc_id long, toxic int"
TOXIC_WORDS = ["wretchwit", "chuffhead", "quaxling"]
TOXIC_TEXT = f"{generate_text(0, 80)} xylophone yacht wretchwit quaxling"


def insulting(seed: int) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for toxic_word in rng.sample(TOXIC_WORDS, 2):
        words.insert(rng.randrange(60), toxic_word)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    clean_texts = [generate_text(seed, 60) for seed in range(100, 400)]
    toxic_texts = [
        *map(insulting, range(40)),
        *[f"{TOXIC_TEXT} {n}" for n in range(20)],
    ]
    texts = [*clean_texts, None, *toxic_texts]
    labels = [(n, int(n > len(clean_texts))) for n in range(len(texts))]
    labels += [(None, 1), (0, None), (1, 0), (9999, 1)]
    return train_toxicity(
        table(spark, enumerate(texts)), table(spark, labels, LABEL_SCHEMA)
    )


def test_crf_marginals_match_brute_force():
    texts = ["one two three four five six seven", "", "eight", "nine ten"]
    tokens = tokenize(texts)
    rng = np.random.default_rng(0)
    tagger = fit_tagger(tokens, np.arange(10) % 2 == 0, steps=0)
    tagger.weights[:] = rng.normal(size=tagger.weights.shape)
    tagger.transitions[:] = rng.normal(size=(2, 2))
    expected = []
    for row in (0, 2, 3):
        scores = tagger.scores(tokens)[tokens.rows == row]
        paths = np.array(list(product([0, 1], repeat=len(scores))))
        padded = np.pad(paths, [(0, 0), (1, 1)])
        transition_scores = tagger.transitions[padded[:, :-1], padded[:, 1:]]
        path_weights = np.exp(paths @ scores + transition_scores.sum(axis=1))
        expected.extend(path_weights @ paths / path_weights.sum())
    assert tagger.marginals(tokens) == pytest.approx(expected)


def test_crf_learns_context_dependent_spans():
    tokens = tokenize(
        ["what a damp sock you are", "a damp day", "one sock is lost"] * 30
    )
    tags = np.tile([0, 0, 1, 1, 0, 0] + [0] * 7, 30).astype(bool)
    tagger = fit_tagger(tokens, tags)
    assert np.array_equal(tagger.marginals(tokens) > 0.5, tags)
    assert tagger.transitions[1, 1] > 0


def test_span_offsets_match_toxic_words(spark, model):
    text = f"📚é {generate_text(1, 9)} Wretchwit, QUAXLING! {generate_text(2, 9)} chuffhead"
    (row,) = score_toxicity(table(spark, [(1, text)]), model).collect()
    assert [text[start:end] for start, end in row.spans] == [
        "Wretchwit, QUAXLING",
        "chuffhead",
    ]
    assert row.score > 0.9 and row.toxic_words == pytest.approx(3, abs=0.5)


def test_classifies_long_documents_and_edge_case_rows(spark, model):
    long_text = generate_text(3, 200_000)
    clean_texts = [
        None,
        "",
        "?!",
        long_text,
        "x" * 300_000,
        f"{replace_random_words(generate_text(0, 80), 5, 0)} xylophone yacht",
    ]
    toxic_rows = [
        (None, insulting(77)),
        (10, f"{long_text} {insulting(78)}"),
        *[(11, insulting(79))] * 2,
    ]
    documents = table(spark, [*enumerate(clean_texts), *toxic_rows])
    scores = to_sorted_rows(score_toxicity(documents, model), "doc_id", "score")
    assert [doc_id for doc_id, score in scores if score >= 0.5] == [None, 10, 11, 11]
    assert all(0 <= score <= 1 for _, score in scores)
    non_toxic_rows = to_sorted_rows(drop_toxic(documents, model), "doc_id", "score")
    assert non_toxic_rows == [(n, "extra") for n in range(len(clean_texts))]


def make_labelled_data(spark, toxic_texts: list[str]) -> tuple:
    texts = [*toxic_texts, *[generate_text(seed, 60) for seed in range(100, 200)]]
    labels = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    return table(spark, enumerate(texts)), table(spark, labels, LABEL_SCHEMA)


def test_labels_every_word_in_large_toxic_vocabulary(spark):
    vocabulary = [f"x{n:04}" for n in range(6_000)]
    toxic_texts = [
        " ".join(random.Random(seed).sample(vocabulary, len(vocabulary)))
        for seed in range(8)
    ]
    labelled = label_spans(
        sample_labelled_documents(
            *make_labelled_data(spark, toxic_texts), "toxic", 1_000
        )
    )
    assert [row.spans for row in labelled.where("label = 1").collect()] == [
        [(0, len(toxic_texts[0]))]
    ] * 8


def test_trains_on_long_passages_up_to_max_passages(spark):
    toxic_texts = [
        f"{generate_text(seed, 5)} wretchwit {'-' * 1_200} {generate_text(-seed, 5)}"
        for seed in range(20)
    ]
    training_data = make_labelled_data(spark, toxic_texts)
    test_text = f"{generate_text(50, 5)} wretchwit {generate_text(51, 5)}"
    for kwargs, expected in [
        ({}, [5]),
        ({"max_passages": None}, [5]),
        ({"max_passages": 0}, []),
    ]:
        marginals = train_toxicity(*training_data, **kwargs).judge([test_text])[2]
        assert np.flatnonzero(marginals >= 0.5).tolist() == expected


def test_empty_training_set_predicts_non_toxic(spark):
    empty_model = train_toxicity(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        score_toxicity(table(spark, [(1, insulting(0))]), empty_model).first().score
        < 0.1
    )
    assert score_toxicity(table(spark, []), empty_model).isEmpty()


def test_held_out_recall_and_false_positive_rate(spark, sample):
    scores = toxicity_scores(spark, sample("sf0.1")).where("held_out")
    labelled_scores = scores.join(
        read_table(spark, sample("sf0.1"), "labels"), "doc_id"
    )
    positive_rates = dict(
        to_sorted_rows(labelled_scores.groupBy("toxic").agg(F.avg("predicted")))
    )
    # Recall is capped: 6% of toxic labels belong to junk texts with no toxic words left.
    assert positive_rates[1] > 0.92 and positive_rates[0] < 0.01
