import math
import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest

from shelfmart.llm import context_mixing as mixing
from shelfmart.llm import language_model
from shelfmart.llm.digit_paths import Paths
from shelfmart.llm.language_model import score_language, train_language_model
from shelfmart.llm.queries import language_model_scores
from shelfmart.llm.unigrams import count_words, score_unigrams
from tests.comparing import to_sorted_rows
from tests.llm.corpus import generate_text, table

PHRASES = [generate_text(seed, 6) for seed in range(40)]
TEXTS = [" ".join(random.Random(seed).choices(PHRASES, k=12)) for seed in range(160)]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "É\xa0é A\x1cB",
    TEXTS[0],
    "x" * 70_000,
    generate_text(1, 30_000),
]


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def compute_reference_score(text: str | None, counts: Counter) -> tuple:
    tokens, total = tokenize(text), counts.total()
    score = sum(
        math.log10((counts[word] + 1) / (total + len(counts) + 1)) for word in tokens
    )
    return (
        len(tokens),
        sum(word in counts for word in tokens),
        total,
        pytest.approx(score, rel=1e-10),
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(table(spark, enumerate(TEXTS[:150])))


@cache
def stored(counts) -> np.ndarray:
    return np.hstack(
        [language_model._unpack_counts(row.data) for row in sorted(counts.collect())]
    )


def bits(model, *texts: bytes) -> np.ndarray:
    (predictions,) = mixing.predict_cells(
        stored(model.counts), [model.layout.tally(texts)[0]]
    )
    return model.mixer.bits(model.layout.evidence(texts, predictions))


def expand_digit_contexts(layout, text: str):
    """Yield the four full, unhashed contexts and the value of each digit in the encoded text."""
    byte_codes = np.split(layout.steps, np.cumsum(layout.lengths))
    data = mixing.encode_symbols(text.encode())
    prev_word = b""
    word = b""
    for pos in range(mixing.CONTEXT_BYTES, len(data)):
        contexts = data[pos - 2 : pos], data[pos - 4 : pos], word, (prev_word, word)
        for step in byte_codes[data[pos]].tolist():
            yield [(*context, step >> 4) for context in enumerate(contexts)], step & 15
        prev_word, word = (
            (word, b"")
            if data[pos] == ord(" ")
            else (prev_word, word + data[pos : pos + 1])
        )


def count_digit_contexts(layout, texts: list[str]) -> Counter:
    digits = (pair for text in texts for pair in expand_digit_contexts(layout, text))
    return Counter(
        (context, digit) for contexts, digit in digits for context in contexts
    )


def test_counts_include_each_training_document_once(model):
    counts = Counter()
    for text in TEXTS[:150]:
        counts.update(
            model.layout.cells([mixing.encode_symbols(text.encode())]).ravel().tolist()
        )
    assert list(zip(*stored(model.counts).tolist())) == sorted(counts.items())


def test_sharded_model_keeps_separate_counts_per_context(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_SHARD_BYTES", 5_000)
    texts = [*[generate_text(seed, 400) for seed in range(40)], "abacad acabad"]
    model = train_language_model(table(spark, enumerate(texts)))
    counts = count_digit_contexts(model.layout, texts)
    assert model.counts.count() == model.shards > 10
    assert sorted(stored(model.counts)[1].tolist()) == sorted(counts.values())

    unseen_text = f"{generate_text(99, 60)} xyz abacad"
    text = mixing.encode_symbols(unseen_text.encode())
    expected = []
    for contexts, digit in expand_digit_contexts(model.layout, unseen_text):
        digit_counts = np.array(
            [
                [counts[context, candidate] for candidate in range(16)]
                for context in contexts
            ]
        )
        prefix_xor = (np.arange(16)[:, None] ^ digit) >> np.arange(3, -1, -1)
        expected.append(
            12
            * np.log(
                (digit_counts @ (prefix_xor == 0) + 0.2)
                / (digit_counts @ (prefix_xor == 1) + 0.2)
            )
        )
    (predictions,) = mixing.predict_cells(
        stored(model.counts), [model.layout.tally([text])[0]]
    )
    logits = model.layout.evidence([text], predictions).opinions.view(np.int8)
    assert logits == pytest.approx(np.clip(np.hstack(expected), -127, 127), abs=0.501)
    assert (
        score_language(table(spark, [(1, unseen_text)]), model).first().bits
        == bits(model, text)[0]
    )


def test_leave_one_out_predictions_exclude_own_counts(model):
    texts = [mixing.encode_symbols(text.encode()) for text in [*TEXTS[:3], "", ""]]
    counts_per_text = [model.layout.tally([text]) for text in texts]
    for n, predictions in enumerate(mixing.predict_leave_one_out(counts_per_text)[1]):
        other_counts = model.layout.tally(texts[:n] + texts[n + 1 :])
        assert np.array_equal(
            predictions, mixing.predict_cells(other_counts, [counts_per_text[n][0]])[0]
        )


@pytest.mark.parametrize("phrases", [12, 600])
def test_fits_mixer_and_byte_code_for_any_doc_id_and_length(spark, phrases):
    ids = [row.id for row in spark.range(40).where("xxhash64(id) % 4 <> 0").take(12)]
    texts = [" ".join(random.Random(n).choices(PHRASES, k=phrases)) for n in ids]
    model = train_language_model(table(spark, zip(ids, texts)))
    assert np.abs(model.mixer.weights - 0.3).max() > 0.1
    data = np.frombuffer("".join(f"{text}\n" for text in texts).encode(), np.uint8)
    expected = mixing.Layout.suiting(np.bincount(data, minlength=256))
    assert np.array_equal(model.layout.steps, expected.steps)


def test_mixer_is_independent_of_partitioning(spark, model):
    repartitioned_model = train_language_model(
        table(spark, enumerate(TEXTS[:150])).repartition(7)
    )
    assert repartitioned_model.mixer.weights == pytest.approx(model.mixer.weights)


@pytest.mark.parametrize("length", [0, 5, 300])
def test_next_byte_probabilities_sum_to_one(model, length):
    prefix = mixing.encode_symbols(TEXTS[155].encode())[: mixing.CONTEXT_BYTES + length]
    extended_bits = bits(model, *[prefix + bytes([byte]) for byte in range(256)])
    assert (2 ** (bits(model, prefix) - extended_bits)).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_ranks_unseen_text_above_shuffled_words_above_shuffled_characters(model):
    for text in TEXTS[150:]:
        rng, words = random.Random(0), text.split()
        rng.shuffle(words)
        variants = text, " ".join(words), "".join(rng.sample(text, len(text)))
        original_bits, reordered_bits, noise_bits = bits(
            model, *[mixing.encode_symbols(v.encode()) for v in variants]
        )
        assert 1.3 * original_bits < reordered_bits < noise_bits / 2


def test_mixer_weights_adapt_within_document(model):
    unseen_text = mixing.encode_symbols(b"quick zebras vex jolly wax dwarves " * 400)
    head_bits, bits_before_tail, total_bits = bits(
        model, unseen_text[:242], unseen_text[:-210], unseen_text
    )
    assert total_bits - bits_before_tail < 0.9 * head_bits


def test_scores_are_independent_of_other_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "a"), (4, TEXTS[0])]
    scores = score_language(table(spark, rows), model).collect()
    assert len(scores) == len(rows)
    for row in scores:
        text = mixing.encode_symbols((dict(rows)[row.doc_id] or "").encode())
        assert row.bits == bits(model, text)[0] > 0
        assert row.score == pytest.approx(
            -row.bits_per_byte * row.n_bytes * math.log10(2)
        )


def test_retained_training_scores_match_direct_scoring(spark, model, monkeypatch):
    monkeypatch.setattr(language_model, "_SHARD_BYTES", 5_000)
    rows = list(enumerate(TEXTS[:40] + EDGE_CASE_TEXTS[:5]))
    model_with_training = train_language_model(
        table(spark, rows[5:]), keep_training=True
    )
    scores_df = score_language(
        table(spark, rows[:5]), model_with_training, with_training=True
    )
    assert to_sorted_rows(scores_df) == to_sorted_rows(
        score_language(table(spark, rows), model_with_training)
    )
    with pytest.raises(ValueError, match="keep_training"):
        score_language(table(spark, rows), model, with_training=True)


def test_checkpoint_size_is_under_four_times_corpus_size(spark):
    rng = random.Random(0)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    # Use synthetic words of random letters so that most word bigrams occur only once.
    words = ["".join(rng.choices("abcdefghijklm", k=7)) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=500)) for _ in range(100)]
    existing_dirs = set(checkpoint_dir.glob("*/rdd-*"))
    model_with_training = train_language_model(
        table(spark, enumerate(texts)), keep_training=True
    )
    files = [
        file
        for rdd_dir in set(checkpoint_dir.glob("*/rdd-*")) - existing_dirs
        for file in rdd_dir.iterdir()
    ]
    assert 0 < sum(file.stat().st_size for file in files) < 4 * sum(map(len, texts))
    assert score_language(
        table(spark, []), model_with_training, with_training=True
    ).count() == len(texts)


def test_scores_are_independent_of_wave_count(spark, model, monkeypatch):
    expected = to_sorted_rows(
        score_language(table(spark, enumerate(TEXTS)), model, waves=1)
    )
    for name, value in {
        "_SHARD_BYTES": 20_000,
        "_WAVE_BYTES": 1000,
        "_BATCH_PATHS": 1000,
    }.items():
        monkeypatch.setattr(language_model, name, value)
    rows = list(enumerate(TEXTS))
    multi_wave_model = train_language_model(
        table(spark, rows[:150]), keep_training=True, waves=7
    )
    assert np.array_equal(
        *(np.sort(stored(m.counts)) for m in (multi_wave_model, model))
    )
    scores_df = score_language(
        table(spark, rows[150:]), multi_wave_model, with_training=True, waves=3
    )
    assert to_sorted_rows(scores_df) == [
        pytest.approx(row, rel=1e-9) for row in expected
    ]
    with pytest.raises(ValueError, match="waves"):
        score_language(table(spark, rows), model, waves=0)


def test_path_predictions_match_cell_predictions(model):
    layout = model.layout
    long_words = "abcdefghijklmnopq " * 8_000
    groups = [
        TEXTS[:3] + EDGE_CASE_TEXTS,
        [*TEXTS[2:6], long_words],
        [long_words[5:], "x" * 30],
        [""],
    ]
    groups = [
        [mixing.encode_symbols((text or "").encode()) for text in texts]
        for texts in groups
    ]
    _, leave_one_out_preds, full_preds = mixing.predict_leave_one_out(
        [layout.tally(texts) for texts in groups]
    )
    paths = [Paths.unpacked(layout.reading(texts).paths.packed()) for texts in groups]
    zero_count_paths = [
        group_paths._replace(counts=0 * group_paths.counts) for group_paths in paths
    ]
    merged_paths = Paths.joined(paths).added()[0]
    for query_paths, reference_preds in (paths, leave_one_out_preds), (
        zero_count_paths,
        full_preds,
    ):
        for texts, path_preds, cell_preds in zip(
            groups, mixing.predict_paths(merged_paths, query_paths), reference_preds
        ):
            actual = layout.evidence_along(texts, path_preds)
            expected = layout.evidence(texts, cell_preds)
            assert np.array_equal(actual.opinions, expected.opinions)
            assert np.array_equal(actual.gates, expected.gates)


def test_word_spanning_block_boundary_is_counted_once(model, monkeypatch):
    monkeypatch.setattr(mixing, "_STEP_BYTES", 37)
    text = " ".join(word[:9] for word in generate_text(3, 300).split())
    cell_counts = model.layout.tally([mixing.encode_symbols(text.encode())])
    assert sorted(cell_counts[1].tolist()) == sorted(
        count_digit_contexts(model.layout, [text]).values()
    )


def test_untrained_model_uses_eight_bits_per_byte(spark):
    empty_df = table(spark, [])
    single_doc_df = table(spark, [(1, "abc")])
    model = train_language_model(empty_df)
    assert score_language(single_doc_df, model).first().bits == pytest.approx(32)
    assert score_language(empty_df, model).isEmpty()
    assert to_sorted_rows(score_unigrams(single_doc_df, count_words(empty_df))) == [
        (1, 2, 0, 0, 0.0)
    ]


def test_unigram_scores_match_reference_when_rare_words_are_joined(spark):
    counts = Counter(word for text in TEXTS[:20] for word in tokenize(text))
    rows = [(None, "a"), *enumerate(EDGE_CASE_TEXTS), (4, TEXTS[0])]
    scores_df = score_unigrams(
        table(spark, rows), count_words(table(spark, enumerate(TEXTS[:20]))), 9
    )
    assert to_sorted_rows(scores_df) == [
        (n, *compute_reference_score(text, counts)) for n, text in rows[:-1]
    ]


def test_report_trains_only_on_training_fold(spark, tmp_path):
    rows = list(enumerate(TEXTS[:40] + EDGE_CASE_TEXTS))
    table(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    held_out = {n: zlib.crc32(str(n).encode()) % 7 == 2 for n, _ in rows}
    counts = Counter(
        word for n, text in rows if not held_out[n] for word in tokenize(text)
    )
    report = to_sorted_rows(language_model_scores(spark, str(tmp_path)))
    expected = [
        (n, held_out[n], *compute_reference_score(text, counts)) for n, text in rows
    ]
    assert [row[:6] for row in report] == expected
    assert all(-math.inf < row[6] < 0 for row in report)
