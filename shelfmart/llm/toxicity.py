"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on word-level labels. When only document-level labels exist, `label_spans`
derives word labels by finding words that are strongly overrepresented in toxic documents and
tagging them in those documents. Scoring runs forward-backward over each full text, without a
shuffle. Runs of likely toxic words form the spans, and a logistic calibration converts the
marginals to a document score. Scores depend only on the text.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import run_start_mask, find_runs, mix64
from shelfmart.llm.batches import (
    decode_texts,
    map_batches,
    map_text_chunks,
    make_text_udf,
    select_texts,
)
from shelfmart.llm.crf import STEM_MASK, Tagger, Tokens, fit_tagger, tokenize
from shelfmart.llm.labelled import sample_labelled_documents
from shelfmart.llm.logistic import LogisticModel, fit_logistic, sigmoid
from shelfmart.llm.staging import settled

_SPANS_TYPE = "array<struct<start: long, end: long>>"
_PASSAGE_WORDS = 16
_MAX_PASSAGES = 6_000


@dataclass(frozen=True)
class ToxicityModel:
    tagger: Tagger
    calibration: LogisticModel

    def judge(self, texts: list[str]) -> tuple[np.ndarray, Tokens, np.ndarray]:
        """Return the texts' scores, their tokens, and each token's probability of being toxic."""
        tokens = tokenize(texts)
        marginals = self.tagger.marginals(tokens)
        log_odds = self.calibration.log_odds(
            _summarise_marginals(tokens, marginals, len(texts))
        )
        return sigmoid(log_odds), tokens, marginals


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_passages: int | None = _MAX_PASSAGES,
) -> ToxicityModel:
    """Train a model on up to `max_documents` documents with a `toxic` label of 0 or 1 in `labels`.

    Every word with enough evidence of toxicity is tagged. The CRF is then fitted on up to
    `max_passages` passages of each kind described in `fit_toxicity`, or on all of them if `None`.
    See `sample_labelled_documents` for edge cases. Without toxic examples, all scores are near 0.
    """
    examples = sample_labelled_documents(documents, labels, "toxic", max_documents)
    return fit_toxicity(label_spans(examples), max_passages)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the id, `score`, `toxic_words` and `spans` for each `doc_id`, `text` row.

    The score is between 0 and 1, and `toxic_words` is the sum of the marginals. A span covers
    consecutive words with marginals of at least 0.5, with `start` and `end` in code points.
    Null or empty text has no spans and scores the same as text without toxic words. Rows are scored
    independently, so null and duplicate ids pass through. Long texts are not truncated, other
    columns are ignored, and empty input returns no rows.
    """

    def score_batch(piece: pa.RecordBatch) -> list:
        scores, tokens, marginals = model.judge(decode_texts(piece))
        return [
            piece["doc_id"],
            scores,
            np.bincount(tokens.rows, marginals, piece.num_rows),
            _extract_spans(tokens, marginals >= 0.5, piece.num_rows),
        ]

    schema = f"doc_id long, score double, toxic_words double, spans {_SPANS_TYPE}"
    return map_text_chunks(select_texts(documents), score_batch, schema)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that `score_toxicity` scores below `threshold`, keeping all columns."""
    score_udf = make_text_udf(
        lambda piece: model.judge(decode_texts(piece))[0], "double"
    )
    return documents.where(score_udf("text") < threshold)


def label_spans(examples: DataFrame) -> DataFrame:
    """Add toxic-word `spans` to a `sample_labelled_documents` result; only label 1 rows get any."""
    toxic_terms = _find_toxic_terms(examples)

    def label_batch(piece: pa.RecordBatch) -> list:
        tokens = tokenize(decode_texts(piece))
        is_toxic = piece["label"].to_numpy()[tokens.rows] == 1
        is_toxic[is_toxic] = np.isin(tokens.words[is_toxic], toxic_terms) | np.isin(
            tokens.stems[is_toxic], toxic_terms
        )
        return [*piece.columns, _extract_spans(tokens, is_toxic, piece.num_rows)]

    schema = f"doc_id long, text binary, label int, spans {_SPANS_TYPE}"
    return map_text_chunks(select_texts(examples, "label"), label_batch, schema)


def fit_toxicity(
    examples: DataFrame, max_passages: int | None = _MAX_PASSAGES
) -> ToxicityModel:
    """Fit a model on a bounded sample of `doc_id`, `text`, `label` and toxic-word `spans`.

    The CRF is fitted on three kinds of passages of up to 16 words, with no limit on word length:
    those with a span, those with a non-toxic word that shares a stem with a toxic one, and others
    (at most one per example). Up to `max_passages` of each kind are sampled by hash, or all of them
    if `None`. The calibration is fitted on three features per example.
    """

    def sample_passages(stems: np.ndarray, kinds: list[str]) -> pa.Table:
        schema = "kind string, passage string, tags array<boolean>"
        passages = map_text_chunks(
            select_texts(examples, "spans"), partial(_select_passages, stems), schema
        )
        passages = settled(passages.where(F.col("kind").isin(kinds)).distinct())
        shuffled = passages.orderBy(F.xxhash64("passage", "tags"))
        samples = [shuffled.where(F.col("kind") == kind) for kind in kinds]
        if max_passages is not None:
            samples = [sample.limit(max_passages) for sample in samples]
        return pa.concat_tables(sample.toArrow() for sample in samples)

    def tokenize_with_tags(passages: pa.Table) -> tuple[Tokens, np.ndarray]:
        tags = np.array(passages["tags"].combine_chunks().flatten(), bool)
        return tokenize(passages["passage"].to_pylist()), tags

    positives = sample_passages(np.empty(0, np.uint64), ["toxic"])
    tokens, tags = tokenize_with_tags(positives)
    negatives = sample_passages(np.unique(tokens.stems[tags]), ["alike", "other"])
    tagger = fit_tagger(*tokenize_with_tags(pa.concat_tables([positives, negatives])))

    def extract_features(piece: pa.RecordBatch) -> list:
        tokens = tokenize(decode_texts(piece))
        return [
            piece["label"],
            *_summarise_marginals(tokens, tagger.marginals(tokens), piece.num_rows).T,
        ]

    schema = "label int, peak double, mass double, density double"
    features = (
        map_text_chunks(select_texts(examples, "label"), extract_features, schema)
        .dropna()
        .toArrow()
    )
    # Two synthetic examples stabilise the calibration: no toxic words, and a few in a short text.
    synthetic_rows = [[0, 0, 0, 0], [1, 1, np.log1p(3), 0.2]]
    train_rows = np.vstack([synthetic_rows, np.column_stack(features.columns)])
    train_rows = train_rows[np.lexsort(train_rows.T)]
    return ToxicityModel(
        tagger, fit_logistic(train_rows[:, 1:], train_rows[:, 0], ridge=0.1)
    )


def _summarise_marginals(
    tokens: Tokens, marginals: np.ndarray, n_texts: int
) -> np.ndarray:
    """Return each text's maximum marginal, and the mass and density of its squared marginals.

    Squaring keeps the many tiny marginals of a long clean text from adding up.
    """
    peak = np.zeros(n_texts)
    mass = np.bincount(tokens.rows, marginals**2, n_texts)
    np.maximum.at(peak, tokens.rows, marginals)
    density = mass / (np.bincount(tokens.rows, minlength=n_texts) + _PASSAGE_WORDS)
    return np.column_stack([peak, np.log1p(mass), np.sqrt(density)])


def _extract_spans(
    tokens: Tokens, is_toxic: np.ndarray, n_texts: int
) -> list[list[tuple[int, int]]]:
    continues_span = is_toxic & np.roll(is_toxic, 1) & ~tokens.first
    is_start = is_toxic & ~continues_span
    is_end = is_toxic & ~np.roll(continues_span, -1)
    spans = [[] for _ in range(n_texts)]
    for row, start, end in zip(
        tokens.rows[is_start], tokens.starts[is_start], tokens.ends[is_end]
    ):
        spans[row].append((start, end))
    return spans


def _token_slices_by_text(tokens: Tokens) -> list[tuple[int, slice]]:
    """Return the row index and token slice of each text that has tokens."""
    return [
        (tokens.rows[start], slice(start, start + size))
        for start, size in zip(*find_runs(tokens.rows))
    ]


def _select_passages(stems: np.ndarray, piece: pa.RecordBatch) -> list:
    """Select each text's passages containing a span or one of `stems`, plus one chosen by hash."""
    texts = decode_texts(piece)
    spans = piece["spans"].to_pylist()
    tokens, passages = tokenize(texts), []
    matches_stem = np.isin(tokens.stems, stems)
    for row, token_slice in _token_slices_by_text(tokens):
        starts = tokens.starts[token_slice]
        ends = tokens.ends[token_slice]
        in_span = np.zeros(len(starts), bool)
        for span in spans[row] or []:
            in_span[
                ends.searchsorted(span["start"], "right") : starts.searchsorted(
                    span["end"]
                )
            ] = 1
        selected = [
            *np.flatnonzero(in_span | matches_stem[token_slice]),
            int(tokens.words[token_slice].sum()) % len(starts),
        ]
        for window_start in {i - i % _PASSAGE_WORDS for i in selected}:
            window = slice(window_start, window_start + _PASSAGE_WORDS)
            kind = (
                "toxic"
                if in_span[window].any()
                else "alike" if matches_stem[token_slice][window].any() else "other"
            )
            passages.append(
                (
                    kind,
                    texts[row][starts[window_start] : ends[window][-1]],
                    in_span[window],
                )
            )
    return [list(column) for column in zip(*passages)]


def _extract_vocabularies(piece: pa.RecordBatch) -> list:
    """Return each text's distinct words and stems, and a MinHash most near-duplicates share."""
    tokens = tokenize(decode_texts(piece))
    rows = []
    minhashes = []
    terms = []
    for row, token_slice in _token_slices_by_text(tokens):
        words = tokens.words[token_slice]
        bigrams = mix64(words[:-1]) + words[1:]
        shingles = mix64(bigrams[:-2]) + bigrams[2:]
        sorted_terms = np.sort(np.append(words, tokens.stems[token_slice])).view(
            np.int64
        )
        rows.append(row)
        minhashes.append(shingles.view(np.int64).min(initial=sorted_terms.sum()))
        terms.append(sorted_terms[run_start_mask(sorted_terms)])
    doc_labels = piece.select(["doc_id", "label"]).take(np.array(rows, np.int64))
    return [*doc_labels.columns, minhashes, terms]


def _score_terms(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the log-likelihood ratio, in nats, of each term's toxic rate against the base rate."""
    toxic_rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1), base_rate, 1 - 1e-9
    )
    return toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )


def _select_covering_terms(
    candidates: pa.Table, n_toxic: int, n_clean: int, min_score: float
) -> list[int]:
    """Greedily select the terms that score highest on the toxic `families` not yet covered."""
    candidates = candidates.sort_by("term")
    families = candidates["families"].combine_chunks()
    clean_counts = candidates["clean"].to_numpy()
    term_indices = families.value_parent_indices().to_numpy()
    family_ids = families.flatten().to_numpy()
    is_selected = np.zeros(len(clean_counts), bool)
    while (
        n_uncovered := n_toxic
        - len(covered := np.unique(family_ids[is_selected[term_indices]]))
    ) and len(clean_counts):
        toxic_counts = np.bincount(
            term_indices[~np.isin(family_ids, covered)], minlength=len(clean_counts)
        )
        scores = _score_terms(
            toxic_counts, clean_counts, n_uncovered / (n_uncovered + n_clean)
        ) * (toxic_counts > 1)
        if scores.max() < min_score:
            break
        is_selected[scores.argmax()] = True
    return candidates["term"].to_numpy()[is_selected].tolist()


def _find_toxic_terms(examples: DataFrame) -> np.ndarray:
    """Return the hashes of the words and stems that indicate toxic documents.

    Near-duplicates are counted once; otherwise all their rare words would look toxic. A term is
    selected if it is significant across all documents, or across those not yet covered. A word that
    shares a stem with several selected terms has a lower threshold, as few words compete with it.
    """
    schema = "doc_id long, label int, family long, terms array<long>"
    vocabularies = map_text_chunks(
        select_texts(examples, "label"), _extract_vocabularies, schema
    )
    deduped_df = vocabularies.groupBy("family", "label").agg(
        F.min_by("terms", "doc_id").alias("terms")
    )
    deduped_df = settled(deduped_df)
    n_toxic, n_clean = deduped_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not (n_toxic and n_clean):
        return np.empty(0, np.uint64)

    base_rate = n_toxic / (n_toxic + n_clean)
    occurrences = deduped_df.select("family", "label", F.explode("terms").alias("term"))
    counts = occurrences.groupBy("term").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("all")
    )
    counts = settled(counts.where("all > 1"))
    threshold = np.log(max(counts.count(), 2))

    def score_batch(batch: pa.RecordBatch) -> list:
        toxic_counts = batch["toxic"].to_numpy()
        clean_counts = batch["clean"].to_numpy()
        return [
            batch["term"],
            clean_counts,
            _score_terms(toxic_counts, clean_counts, base_rate),
        ]

    predictive_terms = counts.where(
        F.col("toxic") >= F.col("all") * (1 + base_rate) / 2
    )
    predictive_terms = predictive_terms.selectExpr(
        "term", "toxic", "all - toxic AS clean"
    )
    schema = "term long, clean long, overall double"
    predictive_terms = settled(
        map_batches(predictive_terms, partial(map, score_batch), schema)
    )
    toxic_occurrences = occurrences.where("label = 1").join(predictive_terms, "term")
    # Among terms that cover the same documents equally well, only the first can be selected.
    candidates = (
        toxic_occurrences.groupBy("family")
        .agg(
            F.max("overall").alias("best"),
            F.expr("collect_list((term, clean)) AS terms"),
        )
        .where(F.col("best") < float(threshold))
        .selectExpr("family", "inline(terms)")
        .groupBy("term", "clean")
        .agg(F.sort_array(F.collect_list("family")).alias("families"))
        .where("size(families) > 1")
        .groupBy("families", "clean")
        .agg(F.min("term").alias("term"))
    )
    covered = (
        toxic_occurrences.where(F.col("overall") >= float(threshold))
        .select("family")
        .distinct()
    )
    covering_terms = _select_covering_terms(
        candidates.toArrow(), n_toxic - covered.count(), n_clean, 0.75 * threshold
    )

    eligible_terms = predictive_terms.where(
        (F.col("overall") >= float(threshold / 3)) | F.col("term").isin(covering_terms)
    )
    terms, scores = map(
        np.asarray, eligible_terms.select("term", "overall").toArrow().columns
    )
    is_selected = (scores >= threshold) | np.isin(terms, covering_terms)
    terms = terms.view(np.uint64)
    stems, stem_counts = np.unique(terms[is_selected] & STEM_MASK, return_counts=True)
    return terms[
        is_selected
        | np.isin(terms & STEM_MASK, stems[stem_counts > 1]) & (scores >= threshold / 3)
    ]
