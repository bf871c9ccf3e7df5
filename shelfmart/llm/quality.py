"""Score document quality with a classifier and hierarchical empirical Bayes over hosts and paths.

A logistic classifier scores each text on character classes, word lengths and repetition. Its output
is combined with a prior for the document's site. The rate of good documents in a path is modelled
as a Beta distribution centred on its host's rate, and a host's rate as one centred on the global
rate. The rates come from grouped sums, and the prior strength at each level is estimated by the
method of moments. A site with few documents is therefore shrunk towards its parent level, while the
estimate for a large site is dominated by its own data.
"""

import math
import operator
import string
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.batches import map_text_chunks, select_texts
from shelfmart.llm.labelled import get_valid_labels
from shelfmart.llm.logistic import fit_logistic
from shelfmart.llm.staging import settled, stage_to_parquet
from shelfmart.operators.joins import lookup

_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".,",
)
_KIND_OF_BYTE = np.array(
    [
        (
            next(
                (i for i, chars in enumerate(_CHARACTER_KINDS) if chr(byte) in chars),
                -1,
            )
            if byte < 128
            else 0
        )
        for byte in range(256)
    ]
) % (len(_CHARACTER_KINDS) + 1)
# Cap on prior strength, in documents. Applies when sites differ by no more than sampling noise.
_MAX_PRIOR_STRENGTH = 10_000.0


def url_host(url: Column | str) -> Column:
    """Extract the lowercased URL host without a leading `www.`, or null if there is no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def url_section(url: Column | str) -> Column:
    """Extract the first directory of the URL path, or an empty string for top-level paths."""
    return F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    host: Column,
    path: Column,
    max_labels: int = 50_000,
) -> DataFrame:
    """Estimate the probability that each (`doc_id`, `text`) row is good, per `labels.quality`.

    Returns `doc_id`, the posterior `score`, `kept` (score >= 0.5), the classifier-only
    `text_score`, and the priors `host_prior` and `path_prior`. The classifier is fitted on at most
    `max_labels` labelled documents. Site statistics cover all documents, using the label if present
    and the text score otherwise; each document is excluded from its own priors.

    Null text is treated as empty, and a text with no words scores 0. Null is treated as a regular
    host or path. Rows with null or duplicate ids are scored normally. With no labels, the classifier
    predicts 0.5. Long texts are not truncated, other columns are ignored, and empty input returns
    no rows.
    """

    def extract_features(chunk: pa.RecordBatch) -> list:
        features = [_extract_text_features(text) for text in chunk["text"].to_pylist()]
        return [chunk["doc_id"], chunk["host"], chunk["path"], features]

    def build_key(*columns: Column) -> Column:
        return F.to_json(F.array(*[column.cast("string") for column in columns]))

    texts = select_texts(
        documents, build_key(host).alias("host"), build_key(host, path).alias("path")
    )
    schema = "doc_id long, host string, path string, shape array<float>"
    df = lookup(
        map_text_chunks(texts, extract_features, schema),
        get_valid_labels(labels, "quality"),
        "doc_id",
    )
    df, sample_log_odds = _classify_texts(settled(df), max_labels)
    df = _with_priors(
        stage_to_parquet(df.withColumn("good", F.coalesce("label", "text_score")))
    )

    log_likelihood_ratio = F.col("log_odds") - sample_log_odds
    score = _to_probability(
        log_likelihood_ratio + F.log(F.col("path_prior") / (1 - F.col("path_prior")))
    )
    return df.withColumn("score", score).selectExpr(
        "doc_id",
        "score",
        "score >= 0.5 AS kept",
        "text_score",
        "host_prior",
        "path_prior",
    )


def _extract_text_features(text: bytes) -> np.ndarray | None:
    """Return language-independent features of the full text, or None if it has no words."""
    words, lines = text.split(), text.splitlines()
    if not words:
        return None
    word_counts = Counter(words)
    char_class_counts = np.bincount(
        _KIND_OF_BYTE, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    )
    ratios = [
        *char_class_counts / len(text),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        min(len(zlib.compress(text, 1)) / len(text), 1),
    ]
    lengths = [len(words), len(text) / len(words), len(words) / len(lines)]
    return np.concatenate([ratios, np.sqrt(ratios), np.log(lengths)], dtype=np.float32)


def _to_probability(log_odds: Column) -> Column:
    return F.coalesce(0.5 + 0.5 * F.tanh(0.5 * log_odds), F.lit(0.0))


def _classify_texts(df: DataFrame, max_labels: int) -> tuple[DataFrame, float]:
    """Fit the classifier and replace the `shape` feature column with `log_odds` and `text_score`.

    Also returns the log odds of a positive label in the training sample.
    """
    labelled = df.dropna(subset=["label", "shape"]).orderBy(
        F.xxhash64("doc_id"), "doc_id"
    )
    sample = labelled.select("label", "shape").limit(max_labels).toArrow()
    labels = sample["label"].to_numpy()
    features = np.array(sample["shape"].combine_chunks().flatten(), float)
    model = fit_logistic(
        features.reshape(len(labels), len(_extract_text_features(b"a"))), labels
    )

    terms = (
        F.col("shape")[i] * float(weight) for i, weight in enumerate(model.weights)
    )
    df = df.withColumn("log_odds", sum(terms, F.lit(model.intercept))).drop("shape")
    sample_log_odds = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
    return (
        df.withColumn("text_score", _to_probability(F.col("log_odds"))),
        sample_log_odds,
    )


def _with_priors(df: DataFrame) -> DataFrame:
    """Add `host_prior` and `path_prior`, the leave-one-out posterior means of `good`."""

    def build_aggs(level: str, good: Column, count: Column) -> list[Column]:
        return [F.sum(good).alias(f"{level}_good"), F.sum(count).alias(f"{level}_n")]

    paths = stage_to_parquet(
        df.groupBy("host", "path").agg(*build_aggs("path", F.col("good"), F.lit(1)))
    )
    hosts = stage_to_parquet(
        paths.groupBy("host").agg(*build_aggs("host", paths.path_good, paths.path_n))
    )
    total_good, total_count = hosts.agg(F.sum("host_good"), F.sum("host_n")).first()
    global_rate = F.lit(((total_good or 0) + 1) / ((total_count or 0) + 2))

    def smooth_rate(
        level: str, parent_rate: Column, strength: float, held_out: int
    ) -> Column:
        good_count = F.greatest(
            F.col(f"{level}_good") - (F.col("good") if held_out else 0), F.lit(0.0)
        )
        return (good_count + strength * parent_rate) / (
            F.col(f"{level}_n") - held_out + strength
        )

    sites = lookup(paths, hosts, "host")
    host_strength = _prior_strength(hosts, "host", global_rate)
    path_strength = _prior_strength(
        sites, "path", smooth_rate("host", global_rate, host_strength, held_out=0)
    )
    host_prior = smooth_rate("host", global_rate, host_strength, held_out=1)
    path_prior = smooth_rate("path", host_prior, path_strength, held_out=1)
    path_prior = F.greatest(F.least(path_prior, F.lit(1 - 1e-6)), F.lit(1e-6))
    joined = lookup(df, sites.drop("host"), "path")
    return joined.withColumns({"host_prior": host_prior, "path_prior": path_prior})


def _prior_strength(groups: DataFrame, level: str, parent_rate: Column) -> float:
    """Estimate the prior strength (pseudo-count) by the beta-binomial method of moments.

    For a group of size n, the expected squared standardised deviation is
    1 + (n - 1) / (strength + 1).
    """
    count = F.col(f"{level}_n")
    variance = F.greatest(count * parent_rate * (1 - parent_rate), F.lit(1e-9))
    z_squared = (F.col(f"{level}_good") - count * parent_rate) ** 2 / variance
    moments = groups.where(count > 1).agg(
        F.try_divide(F.sum(z_squared - 1), F.sum(count - 1))
    )
    correlation = min(
        max(moments.first()[0] or 0.0, 1 / (_MAX_PRIOR_STRENGTH + 1)), 0.5
    )
    return 1 / correlation - 1
