"""Small corpora for tests. All text is synthetic."""

import random
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmart.session import run_concurrently

DOCUMENT_SCHEMA = "doc_id long, text string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score spans size label group keys kept epoch anchor component_id row count".split()
)


@cache
def _build_vocabulary() -> list[str]:
    rng = random.Random(0)
    syllables = [a + b for a in "bdfgklmnprstvz" for b in "aeiouéü"]
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(3000)]


def generate_text(seed: int, num_words: int) -> str:
    """Generate text from synthetic words, of which a few are frequent and most are rare."""
    rng = random.Random(seed)
    return " ".join(
        _build_vocabulary()[int(3000 * rng.random() ** 3)] for _ in range(num_words)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def table(spark: SparkSession, rows, schema: str = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a DataFrame coalesced to three partitions, with extra columns to test name collisions."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    extra_columns = [
        F.lit("extra").alias(name)
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    ]
    return df.select("*", *extra_columns)


def collect_concurrently(spark: SparkSession, cases: dict) -> dict[str, list]:
    """Collect the results of independent jobs concurrently, as each one is mostly idle."""
    jobs = [lambda job=job: job().collect() for job in cases.values()]
    return dict(zip(cases, run_concurrently(spark, *jobs)))


def naive_connected_components(node_ids, edges) -> dict:
    """Map each node to the minimum ID in its connected component, using label propagation."""
    labels, edges = {node: node for node in node_ids}, list(edges)
    while unconverged := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unconverged:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels
