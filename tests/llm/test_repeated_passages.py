import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmart.llm.queries import repeated_passage_removal
from shelfmart.llm.repeated_passages import (
    compute_bucket_pointers,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    collect_concurrently,
    generate_text,
    replace_random_words,
    table,
)

PASSAGE = generate_text(0, 80)
PLAIN = generate_text(1, 80).encode("ascii", "ignore").decode()
TEXTS = [
    *[None, "", "short", "short", "a" * 100, "a" * 250, "ab" * 51, "📚é" * 60],
    *[PLAIN[:99], PLAIN[:99], PLAIN[100:200], f"#{PLAIN[100:200]}#"],
    *[PLAIN[200:260], PLAIN[260:320], PLAIN[200:320]],
    *[
        f"{generate_text(n, 20)} {PASSAGE} {generate_text(-n, 20)}"
        for n in range(2, 300)
    ],
    *[replace_random_words(PASSAGE, 2, seed) for seed in range(20)],
    *[generate_text(500, 40)] * 30,
    f"{generate_text(501, 30_000)} {generate_text(501, 100)}",
    "z" * 300_000,
]
ROWS = list(zip(random.Random(0).sample(range(-500, 500), len(TEXTS)), TEXTS))
BIT_STRINGS = [(n, "".join(random.Random(n).choices("01", k=n))) for n in range(70)]


def sliding_window_reference(rows, length: int) -> dict[int, tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data, spans = (text or "").encode(), []
        for pos in range(len(data) - length + 1):
            if data[pos : pos + length] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= pos else pos,
                        pos + length,
                    )
                )
            seen.add(data[pos : pos + length])
        removed_offsets = {pos for span in spans for pos in range(*span)}
        results[doc_id] = (
            len(data),
            spans,
            bytes(b for pos, b in enumerate(data) if pos not in removed_offsets),
        )
    return results


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("passages")
    table(spark, ROWS).write.parquet(str(input_dir / "documents.parquet"))
    edge_case_rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (None, PASSAGE),
        (2, PASSAGE),
        (2, PASSAGE),
    ]
    cases = {
        "report": lambda: repeated_passage_removal(spark, str(input_dir)),
        "crowded": lambda: remove_repeated_passages(
            table(spark, ROWS), waves=2, crowd=1
        ),
        "short": lambda: remove_repeated_passages(
            table(spark, BIT_STRINGS), length=11, waves=1
        ),
        "odd": lambda: remove_repeated_passages(table(spark, edge_case_rows), waves=1),
        "empty": lambda: remove_repeated_passages(table(spark, []), waves=1),
    }
    return collect_concurrently(spark, cases)


@pytest.mark.parametrize(
    ("case", "rows", "length"), [("crowded", ROWS, 100), ("short", BIT_STRINGS, 11)]
)
def test_removal_matches_sliding_window_reference(results, case, rows, length):
    actual = {
        n: (size, list(map(tuple, spans)), kept_bytes)
        for n, size, spans, kept_bytes in results[case]
    }
    assert actual == sliding_window_reference(rows, length)


def test_report_summarizes_removed_passages(results):
    assert sorted(map(tuple, results["report"])) == [
        (
            n,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for n, (size, spans, kept_bytes) in sliding_window_reference(ROWS, 100).items()
    ]


def test_duplicate_rows_count_as_one_document_and_null_id_rows_are_unchanged(results):
    actual = sorted((row.doc_id or 0, row.kept.decode()) for row in results["odd"])
    assert actual == [(0, PASSAGE), (1, PASSAGE), (1, PASSAGE), (2, ""), (2, "")]
    assert not results["empty"]


@settings(deadline=None)
@given(st.text("ab\0", min_size=1, max_size=30), st.integers(1, 4), st.integers(8, 21))
def test_bucket_pointers_order_suffixes_by_prefix(pattern, repeats, depth):
    data = pattern.encode() * repeats
    prefixes = [data[pos : pos + depth] for pos in range(len(data) - depth + 1)]
    ranked = sorted(set(zip(compute_bucket_pointers(data, depth), prefixes)))
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in zip(ranked, ranked[1:]))
