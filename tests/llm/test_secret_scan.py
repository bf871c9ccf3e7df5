"""All credentials in this file are fake test data."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmart.llm.automaton import compile_matcher, compile_start_finder
from shelfmart.llm.queries import secret_findings
from shelfmart.llm.secret_scan import RULES, Rule, find_secrets, mask_secrets
from tests.comparing import to_sorted_rows
from tests.llm.corpus import generate_text, table

PATTERNS = ["ab+c?", "(a|bc){2,3}", r"(?i:B)[^a]\d", "c.*a", "a(b*)*c"]
FINDER = compile_start_finder(PATTERNS)
MATCHERS = [compile_matcher(pattern) for pattern in PATTERNS]
HEX = "0123456789abcdef" * 2
ACCESS = "AKIA" + "MADEUP00" * 2
TEXT_FRAGMENTS = [
    *[
        "token",
        "PassWord",
        "api_key",
        "apikey",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "\n",
        "é📚",
    ],
    *["abc", "abcdef", "AKIA", ACCESS, ACCESS[:-1], HEX, HEX[:23], "ghp_" + "m" * 36],
    *[
        "eyJtYWRlIjoidXAifQ.eyJtYWRlIjoidXAifQ.madeup",
        "://user:madeup@host",
        "xoxb-" + "0" * 20,
    ],
    *[
        "Authorization: Bearer ",
        "-----BEGIN PRIVATE KEY-----",
        "-----END PRIVATE KEY-----",
    ],
]


def find_secrets_with_regex(text: str | None) -> list[tuple[str, int, int]]:
    matches = [
        (match.start(), rule_index, match.end())
        for rule_index, rule in enumerate(RULES)
        for match in re.finditer(
            f"{rule.lead}(?P<secret>{rule.secret})", text or "", re.ASCII
        )
        if len(match["secret"].encode()) >= rule.min_length
    ]
    return [
        (RULES[rule_index].kind, start, end)
        for start, rule_index, end in sorted(matches)
    ]


@settings(deadline=None)
@given(st.text("abcB1\n", max_size=14))
def test_automata_match_regex_reference(text):
    data = text.encode()
    starts = FINDER.accepts[FINDER.states(data[::-1])[::-1]]
    for index, pattern in enumerate(map(re.compile, PATTERNS)):
        for pos in range(len(text)):
            ends = [
                end
                for end in range(pos, len(text) + 1)
                if pattern.fullmatch(text, pos, end)
            ]
            assert starts[pos, index] == bool(ends)
            assert MATCHERS[index].longest_match(data, pos) == max(ends, default=pos)


def test_vectorized_states_match_sequential_scan():
    data = bytes(random.Random(0).choices(b"abcB1\n", [50, 50, 50, 5, 5, 0.1], k=5000))
    state = 0
    expected = [state := FINDER.transitions[state, byte] for byte in data]
    assert np.array_equal(FINDER.states(data), expected)


def test_automaton_is_minimal():
    assert len(compile_matcher("(a|b)*abb").transitions) == 5
    assert np.array_equal(
        compile_matcher("a(a*)*|aa+").transitions, compile_matcher("a+").transitions
    )


@pytest.mark.parametrize("secret", [r"\bkey", "a+?", "(a)\\1", "x*"])
def test_rejects_unsupported_rule_patterns(spark, secret):
    with pytest.raises(ValueError):
        find_secrets(table(spark, []), [Rule("odd", secret)])


def test_findings_match_regex_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 25))) for _ in range(1500)
    ]
    texts += [
        None,
        "token=token = abcdefgh",
        f"{generate_text(0, 200_000)} secret={'f' * 100_000}",
    ]
    rows = [*enumerate(texts), (None, HEX), (7, texts[7])]
    findings = to_sorted_rows(find_secrets(table(spark, rows)))
    assert len(findings) == len(rows)
    for doc_id, spans in findings:
        assert list(map(tuple, spans)) == find_secrets_with_regex(
            HEX if doc_id is None else texts[doc_id]
        )
    assert {span.kind for _, spans in findings for span in spans} == {
        rule.kind for rule in RULES
    }


def test_masking_replaces_only_secrets(spark):
    documents = table(
        spark, enumerate([f'é token = "{HEX}" and {ACCESS}', "plain", "", None])
    )
    masked = mask_secrets(documents)
    assert masked.dtypes == documents.dtypes
    expected = ['é [SECRET]" and [SECRET]', "plain", "", None]
    assert to_sorted_rows(masked, "doc_id", "text") == list(enumerate(expected))


def test_empty_table_has_no_findings(spark):
    assert find_secrets(table(spark, [])).isEmpty()


def test_report_counts_and_hashes_base_findings(spark, tmp_path):
    text = f"📚 token={HEX} ://me:madeup@x"
    table(spark, [(1, text), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    base_findings = "assign:2:40,hex:8:40"
    assert to_sorted_rows(secret_findings(spark, str(tmp_path))) == [
        (
            1,
            1,
            0,
            1,
            hashlib.sha256(base_findings.encode()).hexdigest(),
            f"{base_findings},url_password:41:54",
        ),
        (2, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
