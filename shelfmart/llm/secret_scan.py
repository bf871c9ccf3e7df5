"""Credential detection and masking with a single combined automaton.

All rules are compiled into one minimal automaton that scans the text backwards in a single pass
and marks where each rule's matches start. Only the matches are rescanned, to find their ends. The
job needs no shuffle, and its run time does not depend on the number of rules.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.arrays import lengths_to_offsets
from shelfmart.llm.automaton import (
    SEPARATOR,
    Automaton,
    compile_matcher,
    compile_start_finder,
)
from shelfmart.llm.batches import map_text_chunks, make_text_udf, select_texts

MASK = "[SECRET]"


@dataclass(frozen=True)
class Rule:
    """A rule that matches the prefix `lead` followed by a `secret` of at least `min_length` bytes.

    Prefer `min_length` to counted repetition, which multiplies the combined automaton's states.
    """

    kind: str
    secret: str
    min_length: int = 1
    lead: str = ""

    @property
    def pattern(self) -> str:
        return f"(?:{self.lead})(?:{self.secret})"


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=20),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Additional credentials with publicly documented formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s]*-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ[\w-]+\.eyJ[\w-]+\.[\w-]+", min_length=30),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]+", min_length=40),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    Rule(
        "bearer", r"[\w.~+/=-]+", min_length=16, lead=r"(?i:authorization: *bearer) +"
    ),
    Rule("url_password", r"[^\s/:@]+@", min_length=4, lead=r"://[\w.-]+:"),
)


@dataclass(frozen=True)
class _Scanner:
    """A combined automaton that finds match starts, plus per-rule automata for match lengths."""

    rules: Sequence[Rule]
    combined: Automaton
    wholes: Sequence[Automaton]
    leads: Sequence[Automaton]

    def scan(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """Return each text's sorted findings as (start, rule index, end), with byte offsets."""
        data = SEPARATOR.join(texts)
        states = self.combined.states(data[::-1])[::-1]
        match_starts = np.flatnonzero(self.combined.accepts.any(axis=1)[states])
        offsets = lengths_to_offsets(np.array([len(text) + 1 for text in texts]))
        findings = [[] for _ in texts]
        for rule_idx in range(len(self.rules)):
            starts = match_starts[self.combined.accepts[states[match_starts], rule_idx]]
            for start, end in self._leftmost_matches(rule_idx, data, starts):
                row = np.searchsorted(offsets, start, side="right") - 1
                findings[row].append(
                    (int(start - offsets[row]), rule_idx, int(end - offsets[row]))
                )
        return [sorted(matches) for matches in findings]

    def _leftmost_matches(
        self, rule_idx: int, data: bytes, starts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        i = 0
        while i < len(starts):
            start = int(starts[i])
            end = self.wholes[rule_idx].longest_match(data, start)
            if (
                end - self.leads[rule_idx].longest_match(data, start)
                >= self.rules[rule_idx].min_length
            ):
                yield start, end
            i = np.searchsorted(starts, end)


@cache
def _compile_scanner(rules: tuple[Rule, ...]) -> _Scanner:
    combined = compile_start_finder([rule.pattern for rule in rules])
    if combined.accepts[0].any():
        raise ValueError("a rule matches the empty text")
    matchers = [compile_matcher(rule.pattern) for rule in rules]
    return _Scanner(
        rules, combined, matchers, [compile_matcher(rule.lead) for rule in rules]
    )


def find_secrets(documents: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the id and secret `spans` (`kind`, `start`, `end`) for each `doc_id`, `text` row.

    Offsets are zero-based code points and ends are exclusive. Spans are sorted by start, then by
    rule order. Each rule takes its non-overlapping leftmost-longest matches, then drops those that
    are too short; spans from different rules may overlap.

    Null or empty text has no spans. Rows are scanned independently, so null and duplicate ids pass
    through. Long texts are not truncated, other columns are ignored, and empty input returns no
    rows.
    """
    scanner = _compile_scanner(tuple(rules))

    def to_char_spans(
        text: bytes, matches: list[tuple[int, int, int]]
    ) -> list[tuple[str, int, int]]:
        if not matches:
            return []
        continuation_offsets = np.flatnonzero(
            np.frombuffer(text, np.uint8) & 0xC0 == 0x80
        )
        bounds = np.array(matches)[:, ::2]
        bounds -= np.searchsorted(continuation_offsets, bounds)
        return [
            (rules[rule_idx].kind, *span)
            for (_, rule_idx, _), span in zip(matches, bounds.tolist())
        ]

    def scan_batch(batch: pa.RecordBatch) -> list:
        texts = batch["text"].to_pylist()
        return [batch["doc_id"], list(map(to_char_spans, texts, scanner.scan(texts)))]

    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return map_text_chunks(select_texts(documents), scan_batch, schema)


def mask_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each span of `text` that `find_secrets` reports with `mask`.

    Overlapping findings are merged into one mask. Null text and all other columns are unchanged.
    """
    scanner = _compile_scanner(tuple(rules))

    def mask_text(text: bytes, matches: list[tuple[int, int, int]]) -> bytes | None:
        unmasked_parts, offset = [], 0
        for start, _, end in matches:
            if start >= offset:
                unmasked_parts.append(text[offset:start])
            offset = max(offset, end)
        return mask.encode().join([*unmasked_parts, text[offset:]]) if matches else None

    def mask_batch(batch: pa.RecordBatch) -> list[bytes | None]:
        texts = batch["text"].to_pylist()
        return list(map(mask_text, texts, scanner.scan(texts)))

    masked_col = make_text_udf(mask_batch, "binary")("text").cast("string")
    return documents.withColumn("text", F.coalesce(masked_col, "text"))
