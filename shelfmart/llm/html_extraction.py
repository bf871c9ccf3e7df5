"""Main text extraction from web pages by maximum-scoring subsequence (Pasternack and Roth, 2009).

Words get positive scores and tags negative ones, and a single linear scan finds the contiguous span
with the highest sum. Scores are learned from labelled pages: a word's score is the probability that
it is content given its features, and a tag's score is the log probability that it lies within the
content given its features. Pages that declare their article in the markup provide the labels. Each
is counted twice, once with the declaration masked, so the weights also generalise to pages that
have no declaration.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby, product, takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.llm.batches import (
    Batches,
    decode_texts,
    map_batches,
    map_text_chunks,
    iter_chunks,
    encode_utf8,
)
from shelfmart.llm.html_tokens import Token, read_page

# (location relative to the declared article, token kind, block shape)
TokenFeatures = tuple[str, str, str]
_LOCATIONS = ("inside", "outside", "undeclared")
_TOKEN_KINDS = ("words", "inline", "paragraph", "heading", "item", "box")
# Prior probability of being content, and the prior's weight as a pseudocount of tokens.
_SHAPE_PRIORS = {
    "long": 0.9,
    "short": 0.7,
    "empty": 0.6,
    "links": 0.1,
    "furniture": 0.01,
}
_PRIOR_TOKENS = 20
# Cap the penalty so that no single tag outweighs more than a few words.
_MIN_TAG_PROBABILITY = 0.01
_WORDS_PER_NAT = 2.0


def learn_weights(pages: DataFrame) -> dict[TokenFeatures, float]:
    """Learn a score for each feature combination from pages whose `html` declares an article.

    There are only 90 combinations, so the counts collected to the driver are small for any corpus.
    """
    schema = "place string, kind string, shape string, content boolean, n long"
    partial_counts = map_batches(
        pages.select(encode_utf8("html").alias("text")), _count_features, schema
    )
    totals = (
        partial_counts.groupBy("place", "kind", "shape", "content")
        .agg(F.sum("n"))
        .collect()
    )
    counts = Counter({tuple(key): n for *key, n in totals})

    weights = {}
    for features in product(_LOCATIONS, _TOKEN_KINDS, _SHAPE_PRIORS):
        positives = counts[*features, True]
        negatives = counts[*features, False]
        probability = (positives + _PRIOR_TOKENS * _prior(*features)) / (
            positives + negatives + _PRIOR_TOKENS
        )
        tag_score = _WORDS_PER_NAT * math.log(max(probability, _MIN_TAG_PROBABILITY))
        weights[features] = probability if features[1] == "words" else tag_score
    return weights


def extract_main_text(
    pages: DataFrame, weights: Mapping[TokenFeatures, float]
) -> DataFrame:
    """Extract the main text of each page's `html`, returning `page_id`, `url`, `text`, `n_chars`.

    The text comes from the blocks in the highest-scoring span, excluding any menus, adverts, forms
    and comments. Character references are decoded, whitespace within a block is collapsed, and
    blocks are joined with newlines. Null, empty and malformed markup is accepted; pages with no
    content yield empty text. Pages are processed independently, so null and duplicate ids pass
    through. Ties go to the first span. Long pages are not truncated, other columns are ignored,
    and empty input returns no rows.
    """

    def extract_chunk(chunk: pa.RecordBatch) -> list:
        texts = [_extract_page_text(html, weights) for html in decode_texts(chunk)]
        return [chunk["page_id"], chunk["url"], texts, [len(text) for text in texts]]

    df = pages.select(
        "page_id", F.col("url").cast("string"), encode_utf8("html").alias("text")
    )
    return map_text_chunks(
        df, extract_chunk, "page_id long, url string, text string, n_chars long"
    )


def find_max_subarray(scores: Sequence[float]) -> range:
    """Return the first contiguous range with the maximum sum, or an empty one if none is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    current_sum = 0.0
    for index, score in enumerate(scores):
        if current_sum <= 0:
            start, current_sum = index, 0.0
        current_sum += score
        if current_sum > best_sum:
            best_span = range(start, index + 1)
            best_sum = current_sum
    return best_span


def _prior(location: str, kind: str, shape: str) -> float:
    if location == "outside" or (kind, shape) == ("words", "furniture"):
        return 0.01
    if location == "inside":
        return 0.99
    return _SHAPE_PRIORS[shape] * (0.2 if kind == "box" else 1.0)


def _iter_token_features(
    tokens: list[Token], article: range | None
) -> Iterator[tuple[int, TokenFeatures, int]]:
    """Yield (index, features, count) per scored token. Tags in a boilerplate run count as one."""
    in_boilerplate = False
    for index, token in enumerate(tokens):
        count = (
            token.words
            if token.kind == "words"
            else not (in_boilerplate and token.furniture)
        )
        in_boilerplate = token.furniture
        if count:
            location = (
                "undeclared"
                if article is None
                else "inside" if index in article else "outside"
            )
            yield index, (
                location,
                token.kind,
                "furniture" if in_boilerplate else token.block.shape,
            ), count


def _count_features(batches: Batches) -> Iterator[list]:
    counts = Counter()
    for chunk in iter_chunks(batches):
        for tokens, article in map(read_page, decode_texts(chunk)):
            for _, features, count in (
                _iter_token_features(tokens, article) if article else ()
            ):
                counts[features] += count
    rows = []
    for (location, kind, shape), count in counts.items():
        is_content = location == "inside" and (kind, shape) != ("words", "furniture")
        rows += [
            (output_location, kind, shape, is_content, count)
            for output_location in (location, "undeclared")
        ]
    yield [list(column) for column in zip(*rows)]


def _is_text_flow(scored: tuple[int, TokenFeatures, int]) -> bool:
    _, (_, kind, shape), _ = scored
    return kind not in ("box", "item") and shape not in ("links", "furniture")


def _extract_page_text(html: str, weights: Mapping[TokenFeatures, float]) -> str:
    tokens, article = read_page(html)
    scored = list(_iter_token_features(tokens, article))
    span = find_max_subarray(
        [weights[features] * count for _, features, count in scored]
    )
    # Extend the span to blocks separated from it only by a paragraph break, such as a headline.
    before = reversed(scored[: span.start])
    after = scored[span.stop :]
    adjacent = (
        [*takewhile(_is_text_flow, before), *takewhile(_is_text_flow, after)]
        if span
        else []
    )
    selected_blocks = {
        tokens[index].block for index, _, _ in scored[span.start : span.stop] + adjacent
    }
    content_tokens = (
        token
        for token in tokens
        if token.block in selected_blocks and not token.furniture
    )
    block_texts = (
        " ".join("".join(token.text for token in block_tokens).split())
        for block, block_tokens in groupby(content_tokens, lambda token: token.block)
        if block.linked < block.words
    )
    return "\n".join(filter(None, block_texts))
