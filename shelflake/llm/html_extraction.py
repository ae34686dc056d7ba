"""Main text extraction from web pages using the maximum-scoring subsequence of their tokens.

Words get positive scores and tags negative scores, based on how often their kind occurs inside the article on labelled
pages. The article is the contiguous span with the highest total. See Pasternack and Roth, "Extracting Article Text
from the Web with Maximum Subsequence Segmentation" (WWW 2009).
"""

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shelflake.llm.corpus import rows_to_batch, chunk_by_size, batches_to_rows
from shelflake.llm.html_tokens import tokenize_page, tag_kind

# Prior probability that a token with each feature is inside the article.
_PRIORS = {
    "word": {"paragraph": 0.9, "heading": 0.8, "item": 0.7, "layout": 0.4, "link": 0.1},
    "tag": {
        "paragraph": 0.9,
        "heading": 0.8,
        "item": 0.8,
        "inline": 0.8,
        "layout": 0.3,
        "furniture": 0.6,
    },
    "place": {"inside": 0.95, "unknown": 0.5, "outside": 0.05},
}
# Pseudocount and minimum weight of the prior. The minimum is needed because unseen sites differ from labelled ones.
_PRIOR_TOKENS = 20
_PRIOR_SHARE = 0.4
_COUNTS_SCHEMA = pa.schema(
    {"feature": pa.string(), "inside": pa.bool_(), "tokens": pa.int64()}
)
_ARTICLES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "text": pa.string()}
)


class Weights(dict):
    """Token scores keyed by (kind, place), computed from per-feature ``counts`` (inside, outside) labelled articles.

    The odds of the two features are multiplied. A word's score is its probability of being inside the article, and
    a tag's score is the negated odds of being outside it.
    """

    def __init__(self, counts: Mapping[str, tuple[int, int]] | None = None):
        self.counts = counts or {}

    def _odds(self, feature: str) -> float:
        category, _, name = feature.partition(":")
        prior = _PRIORS[category].get(name) or _PRIORS[category][tag_kind(name)]
        inside, outside = self.counts.get(feature, (0, 0))
        smoothed_rate = (inside + prior * _PRIOR_TOKENS) / (
            inside + outside + _PRIOR_TOKENS
        )
        probability = _PRIOR_SHARE * prior + (1 - _PRIOR_SHARE) * smoothed_rate
        return probability / (1 - probability)

    def __missing__(self, features: tuple[str, str]) -> float:
        kind, place = features
        odds = self._odds(kind) * self._odds(place)
        self[features] = odds / (1 + odds) if kind.startswith("word:") else -1 / odds
        return self[features]


def _html_bytes() -> Column:
    return F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")


def learn_weights(pages: DataFrame) -> Weights:
    """Learn weights from token counts on labelled pages, whose ``html`` wraps the article in an ``<article>`` element.

    Many publishers already use this markup; to label a page manually, add the element. Unlabelled pages are skipped,
    and if none are labelled the weights fall back to the priors. The feature set is fixed at a few dozen features.
    """

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for (page,) in batches_to_rows(batches):
            tokens = (
                tokenize_page(page.decode(errors="replace"))
                if b"<article" in page.lower()
                else []
            )
            if any(token.marked for token in tokens):
                for token in tokens:
                    counts[token.kind, token.marked] += token.size
                    counts[token.place, token.marked] += token.size
        if counts:
            yield rows_to_batch(
                [(*key, count) for key, count in counts.items()], _COUNTS_SCHEMA
            )

    partial_counts = pages.select(_html_bytes()).mapInArrow(
        count_tokens, from_arrow_schema(_COUNTS_SCHEMA)
    )
    totals = partial_counts.groupBy("feature").agg(
        F.expr("sum(if(inside, tokens, 0))"), F.expr("sum(if(inside, 0, tokens))")
    )
    return Weights(
        {feature: (inside, outside) for feature, inside, outside in totals.collect()}
    )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the first, shortest span with the maximum sum (Kadane's algorithm). Empty if no score is positive."""
    best_span = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for i, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = i, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_span = range(start, i + 1)
            best_sum = running_sum
    return best_span


def extract_main_text(page: str, weights: Weights) -> str:
    """Return the full text of each block overlapping the top-scoring span, one per line, skipping link-only blocks."""
    tokens = tokenize_page(page)
    span = find_max_subarray(
        weights[token.kind, token.place] * token.size for token in tokens
    )
    block_ids = list(accumulate(token.breaks for token in tokens))
    lines = []
    for block_id, group in groupby(zip(block_ids, tokens), itemgetter(0)):
        if span and block_ids[span[0]] <= block_id <= block_ids[span[-1]]:
            block = [token for _, token in group if token.text]
            if any(token.size and token.kind != "word:link" for token in block):
                lines.append(" ".join("".join(token.text for token in block).split()))
    return "\n".join(filter(None, lines))


def extract_articles(pages: DataFrame, weights: Weights) -> DataFrame:
    """Extract the article from each row of ``pages`` (page_id, url, html), returning page_id, url, text and n_chars.

    Character references are decoded, whitespace within a block collapses to one space, and ``<br>`` ends a block.
    Null, empty and boilerplate-only pages produce empty text. If two spans tie, the first is used. Rows are
    processed independently, regardless of page_id or url, with no shuffle.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in chunk_by_size(
            batches_to_rows(batches), lambda row: len(row[-1]) + 64, 4 << 20
        ):
            articles = [
                (*metadata, extract_main_text(page.decode(errors="replace"), weights))
                for *metadata, page in rows
            ]
            yield rows_to_batch(articles, _ARTICLES_SCHEMA)

    selected = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), _html_bytes()
    )
    articles = selected.mapInArrow(
        extract_partition, from_arrow_schema(_ARTICLES_SCHEMA)
    )
    return articles.withColumn("n_chars", F.length("text").cast("long"))
