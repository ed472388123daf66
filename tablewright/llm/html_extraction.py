"""Extract the main text of a web page as its maximum-scoring subsequence (Pasternack and Roth, 2009).

A token's feature is its zone and kind, such as a word in a link or a list tag outside the article. Each feature's
probability of being content is estimated from labelled pages. A word scores that probability, and a tag is
penalized in proportion to its complement, so word scores are always positive and tag scores always negative.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import column
from tablewright.llm.frames import map_values, text_or_empty
from tablewright.llm.html_tokens import tokenize_page

Weights = dict[tuple[str, str], float]

# Penalty, in words, for a tag that never appears in content. The value is taken from the paper.
TAG_COST = 3.25
MAX_TRAINING_PAGES = 20_000
# Pseudocount, in tokens, for the prior content probability of each token kind and zone.
PRIOR_TOKENS = 50
KIND_PRIORS = {
    "paragraph": 0.95,
    "heading": 0.9,
    "other": 0.6,
    "list": 0.5,
    "link": 0.1,
    "paragraph tag": 0.95,
    "heading tag": 0.9,
    "inline tag": 0.9,
    "list tag": 0.4,
    "link tag": 0.3,
    "other tag": 0.1,
}
ZONE_ODDS = {"article": 1000.0, "unmarked": 1.0, "outside": 0.001}


def _extract_training_tokens(
    page: str, content: str | None
) -> Iterator[tuple[str, str, int, bool]]:
    """Yield the zone, kind, count and label for the tokens of a labelled page.

    Tokens are also emitted under the ``unmarked`` zone, to train the weights for pages without article markup.
    """
    tokens = tokenize_page(page)
    if content is None:
        content_idx = [
            i
            for i, token in enumerate(tokens)
            if token.zone == "article" and token.words
        ]
    else:
        target_text = " ".join(content.split())
        match_scores = [
            token.words * (1 if " ".join(token.text.split()) in target_text else -1)
            for token in tokens
        ]
        masked_scores = [
            score if token.zone != "furniture" else 0
            for score, token in zip(match_scores, tokens)
        ]
        content_idx = [
            i for i in range(*find_best_region(masked_scores)) if masked_scores[i]
        ]
    if not content_idx:
        return
    # Label the tags of the first and last block as content, but not those of the enclosing container.
    boundaries = [
        i
        for i, token in enumerate(tokens)
        if token.words or token.kind in ("other tag", "list tag")
    ]
    left_boundary = max((i for i in boundaries if i < content_idx[0]), default=-1)
    right_boundary = min(
        (i for i in boundaries if i > content_idx[-1]), default=len(tokens)
    )
    for i, token in enumerate(tokens):
        is_content = left_boundary < i < right_boundary and token.zone != "furniture"
        count = 1 if token.kind.endswith("tag") else token.words
        if token.zone in ("article", "outside"):
            yield token.zone, token.kind, count, (
                token.zone == "article" if content is None else is_content
            )
        if token.zone != "furniture" or token.kind.endswith(("tag", "link")):
            yield "unmarked", token.kind, count, is_content


def fit_weights(
    pages: DataFrame,
    html: str = "html",
    content: str | None = None,
    max_pages: int = MAX_TRAINING_PAGES,
) -> Weights:
    """Fit a weight for each feature on a hash-based sample of up to roughly ``max_pages`` pages.

    The ``content`` column holds the ground-truth main text. If it is omitted or null, labels are derived from
    the page's article markup, if any. With no labelled pages, the weights fall back to the priors.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for page, label in (pair for batch in batches for pair in zip(*batch.columns)):
            for zone, kind, count, is_content in _extract_training_tokens(
                page.as_py(), label.as_py()
            ):
                counts[zone, kind, is_content] += count
        if counts:
            yield pa.record_batch(
                [*map(list, zip(*counts)), list(counts.values())],
                ["zone", "kind", "content", "n"],
            )

    label = F.lit(None) if content is None else column(content)
    labelled = pages.select(
        text_or_empty(html).alias("html"), label.cast("string").alias("content")
    )
    num_buckets = max(1, -(-pages.count() // max_pages))
    sample = labelled.filter(
        F.pmod(F.xxhash64("html"), F.lit(num_buckets)) == 0
    ).distinct()
    partial = sample.mapInArrow(
        count_features, "zone string, kind string, content boolean, n long"
    )
    totals = Counter(
        {
            tuple(row[:3]): row[3]
            for row in partial.groupBy("zone", "kind", "content").sum("n").collect()
        }
    )

    weights = {}
    for zone, odds in ZONE_ODDS.items():
        for kind, kind_prior in KIND_PRIORS.items():
            prior = odds * kind_prior / (odds * kind_prior + 1 - kind_prior)
            positives = totals[zone, kind, True]
            negatives = totals[zone, kind, False]
            content_prob = (positives + PRIOR_TOKENS * prior) / (
                positives + negatives + PRIOR_TOKENS
            )
            weights[zone, kind] = (
                TAG_COST * (content_prob - 1) if kind.endswith("tag") else content_prob
            )
    return weights


def find_best_region(scores: Sequence[float]) -> tuple[int, int]:
    """Return the range of the first maximum-sum subarray (Kadane's algorithm); empty if no score is positive."""
    best_sum = 0.0
    best_region = (0, 0)
    current_sum = 0.0
    start = 0
    for end, score in enumerate(scores, 1):
        current_sum += score
        if current_sum <= 0:
            current_sum, start = 0.0, end
        elif current_sum > best_sum:
            best_sum, best_region = current_sum, (start, end)
    return best_region


def extract_page_text(page: str, weights: Weights) -> str:
    """Return the whitespace-normalized text of the highest-scoring region, excluding boilerplate such as ads."""
    tokens = [
        token
        for token in tokenize_page(page)
        if token.zone != "furniture" or token.text == " "
    ]
    scores = [
        weights.get((zone, kind), 0.0) * (1 if kind.endswith("tag") else words)
        for _, words, kind, zone in tokens
    ]
    return " ".join(
        "".join(
            token.text for token in tokens[slice(*find_best_region(scores))]
        ).split()
    )


def extract_main_text(
    pages: DataFrame, weights: Weights, html: str = "html", output: str = "text"
) -> DataFrame:
    """Add the main text of each full page, with character references decoded and blocks joined by a single space.

    Rows are processed independently, in linear time and without a shuffle. Null, empty and boilerplate-only
    pages produce an empty string. If several regions tie for the highest score, the first is used.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(page, weights) for page in batch.to_pylist()],
            pa.string(),
        )

    return pages.withColumn(
        output, map_values(text_or_empty(html), lambda: extract_batch, "string")
    )
