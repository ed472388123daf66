"""PII detection and masking with weak supervision, using only built-in Spark functions.

Regular expressions generate candidate spans and the labelers in ``pii_labelers`` vote on them. From the votes
across the corpus, ``label_model`` estimates each labeler's reliability and trains the final classifier.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import bind, column
from tablewright.llm import label_model
from tablewright.llm.frames import text_or_empty
from tablewright.llm.pii_labelers import (
    PII_KINDS,
    KINDS_WITHOUT_DIGITS,
    LABELERS,
    SPAN_FEATURES,
    TRUSTED_LABELERS,
    Candidate,
)
from tablewright.plans.bounded import collect_bounded
from tablewright.reporting import report

CONTEXT_CHARS = 40
# Shorter digit sequences are too common to treat as card number candidates.
MIN_CARD_DIGITS = 13


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic classifier with ``weights`` for labeler votes followed by span features, and one intercept per PII kind."""

    reliabilities: dict[str, float]
    weights: list[float]
    intercepts: list[float]

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate from ``find_candidate_spans`` is PII."""
        terms = F.zip_with(
            candidate["features"],
            F.lit(self.weights),
            lambda value, weight: value * weight,
        )
        log_odds = F.aggregate(
            terms,
            F.lit(self.intercepts)[candidate["rank"]],
            lambda acc, term: acc + term,
        )
        return 1 / (1 + F.exp(-log_odds))

    def spans(self, text: Column) -> Column:
        """Return the PII spans in the text, as described in ``find_personal_data``."""

        def add_probability(candidate: Column) -> Column:
            return candidate.withField("probability", self.probability(candidate))

        def drop_nested_spans(spans: Column) -> Column:
            def should_keep(max_ends: Column, span: Column, i: Column) -> Column:
                return span["base"] | (
                    span["end"] > F.coalesce(F.get(max_ends, i - 1), F.lit(0))
                )

            running_max_ends = _prefix_scan(spans["end"], F.greatest)
            return bind(
                running_max_ends,
                lambda max_ends: F.filter(
                    spans, lambda span, i: should_keep(max_ends, span, i)
                ),
            )

        scored = F.transform(find_candidate_spans(text), add_probability)
        accepted = F.filter(
            scored, lambda span: span["base"] | (span["probability"] > 0.5)
        )
        widest_first = _sort_array_by(
            accepted,
            lambda span: (span["start"], -span["end"], ~span["base"], span["rank"]),
        )
        ordered = _sort_array_by(
            bind(widest_first, drop_nested_spans),
            lambda span: (span["start"], span["rank"]),
        )
        return F.transform(
            ordered, lambda span: span.dropFields("rank", "features", "digest")
        )


def _sort_array_by(
    items: Column, key: Callable[[Column], tuple[Column, ...]]
) -> Column:
    return F.sort_array(
        F.transform(items, lambda item: F.struct(*key(item), item.alias("item")))
    )["item"]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima over an array of non-negative integers, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    return bind(
        values,
        lambda items: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(items) + 1))), items, scan_step
        ),
    )


def _build_candidates(kind: str, values: Column, gaps: Column) -> Column:
    """Build candidate structs for one kind's matches, deriving offsets from the lengths of the surrounding ``gaps``."""

    def build_span(ends: Column, value: Column, i: Column) -> Column:
        context = F.right(gaps[i], F.lit(CONTEXT_CHARS)), F.left(
            gaps[i + 1], F.lit(CONTEXT_CHARS)
        )
        candidate = Candidate(kind, value, *context)
        fields = {
            "kind": F.lit(kind),
            "start": ends[0][i] - F.length(value),
            "end": ends[0][i],
            "byte_start": ends[1][i] - F.octet_length(value),
            "byte_end": ends[1][i],
            "base": candidate.is_base(),
            "rank": F.lit(list(PII_KINDS).index(kind)),
            "features": F.concat(candidate.votes(), candidate.traits()),
            "digest": F.xxhash64(value),
        }
        span = F.struct(*(field.alias(name) for name, field in fields.items()))
        return (
            F.when(F.length(candidate.digits) >= MIN_CARD_DIGITS, span)
            if kind == "card"
            else span
        )

    def compute_end_offsets(length_fn: Callable[[Column], Column]) -> Column:
        return _prefix_scan(
            F.transform(values, lambda value, i: length_fn(gaps[i]) + length_fn(value)),
            operator.add,
        )

    end_offsets = F.array(
        compute_end_offsets(F.length), compute_end_offsets(F.octet_length)
    )
    return bind(
        end_offsets,
        lambda ends: F.transform(values, lambda value, i: build_span(ends, value, i)),
    )


def find_candidate_spans(text: Column) -> Column:
    """Return every match of each PII pattern, with its offsets, ``base`` flag, labeler votes, span features and digest."""

    def find_matches(kind: str, has_digit: Column) -> Column:
        def to_candidates(values: Column) -> Column:
            return F.when(
                F.size(values) > 0,
                bind(F.split(text, pattern), partial(_build_candidates, kind, values)),
            )

        pattern = PII_KINDS[kind].pattern
        may_match = (
            text.contains("@")
            if kind == "email"
            else has_digit | (kind in KINDS_WITHOUT_DIGITS)
        )
        return F.when(
            may_match,
            bind(F.regexp_extract_all(text, F.lit(pattern), 0), to_candidates),
        )

    by_kind = bind(
        text.rlike("[0-9]"),
        lambda has_digit: F.array(
            *(find_matches(kind, has_digit) for kind in PII_KINDS)
        ),
    )
    return F.array_compact(F.flatten(F.array_compact(by_kind)))


def fit_span_classifier(docs: DataFrame, text: str = "text") -> SpanClassifier:
    """Fit on the candidates in all texts. Only the count of each pattern of votes and span features is collected.

    Values are deduplicated within each pattern, since duplicates add no new evidence.
    """
    # With plain ``inline``, Spark adds a filter on the array size, which would search the text a second time.
    candidates = docs.select(
        F.inline_outer(find_candidate_spans(text_or_empty(text)))
    ).filter("rank IS NOT NULL")
    distinct = candidates.select("features", "rank", "digest").distinct()
    n_features = len(LABELERS) + len(SPAN_FEATURES)
    patterns = sorted(
        collect_bounded(
            distinct.groupBy("features", "rank").count(),
            len(PII_KINDS) << n_features,
            "patterns",
        )
    )
    matrix = np.array(
        [[*features, rank, count] for features, rank, count in patterns], int
    ).reshape(-1, n_features + 2)
    features = np.column_stack(
        [matrix[:, :n_features], np.eye(len(PII_KINDS))[matrix[:, n_features]]]
    )
    counts = matrix[:, -1]

    votes = matrix[:, : len(LABELERS)]
    reliabilities, soft_labels = label_model.estimate_reliabilities(
        votes, counts, np.isin(LABELERS, TRUSTED_LABELERS)
    )
    group_sizes = len(LABELERS), len(SPAN_FEATURES), len(PII_KINDS)
    priors = np.repeat(
        [label_model.PRIOR_RELIABILITY, 0.5, label_model.BASE_RATE], group_sizes
    )
    coefficients = label_model.fit_soft_logistic(
        features, soft_labels, counts, label_model.logit(priors)
    ).tolist()
    reliability_by_labeler = report(
        "labeler reliabilities", **dict(zip(LABELERS, reliabilities.tolist()))
    )
    return SpanClassifier(
        reliability_by_labeler, coefficients[:n_features], coefficients[n_features:]
    )


def find_personal_data(
    docs: DataFrame,
    text: str = "text",
    output: str = "spans",
    classifier: SpanClassifier | None = None,
) -> DataFrame:
    """Add a column of the PII spans in each full text, sorted by start offset and then in ``PII_KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, the UTF-8 offsets ``byte_start``
    and ``byte_end``, a ``probability``, and a ``base`` flag, set for email addresses and for IP addresses, card
    numbers and phone numbers that pass validation. Base spans are always kept. Others are kept if the classifier
    (fitted on these documents by default) accepts them and they are not nested in another span.

    Rows are scored independently, so no text is shuffled and ids are ignored. A null or empty text has no
    spans, and duplicate rows do not affect the fit.
    """
    return docs.withColumn(
        output,
        (classifier or fit_span_classifier(docs, text)).spans(text_or_empty(text)),
    )


def mask_personal_data(
    docs: DataFrame, text: str = "text", classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace each ``find_personal_data`` span with its kind, such as ``[EMAIL]``. Texts without PII are unchanged."""
    text_bytes = text_or_empty(text).cast("binary")

    def slice_text(start: Column, end: Column) -> Column:
        return text_bytes.substr(start + 1, end - start).cast("string")

    def replace_spans(spans: Column, ends: Column) -> Column:
        # With the end offsets sorted independently, unmasked text runs exactly from one end to the next start.
        def build_segment(span: Column, i: Column) -> Column:
            segment = F.concat(
                slice_text(ends[i], span["byte_start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(ends[i] <= span["byte_start"], segment)

        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""),
            slice_text(F.element_at(ends, -1), F.length(text_bytes)),
        )

    def mask_text(spans: Column) -> Column:
        ends = F.array_prepend(F.sort_array(spans["byte_end"]), 0)
        return F.when(
            F.size(spans) > 0, bind(ends, partial(replace_spans, spans))
        ).otherwise(column(text))

    return docs.withColumn(
        text,
        bind(
            (classifier or fit_span_classifier(docs, text)).spans(text_or_empty(text)),
            mask_text,
        ),
    )
