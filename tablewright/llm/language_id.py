"""Language identification using one character n-gram model per language, with calibrated rejection thresholds."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.expressions import column
from tablewright.llm import arrays
from tablewright.llm.frames import (
    map_values,
    store_and_release,
    text_or_empty,
    unused_name,
)
from tablewright.llm.kneser_ney import (
    Model,
    cross_entropies,
    estimate_model,
    score_pruned_models,
    build_pruned_models,
    build_symbol_table,
    iter_ngram_batches,
)
from tablewright.llm.kneser_ney_tables import ModelTables, estimate_tables
from tablewright.plans.bounded import collect_bounded, create_local_df
from tablewright.plans.storage import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
MAX_NGRAMS = 4_000_000
NGRAMS_PER_FLUSH = 2_000_000
# One in this many training texts is held out for calibration, along with its duplicates.
CALIBRATION_STEP = 10
# A text of this many symbols is allowed twice the variance of a long one.
SHORT_TEXT_LENGTH = 200
PREDICTION_FIELDS = {
    "lang_pred": "string",
    "score": "double",
    "bits": "double",
    "n_symbols": "long",
    "rejected": "boolean",
}
PREDICTION_SCHEMA = ", ".join(map(" ".join, PREDICTION_FIELDS.items()))


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models, each with its median cross-entropy (``usual``) and the ``tolerance`` allowed above it.

    Models too large to broadcast are stored in ``tables``, and ``models`` then holds only pruned versions.
    """

    languages: list[str]
    models: list[Model]
    usual: np.ndarray
    tolerance: np.ndarray
    symbols: np.ndarray
    tables: ModelTables | None = None

    def transform(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Classify each full text independently, without a shuffle unless the models are in ``tables``. Adds:

        - ``lang_pred``: the language with the lowest cross-entropy, with ties broken alphabetically.
        - ``bits`` and ``n_symbols``: that cross-entropy per symbol, and the number of symbols.
        - ``score``: confidence in that language relative to the others, from 0 to 1.
        - ``rejected``: whether the cross-entropy exceeds that language's calibrated threshold.

        A text that is null or has no letters is ``und``, scores 0 and is rejected. If no language was
        fitted, every other text is ``und`` too, but not rejected.
        """
        prediction_col = unused_name(docs, "_verdict")
        predicted = (
            self._judge_in_place if self.tables is None else self._judge_by_join
        )(docs, text, prediction_col)
        return predicted.withColumns(
            {name: F.col(prediction_col)[name] for name in PREDICTION_FIELDS}
        ).drop(prediction_col)

    def _judge_in_place(self, docs: DataFrame, text: str, output: str) -> DataFrame:
        broadcast_models = docs.sparkSession.sparkContext.broadcast(
            (self.models, self.symbols)
        )
        calibration = self.languages, self.usual, self.tolerance

        def predict(texts: pa.Array) -> pa.Array:
            models, symbols = broadcast_models.value
            return _predict_languages(
                *cross_entropies(models, texts, symbols), *calibration
            )

        return docs.withColumn(
            output, map_values(text_or_empty(text), lambda: predict, PREDICTION_SCHEMA)
        )

    def _judge_by_join(self, docs: DataFrame, text: str, output: str) -> DataFrame:
        n_languages = len(self.languages)
        calibration = (self.languages, self.usual, self.tolerance)

        @F.arrow_udf(PREDICTION_SCHEMA)
        def predict(bits: pa.Array, n_symbols: pa.Array) -> pa.Array:
            lengths = n_symbols.to_numpy()
            entropies = (
                bits.flatten().to_numpy().reshape(-1, n_languages)
                / np.maximum(lengths, 1)[:, None]
            )
            return _predict_languages(entropies, lengths, *calibration)

        join_key = unused_name(docs, "_digest")
        digest = F.unhex(F.sha2(text_or_empty(text), 256))
        totals = self._total_bits(
            docs.select(
                digest.alias("digest"), text_or_empty(text).alias("text")
            ).distinct()
        )
        predictions = store_and_release(
            totals.select("digest", predict("bits", "n_symbols")).toDF(join_key, output)
        )
        return docs.join(predictions, digest == F.col(join_key), "left").drop(join_key)

    def _total_bits(self, texts: DataFrame) -> DataFrame:
        """Compute ``n_symbols`` and per-model ``bits`` for each ``digest``. Pruned n-grams are scored with a join."""
        broadcast_models = texts.sparkSession.sparkContext.broadcast(
            (self.models, self.symbols)
        )
        n_languages = len(self.languages)

        def score_batch(batch: pa.Array) -> pa.Array:
            models, symbols = broadcast_models.value
            bits, lengths, missing_grams = score_pruned_models(models, batch, symbols)
            partial_bits = pa.ListArray.from_arrays(
                np.arange(len(batch) + 1) * n_languages, bits.ravel()
            )
            return pa.StructArray.from_arrays(
                [partial_bits, pa.array(lengths), missing_grams],
                ["listed", "n_symbols", "others"],
            )

        score_expr = map_values(
            F.col("text"),
            lambda: score_batch,
            "listed array<double>, n_symbols long, others array<long>",
        )
        partial_scores = store_and_release(
            texts.select("digest", score_expr.alias("part")).select("digest", "part.*")
        )
        missing_grams = partial_scores.select(
            "digest", F.explode("others").alias("gram")
        )
        # Materializing makes this side a plain shuffle, so Spark can split skewed n-gram partitions on the other side.
        probabilities = store_and_release(self.tables.probabilities(missing_grams))
        bit_sums = F.array(
            *(
                F.sum(-F.log2(F.col("probabilities")[model]))
                for model in range(n_languages)
            )
        )
        joined = (
            missing_grams.join(probabilities.hint("merge"), "gram")
            .groupBy("digest")
            .agg(bit_sums.alias("joined"))
        )
        bits = F.coalesce(
            F.zip_with("listed", "joined", lambda left, right: left + right),
            F.col("listed"),
        )
        return partial_scores.join(joined.hint("merge"), "digest", "left").select(
            "digest", "n_symbols", bits.alias("bits")
        )


def _predict_languages(
    entropies: np.ndarray, lengths: np.ndarray, languages: list[str], medians, tolerance
) -> pa.Array:
    best = np.full(len(lengths), len(languages))
    rejected = lengths == 0
    score = np.zeros(len(lengths))
    bits = np.full(len(lengths), np.nan)
    if languages:
        nonempty = np.flatnonzero(lengths)
        best[nonempty], bits[nonempty] = entropies[nonempty].argmin(axis=1), entropies[
            nonempty
        ].min(axis=1)
        # Adjacent symbols are strongly correlated, so scale the evidence by the square root of the length.
        score[nonempty] = 1 / np.exp2(
            (bits[nonempty, None] - entropies[nonempty])
            * np.sqrt(lengths[nonempty, None])
        ).sum(axis=1)
        threshold = medians[best[nonempty]] + tolerance[best[nonempty]] * np.sqrt(
            1 + SHORT_TEXT_LENGTH / lengths[nonempty]
        )
        rejected[nonempty] = bits[nonempty] > threshold
    labels = pa.array([*languages, UNDETERMINED]).take(best)
    fields = [
        labels,
        pa.array(score),
        pa.array(bits, from_pandas=True),
        pa.array(lengths),
        pa.array(rejected),
    ]
    return pa.StructArray.from_arrays(fields, list(PREDICTION_FIELDS))


def fit_language_identifier(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    false_rejection_rate: float = 0.001,
    min_tolerance: float = 1.0,
    max_grams: int = MAX_NGRAMS,
) -> LanguageIdentifier:
    """Fit on all labelled rows. Duplicate rows count each time; texts without letters contribute nothing.

    N-grams are counted on the cluster, and the models retain all of them. ``max_grams`` limits how many are
    broadcast and affects only the query plan: larger models are estimated as Spark tables, and all but
    their most frequent n-grams are scored with a join.

    Each language's tolerance is calibrated to ``false_rejection_rate`` on its held-out texts, with a floor of
    ``min_tolerance`` bits per symbol. A language without held-out texts has no rejection threshold.
    """
    symbols = build_symbol_table()
    is_holdout = F.pmod(F.xxhash64(text_or_empty(text)), F.lit(CALIBRATION_STEP)) == 0
    labelled = docs.where(column(label).isNotNull()).select(
        column(label).cast("string"), text_or_empty(text), is_holdout
    )
    labelled = labelled.toDF("lang", "text", "calibrates")
    counts = materialize(_count_ngrams(labelled, symbols))
    model_sizes = dict(
        collect_bounded(counts.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    languages = sorted(model_sizes)
    local_counts = (
        counts.toArrow().sort_by("gram")
        if sum(model_sizes.values()) <= max_grams
        else None
    )

    def fit_uncalibrated(count_col: str) -> LanguageIdentifier:
        if local_counts is None:
            nonzero_counts = counts.select(
                "lang", "gram", F.col(count_col).alias("n")
            ).where("n > 0")
            models, tables = _fit_table_backed_models(
                nonzero_counts, languages, max_grams
            )
        else:
            by_language = (
                local_counts.filter(
                    (pc.field("lang") == lang) & (pc.field(count_col) > 0)
                )
                for lang in languages
            )
            models = [
                estimate_model(
                    table["gram"].to_numpy().view(np.uint64),
                    table[count_col].to_numpy(),
                )
                for table in by_language
            ]
            tables = None
        default_calibration = np.zeros(len(languages)), np.full(
            len(languages), math.inf
        )
        return LanguageIdentifier(
            languages, models, *default_calibration, symbols, tables
        )

    calibration = _calibrate(
        fit_uncalibrated("without_calibration").transform(labelled.where("calibrates")),
        false_rejection_rate,
    )
    medians, tolerance = (
        np.array([calibration.get(lang, (0.0, math.inf)) for lang in languages])
        .reshape(-1, 2)
        .T
    )
    return replace(
        fit_uncalibrated("n"),
        usual=medians,
        tolerance=np.maximum(tolerance, min_tolerance),
    )


def _count_ngrams(labelled: DataFrame, symbols: np.ndarray) -> DataFrame:
    """Count each ``gram`` per ``lang``, in total (``n``) and excluding held-out texts (``without_calibration``)."""
    broadcast_symbols = labelled.sparkSession.sparkContext.broadcast(symbols)
    keys = ["lang", "calibrates", "gram"]

    def count_chunk(chunk: pa.RecordBatch) -> Iterator[pa.Table]:
        groups = (
            pa.table(chunk)
            .group_by(keys[:2], use_threads=False)
            .aggregate([("text", "list")])
        )
        for lang, is_holdout, texts in zip(
            *groups.select([*keys[:2], "text_list"]).columns
        ):
            for grams, _ in iter_ngram_batches(texts.values, broadcast_symbols.value):
                grams, counts = arrays.count_values(grams.view(np.int64))
                labels = pa.repeat(lang, len(grams)), pa.repeat(is_holdout, len(grams))
                yield pa.table([*labels, grams, counts], [*keys, "n"])

    def merge_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        sums = (
            pa.concat_tables(tables)
            .group_by(keys, use_threads=False)
            .aggregate([("n", "sum")])
        )
        return sums.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches()

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for chunk in (
            batch[part]
            for batch in batches
            for part in arrays.slice_by_bytes(batch["text"])
        ):
            pending.extend(count_chunk(chunk))
            if sum(map(len, pending)) > NGRAMS_PER_FLUSH:
                yield from merge_counts(pending)
                pending = []
        if pending:
            yield from merge_counts(pending)

    partial_counts = labelled.mapInArrow(
        count_partition, "lang string, calibrates boolean, gram long, n long"
    )
    train_count = F.sum(F.when(F.col("calibrates"), 0).otherwise(F.col("n")))
    return partial_counts.groupBy("lang", "gram").agg(
        F.sum("n").alias("n"), train_count.alias("without_calibration")
    )


def _fit_table_backed_models(
    counts: DataFrame, languages: list[str], max_grams: int
) -> tuple[list[Model], ModelTables]:
    """Return pruned models with at most ``max_grams`` probabilities in total, and the tables for the full models."""
    model_ids = create_local_df(
        counts.sparkSession, enumerate(languages), "model int, lang string"
    )
    tables = estimate_tables(
        counts.join(F.broadcast(model_ids), "lang"), len(languages)
    )
    frequent = store_and_release(
        tables.probabilities(
            _select_frequent_ngrams(counts, max_grams // len(languages))
        )
    ).toArrow()
    probabilities = (
        pc.list_flatten(frequent["probabilities"])
        .to_numpy()
        .reshape(-1, len(languages))
    )
    return (
        build_pruned_models(frequent["gram"].to_numpy().view(np.uint64), probabilities),
        tables,
    )


def _select_frequent_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Select the most frequent n-grams across languages, taking as many whole frequency bands as fit in ``limit``."""
    # Subdivide each band by hash so the many singleton n-grams need not all be kept or dropped together.
    band = F.floor(4 * F.log2(F.sum("n"))) * 8 + F.pmod(F.xxhash64("gram"), F.lit(8))
    banded = store_and_release(counts.groupBy("gram").agg(band.alias("band")))
    bands, sizes = (
        np.array(sorted(banded.groupBy("band").count().collect(), reverse=True), int)
        .reshape(-1, 2)
        .T
    )
    return banded.where(
        F.col("band") > int(bands[np.cumsum(sizes) > limit].max(initial=-1))
    )


def _calibrate(
    predictions: DataFrame, false_rejection_rate: float
) -> dict[str, tuple[float, float]]:
    """Return each language's median cross-entropy on correctly classified texts, and an upper quantile of the excess."""
    materialized = materialize(
        predictions.select("lang", "lang_pred", "bits", "n_symbols")
    )
    correct = materialized.where("lang = lang_pred AND n_symbols > 0")
    medians = correct.groupBy("lang").agg(
        F.percentile_approx("bits", 0.5).alias("usual")
    )
    excess = (F.col("bits") - F.col("usual")) / F.sqrt(
        1 + SHORT_TEXT_LENGTH / F.col("n_symbols")
    )
    per_language = correct.join(F.broadcast(medians), "lang").groupBy("lang", "usual")
    rows = per_language.agg(
        F.percentile_approx(excess, 1 - false_rejection_rate)
    ).collect()
    return {language: (median, tolerance) for language, median, tolerance in rows}
