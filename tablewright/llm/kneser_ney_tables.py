"""The ``kneser_ney`` models as Spark tables, for n-gram counts that do not fit on one machine.

Models are numbered from 0. Adjacent orders are joined on distinct n-grams that differ by one symbol, so
the number of rows per join key is bounded by the alphabet size.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.frames import store_and_release
from tablewright.llm.kneser_ney import ORDER, SYMBOL_BITS, estimate_discount


class ModelTables(NamedTuple):
    """Discounted n-gram counts and per-context count and discount totals for every order, as maps keyed by model."""

    n_models: int
    grams: DataFrame
    contexts: DataFrame

    def probabilities(self, ngrams: DataFrame, order: int = ORDER) -> DataFrame:
        """Return each distinct ``gram`` with the ``probabilities`` of its last symbol, one per model."""

        def interpolate(lower_prob: Column, model: Column) -> Column:
            discounted = F.try_element_at("kept", model)
            context = F.try_element_at("sums", model)
            return F.coalesce(
                (
                    F.coalesce(discounted, F.lit(0.0))
                    + context["passed_down"] * lower_prob
                )
                / context["total"],
                lower_prob,
            )

        distinct_ngrams = ngrams.select("gram").distinct()
        if order == 1:
            lower_probs = distinct_ngrams.withColumn(
                "lower", F.array_repeat(F.lit(1 / (1 << SYMBOL_BITS)), self.n_models)
            )
        else:
            suffix_probs = self.probabilities(
                distinct_ngrams.select(_ngram_suffix(order - 1).alias("gram")),
                order - 1,
            )
            lower_probs = distinct_ngrams.withColumn("ending", _ngram_suffix(order - 1))
            lower_probs = lower_probs.join(
                suffix_probs.toDF("ending", "lower").hint("merge"), "ending"
            )
        joined = lower_probs.withColumn("context", _ngram_context())
        for table, join_key in (self.contexts, "context"), (self.grams, "gram"):
            joined = joined.join(
                table.filter(F.col("order") == order).drop("order").hint("merge"),
                join_key,
                "left",
            )
        return joined.select(
            "gram", F.transform("lower", interpolate).alias("probabilities")
        )


def _ngram_suffix(n_symbols: int) -> Column:
    return F.col("gram").bitwiseAND((1 << SYMBOL_BITS * n_symbols) - 1)


def _ngram_context() -> Column:
    return F.shiftrightunsigned("gram", SYMBOL_BITS)


def estimate_tables(counts: DataFrame, n_models: int) -> ModelTables:
    """Estimate the model tables from the count ``n`` of each ``model`` and highest-order ``gram``."""

    def collect_by_model(value: Column) -> Column:
        return F.map_from_entries(F.collect_list(F.struct("model", value)))

    counts_by_order = []
    for order in range(ORDER, 0, -1):
        counts_by_order.append(
            counts.select(F.lit(order).alias("order"), "model", "gram", "n")
        )
        counts = counts.groupBy("model", _ngram_suffix(order - 1).alias("gram")).agg(
            F.count("*").alias("n")
        )
    counts = store_and_release(reduce(DataFrame.union, counts_by_order))

    discount = estimate_discount(
        F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    )
    discounts = counts.groupBy("order", "model").agg(discount.alias("discount"))
    counts = counts.join(F.broadcast(discounts), ["order", "model"])
    ngrams = counts.groupBy("order", "gram").agg(
        collect_by_model(F.col("n") - F.col("discount")).alias("kept")
    )
    sums = F.struct(
        F.sum("n").alias("total"),
        (F.max("discount") * F.count("*")).alias("passed_down"),
    )
    contexts = counts.groupBy("order", "model", _ngram_context().alias("context")).agg(
        sums.alias("sums")
    )
    contexts = contexts.groupBy("order", "context").agg(
        collect_by_model(F.col("sums")).alias("sums")
    )
    return ModelTables(n_models, store_and_release(ngrams), store_and_release(contexts))
