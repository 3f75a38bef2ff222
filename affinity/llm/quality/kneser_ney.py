"""Interpolated modified Kneser-Ney model (Chen and Goodman, 1999), stored as DataFrames and queried with joins.

Symbols are UTF-8 bytes, so the model needs no tokenizer and supports any writing system. Each n-gram's bytes are
packed into a bigint: a right shift drops the last symbol and a bit mask drops the first.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    least,
    lit,
    log10,
    sequence,
    shiftright,
    when,
)

from affinity.plans.joins import skew_join
from affinity.plans.staging import stage

NUM_SYMBOLS = 256
MAX_ORDER = 7

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)
"""Discounts for n-gram counts of 1, 2 and 3 or more, used when the data is too sparse to estimate them."""


@dataclass(frozen=True)
class KneserNey:
    """A Kneser-Ney model whose ``counts`` holds ``(n, suffix, count, discount)`` for every ``n`` up to ``order``.

    At the highest order, ``count`` is the n-gram's frequency. At lower orders it is the continuation count: the
    number of distinct symbols that precede the n-gram.
    """

    order: int
    counts: DataFrame

    @classmethod
    def estimate(cls, ngrams: DataFrame, order: int) -> "KneserNey":
        """Fit the model to the training text's distinct highest-order n-grams, given as ``(gram, count)`` rows."""
        extensions = (
            _explode_suffixes(ngrams, order)
            .filter(col("n") > 1)
            .select("n", "suffix")
            .distinct()
        )
        lower_n = col("n") - 1
        continuations = extensions.groupBy(
            lower_n.alias("n"), _ngram_suffix(col("suffix"), lower_n).alias("suffix")
        ).count()
        counts = stage(continuations.union(ngrams.select(lit(order), "gram", "count")))

        counts_of_counts = (
            counts.filter(col("count") <= 4).groupBy("n", "count").agg(F.count("*"))
        )
        histogram = {
            (n, count): frequency for n, count, frequency in counts_of_counts.collect()
        }
        discounts = [
            estimate_discounts(
                *(histogram.get((n, count), 0) for count in (1, 2, 3, 4))
            )
            for n in range(1, order + 1)
        ]
        discount = lit([list(row) for row in discounts])[col("n") - 1][
            least("count", lit(3)) - 1
        ]
        return cls(order, counts.withColumn("discount", discount))

    def log10_probabilities(self, ngrams: DataFrame) -> DataFrame:
        """Return ``(gram, log10p)`` for each distinct highest-order ``gram``, scoring its last symbol given the rest.

        Each suffix of an n-gram is joined to its count and its context totals. An unseen context backs off to the
        next lower order, ending at a uniform distribution over the symbols.
        """
        context = shiftright("suffix", 8).alias("context")
        totals = self.counts.groupBy("n", context).agg(
            F.sum("count").alias("total"), F.sum("discount").alias("freed")
        )
        suffixes = _explode_suffixes(ngrams, self.order)
        suffix_counts = skew_join(suffixes, self.counts, ["n", "suffix"], "left")
        suffix_counts = suffix_counts.select(
            "gram", "n", context, (col("count") - col("discount")).alias("kept")
        )
        terms = skew_join(suffix_counts, totals, ["n", "context"], "left")

        def normalize_mass(mass_col: str, n: int, default: float) -> Column:
            return coalesce(
                F.max(when(col("n") == n, col(mass_col) / col("total"))), lit(default)
            )

        probability = lit(1 / NUM_SYMBOLS)
        for n in range(1, self.order + 1):
            probability = (
                normalize_mass("kept", n, 0.0)
                + normalize_mass("freed", n, 1.0) * probability
            )
        return terms.groupBy("gram").agg(log10(probability).alias("log10p"))


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate the discounts for counts of 1, 2 and 3 or more from the number of n-grams with counts 1 to 4."""
    histogram = (n1, n2, n3, n4)
    if not all(histogram):
        return FALLBACK_DISCOUNTS
    scale = n1 / (n1 + 2 * n2)
    estimates = tuple(
        count - (count + 1) * scale * histogram[count] / histogram[count - 1]
        for count in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _explode_suffixes(ngrams: DataFrame, order: int) -> DataFrame:
    """Explode each n-gram into ``(gram, n, suffix)`` rows, one per suffix length ``n`` from 1 to ``order``."""
    exploded = ngrams.select("gram", explode(sequence(lit(1), lit(order))).alias("n"))
    return exploded.withColumn("suffix", _ngram_suffix(col("gram"), col("n")))


def _ngram_suffix(ngram: Column, n: Column) -> Column:
    masks = array(
        *(
            lit(NUM_SYMBOLS**length - 1).cast("bigint")
            for length in range(MAX_ORDER + 1)
        )
    )
    return ngram.bitwiseAND(masks[n])
