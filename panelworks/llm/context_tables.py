"""Code lengths for prediction by partial matching (PPM), with context trees stored as DataFrames.

With an empty tree, a byte costs 8 bits. Each preceding context found in the tree adds its escape cost,
and each n-gram that the byte completes replaces the accumulated cost with the cost of a hit. Neither
term depends on longer contexts, so the tree traversal reduces to a join and a sum.

A byte string is packed into one integer: a leading sentinel bit followed by the bytes.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelworks.operators.joins import skew_aware_join
from panelworks.workspace import materialize, save

ALPHABET_SIZE = 256


def explode_suffixes(df: DataFrame, order: int) -> DataFrame:
    """Return one row per non-empty ``suffix`` of ``ngram``, which has up to ``order`` bytes before its last byte."""
    sentinels = F.array(
        *(F.lit(1 << 8 * size).cast("bigint") for size in range(1, order + 2))
    )
    exploded = df.withColumn("mark", F.explode(sentinels)).filter("mark <= ngram")
    return exploded.withColumn("suffix", F.expr("mark + ngram % mark")).drop("mark")


def compute_cost_terms(counts: DataFrame) -> DataFrame:
    """Compute ``bits`` per ``key`` (an n-gram or a negated context) from the count ``n`` per ``lang`` and ``ngram``.

    The terms are decimals, so their sums don't depend on row order.
    """
    # Window partitions are bounded: at most 256 distinct bytes can follow a context.
    context_window = Window.partitionBy("lang", "context")
    sentinel = F.expr("shiftleft(1L, length(bin(ngram)) - 9)")
    tree = counts.withColumns(
        {
            "context": F.shiftright("ngram", 8),
            "parent": sentinel + F.col("ngram") % sentinel,
        }
    )
    with save(
        tree.withColumn("mass", F.sum(F.col("n") + 1).over(context_window))
    ) as nodes:
        parents = nodes.frame.selectExpr(
            "lang", "ngram AS parent", "n AS parent_n", "mass AS parent_mass"
        )
        joined = skew_aware_join(nodes.frame, parents, ["lang", "parent"]).fillna(
            {"parent_n": 1, "parent_mass": ALPHABET_SIZE}
        )
        mass_after_exclusion = F.greatest(
            F.col("parent_mass") - F.sum("parent_n").over(context_window), F.lit(1)
        )
        escape_cost = F.log2(
            F.col("mass") / F.count("*").over(context_window)
        ) + F.log2(mass_after_exclusion / F.col("parent_mass"))
        hit_cost_sql = "log2(mass / n) - log2(parent_mass / parent_n) - escaping"
        terms = joined.withColumn("escaping", escape_cost).selectExpr(
            "lang",
            f"stack(2, ngram, {hit_cost_sql}, -context, escaping) AS (key, bits)",
        )
        return materialize(
            terms.groupBy("key", "lang").agg(
                F.min("bits").cast("decimal(18, 14)").alias("bits")
            )
        )


def compute_ngram_costs(ngrams: DataFrame, terms: DataFrame, order: int) -> DataFrame:
    """Compute the cost in ``bits`` of each n-gram's last byte, per ``lang``. ``ngrams`` must be distinct."""
    keys = F.explode(F.array("suffix", -F.shiftright("suffix", 8))).alias("key")
    matched_terms = skew_aware_join(
        explode_suffixes(ngrams, order).select("ngram", keys), terms, "key", "inner"
    )
    return matched_terms.groupBy("ngram", "lang").agg((F.sum("bits") + 8).alias("bits"))
