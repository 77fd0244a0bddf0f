"""Exact token statistics for every context limit from one histogram of encoded lengths.

Texts are encoded once and aggregated by length; the histogram has at most as many
rows as the longest text has tokens, however many texts there are.  Sums over it from
the longest length down give, for each limit, how many texts reach it and how many
tokens remain when longer texts are cut to it.  Quantiles are read from the same table.

Null and empty texts have length 0.  An empty table gives an empty histogram.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from geotables.llm.tokens import load_encoding


def token_count(text: str | Column, vocabulary: str) -> Column:
    """Number of tokens of a text column under the rank file ``vocabulary``."""

    @F.arrow_udf("int")
    def counts(texts: pa.Array) -> pa.Array:
        encode = load_encoding(vocabulary).encode_ordinary
        return pa.array([len(encode(t.as_py() or "")) for t in texts], pa.int32())

    return counts(text)


def length_histogram(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """One row per encoded length, with suffix sums.

    ``n_tokens``, ``n_docs`` of that length, ``docs_up_to`` and ``docs_from`` (as long or
    shorter, as long or longer), ``tokens_from`` (all tokens of the latter) and
    ``tokens_cut``: all tokens of the table when every text is cut to this length.
    """
    sizes = docs.select(token_count(text, vocabulary).alias("n_tokens"))
    histogram = sizes.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))
    # The window sees one row per distinct length, never one per text.
    longer = Window.orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    all_rows = Window.partitionBy(F.lit(0))
    tokens = F.col("n_tokens") * F.col("n_docs")
    return (
        histogram.withColumns({
            "docs_from": F.sum("n_docs").over(longer),
            "tokens_from": F.sum(tokens).over(longer),
            "_docs": F.sum("n_docs").over(all_rows),
            "_tokens": F.sum(tokens).over(all_rows),
        })
        .withColumn("docs_up_to", F.col("_docs") - F.col("docs_from") + F.col("n_docs"))
        .withColumn("tokens_cut", F.col("_tokens") - F.col("tokens_from") + F.col("n_tokens") * F.col("docs_from"))
        .select("n_tokens", "n_docs", "docs_up_to", "docs_from", "tokens_from", "tokens_cut")
    )


def tokens_within(histogram: DataFrame, limit: int) -> DataFrame:
    """One row for a context limit: ``n_docs`` longer than it and ``tokens`` left after cutting to it."""
    n = F.col("n_docs")
    return histogram.agg(
        F.coalesce(F.sum(F.when(F.col("n_tokens") > limit, n)), F.lit(0)).alias("n_docs"),
        F.coalesce(F.sum(F.least("n_tokens", F.lit(limit)) * n), F.lit(0)).alias("tokens"),
    )


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """One row: the smallest length that at least ``share`` of the texts do not exceed (null without texts)."""
    total = histogram.agg(F.sum("n_docs").alias("_total"))
    reached = F.col("docs_up_to") >= F.col("_total") * share
    return histogram.join(F.broadcast(total)).agg(F.min(F.when(reached, F.col("n_tokens"))).alias("n_tokens"))
