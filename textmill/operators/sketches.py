"""Approximate answers with stated error bounds: distinct count, heavy hitters, quantiles.

* Distinct tokens: Spark's HyperLogLog++ (``approx_count_distinct``).
* Heavy hitters: Spark's frequent-items sketch (``approx_top_k``), whose error
  is at most 3.5 T over the number of its counters.
* Quantiles: Greenwald-Khanna (``percentile_approx``), rank error at most
  N/accuracy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textmill.functions.text import token


def approx_distinct_tokens(lines: DataFrame, error: float = 0.005) -> DataFrame:
    """(n_words): the estimated number of distinct tokens, with a relative standard error of ``error``."""
    return lines.select(token("line").alias("word")).agg(F.approx_count_distinct("word", error).alias("n_words"))


def heavy_hitters(lines: DataFrame, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """(word, n_est): every word with n >= phi*T, none with n < (phi-eps)*T, in one pass.

    Estimates lie within eps*T of n. With 7/eps counters behind it they are
    within half of that, so a threshold half way between the bounds keeps both.
    """
    most, tracked = math.ceil(1 / (phi - eps)), math.ceil(7 / eps * 0.75)
    top = F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top")
    found = lines.select(token("line").alias("word")).agg(top, F.count("word").alias("tokens"))
    words = found.select("tokens", F.inline("top").alias("word", "n_est"))
    return words.where(F.col("n_est") >= F.lit(phi - eps / 2) * F.col("tokens")).select("word", "n_est")


def value_quantiles(values: DataFrame, steps: int = 100, accuracy: int = 100_000) -> DataFrame:
    """(q, value) for q = 1/steps .. (steps-1)/steps, rank error at most N/accuracy."""
    qs = [k / steps for k in range(1, steps)]
    cuts = values.agg(F.percentile_approx("value", qs, accuracy).alias("cuts"))
    return cuts.select(F.posexplode("cuts").alias("i", "value")).select(
        ((F.col("i") + 1) / F.lit(float(steps))).cast("double").alias("q"), F.col("value").cast("int").alias("value")
    )
