"""Vectors for category tokens, learned from how often tokens share a row.

Counts of token pairs are aggregated once; the vectors factorise the matrix of
positive pointwise mutual information between tokens.  Its main axes are found
by power iteration: each step joins the matrix with the current vectors, sums
them per token, and sends only a small square matrix to the driver.  Tokens
that occur beside the same other tokens get similar vectors.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitspark.operators.numbering import seeded_uniform
from visitspark.session import materialize

# Axes computed beside the wanted ones: they speed up the convergence of the wanted ones.
SPARE_AXES = 5


def association(sentences: DataFrame, tokens: str = "tokens", min_count: int = 5) -> DataFrame:
    """(token, context, weight): positive pointwise mutual information of tokens that share a row.

    Tokens in fewer than ``min_count`` rows are left out.  A row pairs each of
    its distinct tokens with the others, so rows should hold a bounded number
    of tokens, such as one per category column.
    """
    rows = sentences.select(F.array_distinct(F.array_compact(tokens)).alias("t"))
    known = rows.select(F.explode("t").alias("token")).groupBy("token").count().where(F.col("count") >= min_count)
    pairs = (rows.select(F.explode("t").alias("token"), "t").select("token", F.explode("t").alias("context"))
             .where("token != context").groupBy("token", "context").agg(F.count(F.lit(1)).alias("n"))
             .join(known.select("token"), "token", "left_semi")
             .join(known.select(F.col("token").alias("context")), "context", "left_semi"))
    pairs = materialize(pairs, "token-pairs")
    totals = pairs.groupBy("token").agg(F.sum("n").cast("double").alias("token_n"))
    everything = pairs.agg(F.sum("n")).first()[0] or 0
    weight = F.log(F.col("n") * F.lit(float(everything)) / (F.col("token_n") * F.col("context_n")))
    return (pairs.join(totals, "token").join(totals.toDF("context", "context_n"), "context")
            .select("token", "context", weight.alias("weight")).where("weight > 0"))


def _turned(vector: str, matrix: np.ndarray) -> Column:
    """The row vector times a small matrix, as an array."""
    columns = F.array(*[F.array(*[F.lit(float(x)) for x in column]) for column in matrix.T])
    return F.transform(columns, lambda c: F.aggregate(
        F.zip_with(c, F.col(vector), lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x))


def _main_axes(vectors: DataFrame, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Main axes of the rows' vectors, strongest first, and the strength along each."""
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    sums = vectors.agg(*[F.sum(F.col("vector")[i] * F.col("vector")[j]) for i, j in pairs]).first()
    gram = np.zeros((width, width))
    for (i, j), s in zip(pairs, sums):
        gram[i, j] = gram[j, i] = s or 0.0
    squares, axes = np.linalg.eigh(gram)
    strengths = np.sqrt(np.maximum(squares[::-1], 0.0))
    present = strengths > 1e-7 * max(strengths[0], 1e-300)
    return axes[:, ::-1][:, present], strengths[present]


def learn_vectors(sentences: DataFrame, size: int, tokens: str = "tokens", min_count: int = 5, steps: int = 6,
                  seed: int = 5) -> DataFrame:
    """(token, vector): a vector of ``size`` numbers per token that occurs in ``min_count`` rows beside another such token.

    More ``steps`` separate axes of nearly equal strength more sharply.
    Components beyond the rank of the association are 0.  Rows that are null,
    empty or hold one token say nothing about others; without any pair the
    result is empty.
    """
    cells = materialize(association(sentences, tokens, min_count), "token-association")
    width = size + SPARE_AXES
    vectors = cells.select("token").distinct().select("token", F.array(
        *[seeded_uniform(F.col("token"), F.lit(i), seed=seed) - 0.5 for i in range(width)]).alias("vector"))
    for step in range(steps):
        product = cells.join(vectors.withColumnRenamed("token", "context"), "context").groupBy("token").agg(
            F.array(*[F.sum(F.col("weight") * F.col("vector")[i]) for i in range(width)]).alias("vector"))
        product = materialize(product, "token-vectors")
        axes, strengths = _main_axes(product, width)
        width = len(strengths)
        if not width:
            return product
        if step < steps - 1:
            vectors = product.select("token", _turned("vector", axes / strengths).alias("vector"))
    final = (axes / np.sqrt(strengths))[:, :size]
    final = np.pad(final, ((0, 0), (0, size - final.shape[1])))
    return product.select("token", _turned("vector", final).alias("vector"))
