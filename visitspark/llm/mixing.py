"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words.  A document's expected copies are its source's target
over the source's size; running through the source's documents, the expected copies are summed, one
random offset per source is added, and a document is taken once for each whole number that the sum
crosses at it.  Documents are walked by size class, and of some evenly spaced random offsets the
source gets the one that takes the words nearest its target: a few very long documents could
otherwise carry it far off.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitspark.llm.texts import WORD, documents
from visitspark.operators.numbering import fits_broadcast, hash_bucket, seeded_uniform
from visitspark.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_COPIES = 2.0
# A source's size class is numbered in this many parts, so that no task holds a whole source.
PARTS = 256
OFFSETS = 32


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = SHARE,
                   most: float = MOST_COPIES) -> DataFrame:
    """Target words per source, from rows of (``source``, ``size``).

    Sources in code-point order (null last) take ``weights`` in turn and divide ``share`` times all
    words by them.  No target exceeds ``most`` times its source's size; what is above goes to the
    others by weight until none is above.  Returns ``source``, ``source_size``, ``target``.
    The windows below run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights) + 1
    sources = (sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn))
               .withColumn("most", F.col("source_size") * most)
               .withColumn("level", F.col("most") / F.col("weight")))
    # With the sources in order of the level at which they are full, the level that divides the
    # words left among those not full yet is right where it doesn't exceed the source's own.
    everything = Window.partitionBy()
    ordered = Window.orderBy("level", F.col("source").asc_nulls_last())
    before = ordered.rowsBetween(Window.unboundedPreceding, -1)
    after = ordered.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("most").over(before), F.lit(0.0))
    sources = sources.withColumn("divided", left / F.sum("weight").over(after))
    fair = F.max(F.when(F.col("divided") <= F.col("level"), F.col("divided"))).over(everything)
    return sources.select("source", "source_size",
                          F.least("most", F.coalesce(fair * F.col("weight"), F.col("most"))).alias("target"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, most: float = MOST_COPIES,
                seed: int = 7) -> DataFrame:
    """How often the mix takes each document.

    Returns ``id_col``, ``source``, ``size`` (words of the text), ``source_size``, ``target`` (words
    wanted of its source), ``copies`` and ``taken`` (``copies`` times ``size``), one row per document.

    A null text has size 0.  A null source is a source of its own.  A source without words has
    target 0 and none of its documents is taken.  Repeated rows count and are taken one by one.
    The same rows and seed give the same mix.  Other columns of ``docs`` are not read.  An empty
    table gives an empty result.
    """
    size = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(WORD)).cast("long")
    sizes = materialize(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"),
                                    size.alias("size")), "document-sizes")
    targets = materialize(source_targets(sizes, weights, share, most), "source-targets")

    size_class = F.when(F.col("size") > 0, F.floor(F.log2("size") * 4)).otherwise(F.lit(-1)).cast("int")
    placed = sizes.select("*", size_class.alias("class"), hash_bucket(F.col("id"), seed=seed, buckets=PARTS).alias("part"))
    cell = ["source", "class", "part"]
    counts = placed.groupBy(*cell).agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("class", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*cell, F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    starts = materialize(starts.join(targets.withColumnRenamed("source", "name"),
                                     F.col("source").eqNullSafe(F.col("name"))).drop("name"), "mix-cells")

    ranked = placed.withColumn("rank", F.row_number().over(Window.partitionBy(*cell).orderBy("size", "id")))
    s = (F.broadcast(starts) if fits_broadcast(starts) else starts).alias("s")
    r = ranked.alias("r")
    joined = r.join(s, F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.class") == F.col("s.class"))
                    & (F.col("r.part") == F.col("s.part")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    walked = materialize(joined.select("id", F.col("r.source").alias("source"), "size", "source_size", "target",
                                       expected.alias("expected"), (F.col("start") + F.col("rank")).alias("upto")), "walked")

    def copies(offset: Column) -> Column:
        return (F.floor(offset + F.col("upto") * F.col("expected"))
                - F.floor(offset + (F.col("upto") - 1) * F.col("expected")))

    first = seeded_uniform(F.coalesce("source", F.lit("")), F.col("source").isNull(), seed=seed)
    offsets = [(first + j / OFFSETS) % 1 for j in range(OFFSETS)]
    misses = (walked.groupBy("source", "target")
              .agg(*[F.sum(copies(u) * F.col("size")).alias(f"taken{j}") for j, u in enumerate(offsets)])
              .select(F.col("source").alias("name"), F.array_min(F.array(*[
                  F.struct(F.abs(F.col(f"taken{j}") - F.col("target")).alias("miss"), F.lit(j).alias("j"))
                  for j in range(OFFSETS)]))["j"].alias("chosen")))
    misses = materialize(misses, "chosen-offsets")
    m = F.broadcast(misses) if fits_broadcast(misses) else misses
    offset = (first + F.col("chosen") / OFFSETS) % 1
    taken = walked.join(m, F.col("source").eqNullSafe(F.col("name"))).withColumn("copies", copies(offset).cast("long"))
    return taken.select(F.col("id").alias(id_col), "source", "size", "source_size", "target", "copies",
                        (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The words that the mix takes of every document."""
    return mix_sources(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies")
