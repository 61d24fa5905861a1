"""Exact deduplication by content-defined chunk recipes.

A text is cut into chunks at places that its own characters decide, and each chunk gets a
64-bit identifier.  The ordered list of identifiers is the document's recipe; equal texts have
equal recipes, so only recipes are shuffled, however long the documents are.  Identifiers are
verified: among documents whose recipes meet, the chunks behind one identifier are compared byte
for byte.  A document with an identifier that stands for two different chunks is compared by its
SHA-256 as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitspark.llm.texts import ascii_lower, documents
from visitspark.operators.numbering import fits_broadcast
from visitspark.session import materialize

# Chunks of 512 to 4,096 characters that end after a vowel, one of n, r, s, t and a white space.
# A stretch without such an end, and what is left at the end of the text, is one chunk.
CHUNK = r"(?s).{512,4096}?(?<=[aeiou][nrst]\s)|.{1,4096}"


def _sized(table: DataFrame) -> DataFrame:
    """``table`` marked for broadcast when its counted size allows it."""
    return F.broadcast(table) if fits_broadcast(table) else table


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     chunk_pattern: str = CHUNK) -> DataFrame:
    """One row per document: its group of equal texts and the document that stays.

    Texts are equal when they are identical after lower-casing A-Z.  The largest id of a group
    stays.  Returns ``id_col``, ``keep_id``, ``group_size`` (long), ``kept`` and ``text_sha256``
    (hex digest of the lower-cased text in UTF-8).

    A null text counts as the empty text.  Rows repeated under one id are one document and stay
    or go together.  A null id stays only where no equal text has an id.  Other columns of
    ``docs`` are not read, whatever their names.  An empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(F.coalesce(F.col(text_col), F.lit(""))).alias("text"))
    chunked = texts.withColumn("chunks", F.regexp_extract_all("text", F.lit(chunk_pattern), F.lit(0)))
    recipes = materialize(
        chunked.select("id", F.sha2("text", 256).alias("text_sha256"),
                       F.transform("chunks", lambda c: F.xxhash64(c)).alias("recipe")), "recipes")

    shared = recipes.groupBy("recipe").agg(F.count(F.lit(1)).alias("n")).where("n > 1 AND size(recipe) > 0")
    shared = materialize(shared.select("recipe"), "shared-recipes")
    meeting = materialize(recipes.join(_sized(shared), "recipe", "left_semi").select("id"), "meeting-documents")
    mixed_ids = materialize(_ambiguous_chunks(texts, meeting, chunk_pattern), "ambiguous-chunks")

    keyed = recipes.withColumn("whole", F.lit(""))
    if not mixed_ids.isEmpty():
        doubtful = (recipes.select("id", F.explode("recipe").alias("chunk_id"))
                    .join(_sized(mixed_ids), "chunk_id", "left_semi").select("id").distinct()
                    .withColumn("doubtful", F.lit(True)))
        keyed = (recipes.join(doubtful, "id", "left")
                 .withColumn("whole", F.when(F.col("doubtful"), F.col("text_sha256")).otherwise("")))
    # Only groups of two or more need the join; written first, so that a hot group is split in it.
    groups = materialize(keyed.groupBy("recipe", "whole")
                         .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                         .where("group_size > 1"), "equal-texts")
    found = keyed.join(_sized(groups), ["recipe", "whole"], "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def _ambiguous_chunks(texts: DataFrame, meeting: DataFrame, chunk_pattern: str) -> DataFrame:
    """Identifiers that stand for different chunks, among the documents in ``meeting``."""
    chunks = (texts.join(_sized(meeting), "id", "left_semi")
              .select(F.explode(F.regexp_extract_all("text", F.lit(chunk_pattern), F.lit(0))).alias("chunk")))
    return (chunks.groupBy(F.xxhash64("chunk").alias("chunk_id"))
            .agg(F.min("chunk").alias("first"), F.max("chunk").alias("last"))
            .where("first <> last").select("chunk_id"))


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of equal texts among all documents."""
    return exact_duplicates(documents(spark, folder))
