"""Document fingerprints by winnowing.

Every run of ``k`` words is hashed, and of each window of ``w`` neighbouring hashes the least is
chosen, the rightmost of equal ones.  Two texts that share a run of ``w + k - 1`` words share at
least one chosen hash.  A fingerprint lists the chosen hashes with their word positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitspark.llm.texts import bind, documents

RUN = 5
WINDOW = 12
# A chosen entry holds 32 bits of hash over 31 bits of position, which no array exceeds. Positions
# are counted down from the end so that the rightmost of equal hashes is the least.
POSITION_BITS = 31
LAST = (1 << POSITION_BITS) - 1
# Scripts written without spaces have one word per character.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}"
TOKEN = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]+"
MOST_RANGES = 1 << 16


def winnow(text: Column, run: int = RUN, window: int = WINDOW) -> Column:
    """The chosen entries of ``text`` in order of position, as an array of longs.

    A text of fewer than ``run`` words has one entry for all of them, one without words has none.
    """
    def entries(words: Column) -> Column:
        whole = F.array(_entry(F.xxhash64(F.array_join(words, " ")), F.lit(0)))
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - run),
                           lambda i: _entry(F.xxhash64(*[F.get(words, i + j) for j in range(run)]), i))
        return F.when(F.size(words) == 0, F.array().cast("array<bigint>")).when(F.size(words) < run, whole).otherwise(runs)

    def least(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - window + 1, F.lit(1))
        chosen = F.transform(F.sequence(F.lit(1), last), lambda i: F.array_min(F.slice(hashes, i, window)))
        return F.when(F.size(hashes) == 0, hashes).otherwise(F.array_distinct(chosen))

    return bind(bind(F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0)), entries), least)


def _entry(hashed: Column, position: Column) -> Column:
    high = F.shiftleft(F.shiftrightunsigned(hashed, POSITION_BITS + 1), POSITION_BITS)
    return high.bitwiseOR(F.lit(LAST).cast("long") - position)


def as_string(entries: Column) -> Column:
    """A fingerprint as text: ``hash@position`` entries joined by spaces."""
    return F.array_join(F.transform(entries, lambda e: F.concat(
        F.lower(F.hex(F.shiftright(e, POSITION_BITS))), F.lit("@"),
        (F.lit(LAST).cast("long") - e.bitwiseAND(F.lit(LAST).cast("long"))).cast("string"))), " ")


def likeness(left: Column, right: Column) -> Column:
    """Shared over all distinct hashes of two fingerprints, 0 to 1; two empty ones are alike."""
    hashes = lambda x: F.array_distinct(F.transform(x, lambda e: F.shiftright(e, POSITION_BITS)))

    def compare(pair: Column) -> Column:
        shared = F.size(F.array_intersect(pair["a"], pair["b"]))
        every = F.size(pair["a"]) + F.size(pair["b"]) - shared
        return F.when(every == 0, F.lit(1.0)).otherwise(shared / every)

    return bind(F.struct(hashes(left).alias("a"), hashes(right).alias("b")), compare)


def with_next(docs: DataFrame, order: str, carried: list[str], rows_per_range: int = 1000) -> DataFrame:
    """Add ``next_<column>``: the values of the row with the next lower ``order``, after the last the first.

    The rows are dealt into ranges of ``order``.  The highest row of a range is also sent to the
    range above, where it follows the lowest, so each row moves once and no task sees all rows.
    """
    count, top = docs.agg(F.count(order), F.max(order)).first()
    ranges = max(1, min(MOST_RANGES, count // rows_per_range))
    steps = [i / ranges for i in range(1, ranges)]
    inner = docs.agg(F.percentile_approx(order, steps, 100 * ranges)).first()[0] if steps else []
    ends = sorted({*(inner or []), *([top] if top is not None else [])})
    at = F.lit(0)
    if ends:
        held = F.array(*map(F.lit, ends)) if len(ends) < 64 else F.from_json(F.lit(str(ends)), "array<bigint>")
        halves = F.array(*[F.lit(1 << b) for b in range(len(ends).bit_length() - 1, -1, -1)])
        at = F.aggregate(halves, F.lit(0), lambda low, step: F.when(
            F.get(held, low + step - 1) < F.col(order), low + step).otherwise(low))
    placed = docs.withColumn("_range", at)
    is_end = F.coalesce(F.get(held, F.col("_range")) == F.col(order), F.lit(False)) if ends else F.lit(False)
    own = F.struct(F.col("_range").alias("range"), F.lit(0).alias("guest"))
    above = F.when(F.col("_range") + 1 < len(ends), F.struct((F.col("_range") + 1).alias("range"), F.lit(1).alias("guest"))
                   ).otherwise(F.struct(F.lit(0).alias("range"), F.lit(1).alias("guest")))
    sent = (placed.withColumn("_to", F.explode(F.when(is_end, F.array(own, above)).otherwise(F.array(own))))
            .withColumns({"_range": F.col("_to.range"), "_guest": F.col("_to.guest")}).drop("_to"))
    follow = Window.partitionBy("_range").orderBy("_guest", F.col(order).desc_nulls_last())
    return (sent.withColumns({f"next_{c}": F.lead(c).over(follow) for c in carried})
            .where("_guest = 0").drop("_range", "_guest"))


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy has the last half of the characters (rounded down) replaced by as many from the
    start of the next document in descending id order, or by all of it if it is shorter; the first
    document follows the last.  Returns ``id_col``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint``, ``near_edited`` and ``near_next``.

    A null text counts as empty.  Equal texts have equal fingerprints.  Among rows repeated under
    one id the order is open.  Other columns of ``docs`` are not read.  An empty table gives an
    empty result.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    followed = with_next(texts.withColumn("chosen", winnow(F.col("text"))), "id", ["text", "chosen"])
    n_chars = F.char_length("text")
    half = F.floor(n_chars / 2).cast("int")
    edited = followed.withColumn("edited", F.concat(F.substring("text", F.lit(1), n_chars - half),
                                                    F.substring(F.coalesce("next_text", "text"), F.lit(1), half)))
    chosen = edited.withColumn("edited_chosen", winnow(F.col("edited")))
    return chosen.select(
        F.col("id").alias(id_col), F.char_length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), as_string(F.col("chosen")).alias("fingerprint"),
        as_string(F.col("edited_chosen")).alias("edited_fingerprint"),
        likeness(F.col("chosen"), F.col("edited_chosen")).alias("near_edited"),
        likeness(F.col("chosen"), F.coalesce("next_chosen", "chosen")).alias("near_next"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies."""
    return fingerprint_edits(documents(spark, folder))
