"""Document fingerprints by consistent weighted sampling.

A text is a bag of word shingles, weighted by how often each occurs.  In every
slot of the fingerprint each shingle draws a gamma-based sample for its weight
(Ioffe, 2010), and the smallest one fills the slot.  Two texts agree in a slot
with a probability equal to the generalised Jaccard similarity of their
shingles (sum of the lesser weights over sum of the greater ones), so the share
of equal slots estimates it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyjoin.llm.tables import read_table, settled, stored

SLOTS = 64
SHINGLE_WORDS = 5
_BLANK = r"[\x20\x09-\x0D]+"


def _uniform(bits: Column) -> Column:
    """32 bits as a number above 0 and below 1."""
    return (bits.bitwiseAND(F.lit(0xFFFFFFFF)) + 0.5) * (1 / (1 << 32))


def sample(term: Column, weight: Column, slot: int) -> Column:
    """The consistent sample, from 0 to 1, of a term hash with a weight of at least 1; equal samples have equal terms.

    Ioffe draws a step r and a level c from Gamma(2, 1) and a shift b from
    (0, 1).  They set the weights e^(r(t - b)), t = 0, 1, ..., at which the
    sample changes, and its size c / e^(r(t + 1 - b)) from each of them on.
    Here the size at weight 1 is drawn first, which is exponential; given it,
    the first weight above 1 at which the sample changes is 1 plus an
    exponential number over that size, and r is the logarithm of that weight
    plus an exponential number.  This is the same distribution, and a term
    that occurs once needs no logarithm.
    """
    first = F.xxhash64(term, F.lit(slot))
    more = F.xxhash64(term, F.lit(slot), F.lit(1))
    once = (F.shiftrightunsigned(first, 12) + 0.5) * (1 / (1 << 52))
    size = -F.log1p(-once)
    change = 1 - F.log(_uniform(more)) / size
    step = F.log(change) - F.log(_uniform(F.shiftrightunsigned(more, 32)))
    steps = F.floor(F.log(weight / change) / step) + 1
    return F.when((weight == 1) | (weight < change), once).otherwise(-F.expm1(-size * F.exp(-step * steps)))


def fingerprints(texts: DataFrame, *keys: str, slots: int = SLOTS, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(keys, fingerprint) of each text, four hex digits a slot; ``keys`` identify the rows of ``texts``.

    Texts shorter than a shingle count as one; texts without words as one
    empty word.  If ``texts`` is partitioned by one of the keys, nothing is
    shuffled.
    """
    words = F.split(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\r\x0b\x0c")), _BLANK)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - shingle_words, F.lit(0)))
    terms = texts.select(*keys, words.alias("words")).select(*keys, "words", F.explode(starts).alias("start"))
    terms = terms.select(*keys, F.xxhash64(*[F.get("words", F.col("start") + i) for i in range(shingle_words)]).alias("term"))
    weighted = terms.groupBy(*keys, "term").agg(F.count("*").alias("weight"))
    least = weighted.groupBy(*keys).agg(*[F.min(sample(F.col("term"), F.col("weight"), i)).alias(f"slot{i}") for i in range(slots)])
    digits = F.transform(F.array(*[f"slot{i}" for i in range(slots)]), lambda x: F.lpad(F.lower(F.hex(F.pmod(F.xxhash64(x), F.lit(1 << 16)))), 4, "0"))
    return least.select(*keys, F.array_join(digits, "").alias("fingerprint"))


def likeness(a: Column, b: Column, slots: int = SLOTS) -> Column:
    """Share of equal slots of two fingerprints."""
    cut = lambda text, i: F.substring(text, i * 4 + 1, F.lit(4))
    return F.aggregate(F.sequence(F.lit(0), F.lit(slots - 1)), F.lit(0), lambda n, i: n + (cut(a, i) == cut(b, i)).cast("int")) / slots


def followers(rows: DataFrame) -> DataFrame:
    """``rows`` with n1 and n2, the key of the row after each one in the order of doc_id.

    ``rows`` have doc_id and a key k1 and k2 of their own.  Null ids come first,
    equal ids by their key, and after the last row comes the first.  Rows are
    ordered range by range, and the first keys of the ranges are then linked.
    """
    order = ["doc_id", "k1", "k2"]
    ranges = settled(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    within = F.lead(F.struct("k1", "k2")).over(Window.partitionBy("range").orderBy(*order))
    heads = ranges.groupBy("range").agg(F.min(F.struct(*order)).alias("head"))
    following = F.coalesce(F.lead("head").over(Window.partitionBy().orderBy("range")), F.min("head").over(Window.partitionBy()))
    heads = heads.select("range", F.struct(following["k1"].alias("k1"), following["k2"].alias("k2")).alias("head"))
    linked = ranges.withColumn("next", within).join(heads, "range").withColumn("next", F.coalesce("next", "head"))
    return linked.select(*rows.columns, F.col("next.k1").alias("n1"), F.col("next.k2").alias("n2"))


def compare_with_edits(docs: DataFrame, docs_per_partition: int = 1024) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they and the next text are.

    The edited copy has the last half of its characters replaced by the first
    ones of the next document in the order of doc_id (null ids first).  Rows
    equal in doc_id and text are followed by the next different one.  Returns
    doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, one row per row of ``docs``.  Null texts count
    as empty; equal texts have equal fingerprints.

    Who follows whom is found on thin rows.  Then each text is shuffled once,
    and of the next text only the characters that are needed.
    """
    key, text = ["k1", "k2"], F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text")).withColumns({"k1": F.xxhash64("doc_id", "text"), "k2": F.xxhash64("text", "doc_id")})
    half = F.floor(F.char_length("text") / 2).cast("int")
    thin = rows.select("doc_id", *key, half.alias("half")).groupBy("doc_id", *key, "half").agg(F.count("*").cast("int").alias("copies"))
    order = stored(followers(thin), "followers")

    n_parts = max(2, order.count() // docs_per_partition)
    # One row of each key; unlike an aggregation, this lets Spark reuse the shuffles below.
    first = F.row_number().over(Window.partitionBy(*key).orderBy("k1")) == 1
    texts = rows.select(*key, "text").repartition(n_parts, *key).withColumn("first", first).where("first").drop("first")
    asked = order.select(F.col("n1").alias("k1"), F.col("n2").alias("k2"), F.col("k1").alias("by1"), F.col("k2").alias("by2"), "half")
    starts = texts.join(asked.hint("merge"), key).select(F.col("by1").alias("k1"), F.col("by2").alias("k2"), F.substring(F.col("text"), F.lit(1), F.col("half")).alias("start"))
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.char_length("text") - half), "start")
    texts = texts.join(starts.hint("merge"), key).select(*key, "text", edited.alias("edited"))

    versions = F.array(F.struct(F.lit(0).alias("version"), "text"), F.struct(F.lit(1).alias("version"), F.col("edited").alias("text")))
    drawn = fingerprints(texts.select(*key, F.explode(versions).alias("v")).select(*key, "v.version", "v.text"), *key, "version")
    # As bytes, which take half the space of digits.
    print_of = lambda version: F.max(F.when(F.col("version") == version, F.unhex("fingerprint")))
    prints = drawn.groupBy(*key).agg(print_of(0).alias("fingerprint"), print_of(1).alias("edited_fingerprint"))
    about = texts.select(*key, F.char_length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"))
    found = stored(about.join(prints.hint("merge"), key), "fingerprints")

    after = found.select(F.col("k1").alias("n1"), F.col("k2").alias("n2"), F.col("fingerprint").alias("next_fingerprint"))
    found = found.join(order.join(after, ["n1", "n2"]), key).withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    found = found.withColumns({c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint", "next_fingerprint")})
    return found.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints and their likeness to an edited copy and to the next text for every document in the folder."""
    return compare_with_edits(read_table(spark, folder, "documents"))
