"""Document fingerprints from spot signatures, with DataFrame functions only.

Very common words are anchors. Each anchor, and the start of the text, gives one
signature: the chain of the next two words that are no anchors. Running text is
full of anchors while menus and tables are not, so signatures follow the content.
A fingerprint holds the distinct signatures as hashes, behind the number of its
length partition: two sets that overlap by ``SIMILARITY`` or more are in the same
partition or in neighbouring ones, so others need no comparison.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kitchenledger.session import Stages

SIMILARITY = 0.8
#: Common words of English, French, German and Spanish.
ANCHORS = (
    "the of and to in is that it for on was with as be by at are this from an a "
    "de la le les et des un une du en que qui est dans pour pas sur par au "
    "der die und das den von zu mit sich auf ist nicht ein eine dem im "
    "el los las del y se por con no una su para es al lo").split()
_FIRST, _LAST = "\u0001", "\u0002"


def signatures(text: Column) -> Column:
    """The sorted distinct signature hashes of a text; a null text counts as empty.

    Letters are lower-cased and everything but letters and digits separates words.
    A chain that reaches the end of the text is filled up with end marks, so every
    text has at least one signature, and all texts without words have the same.
    """
    anchor = "(?:" + "|".join([_FIRST, *ANCHORS]) + ") "
    words = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " ")
    marked = F.regexp_replace(F.concat(F.lit(f" {_FIRST} "), words, F.lit(f" {_LAST} {_LAST} ")), " {2,}", " ")
    # All anchors of a run begin the same chain, so one mark stands for them.
    single = F.regexp_replace(marked, f"(?<= )(?:{anchor})++", f"{_FIRST} ")
    chains = F.regexp_extract_all(single, F.lit(f"{_FIRST} (?=([^ ]+ (?:{_FIRST} )?+[^ ]+) )"), F.lit(1))
    inner = F.transform(F.array_distinct(chains), lambda c: F.hash(F.replace(c, F.lit(f"{_FIRST} "), F.lit(""))))
    return F.array_sort(F.array_distinct(inner))


def length_partition(signs: Column) -> Column:
    """The number of the size range that a signature set is in; each range ends at 1 / ``SIMILARITY`` times its start."""
    return F.floor(F.log(F.size(signs).cast("double")) / -math.log(SIMILARITY))


def fingerprint(signs: Column) -> Column:
    """A signature set as text: its length partition, a colon, and eight hexadecimal digits per signature."""
    digits = F.transform(signs, lambda s: F.lpad(F.hex(s.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), 8, "0"))
    return F.concat(length_partition(signs).cast("string"), F.lit(":"), F.array_join(digits, ""))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, or 0 if it is below ``at_least``.

    The smaller size over the larger bounds it, so pairs of too unequal sizes are
    settled without being intersected.
    """
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    both = F.size(F.array_intersect(a, b))
    found = both / (F.size(a) + F.size(b) - both)
    return F.when(small < at_least * large, 0.0).otherwise(F.when(found < at_least, 0.0).otherwise(found))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Add ``signatures`` and ``fingerprint`` of column ``text``; columns of these names are replaced."""
    return docs.withColumn("signatures", signatures(F.col("text"))).withColumn("fingerprint", fingerprint(F.col("signatures")))


def similar_fingerprints(docs: DataFrame) -> DataFrame:
    """All pairs of different fingerprints in ``docs`` (``text``) whose ``likeness`` is ``SIMILARITY`` or more.

    Each pair stands once, as ``fingerprint`` and ``other``. Documents with equal
    signatures have the same fingerprint, so copies of a text add no pairs. Sets
    this similar share one of their rarest signatures: of n, those beyond the
    n * ``SIMILARITY`` - 1 most common. Only sets that share one, in the same length
    partition or in neighbouring ones, are compared.
    """
    with Stages(docs.sparkSession, "spotsigs") as stages:
        signed = docs.select(signatures(F.col("text")).alias("signatures")).distinct()
        sets = stages.keep(signed.select(F.sha2(F.encode(fingerprint(F.col("signatures")), "utf-8"), 256).alias("id"), "signatures"))
        each = sets.select("id", length_partition(F.col("signatures")).alias("part"), F.size("signatures").alias("n"),
                           F.explode("signatures").alias("sign"))
        ranked = each.join(each.groupBy("sign").agg(F.count(F.lit(1)).alias("uses")), "sign").groupBy("id", "part", "n").agg(
            F.sort_array(F.collect_list(F.struct("uses", "sign"))).alias("signs"))
        # A little less than the exact product, so that rounding never leaves out a signature.
        rare = (F.col("n") - F.ceil(F.col("n") * SIMILARITY - 1e-6) + 1).cast("int")
        rarest = stages.keep(ranked.select("id", "part", F.explode(F.slice("signs", F.lit(1), rare)["sign"]).alias("sign")))
        # Each set meets those of its own partition and of the next one.
        met = rarest.select(F.col("id").alias("other_id"), F.col("part").alias("other_part"), "sign",
                            F.explode(F.array("part", F.col("part") - 1)).alias("part"))
        pairs = (rarest.join(met, ["part", "sign"]).where((F.col("part") < F.col("other_part")) | (F.col("id") < F.col("other_id")))
                 .select("id", "other_id").distinct())
        others = sets.select(F.col("id").alias("other_id"), F.col("signatures").alias("other_signatures"))
        compared = pairs.join(sets, "id").join(others, "other_id").withColumn(
            "likeness", likeness(F.col("signatures"), F.col("other_signatures"), SIMILARITY))
        return stages.result(compared.where(F.col("likeness") > 0).select(
            fingerprint(F.col("signatures")).alias("fingerprint"), fingerprint(F.col("other_signatures")).alias("other"), "likeness"))


__all__ = ["fingerprint", "fingerprint_documents", "length_partition", "likeness", "signatures", "similar_fingerprints"]
