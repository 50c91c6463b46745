"""SimHash fingerprints of texts, in Spark's own functions only.

Each word's hash votes on 64 bits, once for every occurrence; words of four or
more characters have four votes, since short ones are mostly function words.
A bit is set if more than half of the votes are for it. Votes are summed two
bits to a number, so a text takes 32 sums.

Words are runs of letters and digits, in lower case. Null, empty and wordless
texts have the fingerprint of no votes, all zeros.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import hot_key_join
from ..sources.io import materialize

BITS = 64
_PAIR = 0x0000000100000001
#: Stands for a null id, after all others.
_NO_ID = -(1 << 63)


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct ``keys``: these and ``bits``, the fingerprint of ``text`` as a long."""
    words = texts.select(*keys, F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).alias("_word"))
    hashed = words.select(
        *keys, F.xxhash64("_word").alias("_h"),
        F.when(F.col("_word") == "", 0).when(F.length("_word") < 4, 1).otherwise(4).cast("long").alias("_votes"),
    )
    pairs = [F.sum(F.shiftrightunsigned("_h", k).bitwiseAND(F.lit(_PAIR)) * F.col("_votes")).alias(f"_{k}") for k in range(BITS // 2)]
    sums = hashed.groupBy(*keys).agg(F.sum("_votes").alias("_all"), *pairs)

    def bit(votes: Column, place: int) -> Column:
        return F.when(votes * 2 > F.col("_all"), F.lit(1).cast("long")).otherwise(F.lit(0).cast("long")) * F.lit(
            1 << place if place < 63 else -(1 << 63)
        )

    low = [bit(F.col(f"_{k}").bitwiseAND(F.lit(0xFFFFFFFF)), k) for k in range(32)]
    high = [bit(F.shiftrightunsigned(f"_{k}", 32), k + 32) for k in range(32)]
    return sums.select(*keys, reduce(lambda a, b: a.bitwiseOR(b), low + high).alias("bits"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def as_text(bits: Column) -> Column:
    return F.lower(F.lpad(F.hex(bits), 16, "0"))


def near_fingerprints(prints: DataFrame, radius: int = 3) -> DataFrame:
    """Pairs (a, b, distance) of distinct ``bits`` that differ in at most ``radius`` places.

    Fingerprints are cut into ``radius + 2`` blocks, of which two near ones
    have two in common; each pair of blocks leads a table of its own. Equal
    fingerprints are one value, so copies make no pairs.
    """
    cuts = [BITS * i // (radius + 2) for i in range(radius + 3)]
    tables = [
        F.struct(
            F.lit(i).alias("table"),
            reduce(
                lambda x, y: x.bitwiseOR(y),
                [F.col("bits").bitwiseAND(F.lit(((1 << cuts[k + 1]) - (1 << cuts[k]) + (1 << 63)) % (1 << 64) - (1 << 63))) for k in pair],
            ).alias("lead"),
        )
        for i, pair in enumerate(combinations(range(radius + 2), 2))
    ]
    rows = prints.select("bits").where("bits is not null").distinct().select("bits", F.explode(F.array(*tables)).alias("t"))
    a = rows.select(F.col("bits").alias("a"), "t.table", "t.lead")
    b = rows.select(F.col("bits").alias("b"), "t.table", "t.lead")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return a.join(b, ["table", "lead"]).where((F.col("a") < F.col("b")) & (distance <= radius)).select("a", "b", distance.alias("distance")).distinct()


def neighbour_counts(prints: DataFrame, radius: int = 3) -> DataFrame:
    """(bits, n_near): for each distinct fingerprint, how many others lie within ``radius`` bits."""
    pairs = near_fingerprints(prints, radius)
    both = pairs.select(F.explode(F.array("a", "b")).alias("bits"), F.lit(1).alias("near"))
    every = both.unionByName(prints.select("bits").distinct().withColumn("near", F.lit(0)))
    return every.groupBy("bits").agg(F.sum("near").alias("n_near"))


def following(docs: DataFrame) -> DataFrame:
    """Each document and the next by descending doc_id: id, hash, next_id, next_hash, half (of its characters).

    Documents are told apart by id and hash of the text. The last is followed
    by the first. Null ids come last.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    half = F.floor(F.length("text") / 2).cast("int").alias("half")
    order = [F.col("id").desc(), F.col("hash").desc()]
    # Ranges of ids are ordered by themselves; only their first documents meet in one place.
    ranged = _identified(docs).select("id", "hash", half).distinct().repartitionByRange(partitions, *order)
    ranged = materialize(ranged.withColumn("part", F.spark_partition_id()), "ordered-ids")
    heads = ranged.groupBy("part").agg(F.max(F.struct("id", "hash")).alias("head"))
    ends = Window.orderBy("part")
    first = F.first("head").over(ends.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    heads = heads.select(F.col("part").alias("_part"), F.coalesce(F.lead("head").over(ends), first).alias("after"))
    inside = F.lead(F.struct("id", "hash")).over(Window.partitionBy("part").orderBy(*order))
    return (
        ranged.withColumn("inside", inside)
        .join(heads, F.col("part") == F.col("_part"))
        .withColumn("next", F.coalesce("inside", "after"))
        .select("id", "hash", F.col("next.id").alias("next_id"), F.col("next.hash").alias("next_hash"), "half")
    )


def _identified(docs: DataFrame) -> DataFrame:
    text = F.coalesce("text", F.lit("")).alias("text")
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("id"), text).withColumn("hash", F.xxhash64("text"))


def edited_fingerprints(docs: DataFrame, radius: int = 3) -> DataFrame:
    """How fingerprints change when the second half of a text is replaced by the start of the next document.

    One row per document: doc_id, n_chars, edited_sha256, fingerprint and
    edited_fingerprint (16 hex digits), near_edited and near_next (likeness to
    the edited text's fingerprint, and to the next document's), and n_near (how
    many other fingerprints of documents lie within ``radius`` bits). Rows that
    agree in id and text are one document.
    """
    chain = materialize(following(docs), "following-documents")
    rows = _identified(docs)
    # The start of each text goes to the document before it.
    wanted = chain.select(F.col("next_id").alias("id"), F.col("next_hash").alias("hash"), F.struct("id", "hash").alias("to"), "half")
    starts = rows.join(wanted, ["id", "hash"]).select("to.id", "to.hash", F.expr("substring(text, 1, half)").alias("start"))
    kept = F.expr("substring(text, 1, length(text) - cast(floor(length(text) / 2) as int))")
    both = rows.join(starts, ["id", "hash"]).select("id", "hash", "text", F.concat(kept, "start").alias("edited"))
    texts = F.array(
        F.struct(F.lit(0).alias("edit"), F.lit(None).cast("string").alias("sha"), F.length("text").alias("n"), "text"),
        F.struct(F.lit(1).alias("edit"), F.sha2("edited", 256).alias("sha"), F.length("text").alias("n"), F.col("edited").alias("text")),
    )
    prints = fingerprints(both.select("id", "hash", F.explode(texts).alias("t")).select("id", "hash", "t.*"), ["id", "hash", "edit", "sha", "n"])
    prints = materialize(prints, "fingerprints")
    plain = prints.where("edit = 0").select("id", "hash", "bits")
    # Many documents may share one fingerprint.
    counted = hot_key_join(plain, neighbour_counts(plain, radius), ["bits"])
    edited = prints.where("edit = 1").select("id", "hash", "sha", "n", F.col("bits").alias("edited_bits"))
    after = plain.select(F.col("id").alias("next_id"), F.col("hash").alias("next_hash"), F.col("bits").alias("next_bits"))
    return (
        chain.join(counted, ["id", "hash"]).join(edited, ["id", "hash"]).join(after, ["next_id", "next_hash"])
        .select(
            F.when(F.col("id") != _NO_ID, F.col("id")).alias("doc_id"),
            F.col("n").cast("long").alias("n_chars"),
            F.col("sha").alias("edited_sha256"),
            as_text(F.col("bits")).alias("fingerprint"),
            as_text(F.col("edited_bits")).alias("edited_fingerprint"),
            likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"),
            likeness(F.col("bits"), F.col("next_bits")).alias("near_next"),
            "n_near",
        )
    )
