"""Names that differ by one typing slip, and the known spelling closest to an unknown one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import norm_key
from ..ruleset import RuleSet
from .remediate import unmapped_category_values

#: Known spellings that one row carries to be compared.
SPELLINGS_PER_ROW = 1000


def near_duplicate_names(df: DataFrame, column: str) -> DataFrame:
    """Pairs of names of which one becomes the other by one inserted, deleted or replaced character.

    Names are stripped and lower-cased; null and blank ones are left out.
    Returns name_a (first in code-point order), name_b, records_a, records_b.

    Every name is indexed by what is left when a character is skipped: two
    names of one length that agree on it, skipped at the same place, differ in
    that character alone, and a shorter name that equals it lacks the
    character. So each entry is shared by one name per letter of the alphabet
    at most, however common the names are. Entries are hashes; pairs they
    propose are checked on the names themselves. A name has an entry for each
    of its characters, which the optimizer's size estimates leave out: every
    join asks for a shuffle, since a broadcast would gather all entries on
    the driver.
    """
    name = norm_key(column)
    names = df.where(name != "").groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("records"))
    keyed = names.select(F.xxhash64("name").alias("id"), F.length("name").alias("size"), "name")
    place = F.sequence(F.lit(1), F.col("size"))
    before, after = (lambda i: F.substring("name", F.lit(1), i - 1)), (lambda i: F.substring("name", i + 1, F.col("size")))

    def skipped(i: Column) -> Column:
        return F.concat(before(i), after(i))

    entries = keyed.select("id", F.explode(F.transform(place, lambda i: F.xxhash64("size", i, skipped(i)))).alias("left"))
    one, two = entries.alias("one"), entries.alias("two").hint("merge")  # alike, so Spark shuffles them once
    replaced = one.join(two, F.col("one.left") == F.col("two.left")).where("one.id < two.id").select("one.id", F.col("two.id").alias("other"))
    # Of equal characters in a row only the last counts as the inserted one.
    last = F.filter(place, lambda i: F.substring("name", i, F.lit(1)) != F.substring("name", i + 1, F.lit(1)))
    longer = keyed.select("id", F.explode(F.transform(last, lambda i: F.xxhash64(skipped(i)))).alias("other"))
    inserted = longer.join(keyed.select(F.col("id").alias("other")).hint("merge"), "other").select("id", "other")

    def side(own: str, name: str, records: str) -> DataFrame:
        return names.select(F.xxhash64("name").alias(own), F.col("name").alias(name), F.col("records").alias(records)).hint("merge")

    pairs = replaced.union(inserted).join(side("id", "x", "n"), "id").join(side("other", "y", "m"), "other")
    swap = F.col("x") > F.col("y")
    return pairs.where(F.levenshtein("x", "y", 1) == 1).select(
        F.least("x", "y").alias("name_a"), F.greatest("x", "y").alias("name_b"),
        F.when(swap, F.col("m")).otherwise(F.col("n")).alias("records_a"),
        F.when(swap, F.col("n")).otherwise(F.col("m")).alias("records_b"),
    )


def suggest_synonyms(df: DataFrame, rules: RuleSet) -> DataFrame:
    """For each category spelling without a synonym, the known spelling of its field with the fewest single-character edits.

    Returns field, value_key, records, suggestion (the category that the known
    spelling stands for) and distance. Of equally near ones the first
    suggestion in code-point order counts; a field without known spellings
    has nulls. Distant suggestions are kept, so no filter can stand in for the
    comparison: known spellings travel in lists, a spelling meets each list
    of its field once, and a comparison stops where it exceeds the best so far.
    """
    spark = df.sparkSession
    unknown = unmapped_category_values(df, rules).select("field", "value_key", "records")
    allowed = spark.createDataFrame([(f, v) for f, values in rules.domains.items() for v in values], "field string, value string")
    known = rules.synonym_table(spark).select("field", "alias", "canonical").union(
        allowed.select("field", F.lower("value"), "value")).distinct()
    number = F.pmod(F.xxhash64("alias"), F.lit(known.count() // SPELLINGS_PER_ROW + 1))
    lists = known.groupBy("field", number.alias("list")).agg(F.collect_list(F.struct("alias", "canonical")).alias("known"))
    # A field may have very many unknown spellings: they are spread, and every part gets the lists of its field.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lists = lists.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    spread = unknown.withColumn("part", F.pmod(F.xxhash64("value_key"), F.lit(parts)))
    none = F.struct(F.lit(1 << 30).alias("distance"), F.lit(None).cast("string").alias("suggestion"))

    def nearer(best: Column, spelling: Column) -> Column:
        edits = F.call_function("levenshtein", F.col("value_key"), spelling["alias"], best["distance"])  # -1 beyond the best
        better = (edits >= 0) & ((edits < best["distance"]) | (spelling["canonical"] < best["suggestion"]))
        return F.when(better, F.struct(edits.alias("distance"), spelling["canonical"].alias("suggestion"))).otherwise(best)

    compared = spread.join(lists, ["field", "part"], "left").select(
        "field", "value_key", "records", F.when(F.col("known").isNotNull(), F.aggregate("known", none, nearer)).alias("best"))
    closest = compared.groupBy("field", "value_key", "records").agg(F.min("best").alias("best"))
    return closest.select("field", "value_key", "records", "best.suggestion", "best.distance")
