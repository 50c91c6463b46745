"""The deal funnel: how deals moved through their stages, and what each stage and source holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import nan_to_null
from ..ruleset import RuleSet
from ..sources.io import materialize
from .remediate import cleaned_columns, duplicate_key, standardized, with_canonical

STAGE = "deal_stage"
SIZE = "deal_size_usd"


def stage_history(df: DataFrame, rules: RuleSet, parts: int | None = None) -> DataFrame:
    """The stages in which each deal was recorded, one row per spell.

    Records with one normalised company and sourcing date are one deal, in
    order of loaded_at, then row_id. Successive records with one canonical
    stage are a spell; records without a stage are passed over. Returns
    deal_row_id (the deal's lowest row_id), company_norm, date_key, spell
    (from 1), deal_stage, valid_from, valid_to (null for the last), records.

    A placeholder company may hold a large share of all records, so deals are
    cut at the borders of ``parts`` sorted ranges. Spells are found within
    each piece; then one summary per piece tells how the pieces of a deal
    continue one another.
    """
    parts = parts or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    company, date = duplicate_key(rules)
    deal, time = ["company_norm", "date_key"], ["loaded_at", "row_id"]
    records = with_canonical(df.select(*dict.fromkeys([rules.order_by, rules.company_col, rules.date_sourced_col, "loaded_at", STAGE])), rules, [STAGE])
    records = records.select(company.alias("company_norm"), date.alias("date_key"), "loaded_at",
                             F.col(rules.order_by).alias("row_id"), standardized(STAGE).alias("stage"))
    ranged = records.repartitionByRange(parts, *deal, *time).withColumn("piece", F.spark_partition_id())
    ranged = materialize(ranged, "ordered-stages")  # ranges are drawn from a sample, so they are fixed before they are used

    within = Window.partitionBy("piece", *deal).orderBy(*time)
    before = F.last("stage", ignorenulls=True).over(within.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.col("stage").isNotNull() & ~F.col("stage").eqNullSafe(before)
    marked = ranged.withColumn("starts", starts.cast("long"))
    marked = marked.withColumn("spell", F.sum("starts").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = marked.groupBy("piece", *deal, "spell").agg(
        F.min("row_id").alias("lowest"), F.first("stage", ignorenulls=True).alias("stage"),
        F.min(F.when(F.col("stage").isNotNull(), F.col("loaded_at"))).alias("valid_from"), F.count("stage").alias("records"),
    )
    pieces = materialize(pieces, "stage-pieces")

    ends = pieces.groupBy("piece", *deal).agg(
        F.min("lowest").alias("lowest"), F.max("spell").alias("spells"),
        F.min_by("stage", F.when(F.col("spell") > 0, F.col("spell"))).alias("first"), F.max_by("stage", "spell").alias("last"),
    )
    whole = Window.partitionBy(*deal)
    earlier = whole.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("goes_on", F.coalesce(F.col("first") == F.last("last", ignorenulls=True).over(earlier), F.lit(False)).cast("long"))
    ends = ends.select(
        F.col("piece").alias("_piece"), F.col("company_norm").alias("_company"), F.col("date_key").alias("_date"),
        F.min("lowest").over(whole).alias("deal_row_id"),
        (F.coalesce(F.sum(F.col("spells") - F.col("goes_on")).over(earlier), F.lit(0)) - F.col("goes_on")).alias("offset"),
    )
    same = (F.col("piece") == F.col("_piece")) & (F.col("company_norm") == F.col("_company")) & F.col("date_key").eqNullSafe(F.col("_date"))
    spells = (
        pieces.where("records > 0").join(ends, same)
        .groupBy("deal_row_id", (F.col("spell") + F.col("offset")).alias("spell"))
        .agg(*[F.first(c).alias(c) for c in (*deal, "stage")], F.min("valid_from").alias("valid_from"), F.sum("records").alias("records"))
    )
    following = spells.select("deal_row_id", (F.col("spell") - 1).alias("spell"), F.col("valid_from").alias("valid_to"))
    return spells.join(following, ["deal_row_id", "spell"], "left").select(
        "deal_row_id", *deal, "spell", F.col("stage").alias(STAGE), "valid_from", "valid_to", "records")


def funnel_report(df: DataFrame, rules: RuleSet) -> DataFrame:
    """Deals and their size by stage and source, with subtotals, after cleaning and as stored.

    Returns level (stage_source, stage, source or total), deal_stage, source,
    deals and deal_size_usd of cleaned rows, raw_records and
    raw_deal_size_usd of stored ones. A value that only one side has counts 0
    on the other; sums skip null and NaN.
    """
    by = [STAGE, "source"]

    def counted(rows: DataFrame, count: str, size: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.count(F.lit(1)).alias(count), F.sum(nan_to_null(SIZE)).alias(size))

    cleaned = counted(cleaned_columns(df, rules, [*by, SIZE]), "deals", SIZE)
    both = cleaned.unionByName(counted(df, "raw_records", f"raw_{SIZE}"), allowMissingColumns=True)
    both = materialize(both, "funnel-counts")

    def added(count: str, size: str) -> list[Column]:
        return [F.coalesce(F.sum(count), F.lit(0)).alias(count), F.sum(size).alias(size)]

    sums = [*added("deals", SIZE), *added("raw_records", f"raw_{SIZE}")]
    levels = {"stage_source": by, "stage": by[:1], "source": by[1:], "total": []}
    report = None
    for level, kept in levels.items():
        rows = both.groupBy(*kept).agg(*sums) if kept else both.agg(*sums)
        rows = rows.select(F.lit(level).alias("level"), *[F.col(c) if c in kept else F.lit(None).cast("string").alias(c) for c in by],
                           "deals", SIZE, "raw_records", f"raw_{SIZE}")
        report = rows if report is None else report.unionByName(rows)
    return report
