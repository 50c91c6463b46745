"""Spark session settings that suit rule-driven quality plans.

Quality plans are wide: one projection holds dozens of regex, CASE and
lookup expressions. Two optimizer settings matter for them:

* Constraint propagation infers filters across joins from every projected
  expression. Over wide rule projections its cost grows much faster than the
  plan and it finds nothing to push (the joins here are on group keys or row
  ids), so it is turned off. Results do not change.
* Adaptive execution re-plans at runtime: it coalesces small shuffle
  partitions, turns joins against small aggregates into broadcasts after
  measuring them, and splits skewed join partitions (a hot company key).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

QUALITY_PLAN_CONF = {
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the optimizer settings above to a session (runtime SQL settings only)."""
    for k, v in QUALITY_PLAN_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "qualm") -> SparkSession:
    """A local session for trials and tests, with the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.qualm.scanPartitions", str(cores))
    )
    for k, v in QUALITY_PLAN_CONF.items():
        builder = builder.config(k, v)
    return tune_session(builder.getOrCreate())
