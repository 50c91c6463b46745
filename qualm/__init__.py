"""qualm: data-quality auditing and cleaning on Apache Spark.

Profile a table for completeness, consistency, accuracy and uniqueness, score
every record and the table, list rule violations, clean and de-duplicate it,
and compare before with after, all from a declarative rule set.
"""

from .ruleset import RuleSet, load_ruleset

__all__ = ["RuleSet", "load_ruleset"]
