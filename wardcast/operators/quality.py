"""Named data-quality rules for dropping invalid rows, counting failures and listing rejected rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A SQL condition that rows should meet. A 'drop' rule removes failing rows; a 'warn' rule only counts them."""

    name: str
    action: Literal["drop", "warn"]
    condition: str

    @property
    def fails(self) -> Column:
        """Whether a row fails the rule. A condition that evaluates to null counts as a failure."""
        return ~F.expr(self.condition).eqNullSafe(True)


def drop_failures(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Keep the rows that pass every 'drop' rule."""
    for rule in rules:
        if rule.action == "drop":
            df = df.filter(rule.condition)
    return df


def count_failures(df: DataFrame, rules: Sequence[Rule], feed: str) -> DataFrame:
    """Count the checked and failed rows for each rule in a single pass."""
    counts = [
        F.struct(
            F.lit(rule.name).alias("rule"),
            F.lit(feed).alias("feed"),
            F.lit(rule.action).alias("action"),
            F.count("*").alias("n_checked"),
            F.count_if(rule.fails).alias("n_failed"),
        )
        for rule in rules
    ]
    return df.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def get_rejected_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that `drop_failures` removes, once per failed `rule`."""
    failed_rules = F.array(
        *[F.when(rule.fails, rule.name) for rule in rules if rule.action == "drop"]
    )
    return df.withColumn("rule", F.explode(failed_rules)).filter(
        F.col("rule").isNotNull()
    )
