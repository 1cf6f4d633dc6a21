"""Not-null, unique and foreign key constraints, which Parquet tables do not enforce."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit

from poolscope.operators.joins import broadcast_if_small


class ConstraintError(ValueError):
    """Raised when rows violate constraints. ``violations`` maps each rule to its violation count."""

    def __init__(self, subject: str, violations: Mapping[str, int]):
        self.violations = dict(violations)
        details = ", ".join(
            f"{rule} ({count})" for rule, count in sorted(violations.items())
        )
        super().__init__(f"Rules broken by {subject}: {details}")


def violated_rules(conditions: Mapping[str, str]) -> Column:
    """Return an array column with the names of the rules whose SQL violation condition is true for the row."""
    rule_exprs = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in conditions.items()
    )
    return expr(f"array_compact(array({rule_exprs}))")


def not_null_rules(columns: Iterable[str]) -> dict[str, str]:
    """Return the not-null violation condition for each column, keyed by rule name."""
    return {f"not_null:{column}": f"{column} IS NULL" for column in columns}


def split_by_rules(
    df: DataFrame, conditions: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows. Invalid rows list their violated rules in ``reasons``."""
    is_invalid = expr(f"({' OR '.join(conditions.values())}) IS TRUE")
    return df.where(~is_invalid), df.where(is_invalid).withColumn(
        "reasons", violated_rules(conditions)
    )


def find_insert_violations(
    incoming: DataFrame,
    existing: DataFrame,
    required_cols: Sequence[str],
    unique_cols: Sequence[str],
    foreign_keys: Mapping[str, DataFrame],
) -> DataFrame:
    """Return one ``rule`` row for each violation that inserting ``incoming`` into ``existing`` would cause.

    ``foreign_keys`` maps each foreign key column to the table whose ``id`` it references. As long as the incoming
    keys are small enough to broadcast, the existing keys are only scanned, not shuffled.
    """
    row_count = incoming.count() if unique_cols else 0
    violations = [
        incoming.select(
            explode(violated_rules(not_null_rules(required_cols))).alias("rule")
        )
    ]
    for column in unique_cols:
        keys = incoming.select(column)
        conflicting_keys = existing.select(column).join(
            broadcast_if_small(keys, row_count), column, "left_semi"
        )
        duplicates = (
            keys.union(conflicting_keys).groupBy(column).count().where("count > 1")
        )
        violations.append(duplicates.select(lit(f"unique:{column}")))
    for column, parent in foreign_keys.items():
        orphans = (
            incoming.select(col(column).alias("id"))
            .dropna()
            .join(parent, "id", "left_anti")
        )
        violations.append(orphans.select(lit(f"foreign_key:{column}")))
    return reduce(DataFrame.union, violations)


def raise_on_violations(subject: str, violations: DataFrame) -> None:
    """Raise ``ConstraintError`` if ``violations``, which has one ``rule`` row per violation, is not empty."""
    counts = dict(violations.groupBy("rule").count().collect())
    if counts:
        raise ConstraintError(subject, counts)
