"""Optimizer and codegen barriers that keep long regex chains fast without changing results.

Predicate pushdown inlines the definition of every column that a filter references, so a regex
chain would be re-evaluated for each reference. Whole-stage codegen also compiles consecutive
projections into one Java method, which the JVM does not JIT-compile above 8 KB. Exploding a
single-element array prevents both without adding a stage.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# This many regex extractions compile to about 4 KB.
MAX_REGEXES_PER_METHOD = 8


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a ``withColumn`` expression so that filters on the column do not re-evaluate it."""
    return F.explode(F.array(value))


def filter_without_pushdown(
    df: DataFrame, condition: Column, computed_cols: Sequence[str]
) -> DataFrame:
    """Filter rows by a condition on ``computed_cols`` without re-evaluating those columns.

    This also blocks pushdown of later filters on them. Filters on other columns still reach the scan.
    """
    filtered = df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.struct(*computed_cols))))
    )
    return filtered.withColumns(
        {name: F.col(f"_kept.{name}") for name in computed_cols}
    ).drop("_kept")


def with_rule_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Apply ``withColumns`` to a long list of rules, compiling them into a separate Java method."""
    return df.withColumns({"_once": F.expr("explode(array(1))"), **columns}).drop(
        "_once"
    )
