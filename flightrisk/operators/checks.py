"""Generic constraint checks that return violations as rows.

Each check is one aggregate per table (partial per partition, so a repeated
value never gathers its rows in one task) or an anti-join against the parent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType



def key_text(c: Column, data_type, fold: bool = True) -> Column:
    """A key as text: folded (upper, right-trimmed) strings, yyyy-MM-dd dates, decimal numbers."""
    if isinstance(data_type, StringType):
        return F.upper(F.rtrim(c)) if fold else c
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def repeated_or_null(df: DataFrame, column: str, fold: bool = True) -> DataFrame:
    """(KeyValue, IssueCount) for values on two or more rows, and for NULL."""
    kt = key_text(F.col(column), df.schema[column].dataType, fold)
    counted = df.groupBy(kt.alias("KeyValue")).agg(F.count(F.lit(1)).alias("IssueCount"))
    return counted.where((F.col("IssueCount") > 1) | F.col("KeyValue").isNull())


def repeated_or_null_many(targets: list[tuple[str, DataFrame, str]], fold: bool = True) -> DataFrame:
    """(TableName, ColumnName, KeyValue, IssueCount) over many (table, frame, column) targets.

    All key values are stacked into one narrow frame and counted by a single
    aggregate, so checking dozens of keys costs one shuffle, not dozens.
    """
    stacked = union_all([
        df.select(F.lit(table).alias("TableName"), F.lit(column).alias("ColumnName"),
                  key_text(F.col(column), df.schema[column].dataType, fold).alias("KeyValue"))
        for table, df, column in targets])
    counted = stacked.groupBy("TableName", "ColumnName", "KeyValue").agg(
        F.count(F.lit(1)).alias("IssueCount"))
    return counted.where((F.col("IssueCount") > 1) | F.col("KeyValue").isNull())


def orphans_many(pairs: list[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """(ChildTable, ChildColumn, KeyValue, IssueCount) for many child/parent key pairs at once.

    ``pairs`` holds (child table, child frame, child column, parent frame,
    parent column).  Child values are counted per column in one aggregate and
    checked against all parent keys in one anti-join.
    """
    children = union_all([
        child.select(F.lit(table).alias("ChildTable"), F.lit(column).alias("ChildColumn"),
                     F.col(column).cast("string").alias("KeyValue"))
        for table, child, column, _, _ in pairs])
    counted = children.groupBy("ChildTable", "ChildColumn", "KeyValue").agg(
        F.count(F.lit(1)).alias("IssueCount"))
    parents = union_all([
        parent.select(F.lit(table).alias("_t"), F.lit(column).alias("_c"),
                      F.col(pcol).cast("string").alias("_v"))
        for table, _, column, parent, pcol in pairs]).distinct()
    cond = ((counted["ChildTable"] == parents["_t"]) & (counted["ChildColumn"] == parents["_c"])
            & (counted["KeyValue"] == parents["_v"]))
    return counted.join(parents, cond, "left_anti")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def column_rule_counts(df: DataFrame, table: str, not_null: list[str] = (),
                       max_length: dict[str, int] | None = None,
                       allowed: dict[str, list[str]] | None = None) -> DataFrame:
    """(TableName, ColumnName, RuleName, IssueCount) for every rule, in one pass."""
    rules: list[tuple[str, str, Column]] = []
    for c in not_null:
        rules.append((c, "not_null", F.col(c).isNull()))
    for c, n in (max_length or {}).items():
        rules.append((c, "max_length", F.length(F.col(c)) > n))
    for c, values in (allowed or {}).items():
        rules.append((c, "allowed_values", F.col(c).isNotNull() & ~F.col(c).isin(values)))
    counts = df.agg(*[F.count_if(cond).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
    stack = ", ".join(f"'{c}', '{r}', r{i}" for i, (c, r, _) in enumerate(rules))
    return counts.selectExpr(
        f"stack({len(rules)}, {stack}) as (ColumnName, RuleName, IssueCount)"
    ).select(F.lit(table).alias("TableName"), "ColumnName", "RuleName", "IssueCount")
