"""Declarative data quality checks that return violating rows, and a report of failure counts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RowCheck:
    """Base class for checks that evaluate each row independently."""

    name: ClassVar[str]
    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The checked columns."""
        return (self.column,)

    def fails(self) -> Column:
        """Return a predicate that is true for failing rows and false otherwise, never null."""
        raise NotImplementedError

    def violations(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail the check."""
        return df.filter(self.fails())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """The column must not be null. Empty strings pass."""

    name: ClassVar[str] = "not_null"

    def fails(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class AcceptedRange(RowCheck):
    """The column must lie within inclusive bounds, either of which may be omitted. Nulls pass."""

    name: ClassVar[str] = "accepted_range"
    lowest: float | None = None
    highest: float | None = None

    def fails(self) -> Column:
        value = F.col(self.column)
        below_min = F.lit(False) if self.lowest is None else value < self.lowest
        above_max = F.lit(False) if self.highest is None else value > self.highest
        return value.isNotNull() & (below_min | above_max)


@dataclass(frozen=True)
class UniqueCombination:
    """The columns must form a unique composite key. Nulls compare as equal."""

    name: ClassVar[str] = "unique_combination"
    columns: tuple[str, ...]

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each duplicate key with its row count."""
        counts = df.groupBy(*self.columns).agg(F.count("*").alias("n_records"))
        return counts.filter(F.col("n_records") > 1)


@dataclass(frozen=True)
class Unique:
    """The column must not contain duplicate values. Nulls are ignored."""

    name: ClassVar[str] = "unique"
    column: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The checked columns."""
        return (self.column,)

    def violations(self, df: DataFrame) -> DataFrame:
        """Return each duplicate value with its row count."""
        non_null_df = df.filter(F.col(self.column).isNotNull())
        return UniqueCombination(self.columns).violations(non_null_df)


Check = RowCheck | Unique | UniqueCombination


def _check_label_columns(check: Check) -> list[Column]:
    return [
        F.lit(check.name).alias("check_name"),
        F.lit(",".join(check.columns)).alias("column_names"),
    ]


def any_check_fails(checks: Iterable[RowCheck]) -> Column:
    """Return whether a row fails at least one of ``checks``."""
    return reduce(lambda acc, check: acc | check.fails(), checks, F.lit(False))


def failed_checks(checks: Sequence[RowCheck]) -> Column:
    """Return a row's failed checks as an array of ``check_name`` and ``column_names`` structs."""
    return F.array_compact(
        F.array(
            *(
                F.when(check.fails(), F.struct(*_check_label_columns(check)))
                for check in checks
            )
        )
    )


def find_row_violations(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return one row per input row and failed check, in a single scan with predicate pushdown."""
    return df.filter(any_check_fails(checks)).select(
        F.inline(failed_checks(checks)), "*"
    )


def find_out_of_range_values(
    df: DataFrame, checks: Sequence[AcceptedRange]
) -> DataFrame:
    """Like ``find_row_violations``, but add each row's offending value as ``bad_value``."""
    values = [
        F.when(
            F.col("column_names") == check.column, F.col(check.column).cast("double")
        )
        for check in checks
    ]
    return find_row_violations(df, checks).withColumn("bad_value", F.coalesce(*values))


def _count_failures(df: DataFrame, checks: Sequence[Check]) -> Iterable[DataFrame]:
    row_check_counts = [
        F.struct(
            *_check_label_columns(check), F.count_if(check.fails()).alias("failures")
        )
        for check in checks
        if isinstance(check, RowCheck)
    ]
    if row_check_counts:
        yield df.agg(F.array(*row_check_counts).alias("results")).select(
            F.inline("results")
        )
    for check in checks:
        if not isinstance(check, RowCheck):
            yield check.violations(df).agg(
                *_check_label_columns(check), F.count("*").alias("failures")
            )


def quality_report(
    tables: Mapping[str, DataFrame], checks_by_table: Mapping[str, Sequence[Check]]
) -> DataFrame:
    """Return one row per check declared for ``tables``, with its failure count.

    All row checks on a table share one scan. A failing check does not stop or mask the others.
    """
    results = [
        counts.select(F.lit(name).alias("table_name"), "*")
        for name, df in tables.items()
        for counts in _count_failures(df, checks_by_table[name])
    ]
    return reduce(DataFrame.unionByName, results).withColumn(
        "passed", F.col("failures") == 0
    )
