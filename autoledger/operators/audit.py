"""Whole-table audits of the declared warehouse rules.

Parquet tables enforce no constraints, so these jobs are the enforcement:
required columns, primary keys and unique names, value ranges and foreign
keys. Each audit returns its violations as a DataFrame; the rebuild and load
jobs refuse to publish while any rule has one.

Tables are passed as ``{name: DataFrame}`` under the warehouse's own names
(``countries``, ``sales``...); ``label`` maps a name to the one reported, so
the same rules audit a stored build (``shop_sales``) or a fresh one.
Required-column and range rules cost one aggregate pass per table; unique
keys and foreign keys need one shuffle each, on the key.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoledger.schema import CHECKS, FOREIGN_KEYS, NOT_NULL, TABLES, UNIQUE

Label = Callable[[str], str]


def _same(name: str) -> str:
    return name


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def check_non_empty(tables: Mapping[str, DataFrame], label: Label = _same,
                    fail: bool = True) -> DataFrame:
    """Row count of each table (repeats included) and whether it is non-empty.

    With ``fail`` set, evaluating the result raises if a table is empty, so a
    load that depends on it stops before it publishes anything.
    """
    frames = []
    for name in TABLES:
        rows = F.count(F.lit(1))
        ok = rows > 0
        if fail:
            ok = F.when(~ok, F.raise_error(F.lit(f"table {label(name)} is empty"))).otherwise(ok)
        frames.append(
            tables[name].agg(
                F.lit(label(name)).alias("table_name"), rows.alias("rows"), ok.alias("non_empty")
            )
        )
    return _union(frames)


def _per_table(rules, table: str):
    return [r for r in rules if r[0] == table]


def audit_not_null(tables: Mapping[str, DataFrame], label: Label = _same) -> DataFrame:
    """NULL count of every required column, zeros included; one pass per table."""
    frames = []
    for name in TABLES:
        cols = [c for t, c in NOT_NULL if t == name]
        counts = tables[name].agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in cols]
        )
        frames.append(
            counts.unpivot([], cols, "column_name", "null_rows").select(
                F.lit(label(name)).alias("table_name"), "column_name", "null_rows"
            )
        )
    return _union(frames)


def audit_unique(tables: Mapping[str, DataFrame], label: Label = _same) -> DataFrame:
    """Values that occur more than once in a primary key or unique name; NULLs never repeat."""
    frames = []
    for name, col in UNIQUE:
        c = F.col(col)
        repeats = (
            tables[name].where(c.isNotNull())
            .groupBy(c.cast("string").alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
        )
        frames.append(
            repeats.select(
                F.lit(label(name)).alias("table_name"),
                F.lit(col).alias("column_name"),
                "value",
                "occurrences",
            )
        )
    return _union(frames)


def audit_check(tables: Mapping[str, DataFrame], label: Label = _same) -> DataFrame:
    """One row per table row and range rule it breaks; only FALSE breaks, NULL passes."""
    frames = []
    for name in TABLES:
        rules = [(rule, pred) for rule, t, pred in CHECKS if t == name]
        if not rules:
            continue
        broken = F.filter(
            F.array(*[F.when(~F.expr(pred), F.lit(rule)) for rule, pred in rules]),
            lambda r: r.isNotNull(),
        )
        frames.append(
            tables[name].select("id", F.explode(broken).alias("rule")).select(
                "rule", F.lit(label(name)).alias("table_name"), "id"
            )
        )
    return _union(frames)


def audit_foreign_key(tables: Mapping[str, DataFrame], label: Label = _same) -> DataFrame:
    """Child rows whose non-NULL key matches no parent id (anti join on the key)."""
    frames = []
    for child, col, parent in FOREIGN_KEYS:
        parent_ids = tables[parent].select(F.col("id").alias("__pid")).where("__pid IS NOT NULL")
        keyed = tables[child].where(F.col(col).isNotNull())
        orphans = keyed.join(parent_ids, F.col(col) == F.col("__pid"), "left_anti")
        frames.append(
            orphans.select(
                F.lit(f"{label(child)}.{col}").alias("fk"),
                F.col("id").alias("child_id"),
                F.col(col).alias("missing_id"),
            )
        )
    return _union(frames)


def audit_summary(tables: Mapping[str, DataFrame], label: Label = _same) -> DataFrame:
    """Violation count of all 40 declared rules, zeros included, with a pass flag.

    Required-column and range rules share one aggregate per table; unique
    rules count the rows of repeated values; foreign keys count orphans.
    """
    frames = []
    for name in TABLES:
        nn = [c for t, c in NOT_NULL if t == name]
        rules = [(rule, pred) for rule, t, pred in CHECKS if t == name]
        checks = [(f"not_null:{label(name)}.{c}", F.col(c).isNull()) for c in nn]
        checks += [(rule, ~F.expr(pred)) for rule, pred in rules]
        counts = tables[name].agg(
            *[F.count_if(cond).alias(f"__c{i}") for i, (_n, cond) in enumerate(checks)]
        )
        per_rule = F.array(
            *[
                F.struct(F.lit(check).alias("check_name"), F.col(f"__c{i}").alias("violations"))
                for i, (check, _cond) in enumerate(checks)
            ]
        )
        frames.append(counts.select(F.explode(per_rule).alias("r")).select("r.*"))
    for name, col in UNIQUE:
        c = F.col(col)
        repeated = (
            tables[name].where(c.isNotNull())
            .groupBy(c)
            .agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1)
        )
        frames.append(
            repeated.agg(
                F.lit(f"unique:{label(name)}.{col}").alias("check_name"),
                F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations"),
            )
        )
    orphans = audit_foreign_key(tables, label)
    for child, col, _parent in FOREIGN_KEYS:
        fk = f"{label(child)}.{col}"
        frames.append(
            orphans.where(F.col("fk") == fk).agg(
                F.lit(f"fk:{fk}").alias("check_name"),
                F.count(F.lit(1)).alias("violations"),
            )
        )
    summary = _union([f.select("check_name", F.col("violations").cast("long")) for f in frames])
    return summary.withColumn("passed", F.col("violations") == 0)


def require_passed(summary: DataFrame) -> None:
    """Raise if any rule of an evaluated :func:`audit_summary` has violations."""
    failed = [
        (r["check_name"], r["violations"])
        for r in summary.where(~F.col("passed")).collect()
    ]
    if failed:
        listed = ", ".join(f"{n} ({v})" for n, v in failed)
        raise ValueError(f"warehouse audit failed: {listed}")
