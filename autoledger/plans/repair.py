"""Repair a warehouse: keep the rows its declared rules would have admitted, and move the others to quarantine.

Tables are judged parents first, so a row whose parent was removed goes too,
down the whole chain. Each table is read once: its rows are staged with the
reason why they go, and both the repaired table and the quarantine come from there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from autoledger.operators import publish
from autoledger.operators.audit import audit_summary, require_passed
from autoledger.operators.staging import written
from autoledger.schema import CHECKS, CURATED, FOREIGN_KEYS, NOT_NULL, TABLES, UNIQUE, Warehouse

VALUE, NAME, PARENT, REPEAT, LINK_CLEARED = REASONS = ("value", "name", "parent", "repeat", "link_cleared")
#: The one link that a row can lose and stay.
OPTIONAL_LINK = ("brands", "country_id")


def judged(name: str, table: DataFrame, kept: dict[str, DataFrame]) -> DataFrame:
    """The rows of a table with the first ``reason`` to remove them, or to clear their link; NULL if there is none."""
    broken = [F.col(c).isNull() for t, c in NOT_NULL if t == name]
    broken += [F.coalesce(~F.expr(rule), F.lit(False)) for _, t, rule in CHECKS if t == name]
    reasons = [F.when(reduce(lambda a, b: a | b, broken), VALUE)]
    if (name, "name") in UNIQUE:
        first = table.where("name is not null").groupBy(F.col("name").alias("_name")).agg(F.min("id").alias("_first"))
        table = table.join(first, F.col("name") == F.col("_name"), "left")
        reasons.append(F.when(F.col("id") > F.col("_first"), NAME))
    for child, col, parent in FOREIGN_KEYS:
        if child == name:
            ids = kept[parent].select(F.col("id").alias(f"_{col}")).distinct()
            table = table.join(ids, F.col(col) == F.col(f"_{col}"), "left")
            lost = F.col(col).isNotNull() & F.col(f"_{col}").isNull()
            reasons.append(F.when(lost, LINK_CLEARED if (child, col) == OPTIONAL_LINK else PARENT))
    return table.select(*CURATED[name].fieldNames(), F.coalesce(*reasons).alias("reason"))


def repaired_table(name: str, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that stay, removed rows) of a judged table; equal removed rows stand there once with their number of ``copies``.

    Of rows that share an id the smallest stays. Only they are compared, so
    the rest of the table is not shuffled whole.
    """
    columns = CURATED[name].fieldNames()
    stay = F.coalesce(F.col("reason") == LINK_CLEARED, F.lit(True))
    repeated = written(rows.where(stay).groupBy("id").count().where("count > 1").select("id"))
    alike = written(rows.where(stay).join(repeated, "id", "left_semi").groupBy(*columns, "reason").agg(F.count("*").alias("copies")))
    first = alike.groupBy("id").agg(F.min(F.struct(*columns, "reason")).alias("first"))
    spare = alike.join(first.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id")).withColumn(
        "copies", F.col("copies") - F.struct(*columns, "reason").eqNullSafe(F.col("first")).cast("int")).where("copies > 0")
    kept = rows.where(stay).join(repeated, "id", "left_anti").unionByName(first.select("first.*"))
    if name == OPTIONAL_LINK[0]:
        kept = kept.withColumn(OPTIONAL_LINK[1], F.when(F.col("reason").isNull(), F.col(OPTIONAL_LINK[1])))
    removed = rows.where(~stay).groupBy(*columns, "reason").agg(F.count("*").alias("copies"))
    return kept, removed.unionByName(spare.select(*columns, F.lit(REPEAT).alias("reason"), "copies"))


def repair_warehouse(spark: SparkSession, wh: Warehouse, target: str, label=lambda name: name) -> DataFrame:
    """Publish a repaired copy of ``wh`` with its quarantine; return ``table_name, id, reason, rows_removed`` per id affected.

    A row goes if it breaks a required-value or range rule, if a smaller id
    has its unique name, if a row it needs is absent or gone, or if it repeats
    an id. A brand without its country stays and loses the link. Raises, and
    publishes nothing, if the copy does not pass every rule.
    """
    version = publish.new_version()
    kept, paths, log = {}, {}, []
    for name in TABLES:
        rows = written(judged(name, wh.table(name), kept))
        stay, removed = repaired_table(name, rows)
        paths |= publish.stage({name: stay.select(*CURATED[name].fieldNames()), f"quarantine_{name}": removed}, target, version)
        kept[name] = spark.read.parquet(paths[name])
        cleared = rows.where(F.col("reason") == LINK_CLEARED).select("id", "reason", F.lit(0).cast("long").alias("copies"))
        affected = spark.read.parquet(paths[f"quarantine_{name}"]).select("id", "reason", "copies").unionByName(cleared)
        place = F.array_position(F.array(*map(F.lit, REASONS)), F.col("reason"))
        log.append(affected.groupBy("id").agg(F.min_by("reason", place).alias("reason"), F.sum("copies").alias("rows_removed")).select(
            F.lit(label(name)).alias("table_name"), "id", "reason", "rows_removed"))
    require_passed(audit_summary(kept))
    paths |= publish.stage({"repairs": reduce(DataFrame.unionByName, log)}, target, version)
    publish.commit(spark, target, version, paths)
    return spark.read.parquet(paths["repairs"])
