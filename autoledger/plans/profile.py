"""Profiles of the raw sales feed: parsing, cleaning and completeness.

These jobs read the flat feed as loaded and show what the warehouse build
will make of it: how descriptors split, which origins collapse into one
country, which rows will be dropped, repeated or break the build. Each is one
scan of the feed followed by at most one aggregation on a small key, so the
shuffles carry partial aggregates, not rows. Only the search for repeated rows
scans it twice, so that it shuffles hashes and few whole rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from autoledger.functions import (
    base_price,
    brand_of,
    clean_country,
    color_of,
    discount_applied,
    model_of,
    percentage,
    trim_spaces,
)
from autoledger.schema import RAW_COLUMNS, UNNAMED_MODEL

#: Repeated rows are marked by the bits of so many numbers at most, however large the feed is.
MARKS = 1 << 18


def parse_auto(raw: DataFrame) -> DataFrame:
    """Each distinct non-NULL descriptor split into brand, model and color."""
    autos = raw.where(F.col("auto").isNotNull()).select("auto").distinct()
    return autos.select(
        "auto",
        brand_of("auto").alias("brand"),
        model_of("auto").alias("model"),
        color_of("auto").alias("color"),
    )


def clean_countries(raw: DataFrame) -> DataFrame:
    """Each distinct brand origin, NULL included, with its cleaned country name."""
    origins = raw.select("brand_origin").distinct()
    return origins.select("brand_origin", clean_country("brand_origin").alias("country"))


def derive_base_price(raw: DataFrame) -> DataFrame:
    """Each distinct (price, discount) pair with the list price it implies.

    Raises on a discount of 100 or a list price beyond decimal(9,2).
    """
    pairs = raw.where(F.col("price").isNotNull()).select("price", "discount").distinct()
    return pairs.select(
        "price",
        "discount",
        discount_applied("discount").alias("discount_applied"),
        base_price("price", "discount").alias("base_price"),
    )


def descriptor_anomalies(raw: DataFrame) -> DataFrame:
    """Raw rows and distinct descriptors hitting each parsing quirk, zeros included.

    Rows are first counted per distinct descriptor, so the quirks are
    evaluated once per descriptor and the final pass is over that rollup.
    """
    per_auto = (
        raw.where(F.col("auto").isNotNull())
        .groupBy("auto")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    a = F.col("auto")
    classes = {
        "no_color": color_of(a) == "",
        "unnamed_model": model_of(a) == UNNAMED_MODEL,
        "empty_model": model_of(a) == "",
        "extra_field": F.size(F.split(a, ",", -1)) >= 3,
        "empty_brand": brand_of(a) == "",
    }
    flags = per_auto.select(
        "n", *[cond.alias(name) for name, cond in classes.items()]
    )
    totals = flags.agg(
        *[F.coalesce(F.sum(F.when(F.col(k), F.col("n"))), F.lit(0)).alias(f"{k}__rows")
          for k in classes],
        *[F.count_if(F.col(k)).alias(f"{k}__autos") for k in classes],
    )
    stack = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(k).alias("anomaly"),
                    F.col(f"{k}__rows").cast("long").alias("rows"),
                    F.col(f"{k}__autos").cast("long").alias("distinct_autos"),
                )
                for k in classes
            ]
        )
    )
    return totals.select(stack.alias("r")).select("r.*")


def _marks(row_hash: Column) -> list[Column]:
    """The number that marks a row hash, and its bit in there."""
    return [F.pmod(row_hash, F.lit(MARKS)).alias("mark"), F.shiftrightunsigned(row_hash, 58).cast("int").alias("bit")]


def possible_repeats(raw: DataFrame) -> DataFrame:
    """All rows that have an equal one, and a few others that share a mark with them.

    Rows are counted by a hash of all their columns, and each hash that repeats
    sets one bit. As the number of bits is fixed, they can be broadcast at any
    size of the feed; the more rows repeat, the more others pass too.
    """
    row_hash = F.xxhash64(*RAW_COLUMNS)
    repeated = raw.groupBy(row_hash.alias("row_hash")).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    marks = repeated.select(*_marks(F.col("row_hash"))).groupBy("mark").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    marked = raw.select(*RAW_COLUMNS, *_marks(row_hash)).join(F.broadcast(marks), "mark")
    return marked.where(F.getbit("bits", "bit") == 1).select(*RAW_COLUMNS)


def raw_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Groups of rows equal in all nine columns (NULL equal to NULL), with their size."""
    return (
        possible_repeats(raw)
        .groupBy(*RAW_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def column_completeness(raw: DataFrame) -> DataFrame:
    """NULLs, blanks (text that is '' after trimming spaces) and NULL percentage per column."""
    text = {f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)}
    aggs = [F.count(F.lit(1)).alias("__all")]
    for c in RAW_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        blank = F.count_if(trim_spaces(c) == "") if c in text else F.lit(0).cast("long")
        aggs.append(blank.alias(f"{c}__blank"))
    totals = raw.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__null").alias("null_rows"),
            F.col(f"{c}__blank").cast("long").alias("blank_rows"),
            percentage(F.col(f"{c}__null"), F.col("__all")).alias("null_pct"),
        )
        for c in RAW_COLUMNS
    ]
    return totals.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def brand_country_conflicts(raw: DataFrame) -> DataFrame:
    """Brands whose rows name two or more cleaned countries, listed in code-point order.

    Distinct (brand, country) pairs come first, so the per-brand list holds
    one entry per country, not per row.
    """
    pairs = (
        raw.where(F.col("auto").isNotNull())
        .select(brand_of("auto").alias("brand"), clean_country("brand_origin").alias("country"))
        .distinct()
    )
    return (
        pairs.groupBy("brand")
        .agg(
            F.count(F.lit(1)).alias("country_count"),
            F.array_join(F.array_sort(F.collect_list("country")), ", ").alias("countries"),
        )
        .where(F.col("country_count") >= 2)
    )


def raw_fact_reconciliation(raw: DataFrame, rollup: DataFrame | None = None) -> DataFrame:
    """Every raw row accounted for: built sales, dropped for no color, dropped for no person.

    A row whose descriptor is NULL has no color either; the warehouse build
    itself refuses such rows. With the descriptor rollup of ``raw`` at hand,
    its counts are added up and the feed is not scanned again.
    """
    if rollup is None:
        rollup = raw.select("auto", F.lit(1).alias("rows"), F.col("person").isNotNull().cast("int").alias("named_rows"))
    color = color_of("auto")
    no_color = color.isNull() | (color == "")
    total = lambda rows: F.coalesce(F.sum(rows), F.lit(0))
    counted = rollup.agg(
        total("rows").alias("raw_rows"),
        total(F.when(no_color, F.col("rows"))).alias("dropped_no_color"),
        total(F.when(color != "", F.col("rows") - F.col("named_rows"))).alias("dropped_no_person"),
    )
    return counted.select(
        "raw_rows",
        (F.col("raw_rows") - F.col("dropped_no_color") - F.col("dropped_no_person")).alias("fact_rows"),
        "dropped_no_color",
        "dropped_no_person",
    )


def approx_distinct_buyers_by_brand(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per brand, an estimate of its distinct (person, phone) buyer records.

    A HyperLogLog++ sketch per brand is merged across partitions, so a brand
    with most of the feed costs one sketch, not one set of buyers.
    """
    rows = raw.where(F.col("auto").isNotNull() & F.col("person").isNotNull())
    return rows.groupBy(brand_of("auto").alias("brand")).agg(
        F.approx_count_distinct(F.struct("person", "phone"), rsd).alias("buyers")
    )


def approx_top_autos(raw: DataFrame, min_share: float = 0.0075) -> DataFrame:
    """Descriptors holding at least ``min_share`` of the rows with a descriptor.

    Counts per descriptor are exact (partial aggregation keeps the shuffle
    to one row per descriptor and task); the total is a scalar subquery, so
    nothing is pulled to the driver.
    """
    rows = raw.where(F.col("auto").isNotNull())
    total = rows.select(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("auto").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= total * F.lit(min_share))

