"""Delivered CSV files: judge each delivery, quarantine bad lines, load typed rows.

Deliveries are registered in a files table (one row per delivery) and their
text in a lines table (one row per line). A delivery is loaded whole or not
at all. Its status is the first that applies:

* ``empty``: no data lines (line 1 is a header and always skipped);
* ``rejected``: a data line cannot be typed;
* ``count_mismatch``: the declared line count is given and differs;
* ``duplicate``: an earlier delivery of the same file name was loaded;
* ``loaded``.

An earlier delivery was loaded exactly when it passed the first three checks
and no delivery before it was, so ``duplicate`` needs only to know whether
any earlier delivery of the name passed them: a window over each file name,
which holds the few re-sends of one file, never a dealer's whole history.
Lines are reduced to per-file counts before they meet the files table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from autoledger.functions.csv import parse_records
from autoledger.schema import RAW_COLUMNS

HEADER_LINE = 1


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header, each with its parsed record in column ``rec``."""
    body = lines.where(F.col("line_no") > HEADER_LINE).select("file_id", "line_no", "line")
    return parse_records(body)


def line_quarantine(lines: DataFrame) -> DataFrame:
    """Every data line that cannot be typed, with the first reason it fails.

    The selection is an explode of a zero-or-one element array rather than a
    filter: a filter on the parse result would be pushed below the parse
    and inline the field split once per reference, while a generator keeps
    the parse evaluated once per line.
    """
    reason = F.col("rec.reason")
    failing = F.when(reason.isNotNull(), F.array(reason)).otherwise(
        F.array().cast("array<string>")
    )
    return data_lines(lines).select(
        "file_id", "line_no", "line", F.explode(failing).alias("reason")
    )


def intrinsic_status(data: Column, bad: Column, declared: Column) -> Column:
    """Status from the delivery alone; NULL when it may load."""
    return (
        F.when(data == 0, F.lit("empty"))
        .when(bad > 0, F.lit("rejected"))
        .when(declared.isNotNull() & (declared != data), F.lit("count_mismatch"))
    )


def line_counts(lines: DataFrame) -> DataFrame:
    """Per delivery: data lines and lines that fail typing."""
    parsed = data_lines(lines)
    return parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_if(F.col("rec.reason").isNotNull()).alias("bad_lines"),
    )


def file_checks(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per delivery with its line counts and status."""
    counts = line_counts(lines)
    joined = files.join(counts, "file_id", "left").select(
        "file_id",
        "file_name",
        "received_at",
        F.coalesce("data_lines", F.lit(0)).cast("long").alias("data_lines"),
        F.coalesce("bad_lines", F.lit(0)).cast("long").alias("bad_lines"),
        "declared_rows",
    )
    own = intrinsic_status(F.col("data_lines"), F.col("bad_lines"), F.col("declared_rows"))
    earlier = Window.partitionBy("file_name").orderBy("received_at", "file_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    passed_before = F.coalesce(F.max(own.isNull()).over(earlier), F.lit(False))
    status = F.coalesce(
        own, F.when(passed_before, F.lit("duplicate")).otherwise(F.lit("loaded"))
    )
    return joined.select(
        "file_id", "file_name", "data_lines", "bad_lines", "declared_rows",
        status.alias("status"), "received_at",
    )


def parsed_records(lines: DataFrame) -> DataFrame:
    """Records after the header as typed columns, with ``reason`` for those that cannot be typed."""
    return data_lines(lines).select("file_id", "line_no", "rec.reason", *[F.col(f"rec.{c}").alias(c) for c in RAW_COLUMNS])


def file_versions(files: DataFrame, parsed: DataFrame) -> DataFrame:
    """One row per file with its record counts and status, the last valid file of a name being the one that counts.

    A file is ``empty`` without records after the header, ``rejected`` if one
    cannot be typed, ``replaced`` if a valid file of its name came later, by
    arrival and then by id, and else ``loaded``.
    """
    counts = parsed.groupBy("file_id").agg(F.count(F.lit(1)).alias("data_lines"), F.count("reason").alias("bad_lines"))
    none = F.lit(0).cast("long")
    counted = files.join(counts, "file_id", "left").select(
        "file_id", "file_name", "received_at", F.coalesce("data_lines", none).alias("data_lines"), F.coalesce("bad_lines", none).alias("bad_lines"))
    own = intrinsic_status(F.col("data_lines"), F.col("bad_lines"), F.lit(None).cast("long"))
    later = Window.partitionBy("file_name").orderBy("received_at", "file_id").rowsBetween(1, Window.unboundedFollowing)
    followed = F.coalesce(F.max(own.isNull()).over(later), F.lit(False))
    return counted.withColumn("status", F.coalesce(own, F.when(followed, F.lit("replaced")).otherwise(F.lit("loaded"))))


def version_changes(versions: DataFrame, parsed: DataFrame) -> DataFrame:
    """What each valid file adds to and removes from the valid file of its name before it.

    Records are compared as bags of typed values. Every record counts once for
    its own file and once against the next version, so equal ones cancel out
    in one grouping, whatever their order, and no record is paired with another.
    """
    valid = versions.where(F.col("status").isin("loaded", "replaced"))
    by_name = Window.partitionBy("file_name").orderBy("received_at", "file_id")
    chain = valid.select("file_id", F.col("file_name").alias("path"), F.lag("file_id").over(by_name).alias("previous_file_id"),
                         F.lead("file_id").over(by_name).alias("next_file_id"))
    uses = chain.select("file_id", F.explode(F.array(
        F.struct(F.when(F.col("previous_file_id").isNotNull(), F.col("file_id")).alias("version"), F.lit(1).alias("sign")),
        F.struct(F.col("next_file_id").alias("version"), F.lit(-1).alias("sign")))).alias("use")).select("file_id", "use.*").where("version is not null")
    net = parsed.join(uses, "file_id").groupBy("version", *RAW_COLUMNS).agg(F.sum("sign").alias("net"))
    changes = net.groupBy(F.col("version").alias("file_id")).agg(
        F.sum(F.greatest("net", F.lit(0))).alias("records_added"), F.sum(F.greatest(-F.col("net"), F.lit(0))).alias("records_removed"))
    return chain.where("previous_file_id is not null").join(changes, "file_id").select(
        "file_id", "path", "previous_file_id", "records_added", "records_removed", (F.col("records_added") + F.col("records_removed") > 0).alias("changed"))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def typed_rows(lines: DataFrame) -> DataFrame:
    """Data lines typed into raw sales columns, keyed by file and line."""
    parsed = data_lines(lines)
    return parsed.select(
        "file_id", "line_no", *[F.col(f"rec.{c}").alias(c) for c in RAW_COLUMNS]
    )


def loaded_rows(files: DataFrame, lines: DataFrame, checks: DataFrame | None = None) -> DataFrame:
    """Typed rows of every delivery whose status is ``loaded``."""
    checks = checks if checks is not None else file_checks(files, lines)
    loaded = checks.where(F.col("status") == "loaded").select("file_id")
    return typed_rows(lines.join(loaded, "file_id", "left_semi"))


def late_rows(files: DataFrame, lines: DataFrame, max_days: int = 30) -> DataFrame:
    """Loaded rows that arrived more than ``max_days`` after their sale date."""
    checks = file_checks(files, lines)
    rows = loaded_rows(files, lines, checks).where(F.col("order_date").isNotNull())
    arrived = checks.where(F.col("status") == "loaded").select(
        "file_id", utc_date(F.col("received_at")).alias("received_date")
    )
    joined = rows.select("file_id", "line_no", "order_date").join(arrived, "file_id")
    late = joined.select(
        "file_id", "line_no", "order_date", "received_date",
        F.datediff("received_date", "order_date").cast("int").alias("days_late"),
    )
    return late.where(F.col("days_late") > max_days)


STATUSES = ("loaded", "duplicate", "rejected", "count_mismatch", "empty")


def dealer_summary(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Per dealer: deliveries by status, data lines loaded and bad lines sent.

    Built on the per-delivery checks (one row per delivery), so the group per
    dealer is a small partial aggregate however many lines its files hold.
    """
    checks = file_checks(files, lines).join(files.select("file_id", "dealer_code"), "file_id")
    status = F.col("status")
    return checks.groupBy("dealer_code").agg(
        F.count(F.lit(1)).alias("deliveries"),
        *[F.count_if(status == s).alias(s) for s in STATUSES],
        F.sum(F.when(status == "loaded", F.col("data_lines")).otherwise(0)).alias("rows_loaded"),
        F.sum("bad_lines").alias("bad_lines"),
    )

