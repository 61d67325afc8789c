"""Asset selection: which catalog assets an export considers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TARGETS = ("all", "known", "unknown")
EXCLUDED_PATHS = ("", "*")


def target_condition(target: str) -> Column:
    """'known': the catalog records a sidecar path (even ''); 'unknown': it does not."""
    if target not in TARGETS:
        raise ValueError(f"target must be one of {TARGETS}, not {target!r}")
    if target == "known":
        return F.col("sidecarPath").isNotNull()
    if target == "unknown":
        return F.col("sidecarPath").isNull()
    return F.lit(True)


def live_condition() -> Column:
    """Not in the trash, and an original path that is not '' or '*' (exact)."""
    return F.col("deletedAt").isNull() & ~F.col("originalPath").isin(*EXCLUDED_PATHS)


def filter_assets(asset: DataFrame, condition: str | Column | None,
                  tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Apply a caller's condition over asset columns.

    A string is parsed as Spark SQL with double-quoted identifiers, so
    ``"createdAt" >= '2025-10-10'`` compares the column and not two strings.
    It may have subqueries over ``asset`` and the named ``tables``, also ones
    that use the asset's own columns. No view of theirs stays behind. The
    condition is trusted code, chosen by whoever runs the export.
    """
    if condition is None:
        return asset
    if isinstance(condition, Column):
        return asset.filter(condition)
    spark = asset.sparkSession
    known = {"asset": asset, **(tables or {})}
    named = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in known)
    words = condition.replace("{", "{{").replace("}", "}}")
    keys = ("spark.sql.ansi.enabled", "spark.sql.ansi.doubleQuotedIdentifiers")
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "true")
        # The alias keeps WHERE from being read as one; the line break ends a comment that the condition may close with.
        return spark.sql(f"WITH {named} SELECT * FROM asset AS asset WHERE ({words}\n)", **known)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def select_assets(asset: DataFrame, target: str = "all", condition: str | Column | None = None,
                  tables: dict[str, DataFrame] | None = None) -> DataFrame:
    """Live assets for a target, after the caller's condition.

    Filters stay above the projection so they push down to the scan.
    """
    return filter_assets(asset, condition, tables).filter(target_condition(target) & live_condition())


def live_assets(asset: DataFrame) -> DataFrame:
    """``(id, originalPath, sidecarPath, known)`` for every live asset."""
    return (select_assets(asset)
            .select("id", "originalPath", "sidecarPath",
                    F.col("sidecarPath").isNotNull().alias("known")))
