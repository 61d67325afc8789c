"""Line differences between two versions of many documents, as windows and groupings.

Each version is cut into lines. Lines of both versions that have the same
text and the same number among equal lines belong together. Of these, a line
stays if it is in order with the others; the rest counts as removed and added.
All steps group by document, so documents are spread once and no task needs
more than its own. Rows of lines take many times the memory of the saved
documents, so each task gets few of these.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from xmpforge.operators.partitioning import task_partitions

# Unchanged lines shown around changed ones.
CONTEXT = 2
# Saved bytes whose documents one task cuts into lines.
LINE_BYTES = 4 << 20


def _lines(column: str) -> str:
    """The lines of a text as SQL; a line break at its end starts no further line."""
    return rf"if(length({column}) > 0, split(regexp_replace(make_valid_utf8(string({column})), '\n\\z', ''), '\n'), array())"


def _both_versions(pairs: DataFrame) -> DataFrame:
    """``(path, is_old, no, text)``: the lines of both versions, those of a document in one task."""
    # One more partition than a join can have: else Spark would keep the join's own partitions and merge them.
    sides = pairs.repartition(task_partitions(pairs, LINE_BYTES) + 1, "path").selectExpr(
        "path", f"stack(2, true, {_lines('old')}, false, {_lines('new')}) as (is_old, lines)")
    return sides.selectExpr("path", "is_old", "posexplode(lines) as (no, text)")


def _shared_lines(pairs: DataFrame) -> DataFrame:
    """``(path, text, old_no, new_no)``: equal lines of both versions paired in their order, the others alone."""
    lines = _both_versions(pairs)
    among = Window.partitionBy("path", "is_old", "text").orderBy("no")
    return (lines.withColumn("among", F.row_number().over(among)).groupBy("path", "text", "among")
            .agg(F.max(F.when(F.col("is_old"), F.col("no") + 1)).alias("old_no"),
                 F.max(F.when(~F.col("is_old"), F.col("no") + 1)).alias("new_no")).drop("among"))


def matched_lines(pairs: DataFrame) -> DataFrame:
    """``(path, text, old_no, new_no)`` for each line of ``(path, old, new)``; both numbers are set where it stays.

    Numbers count from 1. Null versions have no lines. ``path`` is distinct.
    """
    # In the order of the old version, a line is in order if no earlier one comes later in the new version, or if no
    # later one comes earlier. Either rule alone leaves lines in order; the one that keeps more is taken.
    shared = F.when(F.col("old_no").isNotNull(), F.col("new_no"))
    order = Window.partitionBy("path").orderBy(F.asc_nulls_last("old_no"))
    first, last = Window.unboundedPreceding, Window.unboundedFollowing
    ordered = _shared_lines(pairs).select("*", (shared >= F.max(shared).over(order.rowsBetween(first, 0))).alias("up"),
                          (shared <= F.min(shared).over(order.rowsBetween(0, last))).alias("down"))
    document = Window.partitionBy("path")
    stays = F.when(F.count_if("up").over(document) >= F.count_if("down").over(document), F.col("up")).otherwise(F.col("down"))
    return (ordered.withColumn("stays", F.coalesce(stays, F.lit(False)))
            .selectExpr("path", "text", """explode(if(stays or old_no is null or new_no is null,
                array(named_struct('old_no', old_no, 'new_no', new_no)),
                array(named_struct('old_no', old_no, 'new_no', null), named_struct('old_no', null, 'new_no', new_no)))) as n""")
            .select("path", "text", "n.old_no", "n.new_no"))


def line_counts(pairs: DataFrame) -> DataFrame:
    """``(path, added, removed)``: how many lines each pair adds and removes; pairs without lines are left out.

    A line that only moves counts as neither, so it is enough to know how
    often each version has a text.
    """
    more = (_both_versions(pairs).groupBy("path", "text")
            .agg((F.count_if(~F.col("is_old")) - F.count_if("is_old")).alias("more")))
    return more.groupBy("path").agg(F.sum(F.greatest("more", F.lit(0))).alias("added"),
                                    F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("removed"))


def diff_lines(pairs: DataFrame, context: int = CONTEXT) -> DataFrame:
    """``(path, line_no, line)``: the unified diff of each changed pair, without the lines that name the files."""
    document = Window.partitionBy("path")
    kept = F.col("old_no").isNotNull() & F.col("new_no").isNotNull()
    changed = F.when(kept, 0).otherwise(1)
    # Lines that change follow the unchanged one before them, removed ones first.
    after_old = F.count_if(kept).over(document.orderBy(F.asc_nulls_last("old_no")))
    after_new = F.count_if(kept).over(document.orderBy(F.asc_nulls_last("new_no")))
    placed = matched_lines(pairs).select(
        "*", F.struct(F.when(F.col("old_no").isNotNull(), after_old).otherwise(after_new).alias("after"),
                      F.when(kept, 0).when(F.col("new_no").isNull(), 1).otherwise(2).alias("kind"),
                      F.coalesce("old_no", "new_no").alias("no")).alias("place"))
    order = document.orderBy("place")
    shown = placed.select(
        "*", F.max(changed).over(order.rowsBetween(-context, context)).alias("shown"),
        F.count("old_no").over(order).alias("old_lines"), F.count("new_no").over(order).alias("new_lines"),
        F.row_number().over(order).alias("at")).where("shown = 1")
    hunks = shown.withColumn("hunk", F.col("at") - F.row_number().over(document.orderBy("at")))
    hunk = Window.partitionBy("path", "hunk")

    def extent(side: str):
        """The first line and the number of lines; the line before if there are none."""
        size, last = F.count(f"{side}_no").over(hunk), F.max(f"{side}_lines").over(hunk)
        start = F.when(size > 0, last - size + 1).otherwise(last)
        return F.concat(start.cast("string"), F.when(size == 1, "").otherwise(F.concat(F.lit(","), size.cast("string"))))

    sign = F.when(kept, " ").when(F.col("new_no").isNull(), "-").otherwise("+")
    lines = hunks.select(
        "path", "at", (F.col("at") == F.min("at").over(hunk)).alias("starts"), F.concat(sign, "text").alias("line"),
        F.concat(F.lit("@@ -"), extent("old"), F.lit(" +"), extent("new"), F.lit(" @@")).alias("head"))
    return (lines.selectExpr("path", "at", "posexplode(if(starts, array(head, line), array(line))) as (part, line)")
            .select("path", F.row_number().over(document.orderBy("at", "part")).alias("line_no"), "line"))
