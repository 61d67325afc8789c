"""Manifests saved as one JSON array, read by many tasks.

An array may be larger than a worker's memory, so its file is read in pieces
that end at commas. Running totals over the pieces tell which commas stand
inside a text or a nested value; the others end an element. The totals of a
file's splits are added up in a small table with one row per split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from xmpforge.session import materialize
from xmpforge.sources.manifest import parse_manifest_lines

# A piece without escaped characters, as SQL; then without its texts, if it starts outside or inside one.
_BARE = r"regexp_replace(value, '(?s)\\\\.', '')"
_OUTSIDE = r"""regexp_replace({0}, '"[^"]*("|\\z)', '')"""


def _depth(text: str) -> str:
    """How much deeper in brackets a text ends than it starts."""
    return rf"length(regexp_replace({text}, '[^\\[{{]', '')) - length(regexp_replace({text}, '[^\\]}}]', ''))"


def _running(pieces: DataFrame, value: str, name: str) -> DataFrame:
    """Add the total of ``value`` over a file's pieces, up to and with each one."""
    valued = materialize(pieces.withColumn("_value", F.expr(value)), "pieces")
    splits = valued.groupBy("file", "split").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    before = splits.select("file", "split", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = F.sum("_value").over(Window.partitionBy("file", "split").orderBy("row"))
    return valued.join(before, ["file", "split"]).withColumn(name, within + F.col("_before")).drop("_value", "_before")


def array_elements(spark: SparkSession, path: str, source: str = "_metadata.file_path") -> DataFrame:
    """``(source, line_no, text)``: the elements of the JSON array in each file below ``path``, counted from 1.

    ``source`` names a column of the files' folders to use instead of the
    file's path. Blank files have no elements. A file that isn't one array
    is an error.
    """
    pieces = spark.read.option("lineSep", ",").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"), F.monotonically_increasing_id().alias("row"),
        F.col(source).cast("string").alias("source"), "value")
    quoted = _running(pieces, rf"length({_BARE}) - length(replace({_BARE}, '\"', ''))", "quotes")
    starts_inside = rf"(quotes - (length({_BARE}) - length(replace({_BARE}, '\"', '')))) % 2 = 1"
    outside = _OUTSIDE.format(f"concat(if({starts_inside}, '\"', ''), {_BARE})")
    nested = _running(quoted, _depth(outside), "depth")
    parts = materialize(_running(nested, "int(quotes % 2 = 0 and depth <= 1)", "ends").withColumn(
        "element", F.expr("ends - int(quotes % 2 = 0 and depth <= 1) + 1")).withColumn("at", F.struct("split", "row")), "parts")

    files = parts.groupBy("file").agg(
        F.count_if(F.expr("quotes % 2 = 0 and depth < 1")).alias("closed"), F.max_by("depth", "at").alias("depth"),
        F.min_by("value", "at").alias("head"), F.max_by("value", "at").alias("tail"), F.count("*").alias("pieces"),
        F.max("element").alias("last"), (F.sum(F.octet_length("value") + 1) == F.max("size")).alias("goes_on"))
    blank = r"pieces = 1 and head rlike '^\\uFEFF?[ \\t\\r\\n]*\\z'"
    whole = (r"closed = 1 and depth = 0 and not goes_on and head rlike '^\\uFEFF?[ \\t\\r\\n]*\\[' "
             r"and tail rlike '\\][ \\t\\r\\n]*\\z'")
    if broken := files.where(f"not ({blank}) and not ({whole})").select("file").limit(3).collect():
        raise ValueError(f"not one whole JSON array: {[r.file for r in broken]}")
    text = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "value"))), lambda x: x.value), ",")
    return (parts.groupBy("file", "element").agg(F.first("source").alias("source"), text.alias("text"))
            .join(files.select("file", "last"), "file").selectExpr("source", "element as line_no", r"""
                regexp_replace(regexp_replace(text, if(element = 1, '^\\uFEFF?[ \\t\\r\\n]*\\[', '^\\b\\B'), ''),
                               if(element = last, '\\][ \\t\\r\\n]*\\z', '^\\b\\B'), '') as text""", "last")
            .where(r"last > 1 or text rlike '[^ \\t\\r\\n\\uFEFF]'").drop("last"))


def read_array_manifest(spark: SparkSession, path: str, source: str = "_metadata.file_path") -> DataFrame:
    """``(source, position, <record fields>)`` for every usable element of the arrays below ``path``.

    ``position`` counts all elements of an array from 1. An element that is no
    JSON makes the file none either, which is an error.
    """
    elements = materialize(array_elements(spark, path, source), "elements")
    usable = F.expr("""if(reason in ('blank', 'not_json'),
        raise_error(concat('element ', line_no, ' of ', source, ' is no JSON')), reason is null)""")
    return parse_manifest_lines(elements).where(usable).drop("reason").withColumnRenamed("line_no", "position")
