"""Removing the lines that a site repeats on many of its pages.

A line is boilerplate of its site if it stands on more than a given share of the site's
pages, and on two of them at least, as a line of a single page repeats nothing. Pages are
counted by partial aggregation of line hashes. On average a page holds at most L lines,
so at most L / ratio lines of a site can exceed the ratio: each site's boilerplate is one
short array, which joins the pages by site.

Lines are compared without the ASCII white space around them; blank lines stay. Every row is a
page, also if several share a doc_id. A null text
stays null. A null site is a site like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.workspace import cut_lineage


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\n\x0b\x0c\r")))


def site_boilerplate(pages: DataFrame, ratio: float, least_pages: int) -> DataFrame:
    """(line_site, boilerplate): per site, the hashes of the lines over the ratio."""
    lines = pages.select("source", F.explode(F.array_distinct(F.transform(
        F.split("text", "\n"), _line_key))).alias("line"))
    totals = pages.groupBy("source").agg(F.count(F.lit(1)).alias("site_pages"))
    totals = totals.withColumnRenamed("source", "line_site")
    counted = lines.groupBy("source", "line").agg(F.count(F.lit(1)).alias("line_pages"))
    blank = F.xxhash64(F.lit(""))
    return (counted.where((F.col("line_pages") >= least_pages) & (F.col("line") != blank))
            .join(totals, F.col("source").eqNullSafe(F.col("line_site")))
            .where(F.col("line_pages") > F.lit(ratio) * F.col("site_pages"))
            .groupBy("line_site").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(pages: DataFrame, ratio: float = 0.02, least_pages: int = 2) -> DataFrame:
    """(doc_id, source, text, lines, dropped_lines): the pages without boilerplate lines in
    ``text``, and how many lines they had and lost. ``source`` names a page's site."""
    pages = pages.select("doc_id", "source", "text")
    found = cut_lineage(site_boilerplate(pages, ratio, least_pages))
    lines = F.split("text", "\n")
    kept = F.when(F.col("boilerplate").isNull(), lines).otherwise(
        F.filter(lines, lambda line: ~F.array_contains("boilerplate", _line_key(line))))
    return (pages.join(found, pages["source"].eqNullSafe(found["line_site"]), "left")
            .withColumn("kept_lines", kept)
            .withColumns({"lines": F.coalesce(F.size(lines), F.lit(0)),
                          "dropped_lines": F.coalesce(F.size(lines) - F.size("kept_lines"), F.lit(0)),
                          "text": F.array_join("kept_lines", "\n")})
            .select(*pages.columns, "lines", "dropped_lines"))
