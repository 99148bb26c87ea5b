"""Boilerplate removal by how common a line is within its site.

Menus, footers and notices repeat on many pages of one site. For each line
the pages of the site that contain it are divided by all pages of the site;
lines above a ratio are dropped from every page of that site.

Copies must not pass for boilerplate. Pages with equal text count once, and pages
that would lose most of their text may be near copies of each other, which is for
document de-duplication to decide. So the common lines are counted again over the
other pages of the site, and those still above the ratio are dropped from every page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import GAP_PATTERN, let, packed, read_documents, stored


def line_pages(pages: DataFrame, min_pages: int) -> DataFrame:
    """Distinct ``pages`` (site, page, lines) per ``site`` and ``line``, from ``min_pages`` on.

    The row with a null line has all pages of the site.
    """
    counted = (pages.select("site", "page", F.explode(F.concat(F.array(F.lit(None).cast("long")), "lines"))
                            .alias("line"))
               .distinct()
               .groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")))
    return counted.where((F.col("pages") >= min_pages) | F.col("line").isNull())


def common_lines(pages: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Lines on more than ``ratio`` of the ``pages`` of their site, as one array per ``site``.

    An array has at most (mean distinct lines of a page / ``ratio``) entries.
    The table is stored, so that Spark knows its size when it plans the join.
    """
    pages = stored(line_pages(pages, min_pages), "line-pages")
    totals = pages.where("line IS NULL").select(F.col("site").alias("of"), F.col("pages").alias("total"))
    common = (pages.where("line IS NOT NULL").join(totals, F.col("site").eqNullSafe(F.col("of")))
              .where(F.col("pages") > ratio * F.col("total")))
    return stored(common.groupBy("site").agg(F.collect_set("line").alias("lines")), "boilerplate")


def boilerplate(docs: DataFrame, text: str, site: str, ratio: float, min_pages: int,
                least_left: float) -> DataFrame:
    """Line hashes to drop, as one array per ``site``."""
    texts = docs.select(F.col(f"`{site}`").alias("site"), F.col(f"`{text}`").alias("text")).where("text IS NOT NULL")
    page, parts = F.xxhash64("text").alias("page"), F.split("text", "\n")
    filled = F.filter(parts, lambda x: F.regexp_replace(x, GAP_PATTERN, "") != "")
    first = common_lines(texts.select("site", page, F.array_distinct(F.transform(
        filled, lambda x: F.xxhash64(x))).alias("lines")), ratio, min_pages)
    found = F.filter(F.transform(parts, lambda x: F.struct(F.xxhash64(x).alias("line"), F.length(x).alias("size"))),
                     lambda x: F.array_contains("common", x["line"]))
    lost = F.aggregate("found", F.lit(0), lambda total, x: total + x["size"] + 1)
    others = (texts.join(first.select(F.col("site").alias("of"), F.col("lines").alias("common")),
                         F.col("site").eqNullSafe(F.col("of")))
              .select("site", page, F.length("text").alias("size"), found.alias("found"))
              .where(F.col("size") - lost >= least_left * F.col("size"))
              .select("site", "page", F.array_distinct(F.col("found.line")).alias("lines")))
    return common_lines(others, ratio, min_pages)


def drop_boilerplate(docs: DataFrame, text: str = "text", site: str = "source", ratio: float = 0.02,
                     min_pages: int = 5, least_left: float = 0.5) -> DataFrame:
    """``docs`` as ``row`` with the cleaned ``text`` and ``dropped_lines`` beside it.

    A line goes when it is on more than ``ratio`` of its site's distinct pages and
    on at least ``min_pages`` of them, also without the pages of which less than
    ``least_left`` would remain. Blank lines stay. Every row comes back: null texts stay
    null, rows with a null site form one site, and repeated rows are cleaned alike.
    """
    common = boilerplate(docs, text, site, ratio, min_pages, least_left)

    def cleaned(old: Column, lines: Column) -> Column:
        parts = F.split(old, "\n")
        return let(F.filter(parts, lambda x: ~F.array_contains(lines, F.xxhash64(x))),
                   lambda kept: F.struct(F.array_join(kept, "\n").alias("text"),
                                         (F.size(parts) - F.size(kept)).alias("dropped")))

    old = F.col(f"row.`{text}`")
    result = (docs.select(packed(docs))
              .join(common, F.col(f"row.`{site}`").eqNullSafe(F.col("site")), "left")
              .select("row", F.when(F.col("lines").isNull() | old.isNull(),
                                    F.struct(old.alias("text"), F.lit(0).alias("dropped")))
                      .otherwise(cleaned(old, F.col("lines"))).alias("new")))
    return result.select("row", F.col("new.text").alias("text"),
                         F.col("new.dropped").cast("long").alias("dropped_lines"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Text of every document without the lines common to its source."""
    cleaned = drop_boilerplate(read_documents(spark, root).select("doc_id", "text", "source"))
    return cleaned.select("row.doc_id", "row.source", "text", "dropped_lines")
