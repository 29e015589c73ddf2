"""Line dedup: drop the lines that a site repeats across its pages (menus, notices, footers)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from enrolflow.llm.common import cut


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _frequent_lines(found: DataFrame, totals: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Per site, the lines of ``found`` (site, line) that are there for enough of the site's pages."""
    counts = found.groupBy("site", "line").agg(F.count(F.lit(1)).alias("on")).where(F.col("on") >= min_pages)
    frequent = counts.join(totals, counts["site"].eqNullSafe(totals["site"])).where(F.col("on") > ratio * F.col("pages"))
    return frequent.groupBy(counts["site"].alias("site")).agg(F.collect_list("line").alias("boilerplate"))


#: A line on more than this share of a site's pages belongs to the site's frame, whatever else is on them.
EVERYWHERE = 0.5


def boilerplate_lines(docs: DataFrame, site: str, text: str, ratio: float, min_pages: int, max_share: float) -> DataFrame:
    """Per site, the keys of lines on more than ``ratio`` of its pages and on at least ``min_pages``.

    Copies count once, as they say nothing about the site's frame. These are pages of equal text, and near
    copies, known by lines that only they share: without the lines found on most pages, they consist of
    frequent lines by more than ``max_share`` and have the longest of these in common. A site's list holds
    at most (mean lines a page) / ``ratio`` keys, however large the site.
    """
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x) != "")
    sized = F.array_distinct(F.transform(lines, lambda x: F.struct(F.length(F.trim(x)).alias("size"), _line_key(x).alias("key"))))
    pages = cut(docs.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), sized.alias("lines")).dropDuplicates(["site", "page"]))
    totals = pages.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    lines_on = pages.select("site", F.explode("lines.key").alias("line"))
    rules = _frequent_lines(lines_on, totals, ratio, min_pages).withColumnRenamed("site", "__site")
    frame = _frequent_lines(lines_on, totals, EVERYWHERE, min_pages).select(F.col("site").alias("__framed"), F.col("boilerplate").alias("frame"))

    def size(of: str) -> Column:
        return F.aggregate(of, F.lit(0).cast("bigint"), lambda total, x: total + x["size"])

    common = pages.join(rules, F.col("site").eqNullSafe(F.col("__site"))).withColumn("common", F.filter("lines", lambda x: F.array_contains("boilerplate", x["key"])))
    framed = common.join(frame, F.col("site").eqNullSafe(F.col("__framed")), "left")
    for lines in ("lines", "common"):
        framed = framed.withColumn(f"own_{lines}", F.filter(lines, lambda x: ~F.coalesce(F.array_contains("frame", x["key"]), F.lit(False))))
    is_copy = size("own_common") > max_share * size("own_lines")
    grouped = cut(framed.select("site", is_copy.alias("copy"), F.when(is_copy, F.array_max("own_common")["key"]).otherwise(F.col("page")).alias("page"), F.col("common.key").alias("lines")))
    totals = grouped.select("site", "copy", "page").distinct().groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    return _frequent_lines(grouped.select("site", "copy", "page", F.explode("lines").alias("line")).distinct(), totals, ratio, min_pages)


def drop_site_lines(
    docs: DataFrame, site: str = "source", text: str = "text", ratio: float = 0.02, min_pages: int = 5, max_share: float = 0.5,
) -> DataFrame:
    """``docs`` without boilerplate lines, plus ``n_lines`` and ``n_dropped`` (replaced if present).

    A line, blanks at its ends aside, is boilerplate on a site that shows it on more than ``ratio`` of
    its pages and on at least ``min_pages``, and goes from every page, whatever its share there. Copies of
    a page count as one (see :func:`boilerplate_lines`), so their own text stays for near-duplicate
    removal to settle. Blank lines stay. Null texts stay null with no lines, empty ones have one empty
    line, and rows with a null site form one site.
    """
    rules = boilerplate_lines(docs, site, text, ratio, min_pages, max_share).withColumnRenamed("site", "__site").withColumnRenamed("boilerplate", "__drop")
    lines = F.split(text, "\n")
    kept = F.filter(lines, lambda x: (F.trim(x) == "") | ~F.array_contains("__drop", _line_key(x)))
    joined = docs.drop("n_lines", "n_dropped").join(rules, F.col(site).eqNullSafe(F.col("__site")), "left")
    cleaned = joined.withColumn("__kept", F.when(F.col("__drop").isNotNull(), kept))
    whole = F.col("__kept").isNull()
    counted = cleaned.withColumns({
        "n_lines": F.when(F.col(text).isNull(), 0).otherwise(F.size(lines)),
        "n_dropped": F.when(whole, 0).otherwise(F.size(lines) - F.size("__kept")),
        "__text": F.when(whole, F.col(text)).otherwise(F.array_join("__kept", "\n")),
    })
    return counted.withColumn(text, F.col("__text")).drop("__site", "__drop", "__kept", "__text")
