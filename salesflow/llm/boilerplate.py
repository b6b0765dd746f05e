"""Dropping lines that many pages of the same site share.

A line's frequency is relative to its site: the pages of its host that contain it, over all
pages of the host. Menus, banners and footers exceed the ratio; text that a site prints
once does not, however often other sites do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.session import stored
from salesflow.sources.tables import read_table


def host_of(url: Column) -> Column:
    """The lower-case host name of a URL, without user and port; null if there is none."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.lower(host), F.lit(""))


def html_lines(html: Column) -> Column:
    """The visible text of a page, one line for each run of text between tags.

    Scripts, styles and comments go; the five entities that markup itself needs
    are turned into their characters.
    """
    text = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", "\n")
    for entity, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(char))
    return F.btrim(F.regexp_replace(text, r"\s*\n\s*", "\n"), F.lit("\n\t "))


def drop_site_lines(df: DataFrame, text_col: str = "text", host_col: str = "source", max_ratio: float = 0.05,
                    min_pages: int = 2, max_loss: float = 1.0) -> DataFrame:
    """``df`` without the lines that are on more than ``max_ratio`` of their host's pages.

    A line also has to be on ``min_pages`` pages, so that one on a single page never counts
    as repeated, however small the site.
    Lines are compared without outer white space; blank lines stay. Equal texts of
    a host count as one page.

    With ``max_loss`` below 1, text that repeats as a page and not by its frame is kept.
    A line stays if most of its pages would lose more than that share of their characters,
    as near copies would, and a page of nothing but repeated lines is left whole.

    Every row and column is returned. A null text stays null, and pages with a
    null host form one site. Otherwise a page whose lines all go gets an empty text.

    Only hashes of lines are counted, first within each task, and a site keeps at
    most (lines per page / ``max_ratio``) of them, whatever its size.
    """
    host = F.coalesce(F.concat(F.lit("h"), F.col(f"`{host_col}`").cast("string")), F.lit("-"))
    text = F.col(f"`{text_col}`")

    def line_key(line: Column) -> Column:
        return F.xxhash64(F.btrim(line, F.lit(" \t\r")))

    pages = df.where(text.isNotNull()).select(host.alias("host"), F.xxhash64(text).alias("page"),
                                              F.length(text).alias("n_chars"), F.split(text, "\n").alias("lines"))
    totals = pages.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("pages"))
    keys = F.array_distinct(F.transform(F.filter("lines", lambda x: F.btrim(x, F.lit(" \t\r")) != ""), line_key))
    counts = (pages.select("host", "page", F.explode(keys).alias("line")).distinct()
              .groupBy("host", "line").agg(F.count("*").alias("found")).where(F.col("found") >= min_pages))
    frames = (counts.join(totals, "host").where(F.col("found") > max_ratio * F.col("pages"))
              .groupBy("host").agg(F.collect_list("line").alias("frame")))
    frames = stored(frames, "site-lines")
    if max_loss < 1:
        lost = F.filter("lines", lambda x: F.array_contains("frame", line_key(x)) & (F.btrim(x, F.lit(" \t\r")) != ""))
        held = pages.join(frames, "host").select("host", "page", "n_chars", lost.alias("lost")).where(F.size("lost") > 0)
        chars = F.aggregate("lost", F.lit(0), lambda total, x: total + F.length(x) + 1)
        held = held.select("host", "page", (chars > max_loss * F.col("n_chars")).cast("int").alias("copied"),
                           F.explode(F.array_distinct(F.transform("lost", line_key))).alias("line")).distinct()
        frames = stored(held.groupBy("host", "line").agg(F.avg("copied").alias("copied")).where("copied <= 0.5")
                        .groupBy("host").agg(F.collect_list("line").alias("frame")), "site-lines")

    joined = df.select(F.struct("*").alias("row"), host.alias("host")).join(frames, "host", "left")
    text = F.col(f"row.`{text_col}`")
    kept = F.when(F.col("frame").isNull() | text.isNull(), text).otherwise(
        F.array_join(F.filter(F.split(text, "\n"),
                              lambda x: ~F.array_contains("frame", line_key(x)) | (F.btrim(x, F.lit(" \t\r")) == "")), "\n"))
    cleaned = joined.select("row", kept.alias("kept"))
    whole = F.lit(max_loss < 1) & (F.btrim("kept", F.lit(" \t\r\n")) == "")
    result = F.when(whole, text).otherwise(F.col("kept"))
    return cleaned.select(*[(result if c == text_col else F.col(f"row.`{c}`")).alias(c) for c in df.columns])


def page_text_without_site_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible text of every page without the lines its site repeats."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text"))
    # Taking the markup apart costs most; the text is read three times afterwards.
    both = stored(pages.withColumn("n_chars", F.length("text")), "page-text")
    return drop_site_lines(both, "text", "host").withColumn("dropped_chars", F.col("n_chars") - F.length("text"))
