"""Mixing sources to target weights along a curriculum that changes over time.

Every source has a weight that moves linearly from a start to an end value
while training progresses from 0 to 1. The integral of that schedule is the
source's share of the word budget; its running integral says how many of the
source's words are due by any moment. A document's place in its source's stream
is turned into a training position by inverting that running demand, and the
documents are then sorted by position.

Rows with a null source form a source of their own, after all others. Documents
without words take no part in the mix. Repeated rows are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesflow.llm.text import WORD, count_words, read_documents
from salesflow.session import stored

# Start and end weight of the sources, in code point order of their names and
# repeating; their means are 5, 2 and 1.
SCHEDULES = ((6.0, 4.0), (2.0, 2.0), (0.5, 1.5))
# Parts of a source's stream whose positions are written down.
CELLS = 1024
# Rows of the table of these positions that may go to every task, some 64 bytes each.
SENT_CELLS = 500_000


def _source_key(source: Column) -> Column:
    """A text without nulls that sorts as the source does, null last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def _place(doc_id: Column) -> Column:
    """The place of an id in its source's stream, from 0 below 2 ** 63."""
    return F.shiftrightunsigned(F.xxhash64(doc_id), 1)


def _slice(place: Column, slices: int) -> Column:
    return F.floor(place / F.lit(2.0 ** 63) * slices)


def _pick(values: list[float], rank: Column) -> Column:
    return F.element_at(F.array(*[F.lit(float(v)) for v in values]), (rank % len(values) + 1).cast("int"))


def source_targets(sizes: DataFrame, schedules=SCHEDULES, budget: float = 1.5, max_repeats: float = 2.0) -> DataFrame:
    """Words to take from each source: columns ``key, source_size, target, drift``.

    ``sizes`` has one row per source (``key, source_size``). The budget, a
    multiple of all words, is shared by weight; a share stops at
    ``max_repeats`` times its source and what is left over goes to the others
    by weight. That is the water level L with target = min(limit, L * weight):
    with sources sorted by limit / weight, L is the largest of the levels that
    result if exactly the sources before a place are at their limit.
    ``drift`` says how the schedule leans, from -1 (all early) to 1 (all late).
    """
    rank = F.row_number().over(Window.orderBy("key")) - 1
    ranked = sizes.withColumn("rank", rank).select(
        "key", "source_size",
        _pick([(a + b) / 2 for a, b in schedules], F.col("rank")).alias("weight"),
        _pick([(b - a) / (a + b) for a, b in schedules], F.col("rank")).alias("drift"),
        (F.col("source_size") * F.lit(float(max_repeats))).alias("limit"))
    by_ratio = Window.orderBy(F.col("limit") / F.col("weight"), "key")
    before = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) * F.lit(float(budget)) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    return (ranked.withColumn("level", level)
            .withColumn("level", F.max("level").over(everything))
            .select("key", "source_size", "drift",
                    F.greatest(F.lit(0.0), F.least("limit", F.col("level") * F.col("weight"))).alias("target")))


def plan_mix(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             schedules=SCHEDULES, budget: float = 1.5, max_repeats: int = 2, size_col: str | None = None) -> DataFrame:
    """Each row of ``df`` with what the mix takes of it.

    A document's size is its number of words, or what ``size_col`` says; then ``df``
    needs no texts.

    Columns: ``row`` (the input row as a struct), ``size``, ``source_size``,
    ``target`` (its source's) and ``passes``, an array with one struct
    ``taken, position`` for each time the source's stream reaches the row before
    its target is met. The last document of a source is taken in part, so the
    words taken from a source add up to its target, rounded.

    The stream of a source is ordered by a hash of the id. Running sums come in
    two levels, over slices of the hash range and within a slice, so a source
    that holds a third of all rows is spread over many tasks, and the order does
    not depend on the number of slices.
    """
    slices = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = _place(F.col(f"`{id_col}`"))
    size = count_words(F.col(f"`{text_col}`")) if size_col is None else F.coalesce(F.col(f"`{size_col}`").cast("long"), F.lit(0))
    rows = df.select(F.struct("*").alias("row"), _source_key(F.col(f"`{source_col}`")).alias("key"),
                     size.alias("size"), place.alias("place"),
                     _slice(place, slices).alias("slice"))
    sliced = rows.groupBy("key", "slice").agg(F.sum("size").alias("slice_size"))
    targets = source_targets(sliced.groupBy("key").agg(F.sum("slice_size").alias("source_size")),
                             schedules, budget, max_repeats)
    earlier = Window.partitionBy("key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.withColumn("start", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
              .drop("slice_size").join(targets, "key"))

    # Rows that repeat an id are told apart by size and text, so reruns agree.
    text = [F.xxhash64(F.col(f"row.`{text_col}`"))] if text_col in df.columns else []
    within = Window.partitionBy("key", "slice").orderBy("place", F.col(f"row.`{id_col}`"), "size", *text).rowsBetween(Window.unboundedPreceding, -1)
    offset = F.col("start") + F.col("before")
    goal = F.round("target").cast("long")

    def one_pass(k: Column) -> Column:
        at = offset + k * F.col("source_size")
        share = F.coalesce(F.least(F.lit(1.0), F.try_divide(at.cast("double"), F.col("target"))), F.lit(0.0))
        # The running demand (1 - a) t + a t^2 equals the share at this t.
        lean = F.lit(1.0) - F.col("drift")
        position = 2 * share / (lean + F.sqrt(lean * lean + 4 * F.col("drift") * share))
        return F.struct(F.greatest(F.lit(0), F.least("size", goal - at)).cast("long").alias("taken"),
                        F.coalesce(position, F.lit(0.0)).alias("position"))

    passes = F.filter(F.transform(F.sequence(F.lit(0), F.lit(int(max_repeats))), one_pass), lambda p: p["taken"] > 0)
    # A source without words has a target of 0 and no passes.
    return (rows.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(starts, ["key", "slice"])
            .select("row", "size", "source_size", "target", passes.alias("passes")))


def stream_cells(df: DataFrame, id_col: str, text_col: str, source_col: str, **mix) -> DataFrame:
    """``key, cell, pass, first, last, begin, end``: when the mix reaches each part of each source's stream.

    A source's stream is cut into ``CELLS`` parts. ``first`` and ``last`` are places in it,
    ``begin`` and ``end`` the positions of the texts there. The plan behind it knows ids and
    sizes only.
    """
    sizes = stored(df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{source_col}`").alias("source"),
                             count_words(F.col(f"`{text_col}`")).alias("words")), "text-sizes")
    plan = plan_mix(sizes, "id", source_col="source", size_col="words", **mix)
    place = _place(F.col("row.id"))
    taken = plan.select(_source_key(F.col("row.source")).alias("key"), _slice(place, CELLS).alias("cell"), place.alias("place"),
                        F.posexplode(F.filter("passes", lambda p: 2 * p["taken"] >= F.col("size"))).alias("pass", "at"))
    return stored(taken.groupBy("key", "cell", "pass").agg(
        F.min("place").alias("first"), F.max("place").alias("last"), F.min("at.position").alias("begin"), F.max("at.position").alias("end")), "stream-cells")


def mix_documents(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                  schedules=SCHEDULES, budget: float = 1.5, max_repeats: int = 2) -> DataFrame:
    """The rows to train on, in training order, with the columns of ``df``.

    A row comes once for each pass of its source that takes at least half of it,
    whole each time; rows that repeat an id come together. An empty table gives an
    empty table.

    Texts are shuffled once, to be sorted, unless there are hundreds of sources. Each finds its positions by the place of its id
    in its source's stream: between the first and the last text of a cell, texts are as
    far apart as their places.
    """
    cells = stream_cells(df, id_col, text_col, source_col, schedules=schedules, budget=budget, max_repeats=max_repeats)
    cells = F.broadcast(cells) if cells.count() <= SENT_CELLS else cells
    place = _place(F.col(f"`{id_col}`"))
    rows = df.where(F.regexp_like(F.col(f"`{text_col}`"), F.lit(WORD))).select(
        F.struct("*").alias("row"), _source_key(F.col(f"`{source_col}`")).alias("key"), place.alias("place"), _slice(place, CELLS).alias("cell"))
    along = F.coalesce(F.try_divide((F.col("place") - F.col("first")).cast("double"), (F.col("last") - F.col("first")).cast("double")), F.lit(0.0))
    position = F.col("begin") + along * (F.col("end") - F.col("begin"))
    return (rows.join(cells, ["key", "cell"]).where(F.col("place") <= F.col("last"))
            .select("row", position.alias("position"))
            .orderBy("position", F.col(f"row.`{id_col}`"), F.xxhash64(F.col(f"row.`{text_col}`")))
            .select("row.*"))


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words the mix takes of every document, beside its source's size and target."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", count_words(F.col("text")).alias("words"))
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, p: total + p["taken"])
    first = F.try_element_at("passes", F.lit(1))["position"]
    return plan_mix(docs, size_col="words").select(F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target",
                                 taken.alias("taken"), first.alias("position"))
