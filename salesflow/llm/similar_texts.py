"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

1. Every text becomes the set of hashes of its runs of ``width`` words. Documents with
   equal sets are one from here on.
2. Sets are cut into segments by ranges of the hash. Two similar sets differ in few
   elements, so some segments are the same in both; equal segments bring sets together in
   families, named by their smallest id. A set that has fewer in common with all others
   than any similar one would share is left out, and its text stays where it is.
3. Each family is searched with signature trees (``signature_tree``). A large family is
   dealt over blocks, each with the family's first member, its hub. Members similar to
   the hub are one group. What else could link members of different blocks must involve
   a member that is not similar to the hub, and by the triangle inequality one that is
   very far from the hub is not similar to any that is close: only such pairs are left
   to a second search.
4. Links between groups are resolved to connected components.

No link is missed. A set has more segments than elements in which a similar one can differ,
so some segments are the same in both. Only if all of those are empty do they give no key;
a set with that many empty segments is also filed under its smallest hashes, of which two
similar sets share at least one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from salesflow.llm.components import components
from salesflow.llm.signature_tree import link_sets, similarity
from salesflow.llm.text import read_documents
from salesflow.session import stored

# Documents and hashes of a block, about; a family beyond that gets more blocks.
BLOCK_DOCUMENTS = 2000
BLOCK_HASHES = 2_000_000
# Bits that tell which texts a search may ask for.
MARKS = 1 << 27


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit numbers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, width: int) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``width`` words, A-Z in lower case.

    A text with fewer words has one, of all its words; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(1, len(hashes) - width + 1)
    total = np.full(runs, min(width, len(hashes)), np.uint64)
    for k in range(min(width, len(hashes))):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + runs]
    return np.unique(_mixed(total))


def size_bands(percent: int, largest: int = 1 << 40) -> list[int]:
    """Upper ends of ranges of set sizes; similar sets are in the same range or the next."""
    ends = [1]
    while ends[-1] < largest:
        ends.append(max(ends[-1] + 1, ends[-1] * 10_000 // percent ** 2))
    return ends


def segment_keys(hashes: np.ndarray, percent: int, ends: list[int]) -> np.ndarray:
    """Hashes of the segments of a set, for its range of sizes and for the next if it has similar sets there."""
    return counted_keys(hashes, percent, ends)[0]


def counted_keys(hashes: np.ndarray, percent: int, ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """The keys of a set, and for each how many of its range any similar set there shares at least."""
    keys, least, n = [], [], len(hashes)
    band = int(np.searchsorted(ends, n)) if n else 0
    for b in (band, band + 1):
        # Different sets of at most ends[b] elements differ in one element at least.
        differing = 2 * ends[b] * (100 - percent) // (100 + percent)
        if not n or not differing or b > band and 100 * n < percent * (ends[band] + 1):
            continue
        count = math.ceil(ends[b] * math.log(percent / 100) / math.log(0.4)) + 4
        cuts = np.arange(1, count, dtype=np.float64) * (2.0 ** 64 / count)
        at = np.concatenate([[0], np.searchsorted(hashes, np.minimum(cuts, 2.0 ** 64 - 2048).astype(np.uint64)), [n]])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes, dtype=np.uint64)])
        filled = np.flatnonzero(np.diff(at))
        tag = (filled + (b << 40)).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        keys.append(_mixed(sums[at[filled + 1]] - sums[at[filled]] + tag))
        if count - len(filled) >= count - differing:
            # n - ceil(n * percent / 100) + 1 of the smallest.
            keys.append(_mixed(hashes[:n * (100 - percent) // 100 + 1] ^ np.uint64(b + 1)))
        # A similar set has at most ``most`` elements, and every element in which the two differ changes one segment.
        most = min(ends[b], 100 * n // percent)
        shared = max(1, len(filled) - (n + most) * (100 - percent) // (100 + percent))
        least.append(np.full(sum(map(len, keys)) - sum(map(len, least)), shared, np.int32))
    return np.concatenate([np.zeros(0, np.uint64), *keys]), np.concatenate([np.zeros(0, np.int32), *least])


def describe_sets(df: DataFrame, id_col: str, text_col: str, width: int, percent: int) -> DataFrame:
    """``id, n_shingles, set_a, set_b, keys, least`` of every text; set_a and set_b tell sets apart."""
    rows = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    schema = StructType([StructField("id", rows.schema["id"].dataType), *[StructField(c, LongType()) for c in ("n_shingles", "set_a", "set_b")],
                         StructField("keys", ArrayType(LongType())), StructField("least", ArrayType(IntegerType()))])
    ends = size_bands(percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t.as_py(), width) for t in batch.column(1)]
            keys, least = zip(*[counted_keys(s, percent, ends) for s in sets]) if sets else ((), ())
            at = pa.array(np.cumsum([0, *map(len, keys)], dtype=np.int32))
            flat = np.concatenate([np.zeros(0, np.uint64), *keys]).view(np.int64), np.concatenate([np.zeros(0, np.int32), *least])
            marks = np.array([[len(s), s.sum(dtype=np.uint64), _mixed(s).sum(dtype=np.uint64)] for s in sets], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(marks[:, k]) for k in range(3)],
                                              *[pa.ListArray.from_arrays(at, pa.array(x)) for x in flat]], names=schema.names)

    return rows.mapInArrow(describe, schema)


def _marked(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` with ``likely``: false only where ``id`` is certainly not in ``wanted``.

    The hashes of the wanted ids set bits in bitmaps, which go to every task: at most
    ``MARKS`` bits, 16 MB, however many ids there are. The more ids, the more rows are
    likely without being wanted.
    """
    mark = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    marks = stored(wanted.select(mark.alias("mark")).groupBy(F.bitmap_bucket_number("mark").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("mark")).alias("bits")), "marks")
    at = F.bitmap_bit_position(mark)
    byte = F.conv(F.hex(F.substring("bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.withColumn("bucket", F.bitmap_bucket_number(mark)).join(F.broadcast(marks), "bucket", "left").withColumns(
        {"byte": byte, "bit": (at % 8).cast("int")}).select(*rows.columns, F.expr("coalesce(shiftright(byte, bit) % 2 = 1, false)").alias("likely"))


def only_likely(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``id`` is not in ``wanted``."""
    return _marked(rows, wanted).where("likely").drop("likely")


def without_ids(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """``rows`` whose ``id`` is not in the stored table ``dropped``; only those that may be in it are shuffled."""
    marked = _marked(rows, dropped)
    return marked.where("not likely").union(marked.where("likely").join(dropped, "id", "left_anti").select(marked.columns)).drop("likely")


def meeting_sets(keyed: DataFrame) -> DataFrame:
    """``family, id``: the sets that may be similar to others, in families named by an id.

    ``keyed`` has a row ``id, key, least`` for each key. Most sets share a few keys by
    chance, but each has its ``least`` in common with any similar one, so a set that
    shares fewer with all others has none. A set also leaves the families that hold less
    than half of its least number: two similar sets then still meet in one.
    """
    # The smallest and the largest id are one value each, however many rows share a key.
    by_key = Window.partitionBy("key")
    met = keyed.select("id", "least", F.min("id").over(by_key).alias("family"), F.max("id").over(by_key).alias("last")).where(
        "family != last").groupBy("id", "family").agg(F.sum(1 / F.col("least")).alias("part"))
    own, by_id = F.col("family") == F.col("id"), Window.partitionBy("id")
    rising = by_id.orderBy(own, "part", "family").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Shares are sums of fractions, so the limits leave room for rounding.
    met = met.select("id", "family", F.sum("part").over(by_id).alias("all"), F.sum("part").over(rising).alias("left")).where(
        (F.col("all") > 0.999) & (own | (F.col("left") > 0.499)))
    met = stored(met.select("family", "id"), "families")
    return met.join(met.groupBy("family").agg(F.count("*").alias("sets")).where("sets > 1").select("family"), "family").where("family != id")


def _searched(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Searches each block of ``members(family, block, side, id)``.

    Returns ``family, id, leader, near``: the first member of the id's group in its
    block and the id's similarity to the family's hub.
    """
    # A text goes to its id once, with all the blocks that ask for it, and only if any may.
    asked = stored(members.groupBy("id").agg(F.collect_list(F.struct("family", "block", "side")).alias("asked")), "members")
    rows = asked.join(only_likely(texts, asked), "id").select("id", "text", F.inline("asked"))
    kind = rows.schema["id"].dataType
    schema = StructType([StructField("family", kind), StructField("id", kind), StructField("leader", kind), StructField("near", LongType())])

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by([("side", "ascending"), ("id", "ascending")])
        family, ids = table["family"][0].as_py(), table["id"].to_pylist()
        sets = [shingles(t.as_py(), width) for t in table["text"]]
        side = table["side"].to_numpy()
        hub = ids.index(family) if family in ids else 0
        groups = link_sets(sets, percent, side if side.any() else None, hub)
        near = [int(100 * similarity(s, sets[hub])) for s in sets]
        return pa.table({"family": table["family"], "id": table["id"], "leader": pa.array([ids[g] for g in groups], table["id"].type),
                         "near": pa.array(near, pa.int64())})

    return rows.groupBy("family", "block").applyInArrow(search, schema)


def similar_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """``id_col, n_shingles, component_id`` for every row of ``df``.

    Documents are linked if their sets have a Jaccard similarity of at least ``percent``
    hundredths; ``component_id`` is the smallest id that links lead to. A null text, or
    one without words, has an empty set and is linked with nothing. ``id_col`` names the
    documents; rows that repeat an id are one document with several texts.
    """
    described = stored(describe_sets(df, id_col, text_col, width, percent), "shingle-sets")
    classes = (described.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles").agg(F.min("id").alias("first")))
    firsts = classes.select(F.col("first").alias("id"))

    # One document speaks for all with its set. The others are few, and their keys stay where they are.
    known = described.where("id is not null")
    copies = stored(known.select("id").join(firsts, "id", "left_anti").distinct(), "copies")
    keyed = without_ids(known.select("id", "keys", "least"), copies).select("id", F.inline(F.arrays_zip("keys", "least")).alias("key", "least"))
    meeting = meeting_sets(keyed)
    meeting = stored(meeting.join(only_likely(known.select("id", "n_shingles"), meeting).groupBy("id").agg(
        F.max("n_shingles").alias("n_shingles")), "id"), "members")
    sizes = meeting.groupBy("family").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_HASHES)).cast("int").alias("blocks"))
    spread = meeting.join(sizes, "family").select("family", F.pmod(F.xxhash64("id"), "blocks").cast("int").alias("block"), "id")
    hubs = sizes.select("family", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.col("family").alias("id"))
    texts = df.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    first = stored(_searched(spread.union(hubs).withColumn("side", F.lit(0)), texts, width, percent), "searched")

    links = first.select(F.col("id").alias("a"), F.col("leader").alias("b"))
    split = first.join(sizes.where("blocks > 1").select("family"), "family", "left_semi")
    apart = _left_over(split, percent)
    if not apart.isEmpty():
        second = _searched(apart, texts, width, percent)
        links = links.union(second.select(F.col("id").alias("a"), F.col("leader").alias("b")))
    named = components(links.where("a != b"))

    # From a document to the first with its set, and from there to its component.
    named = classes.join(named, F.col("first") == F.col("node"), "left").select(
        "set_a", "set_b", "n_shingles", F.coalesce("component", "first").alias("component"))
    return described.join(named, ["set_a", "set_b", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def _left_over(split: DataFrame, percent: int) -> DataFrame:
    """Blocks to search for links between members of different blocks of a family.

    Side 0 holds members that are not similar to the hub, side 1 those they might link
    to: each other, and close members if any of side 0 is near enough to the hub.
    """
    rest = split.where(F.col("near") < percent).select("family", "id", "near").distinct()
    counts = rest.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("rows"), F.max("near").alias("nearest"))
    others = split.select("family", "id", "near").distinct().join(counts, "family").where(
        (F.col("near") < percent) | (F.col("nearest") >= 2 * percent - 101))
    columns = others.groupBy("family").agg(F.ceil(F.count("*") / BLOCK_DOCUMENTS).cast("int").alias("columns"))
    grid = counts.join(columns, "family")

    def place(own: str, n: int):
        return F.pmod(F.xxhash64("id", F.lit(n)), F.col(own)).cast("int")

    side_0 = rest.select("family", "id").join(grid, "family").withColumn("column", F.explode(F.sequence(F.lit(0), F.col("columns") - 1))).select(
        "family", (place("rows", 0) * F.col("columns") + F.col("column")).alias("block"), "id", F.lit(0).alias("side"))
    side_1 = others.select("family", "id").join(grid, "family").withColumn("row", F.explode(F.sequence(F.lit(0), F.col("rows") - 1))).select(
        "family", (F.col("row") * F.col("columns") + place("columns", 1)).alias("block"), "id", F.lit(1).alias("side"))
    return side_0.union(side_1)


def one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``df`` that are the first of their group of similar texts, by id.

    Rows that repeat an id and its text are one document and leave one row. Rows without
    an id, which no group can name, are kept.
    """
    groups = similar_groups(df, id_col, text_col, width, percent).select(F.col(f"`{id_col}`").alias("id"), "component_id")
    dropped = groups.where("id is not null").groupBy("id").agg(F.max(F.col("id") == F.col("component_id")).alias("first")).where("not first")
    rows = df.where(F.col(f"`{id_col}`").isNotNull()).select(F.col(f"`{id_col}`").alias("id"), F.struct("*").alias("row"))
    once = without_ids(rows, stored(dropped.select("id"), "similar-to-earlier")).select("row.*")
    repeated = stored(df.groupBy(id_col).agg(F.count("*").alias("rows")).where(F.col("rows") > 1).select(id_col), "repeated-ids")
    if not repeated.isEmpty():
        again = once.join(repeated, id_col, "left_semi").select(df.columns).dropDuplicates([id_col, text_col])
        once = once.join(repeated, id_col, "left_anti").select(df.columns).union(again)
    return once.union(df.where(F.col(f"`{id_col}`").isNull()))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with at least 90 % of their three-word runs in common."""
    return similar_groups(read_documents(spark, data_dir), width=3, percent=90)
