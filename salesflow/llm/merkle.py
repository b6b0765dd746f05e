"""A Merkle manifest of a table: for every row a proof that it belongs to it, unchanged.

Rows are leaves. Within its group a row has a rank, and the digits of the rank to base
three say where it hangs in the tree: grouping away the lowest digit turns every three
consecutive nodes into their parent, which keeps them as nested structs. After
``BLOCK_LEVELS`` digits a block is one row with a small tree in it, so no task ever holds
more of a group than that. The blocks' digests are the leaves of the next tier, until one
block is left for each group; the groups' digests form a tree of the same kind, whose top
is the root of the table.

Proofs are written from the top down. A block opens its tree with nested transforms that
gather the siblings on the way to each leaf. What lies above a block comes to it as one
more row of its group, so nothing is joined there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.text import let
from salesflow.session import stored

FAN_OUT = 3
# Levels of the tree inside one row: 3 ** 6 leaves.
BLOCK_LEVELS = 6
PROOF = "array<struct<place: int, others: array<string>>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and itself, or a dash for null."""
    def field(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*map(field, columns)), 256)


def _joined(digests: Column) -> Column:
    return F.sha2(F.array_join(digests, ""), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings, lowest level first."""
    def parent(node: Column, step: Column) -> Column:
        left = F.slice(step["others"], F.lit(1), step["place"])
        right = F.slice(step["others"], step["place"] + 1, F.lit(FAN_OUT))
        return F.sha2(F.concat(F.array_join(left, ""), node, F.array_join(right, "")), 256)
    return F.aggregate(proof, leaf, parent)


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof in order."""
    return _joined(F.flatten(F.transform(proof, lambda step: step["others"])))


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows(group, id, digest, item)`` with each row's ``rank`` in its group and the ``levels`` of the group's tree.

    The rows are sorted over all tasks and stored with their task and their place in it.
    A table with one row for each task and group then tells how many come before.
    """
    order = ["group", "id", "digest"]
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "group", "digest", "item", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("place")), "merkle-order")
    slices = placed.groupBy("group", "slice").agg(F.count("*").alias("rows"), F.min("place").alias("first"))
    group = Window.partitionBy("group")
    before = F.coalesce(F.sum("rows").over(group.orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    powers = F.array(*[F.lit(FAN_OUT ** k) for k in range(39)])
    total = F.sum("rows").over(group)
    starts = stored(slices.select("group", "slice", (before - F.col("first")).alias("start"),
                                  let(total, lambda n: F.size(F.filter(powers, lambda p: p < n))).alias("levels")), "merkle-starts")
    return placed.join(starts, ["group", "slice"]).select("group", (F.col("place") + F.col("start")).alias("rank"), "levels", "digest", "item")


def _blocks(nodes: DataFrame) -> DataFrame:
    """``group, block, levels, digest, run``: each block of ``nodes(group, rank, levels, digest, item)`` as one tree.

    ``run`` holds the top of the tree as structs ``digit, digest, below``, and so does each
    ``below``, down to the items. A group with fewer levels has a single node on the upper ones.
    """
    digits = [f"digit_{k}" for k in range(BLOCK_LEVELS)]
    rows = nodes.select(
        "group", F.floor(F.col("rank") / FAN_OUT ** BLOCK_LEVELS).alias("block"), "levels",
        *[(F.floor(F.col("rank") / FAN_OUT ** k) % FAN_OUT).cast("int").alias(d) for k, d in enumerate(digits)],
        "digest", F.col("item").alias("below")).repartition("group", "block")
    for k, digit in enumerate(digits):
        node = F.struct(F.col(digit).alias("digit"), "digest", "below")
        rows = rows.groupBy("group", "block", "levels", *digits[k + 1:]).agg(
            F.array_sort(F.collect_list(node), lambda a, b: a["digit"] - b["digit"]).alias("below"))
        digest = F.when(F.col("levels") > k, _joined(F.transform("below", lambda x: x["digest"]))).otherwise(F.col("below")[0]["digest"])
        rows = rows.withColumn("digest", digest)
    return rows.withColumnRenamed("below", "run")


def _tiers(nodes: DataFrame) -> list[DataFrame]:
    """The blocks over ``nodes``, the blocks over those and so on, until each group has one."""
    levels = nodes.agg(F.max("levels")).first()[0] or 0
    tiers = [stored(_blocks(nodes), "merkle-blocks")]
    while levels > BLOCK_LEVELS:
        levels -= BLOCK_LEVELS
        above = tiers[-1].select("group", F.col("block").alias("rank"), F.greatest(F.col("levels") - BLOCK_LEVELS, F.lit(0)).alias("levels"),
                                 "digest", F.struct("group", "block").alias("item"))
        tiers.append(stored(_blocks(above), "merkle-blocks"))
    return tiers


def _opened(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """``item, digest, proof, tops`` for every leaf of ``blocks``.

    ``above(group, block, proof, tops)`` has the rest of the way from each block's top.
    """
    def leaves(run: Column, k: int, proof: Column) -> Column:
        def way(node: Column) -> Column:
            others = F.transform(F.filter(run, lambda x: x["digit"] != node["digit"]), lambda x: x["digest"])
            step = F.struct(node["digit"].alias("place"), others.alias("others"))
            return F.when(F.col("levels") > k, F.concat(F.array(step), proof)).otherwise(proof)
        if k == 0:
            return F.transform(run, lambda x: F.struct(x["below"].alias("item"), x["digest"].alias("digest"), way(x).alias("proof")))
        return F.flatten(F.transform(run, lambda x: let(way(x), lambda p: leaves(x["below"], k - 1, p))))

    met = blocks.select("group", "block", "levels", "run").unionByName(above, allowMissingColumns=True).groupBy("group", "block").agg(
        *[F.first(c, ignorenulls=True).alias(c) for c in ("levels", "run", "proof", "tops")])
    found = leaves(F.col("run"), BLOCK_LEVELS - 1, F.col("proof"))
    return met.select("tops", F.explode(found).alias("leaf")).select("leaf.*", "tops")


def merkle_manifest(df: DataFrame, leaf_col: str = "leaf", id_col: str = "doc_id", group_col: str = "source") -> DataFrame:
    """Every row of ``df`` with ``subroot``, ``root`` and ``proof``.

    ``leaf_col`` holds the rows' digests, as ``row_digest`` gives them. Within a group
    leaves ascend by ``id_col``, nulls first; rows that repeat an id come in the order of
    their digests, each as a leaf of its own. Groups ascend by name, the null group first.
    While several nodes remain, every three consecutive ones become the SHA-256 of their
    digests in a row, the last one or two likewise. What remains of a group is its
    ``subroot``; the subroots make the ``root`` in the same way.

    ``proof`` has one struct for each level: ``others``, the siblings' digests, and
    ``place``, how many of them stand to the left. ``df`` should be narrow: its rows
    travel with the tree. Columns of ``df`` with the names of results are replaced. An
    empty table gives an empty manifest.
    """
    group = F.col(f"`{group_col}`").cast("string")
    results = ("subroot", "root", "proof")
    kept = [c for c in df.columns if c not in results]
    # Stored first, so that looking for the bounds of the sort does not digest the rows twice.
    rows = stored(df.select(F.when(group.isNull(), "0").otherwise(F.concat(F.lit("1"), group)).alias("group"), F.col(f"`{id_col}`").alias("id"),
                            F.col(f"`{leaf_col}`").alias("digest"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("item")), "merkle-leaves")
    tiers = _tiers(_ranked(rows))
    subroots = tiers[-1].select(F.lit("").alias("group"), F.col("group").alias("id"), "digest", F.struct("group", "block").alias("item"))
    upper = _tiers(_ranked(subroots))

    above = upper[-1].select("group", "block", F.array().cast(PROOF).alias("proof"), F.struct(F.col("digest").alias("root")).alias("tops"))
    for blocks in reversed(upper):
        opened = _opened(blocks, above)
        above = opened.select("item.group", "item.block", "proof", "tops")
    above = opened.select("item.group", "item.block", "proof", F.struct("tops.root", F.col("digest").alias("subroot")).alias("tops"))
    for blocks in reversed(tiers):
        opened = _opened(blocks, above)
        if blocks is not tiers[0]:
            above = stored(opened.select("item.group", "item.block", "proof", "tops"), "merkle-paths")
    return opened.select(*[F.col(f"item.`{c}`") for c in kept], "tops.subroot", "tops.root", "proof")
