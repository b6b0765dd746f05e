"""Mixing and grouping documents with odd ids, sources and texts."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from salesflow.llm import similar_texts
from salesflow.llm.curriculum import mix_documents, plan_mix
from salesflow.llm.similar_texts import one_of_each, only_likely, without_ids


def test_mix_is_sorted_by_the_positions_of_the_plan(spark):
    rows = [(i, "w " * (i % 7), "abc"[i % 3]) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    passes = F.filter("passes", lambda p: 2 * p["taken"] >= F.col("size"))
    plan = sorted((r.position, r.doc_id) for r in plan_mix(df).select("row.doc_id", F.explode(passes).alias("p")).select("doc_id", "p.position").collect())
    mixed = [r.doc_id for r in mix_documents(df).collect()]
    assert sorted(mixed) == sorted(i for _, i in plan)
    # Each comes where the plan has it, but for a few texts of a hundred that share a cell of their stream.
    left = {}
    for position, i in plan:
        left.setdefault(i, []).append(position)
    assert all(abs(left[i].pop(0) - position) < 0.03 for i, (position, _) in zip(mixed, plan))


def test_texts_are_only_shuffled_to_be_sorted(spark):
    rows = [(i, f"w{i} w", "abc"[i % 3]) for i in range(30)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        plan = mix_documents(spark.createDataFrame(rows, "doc_id int, text string, source string"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_mix_with_a_source_without_words_and_repeated_ids(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (1, "d", "x"), (2, "", "empty"), (3, None, "empty"), (None, "e f", None)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string")
    plan = {(r["row"]["doc_id"], r["row"]["text"]): r for r in plan_mix(df).collect()}
    assert plan[2, ""].target == 0 and plan[2, ""].passes == [] and plan[3, None].passes == []
    mixed = [tuple(r) for r in mix_documents(df).collect()]
    assert mixed and set(mixed) <= set(rows) and all(r[2] != "empty" for r in mixed)
    assert mixed == [tuple(r) for r in mix_documents(df.repartition(5)).collect()]


def test_one_of_each_keeps_rows_without_an_id_and_one_of_repeated_ones(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (1, "another text with the same id"), (2, text), (3, "alone"), (None, text), (None, None), (4, None), (4, None)]
    got = one_of_each(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, [rows[0], rows[2], rows[4], rows[5], rows[6], rows[7]]))
    assert one_of_each(spark.createDataFrame([], "doc_id int, text string")).count() == 0


def test_likely_rows_hold_all_wanted_ones(spark):
    ids = spark.range(5000)
    wanted = ids.where("id % 9 = 4")
    kept = only_likely(ids, wanted)
    assert kept.join(wanted, "id").count() == wanted.count() and kept.count() < 1.01 * wanted.count()
    rest = without_ids(ids.union(spark.sql("select cast(null as bigint)")), wanted)
    assert rest.count() == 5001 - wanted.count() and rest.join(wanted, "id").count() == 0


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_similar_sets_always_share_a_key(percent):
    rng, ends = np.random.default_rng(percent), similar_texts.size_bands(percent)
    for n in [*range(1, 40)] * 60 + [200, 700, 3000] * 20:
        # As few elements in common as the limit allows.
        size = int(rng.integers(n * percent // 100 + (n * percent % 100 > 0), n + 1))
        both = -(-percent * (n + size) // (100 + percent))
        if both > size:
            continue
        drawn = np.unique(rng.integers(0, 1 << 64, n + size - both, np.uint64))
        drawn = rng.permutation(drawn)
        a, b = np.sort(drawn[:n]), np.sort(np.concatenate([drawn[:both], drawn[n:]]))
        if len(a) == len(b) == both:
            continue
        keys = [similar_texts.segment_keys(x, percent, ends) for x in (a, b)]
        assert len(np.intersect1d(*keys)), (n, size, both)


@pytest.mark.parametrize("percent", [50, 80, 90])
def test_only_sets_that_share_enough_keys_meet(spark, percent):
    rng, ends, rows = np.random.default_rng(percent), similar_texts.size_bands(percent), []
    common = rng.integers(0, 1 << 64, 40, np.uint64)
    pairs = [(n, int(rng.integers(-(-n * percent // 100), n + 1))) for n in [*range(12, 60)] * 3 + [300, 700, 2000] * 5]
    for k, (n, size) in enumerate(pairs):
        both = min(size, -(-percent * (n + size) // (100 + percent)))
        drawn = rng.permutation(np.unique(rng.integers(0, 1 << 64, n + size - both, np.uint64)))
        for i, own in enumerate((drawn[:n], np.concatenate([drawn[:both], drawn[n:]]))):
            keys, least = similar_texts.counted_keys(np.sort(own), percent, ends)
            rows += [(2 * k + i, int(x), int(y)) for x, y in zip(keys.view(np.int64), least)]
    # Large sets that have only a few elements in common with each other; half is so few that some meet by chance.
    for k in range(50):
        own = np.unique(np.concatenate([common, rng.integers(0, 1 << 64, 1500, np.uint64)]))
        keys, least = similar_texts.counted_keys(own, percent, ends)
        rows += [(10_000 + k, int(x), int(y)) for x, y in zip(keys.view(np.int64), least)]
    families = {}
    for family, i in similar_texts.meeting_sets(spark.createDataFrame(rows, "id long, key long, least int")).select("family", "id").collect():
        families.setdefault(i, {i}).add(family)
    assert all(families.get(2 * k, {2 * k}) & families.get(2 * k + 1, {2 * k + 1}) for k in range(len(pairs)))
    assert percent == 50 or not any(i >= 10_000 for i in families)
