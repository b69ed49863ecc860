"""Placement by weight: shares, movement when weights change, and slots without gaps."""

from collections import Counter

from pyspark.sql import functions as F

from courtline.llm.sharding import even_tree, with_new_shard, with_shard, with_slot


def placed(df, tree):
    return {r.doc_id: r.shard for r in with_shard(df, "doc_id", tree).collect()}


def test_new_shard_takes_rows_only_into_itself(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    before, after = placed(ids, even_tree()), placed(ids, with_new_shard(even_tree()))
    assert set(before.values()) == set(range(40))
    moved = [i for i in before if before[i] != after[i]]
    assert {after[i] for i in moved} == {40}
    assert 300 < len(moved) < 700
    assert max(Counter(before.values()).values()) < 650


def test_heavier_shard_moves_rows_only_into_its_own_subtree(spark):
    ids = spark.range(20_000).withColumnRenamed("id", "doc_id")
    tree = [[[1.0, 1.0], [2.0]], [[1.0], [3.0, 1.0]]]
    heavier = [[[1.0, 1.0], [2.0]], [[1.0], [5.0, 1.0]]]
    before, after = placed(ids, tree), placed(ids, heavier)
    shares = Counter(before.values())
    assert abs(shares[4] / len(before) - 3 / 9) < 0.02
    region = lambda shard: int(shard >= 3)
    assert not any(region(before[i]) == 1 and region(after[i]) == 0 for i in before)
    assert all(before[i] == after[i] for i in before if region(after[i]) == 0)


def test_slots_run_from_zero(make_docs):
    rows = [(i % 500, f"t{i % 3}") for i in range(3000)] + [(None, None)] * 4
    df = with_shard(make_docs(rows).withColumn("slot", F.lit("old")), "doc_id", even_tree())
    slots = with_slot(df, "shard", 40_000).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert sum(len(r.slots) for r in slots) == len(rows)
    assert all(r.slots == list(range(len(r.slots))) for r in slots)
    assert with_slot(with_shard(make_docs([]), "doc_id", even_tree()), "shard", 0).count() == 0
