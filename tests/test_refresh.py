"""Stored-table updates, the incremental master and the latest-ratings stream
on small made-up inputs, compared with a full recomputation."""

import datetime
import os
import random
from collections import Counter

from pyspark.sql import functions as F

from careerlens import schemas
from careerlens.plans import master as M
from careerlens.plans import occupations as O
from careerlens.plans.refresh import (
    MasterInputs, apply_rating_delivery, apply_ratings_change, merge_wage_release, read_master, read_rating_history,
    read_wage_table, store_master, store_wage_table,
)
from careerlens.sources.tables import Tables
from careerlens.sources.upsert import read_stored, replace_keys, store
from careerlens.streaming.latest_ratings import read_latest_ratings, run_latest_ratings


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_wage_merge_replaces_adds_and_keeps(spark, scratch):
    old = spark.createDataFrame([("S1", "One", 0, "*"), ("S9", "Old", 1, "1")],
                                "soc_code string, soc_title string, tot_emp long, a_mean string")
    new = spark.createDataFrame([("S1", "One", "detailed", 5, 1.0, "1", "100", "90", None)] * 2
                                + [("S2", "Two", "detailed", 7, 1.0, "2", "200", "190", None)], schemas.WAGES)
    path = f"{scratch}/wages"
    store_wage_table(spark, path, old)
    merge_wage_release(spark, path, new)
    once = multiset(read_wage_table(spark, path))
    merge_wage_release(spark, path, new)
    assert multiset(read_wage_table(spark, path)) == once
    assert once == Counter([("S1", "One", 5, "100"), ("S2", "Two", 7, "200"), ("S9", "Old", 1, "1")])


def test_incremental_master_equals_full_master(spark, data_dir, scratch):
    t = Tables(spark, os.path.join(data_dir, "odd"))
    inputs = MasterInputs(t.education, t.tools, t.cip2soc, t.occ2soc, t.wages)
    late = F.col("occ_code").endswith("1")
    path = f"{scratch}/master"
    store_master(spark, path, t.ratings.where(~late), inputs)
    apply_ratings_change(spark, path, t.ratings.where(late), inputs)
    once = multiset(read_master(spark, path))
    apply_ratings_change(spark, path, t.ratings.where(late), inputs)
    full = M.programme_master(inputs.crosswalk, O.top_elements(t.ratings), inputs.requirements,
                              inputs.tool_counts, t.wages)
    assert multiset(read_master(spark, path)) == once == multiset(full)


def test_stream_with_restart_equals_batch(spark, data_dir, scratch):
    ratings = Tables(spark, os.path.join(data_dir, "sf0.001")).ratings
    second = F.pmod(F.xxhash64(*ratings.columns), F.lit(3)) == 0
    ratings.where(~second).repartition(3).write.parquet(f"{scratch}/in")
    run_latest_ratings(spark, f"{scratch}/in", f"{scratch}/latest", f"{scratch}/ckpt", 1)
    ratings.where(second).repartition(2).write.mode("append").parquet(f"{scratch}/in")
    # A repeated file changes nothing.
    ratings.where(second).limit(50).write.mode("append").parquet(f"{scratch}/in")
    run_latest_ratings(spark, f"{scratch}/in", f"{scratch}/latest", f"{scratch}/ckpt", 2)
    run_latest_ratings(spark, f"{scratch}/in", f"{scratch}/latest", f"{scratch}/ckpt", 2)
    assert multiset(read_latest_ratings(spark, f"{scratch}/latest")) == multiset(O.latest_ratings(ratings))


def test_stream_keeps_its_state_in_rocksdb_and_leaves_the_session_as_it_was(spark, data_dir, scratch):
    """The stored table is the only memory of ratings: no state store grows beside it, in RocksDB or elsewhere."""
    store_conf = "spark.sql.streaming.stateStore.providerClass"
    ratings = Tables(spark, os.path.join(data_dir, "sf0.001")).ratings
    ratings.repartition(2).write.parquet(f"{scratch}/in")
    before = spark.conf.get(store_conf, None)
    run_latest_ratings(spark, f"{scratch}/in", f"{scratch}/latest", f"{scratch}/ckpt", 1)
    assert spark.conf.get(store_conf, None) == before
    assert os.path.exists(f"{scratch}/ckpt/offsets/0") and not os.path.exists(f"{scratch}/ckpt/state")
    assert multiset(read_latest_ratings(spark, f"{scratch}/latest")) == multiset(O.latest_ratings(ratings))


def test_replaced_keys_leave_no_stale_row_and_stopped_changes_do_not_count(spark, scratch):
    # Made-up rows: one key has a NULL part.
    schema, keys, path = "a string, b string, v int", ["a", "b"], f"{scratch}/stored"
    store(spark.createDataFrame([("x", None, 1), ("x", "y", 2), ("z", "y", 3), ("w", "w", 4)], schema), path)
    new = spark.createDataFrame([("x", None, 10), ("x", "y", 20)], schema)
    gone = spark.createDataFrame([("w", "w"), ("x", "y")], "a string, b string")
    want = Counter([("x", None, 10), ("x", "y", 20), ("z", "y", 3)])
    for _ in range(2):  # applying the same rows twice changes nothing more
        replace_keys(new, path, keys, gone)
        assert multiset(read_stored(spark, path, keys)) == want
    # A change that was stopped before its end has rows but no number in "done".
    half = spark.createDataFrame([("z", "y", 30, False)], f"{schema}, _key_only boolean")
    half.write.parquet(f"{path}/rows/change_no=3")
    assert multiset(read_stored(spark, path, keys)) == want
    replace_keys(new.where("v = 10"), path, keys)
    assert multiset(read_stored(spark, path, keys)) == want
    store(read_stored(spark, path, keys), f"{scratch}/merged")
    assert multiset(read_stored(spark, f"{scratch}/merged", keys)) == want


def test_merged_changes_read_like_all_changes(spark, scratch):
    rng = random.Random(3)
    want = {k: -1 for k in range(8)}
    store(spark.createDataFrame([*want.items()], "k int, v int"), f"{scratch}/t")
    for n in range(12):
        new, gone = {rng.randrange(10): n for _ in range(2)}, rng.randrange(10)
        keys = spark.createDataFrame([(gone,)], "k int")
        replace_keys(spark.createDataFrame([*new.items()], "k int, v int"), f"{scratch}/t", ["k"], keys, merge_after=3)
        want.pop(gone, None)
        want |= new
        stored = read_stored(spark, f"{scratch}/t", ["k"])
        assert {r.k: r.v for r in stored.collect()} == want
        # However many changes there were, a read lists the last few.
        assert len({os.path.dirname(x) for x in stored.inputFiles()}) <= 4


def brute_force_history(rows):
    months = {}
    for occ, element, scale, value, date in rows:
        if len(date) == 7 and date[:2].isdigit() and 1 <= int(date[:2]) <= 12:
            own = months.setdefault((occ, element, scale), {})
            month = datetime.date(int(date[3:]), int(date[:2]), 1)
            own[month] = max((x for x in (own.get(month), value) if x is not None), default=None)
    periods = []
    for key, own in months.items():
        starts = [m for n, m in enumerate(sorted(own)) if n == 0 or own[m] != own[sorted(own)[n - 1]]]
        periods += [(*key, a, b, own[a]) for a, b in zip(starts, [*starts[1:], None])]
    return Counter(periods)


def test_rating_history_is_the_same_for_all_orders_of_deliveries(spark, scratch):
    rng = random.Random(4)
    rows = [(rng.choice("AB"), rng.choice("xy"), "LV", rng.choice([1.0, 2.0, 2.0, None]), f"{rng.randrange(1, 13):02}/20{rng.randrange(10, 12)}") for _ in range(80)]
    rows += [("A", "x", "LV", 9.0, "13/2010"), ("A", "x", "LV", 9.0, "1/2010")]
    table = spark.createDataFrame([(*r, n % 3) for n, r in enumerate(rows)], "occ_code string, element_id string, scale_id string, data_value double, rated_on string, part int")
    for order in ([0, 1, 2], [2, 0, 2, 1, 0]):
        path = f"{scratch}/history{len(order)}"
        for part in order:
            apply_rating_delivery(spark, path, table.where(F.col("part") == part))
        assert multiset(read_rating_history(spark, path)) == brute_force_history(rows)


def test_deliveries_are_added_without_reading_the_history(spark, scratch, monkeypatch):
    from careerlens.sources import upsert

    # Made-up ratings, one delivery a month.
    kind, path = "occ_code string, element_id string, scale_id string, data_value double, rated_on string", f"{scratch}/history"
    rows = [("A", None, "LV", float(n // 2), f"{n + 1:02}/2010") for n in range(5)]
    read = []
    since = upsert._rows_since
    monkeypatch.setattr(upsert, "_rows_since", lambda *args: read.append(args) or since(*args))
    for row in rows:
        apply_rating_delivery(spark, path, spark.createDataFrame([row], kind))
    assert not read
    want = brute_force_history(rows)
    assert multiset(read_rating_history(spark, path)) == want
    from careerlens.plans.refresh import largest_values, monthly_ratings
    for row in [*rows, rows[0]]:
        upsert.add_rows(monthly_ratings(spark.createDataFrame([row], kind)), path, largest_values, merge_after=2)
    assert multiset(read_rating_history(spark, path)) == want
    assert len({os.path.dirname(x) for x in read_rating_history(spark, path).inputFiles()}) <= 3


def test_stored_months_are_shuffled_and_sorted_once_for_their_periods(spark, scratch):
    # Made-up ratings: missing codes and values, a value that isn't a number, and repeated rows.
    kind = "occ_code string, element_id string, scale_id string, data_value double, rated_on string"
    rows = [("A", "x", "LV", 1.0, "01/2010"), ("A", "x", "LV", None, "02/2010"), (None, "x", "LV", 2.0, "01/2010"), (None, "x", "LV", 2.0, "01/2010"),
            ("B", None, "LV", None, "01/2010"), ("B", None, "LV", None, "03/2010"), ("A", "x", "IM", 3.0, "01/2010"), ("A", "x", "IM", -3.0, "02/2010")]
    later = [("A", "x", "LV", 4.0, "02/2010"), ("A", "x", "LV", 0.5, "01/2010"), ("B", None, "LV", 5.0, "02/2010"), ("C", "x", "LV", float("nan"), "01/2010"), ("C", "x", "LV", 1.0, "01/2010")]
    for part in (rows, later, rows):
        apply_rating_delivery(spark, f"{scratch}/history", spark.createDataFrame(part, kind))
    history = read_rating_history(spark, f"{scratch}/history")
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == plan.count(" Sort [") == 1 and "HashAggregate" not in plan
    number = F.col("data_value").isNull() | ~F.isnan("data_value")
    assert multiset(history.where(number)) == brute_force_history([*rows, *later[:3]])
    assert [r.occ_code for r in history.where(~number).collect()] == ["C"]
