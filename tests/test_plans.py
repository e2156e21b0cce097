"""Plan shape and order-independence checks."""

import inspect
import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careerlens import queries as Q
from careerlens.operators.joins import dictionary_lookup
from careerlens.operators.ranking import first_per_key
from careerlens.operators.reshape import pivot_values, unpivot_slots
from careerlens.plans import occupations as O
from careerlens.plans import profiles as P
from careerlens.plans.lookups import distinct_rows

QUERIES = sorted(
    n for n, f in inspect.getmembers(Q, inspect.isfunction)
    if list(inspect.signature(f).parameters) == ["spark", "source_dir"]
)

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_python_udf_or_cross_join(spark, data_dir, name):
    df = getattr(Q, name)(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, (name, bad)


def _windows(df):
    """(has partition keys, order, functions) of every window in the optimized plan."""
    out, stack = [], [df._jdf.queryExecution().optimizedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "Window":
            out.append((not node.partitionSpec().isEmpty(), node.orderSpec().toString(),
                        node.windowExpressions().toString()))
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return out


@pytest.mark.parametrize("name", QUERIES)
def test_no_window_without_partition_keys_over_data_rows(spark, data_dir, name):
    # A window without partition keys sends every row to one task.  The one
    # allowed case numbers report rows: it runs over one count per sorted
    # partition (_c by _p), never over the rows themselves.
    df = getattr(Q, name)(spark, os.path.join(data_dir, "sf0.001"))
    for partitioned, order, functions in _windows(df):
        if not partitioned:
            assert "_p#" in order and "sum(_c#" in functions, (name, order, functions)


def test_window_check_sees_the_position_offsets(spark, data_dir):
    df = Q.translated_appendix(spark, os.path.join(data_dir, "sf0.001"))
    assert any(not partitioned for partitioned, _, _ in _windows(df))


def test_scans_prune_columns_and_push_filters(spark, data_dir):
    df = Q.top_elements(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(scale_id,LV)" in plan
    assert "std_error" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_results_do_not_depend_on_row_order_or_partitions(spark, data_dir):
    t_dir = os.path.join(data_dir, "odd")
    ratings = spark.read.parquet(f"{t_dir}/ratings.parquet")
    base = Counter(tuple(r) for r in O.top_elements(ratings).collect())
    for n in (1, 5):
        shuffled = ratings.repartition(n, F.rand(seed=n))
        assert Counter(tuple(r) for r in O.top_elements(shuffled).collect()) == base
    lat = Counter(tuple(r) for r in O.latest_ratings(ratings).collect())
    assert Counter(tuple(r) for r in O.latest_ratings(ratings.repartition(7)).collect()) == lat


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c"]), st.sampled_from(["x", "y", None]),
                          st.integers(0, 3)), min_size=1, max_size=20))
def test_keep_first_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k string, v string, n int")
    once = first_per_key(df, ["k"], [("n", "desc", True), ("v", "asc", True)])
    twice = first_per_key(once, ["k"], [("n", "desc", True), ("v", "asc", True)])
    assert sorted(map(tuple, once.collect()), key=str) == sorted(map(tuple, twice.collect()), key=str)


def test_pivot_undoes_unpivot(spark):
    rng = random.Random(5)
    rows = [(f"m{i}", *[rng.choice(["01.0100", "02.0200", ""]) for _ in range(4)]) for i in range(30)]
    wide = spark.createDataFrame(rows, "id string, c1 string, c2 string, c3 string, c4 string")
    long = unpivot_slots(wide, ["id"], ["c1", "c2", "c3", "c4"], "slot", "code", drop_blank=False)
    back = pivot_values(long.withColumn("slot", F.col("slot").cast("string")), ["id"], "slot", "code",
                        {"1": "c1", "2": "c2", "3": "c3", "4": "c4"})
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_dictionary_lookup_can_require_unique_keys(spark):
    df = spark.createDataFrame([("Clerk",)], "t string")
    # Made-up dictionary rows with a repeated key.
    d = spark.createDataFrame([("Clerk", "文员"), ("Clerk", "办事员")], "k string, v string")
    assert dictionary_lookup(df, d, "t", "k", "v", "label").count() == 2
    with pytest.raises(Exception, match="repeated dictionary key"):
        dictionary_lookup(df, d, "t", "k", "v", "label", unique=True).collect()


def test_entry_wage_options(spark):
    prof = spark.createDataFrame(
        [("M", 3, 10, 100.0), ("M", 3, 10, 100.0), ("M", 3, 30, 200.0), ("N", 3, None, 100.0),
         ("N", 3, 10, 300.0)],
        "major_code string, rw int, tot_emp long, a_mean double")
    default = {r.major_code: r.wage for r in P.major_entry_wage(prof).collect()}
    assert default["M"] == pytest.approx(160.0) and default["N"] is None
    once = {r.major_code: r.wage for r in P.major_entry_wage(prof, once_per_wage_row=True).collect()}
    assert once["M"] == pytest.approx(175.0)
    skip = {r.major_code: r.wage for r in P.major_entry_wage(prof, skip_nulls=True).collect()}
    assert skip["N"] == pytest.approx(300.0)


def test_edited_text_reconciliation_flags_unknown_moved_and_emptied_items(spark):
    from careerlens import schemas
    from careerlens.plans.quality import edited_text_reconciliation

    # Made-up editors' returns and dictionaries.
    edits = spark.createDataFrame(
        [("Clerk", "文员", None, None, "写作，阅读", "数学", "新技能,写作", "")],
        schemas.PROFILE_EDITS)
    titles = spark.createDataFrame([("Clerk", "文员", "x")], schemas.TITLE_DICT)
    elements = spark.createDataFrame(
        [("Skills", "Writing", "w", "写作"), ("Skills", "Reading", "r", "阅读"), ("Knowledge", "Math", "m", "数学")],
        schemas.ELEMENT_DICT)
    got = {r.field: r for r in edited_text_reconciliation(edits, titles, elements).collect()}
    # Two skills that were moved to the abilities.
    assert got["abilities"].n_items == 2 and got["abilities"].n_known == 0 and got["abilities"].substantive
    assert got["skills"].unknown_items == ["新技能"] and got["skills"].n_known == 1 and got["skills"].substantive
    assert got["work_activities"].n_items == 0 and got["work_activities"].substantive
    assert got["knowledge"].label_in_dictionary and not got["knowledge"].substantive


def test_cluster_conf_sizes_shuffles_to_the_input():
    from careerlens.session import cluster_conf

    small = cluster_conf(10 << 20)
    assert small["spark.sql.shuffle.partitions"] == "200"
    big = cluster_conf(100 * 2**40)
    assert big["spark.sql.shuffle.partitions"] == "409600"
    assert int(cluster_conf(2**40)["spark.sql.shuffle.partitions"]) == 4096
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert "spark.checkpoint.dir" not in big


def test_band_shares_of_a_complete_major_add_up_to_one(spark, data_dir):
    mix = Q.major_band_mix(spark, os.path.join(data_dir, "sf0.01"))
    per_major = mix.groupBy("major_code").agg(
        F.sum("emp_share").alias("s"), F.count("emp_share").alias("known"), F.count(F.lit(1)).alias("n")
    ).collect()
    complete = [r for r in per_major if r.known == r.n]
    assert complete
    assert all(abs(r.s - 1.0) < 1e-9 for r in complete)
    assert all(r.known == 0 for r in per_major if r.known != r.n)


def test_wage_quartiles_are_ordered_and_exist_where_the_mean_does(spark, data_dir):
    source = os.path.join(data_dir, "sf0.01")
    spread = Q.major_wage_spread(spark, source).where(F.col("wage_median").isNotNull()).collect()
    assert spread
    for r in spread:
        assert r.wage_p25 <= r.wage_median <= r.wage_p75
        assert r.wage_spread == r.wage_p75 - r.wage_p25
    mean = {r.major_code: r.wage for r in Q.major_entry_wage(spark, source).collect()}
    assert all(mean[r.major_code] is not None for r in spread)


def test_repeated_rows_are_shuffled_before_they_are_removed(spark):
    # Removing repeats before the shuffle as well would hold, and spill, nearly the whole input of a task.
    rows = distinct_rows(spark.createDataFrame([("x", 1), ("x", 1), ("x", None), ("x", None), (None, 1)], "a string, b int"))
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.rindex("HashAggregate") < plan.index("Exchange")
    assert Counter(map(tuple, rows.collect())) == Counter([("x", 1), ("x", None), (None, 1)])
