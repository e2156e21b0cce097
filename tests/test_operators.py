"""Operators on small rows built here, including odd ones (NULLs, ties,
repeats), checked against brute-force Python."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from careerlens.functions.expressions import (
    MONTH_YEAR, numeric_code_text,
    band_values, cast_numeric, month_year_key, render_template, repair_programme_code,
)
from careerlens.operators.aggregates import (
    aligned_string_agg, ordered_string_agg, weighted_mean, weighted_quantiles,
)
from careerlens.operators.ranking import first_per_key, rows_at_group_max, top_k_with_ties, with_position
from careerlens.operators.reshape import pack_slots, pivot_values, unpivot_slots
from careerlens.settings import OJ_BANDS, RW_BANDS, WAGE_BANDS


def test_top_k_with_ties_matches_brute_force(spark):
    rng = random.Random(7)
    data = [(rng.choice("ab"), float(rng.choice([1, 2, 2, 3, 3, 3, 4, 5]))) for _ in range(300)]
    data += [("a", None), ("c", None)]
    df = spark.createDataFrame(data, "g string, v double")
    got = Counter(tuple(r) for r in top_k_with_ties(df, ["g"], "v", 3).collect())
    want = Counter()
    for g, v in data:
        if v is None:
            continue
        rank = 1 + sum(1 for g2, v2 in data if g2 == g and v2 is not None and v2 > v)
        if rank <= 3:
            want[(g, v, rank)] += 1
    assert got == want


def test_top_k_limits_groups_before_any_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), (F.col("id") / 7).alias("v"))
    plan = top_k_with_ties(df, ["g"], "v", 10)._jdf.queryExecution().executedPlan().toString()
    # One shuffle of the limited groups, and one of each side of the join.
    assert plan.count("Exchange") == 3
    partial = next(x for x in plan.splitlines() if "WindowGroupLimit" in x and "Partial" in x)
    assert "Exchange" not in plan[plan.index(partial):]


def test_top_k_plans_a_partial_limit_before_the_shuffle(spark):
    df = spark.createDataFrame([("a", 1.0)], "g string, v double")
    plan = top_k_with_ties(df, ["g"], "v", 10)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_rows_tied_at_the_boundary_stay_in_several_tasks(spark):
    df = spark.range(0, 4000, 1, 8).selectExpr("'a' AS g", "id", "1.0 AS v")
    tied = top_k_with_ties(df, ["g"], "v", 3).groupBy(F.spark_partition_id()).count().collect()
    assert len(tied) > 1 and sum(r["count"] for r in tied) == 4000


def test_rows_at_group_max_drops_groups_with_a_missing_value(spark):
    df = spark.createDataFrame(
        [("a", 1, 5.0), ("a", 2, 5.0), ("a", 3, 1.0), ("b", 1, 2.0), ("b", 2, None)],
        "g string, c int, v double")
    got = sorted(tuple(r) for r in rows_at_group_max(df, ["g"], "v").collect())
    assert got == [("a", 1, 5.0), ("a", 2, 5.0)]
    kept = sorted(tuple(r) for r in rows_at_group_max(df, ["g"], "v", skip_nulls=True).collect())
    assert ("b", 1, 2.0) in kept


def test_first_per_key_is_independent_of_row_order_and_partitioning(spark):
    rows = [("k", "2016", 3.0, "x"), ("k", "2016", 3.0, "a"), ("k", None, 9.0, "z"),
            ("j", "2015", None, "q"), ("j", "2015", 1.0, "r")]
    order = [("year", "desc", True), ("v", "desc", True)]
    results = set()
    for seed in range(4):
        shuffled = rows[:]
        random.Random(seed).shuffle(shuffled)
        df = spark.createDataFrame(shuffled, "k string, year string, v double, t string").repartition(3)
        results.add(tuple(sorted(tuple(r) for r in first_per_key(df, ["k"], order).collect())))
    assert results == {(("j", "2015", 1.0, "r"), ("k", "2016", 3.0, "a"))}


def test_with_position_numbers_rows_in_order(spark):
    rng = random.Random(3)
    data = [(rng.randint(0, 20), rng.choice(["x", "y", None])) for _ in range(500)]
    df = spark.createDataFrame(data, "a int, b string").repartition(7)
    out = with_position(df, [F.col("a").asc(), F.col("b").asc_nulls_last()]).collect()
    assert sorted(r.position for r in out) == list(range(1, 501))
    by_pos = [(r.a, r.b) for r in sorted(out, key=lambda r: r.position)]
    assert by_pos == sorted(data, key=lambda t: (t[0], t[1] is None, t[1] or ""))


def test_weighted_mean_missing_value_rules(spark):
    df = spark.createDataFrame(
        [("ok", 100.0, 1), ("ok", 200.0, 3), ("ok", None, 0),
         ("null_w", 100.0, None), ("null_x", None, 5), ("zero", 10.0, 0), ("zero", 20.0, 0)],
        "g string, x double, w long")
    got = {r.g: r.m for r in df.groupBy("g").agg(weighted_mean("x", "w").alias("m")).collect()}
    assert got["ok"] == pytest.approx(175.0)
    assert got["null_w"] is None and got["null_x"] is None and got["zero"] is None


def test_bands_at_their_edges(spark):
    df = spark.createDataFrame([(float(x),) for x in
                                [49999, 50000, 50001, 100000, 150000, 150001]] + [(None,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(band_values("x", WAGE_BANDS)).collect()]
    assert got == ["5万以下", None, "5万-10万", "5万-10万", "10万-15万", "15万-20万", None, None]
    rw = spark.createDataFrame([(x,) for x in [6, 7, 10, 11, 12]], "x int")
    assert [r[0] for r in rw.select(band_values("x", RW_BANDS)).collect()] == [
        "初级，2年以下", "中级，2-8年", "中级，2-8年", "高级，10年以上", None]
    oj = spark.createDataFrame([(x,) for x in [3, 4, 5, 6]], "x int")
    assert [r[0] for r in oj.select(band_values("x", OJ_BANDS)).collect()] == [
        "0-3月", "3-12月", "3-12月", "1年以上"]


def test_numeric_reads_of_text(spark):
    df = spark.createDataFrame([("123",), ("50000.5",), ("*",), ("#",), ("",), (None,), ("NaN",),
                                ("1,000",), (" 42 ",)], "t string")
    assert [r[0] for r in df.select(cast_numeric("t")).collect()] == [
        123.0, 50000.5, None, None, None, None, None, None, 42.0]


def test_month_year_and_code_repair(spark):
    df = spark.createDataFrame([("07/2003",), ("13/2003",), ("7/2003",), (None,)], "d string")
    assert [r[0] for r in df.select(month_year_key("d")).collect()] == [200307, None, None, None]
    codes = spark.createDataFrame([(" 01.0101",), ("1.0101",), ("01.0101",), ("NO MATCH",)], "c string")
    assert [r[0] for r in codes.select(repair_programme_code("c")).collect()] == [
        "01.0101", "01.0101", "01.0101", "NO MATCH"]


def test_render_template_prints_missing_values(spark):
    df = spark.createDataFrame([("a", None), ("b", "x")], "p string, q string")
    got = [r[0] for r in df.select(render_template("<{p}|{q}>")).collect()]
    assert got == ["<a|NA>", "<b|x>"]


def test_ordered_and_aligned_lists(spark):
    df = spark.createDataFrame(
        [("g", 1, "b", "x"), ("g", 3, None, "y"), ("g", 2, "a", None), ("h", 1, "z", "w")],
        "g string, pos int, v string, u string")
    lists = {r.g: r.s for r in df.groupBy("g").agg(
        ordered_string_agg("v", [("pos", True)]).alias("s")).collect()}
    assert lists == {"g": "NA,a,b", "h": "z"}
    aligned = {r.g: (r.vs, r.us) for r in aligned_string_agg(
        df, ["g"], [("pos", False)], {"vs": "v", "us": "u"}).collect()}
    assert aligned["g"] == ("b,a,NA", "x,NA,y")


def test_pivot_collision_fails(spark):
    df = spark.createDataFrame([("k", "Skills", "a"), ("k", "Skills", "b")], "k string, m string, e string")
    with pytest.raises(Exception, match="pivot collision"):
        pivot_values(df, ["k"], "m", "e", {"Skills": "skills"}).collect()
    with pytest.raises(Exception, match="pivot collision"):
        pivot_values(df, ["k"], "m", "e", {"Skills": "skills"}).select("k").count()  # no cell is read
    first = pivot_values(df, ["k"], "m", "e", {"Skills": "skills"}, on_duplicate="first").collect()
    assert first[0].skills == "b"


def test_unpivot_and_pack_slots(spark):
    df = spark.createDataFrame([("m", "01.0100", "", None, "01.0100"), ("n", "", None, "", None)],
                               "id string, c1 string, c2 string, c3 string, c4 string")
    long = sorted(tuple(r) for r in unpivot_slots(df, ["id"], ["c1", "c2", "c3", "c4"], "slot", "code").collect())
    assert long == [("m", 1, "01.0100"), ("m", 4, "01.0100")]
    packed = {r.id: r.codes for r in df.select("id", pack_slots(["c1", "c2", "c3", "c4"]).alias("codes")).collect()}
    assert packed == {"m": ["01.0100", "01.0100"], "n": []}


def test_unknown_column_is_an_analysis_error(spark):
    df = spark.createDataFrame([("a",)], "g string")
    with pytest.raises(AnalysisException):
        top_k_with_ties(df, ["g"], "missing", 3).collect()


QUARTILES = {"p25": (1, 4), "p50": (1, 2), "p75": (3, 4)}


def _brute_quantiles(rows, skip_nulls):
    """Lower weighted quantiles by definition, one group at a time."""
    out = {}
    for g in sorted({r[0] for r in rows}):
        grp = [(x, w) for k, x, w in rows if k == g]
        if skip_nulls:
            grp = [(x, w) for x, w in grp if x is not None and w is not None]
            if not grp:
                continue
        n = len(grp)
        total = None if any(w is None for _, w in grp) else sum(w for _, w in grp)
        broken = any(w is None or (x is None and w != 0) for x, w in grp)
        qs = []
        for num, den in QUARTILES.values():
            if broken or total == 0:
                qs.append(None)
                continue
            cands = [x for x, _ in grp if x is not None
                     and den * sum(w2 for x2, w2 in grp if x2 is not None and x2 <= x) >= num * total]
            qs.append(min(cands))
        out[g] = (n, total, *qs)
    return out


@pytest.mark.parametrize("skip_nulls", [False, True])
def test_weighted_quantiles_match_brute_force(spark, skip_nulls):
    rng = random.Random(11)
    rows = [(rng.choice("abc"), float(rng.choice([10, 20, 20, 30, 45, 50])), rng.choice([0, 1, 2, 5, 100]))
            for _ in range(200)]
    # Odd groups: a missing weight, a missing value under weight, a missing value
    # with zero weight, only zero weights, one row, and a hot group of one value.
    rows += [("d", 10.0, None), ("d", 20.0, 3), ("e", None, 4), ("e", 5.0, 1),
             ("f", None, 0), ("f", 7.0, 2), ("f", 9.0, 2), ("g", 1.0, 0), ("g", 2.0, 0),
             ("h", 3.0, 7)]
    rows += [("hot", 40.0, 1)] * 500 + [("hot", 60.0, 2)] * 100
    df = spark.createDataFrame(rows, "g string, x double, w long").repartition(4)
    got = {r["g"]: tuple(r)[1:] for r in
           weighted_quantiles(df, ["g"], "x", "w", QUARTILES, "total", skip_nulls).collect()}
    assert got == _brute_quantiles(rows, skip_nulls)


def test_weighted_quantiles_pre_aggregate_values_and_reuse_the_window_shuffle(spark):
    # Rows are summed per (group, value) map-side before the first shuffle, so a
    # hot group is spread over tasks; the window's shuffle on the group alone
    # then moves one row per distinct value and the final aggregate reuses it.
    df = spark.createDataFrame([("a", 1.0, 2), ("a", 3.0, 1)], "g string, x double, w long")
    q = weighted_quantiles(df, ["g"], "x", "w", QUARTILES)
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "partial_sum" in plan


def test_month_year_takes_no_line_break(spark):
    df = spark.createDataFrame([("07/2012",), ("07/2012\n",), ("13/2012",)], "d string")
    assert [r[0] for r in df.select(F.col("d").rlike(MONTH_YEAR)).collect()] == [True, False, False]


def test_codes_read_as_numbers_keep_text_that_is_none(spark):
    df = spark.createDataFrame([("01.0100",), ("5.0",), ("NO MATCH",), (None,)], "c string")
    assert [r[0] for r in df.select(numeric_code_text("c")).collect()] == ["1.01", "5", "NO MATCH", None]
