"""Complements, comparisons of versions and returned values on rows made up for these tests."""

import os

import pytest

from careerlens import schemas
from careerlens.functions.expressions import numeric_code_text
from careerlens.operators.aggregates import complement_sums
from careerlens.operators.compare import changed_values, fill_missing_values
from careerlens.operators.joins import join_on
from careerlens.plans import demand as D
from careerlens.plans.majors import numeric_code_matches


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_complements_leave_nothing_where_no_row_is_left(spark):
    df = spark.createDataFrame([("a", "x", 3), ("b", "x", 4), ("c", "x", 0), ("a", "y", 5)], "g string, w string, n long")
    assert rows(complement_sums(df, ["w"], {"n": "others"}).select("w", "g", "others")) == [
        ("x", "a", 4), ("x", "b", 3), ("x", "c", 7), ("y", "a", 0)]


def test_requirement_gap_by_hand(spark):
    occupations = spark.createDataFrame([("M1", "A"), ("M1", "B"), ("M2", "B"), ("M2", "C"), ("M3", "D")], "major_code string, occ_code string")
    top = spark.createDataFrame([(o, "Skills", e) for o, e in ("A1", "A2", "B1", "C3", "A1")] + [("D", "Knowledge", "9")],
                                "occ_code string, measure string, element_id string")
    # Element 1: two of two in M1, one of two elsewhere.  M2 has it in one of two, M1 in all.
    assert rows(D.element_requirement_gap(occupations, top)) == [
        ("M1", "Skills", "1", 2, 1.0, 0.5, 1), ("M1", "Skills", "2", 1, 0.5, 0.0, 2),
        ("M2", "Skills", "3", 1, 0.5, 0.0, 1), ("M3", "Knowledge", "9", 1, 1.0, 0.0, 1)]


def test_requirement_gap_never_pairs_majors(spark, data_dir):
    from careerlens.queries import element_requirement_gap

    plan = element_requirement_gap(spark, os.path.join(data_dir, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    joins = [x for x in plan.splitlines() if "Join" in x]
    assert joins and not any("Cross" in x for x in joins)
    # Majors meet other rows by occupation, element or their own code only.
    assert all("occ_code" in x or "element_id" in x or "major_code" in x or "soc_code" in x or "cip_code" in x or "measure" in x for x in joins)


def test_wage_premium_of_an_empty_rest_is_null(spark):
    occ2soc = spark.createDataFrame([(o, "t", s, "d") for o, s in ("A1", "B2", "C3", "D9")], schemas.OCC2SOC)
    wages = spark.createDataFrame([("1", "", "", 3, 1.0, "", "0.1", "", None)] * 2 + [("2", "", "", 7, 1.0, "", "0.2", "", None),
                                  ("3", "", "", 5, 1.0, "", "*", "", None)], schemas.WAGES)
    top = spark.createDataFrame([(o, "Skills", e) for o, e in ("A1", "A2", "B1", "C3", "D1")], "occ_code string, measure string, element_id string")
    got = {r.element_id: r for r in D.element_wage_premium(occ2soc, wages, top).collect()}
    assert set(got) == {"1", "2"}
    assert (got["1"].n_with, got["1"].n_without, got["1"].wage_without, got["1"].wage_ratio) == (2, 0, None, None)
    assert (got["2"].n_with, got["2"].wage_with, got["2"].wage_without) == (1, pytest.approx(0.1), pytest.approx(0.2))


def test_changes_between_versions_turn_round_with_them(spark):
    schema = "k string, a string, b string"
    old = spark.createDataFrame([("1", "x", None), ("2", "x", "y"), ("3", None, None), ("4", "x ", "y")], schema)
    new = spark.createDataFrame([("1", "x", "z"), ("2", "x", "y"), ("4", "x", "y"), ("5", None, "n")], schema)
    assert rows(changed_values(old, new, "k", ["a", "b"])) == [
        ("1", "b", "changed", None, "z"), ("4", "a", "changed", "x ", "x"), ("5", "b", "added", None, "n")]
    turned = [(k, c, {"added": "removed"}.get(change, change), b, a) for k, c, change, a, b in rows(changed_values(old, new, "k", ["a", "b"]))]
    assert rows(changed_values(new, old, "k", ["a", "b"])) == turned
    assert changed_values(old, old, "k", ["a", "b"]).count() == 0


def test_returned_values_replace_only_missing_ones(spark):
    table = spark.createDataFrame([("a", None, "1"), ("a", None, "2"), ("b", "B", "3"), ("b", None, "4"), ("c", None, "5"), (None, None, "6")],
                                  "k string, v string, other string")
    back = spark.createDataFrame([("a", "A2"), ("a", "A1"), ("b", "no"), ("c", None), ("d", "D"), (None, "x"), ("a ", "space")], "k string, v string")
    once = fill_missing_values(table, back, ["k"], "v")
    assert rows(once) == sorted([("a", "A1", None), ("b", "B", "3"), ("b", None, "4"), ("c", None, "5"), (None, None, "6"),
                                 ("d", "D", None), ("a ", "space", None)], key=str)
    assert rows(fill_missing_values(once, back, ["k"], "v")) == rows(once)


def test_codes_match_by_value_only_where_they_are_numbers(spark):
    same = [("01.0100", "1.01"), ("10.0000", "10"), ("000", "0"), ("0.0", "0"), ("1" * 40 + ".50", "1" * 40 + ".5")]
    texts = ["1e3", " 1.01", "1.01\n", "1.", ".5", "+1", "NO MATCH", "", None, "１"]
    df = spark.createDataFrame([(x,) for pair in same for x in pair] + [(x,) for x in texts], "c string")
    assert [r[0] for r in df.select(numeric_code_text("c")).collect()] == [b for _, b in same for _ in (0, 1)] + texts


def test_slots_match_codes_stored_as_numbers(spark):
    slots = {"cip_1": "01.0100", "cip_2": " 01.0100", "cip_3": "", "cip_5": "1000"}
    majors = spark.createDataFrame([tuple(slots.get(c, {"major_code": "M"}.get(c)) for c in schemas.MAJORS.names)], schemas.MAJORS)
    cip2soc = spark.createDataFrame([("1.01", "t", "S1", "t"), ("1.010", "u", "S1", "t"), ("1e3", "t", "S2", "t")], schemas.CIP2SOC)
    assert rows(numeric_code_matches(majors, cip2soc)) == [("M", 1, "01.0100", "S1"), ("M", 2, " 01.0100", None), ("M", 5, "1000", None)]


def test_joined_tables_keep_columns_of_one_name_apart(spark):
    a = spark.createDataFrame([(1, "p", "ours"), (None, "q", "ours")], "id int, code string, note string")
    b = spark.createDataFrame([(1, "theirs", "x"), (None, "theirs", "y"), (3, "theirs", "z")], "ref int, note string, id string")
    left = join_on(a, b, [("id", "ref")], null_safe=True)
    assert left.columns == ["id", "code", "note_x", "note_y", "id_y"]
    assert rows(left) == [(1, "p", "ours", "theirs", "x"), (None, "q", "ours", "theirs", "y")]
    assert rows(join_on(a, b, [("id", "ref")], "full").select("id", "id_y")) == [(1, "x"), (3, "z"), (None, "y"), (None, None)]
    assert join_on(a, b, [("id", "ref")], "left_semi").columns == a.columns
