"""A hand-sized study with values worked out by hand.

Six occupations (A-F) on five SOC codes, seven programme codes and five
majors; top elements are kept to k = 2 so that boundary ties show.
"""

import pytest
from pyspark.sql import functions as F

from careerlens import schemas
from careerlens.plans import majors as MJ
from careerlens.plans import master as M
from careerlens.plans import occupations as O
from careerlens.plans import profiles as P
from careerlens.plans import quality as QA
from careerlens.plans import translation as TR

NA = None


def frame(spark, schema, rows):
    names = [f.name for f in schema.fields]
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def rows(cols, data):
    return [dict(zip(cols.split(","), r)) for r in data]


@pytest.fixture(scope="module")
def study(spark):
    ratings = frame(spark, schemas.RATINGS, rows("occ_code,measure,element_id,element_name,scale_id,data_value", [
        ("A", "Knowledge", "k1", "Math", "LV", 5.0), ("A", "Knowledge", "k2", "Law", "LV", 4.0),
        ("A", "Knowledge", "k3", "Art", "LV", 4.0), ("A", "Knowledge", "k4", "Music", "LV", 1.0),
        ("A", "Skills", "s1", "Math", "LV", 6.0), ("A", "Skills", "s2", "Writing", "LV", 3.0),
        ("A", "Skills", "s3", "Speaking", "LV", 2.0), ("A", "Skills", "s3", "Speaking", "IM", 9.0),
        ("B", "Skills", "s2", "Writing", "LV", NA), ("B", "Skills", "s4", "Repair", "LV", 2.0),
        ("C", "Skills", "s2", "Writing", "LV", 3.0), ("D", "Abilities", "a1", "Balance", "LV", 6.0),
        ("E", "Knowledge", "k1", "Math", "LV", 7.0), ("F", "WorkActivities", "w1", "Directing", "LV", 5.0),
    ]))
    education = frame(spark, schemas.EDUCATION, rows("occ_code,element_id,scale_id,category,data_value", [
        ("A", "e1", "RL", 2, 20.0), ("A", "e1", "RL", 5, 40.0), ("A", "e1", "RL", 8, 40.0),
        ("A", "e2", "RW", 3, 100.0), ("A", "e3", "PT", 1, 100.0), ("A", "e4", "OJ", 4, 100.0),
        ("B", "e1", "RL", 2, 100.0), ("B", "e2", "RW", 6, 100.0), ("B", "e4", "OJ", 3, 100.0),
        ("C", "e1", "RL", 3, 100.0), ("C", "e2", "RW", 2, 100.0), ("C", "e4", "OJ", 2, 50.0),
        ("C", "e4", "OJ", 6, NA), ("D", "e1", "RL", 2, 100.0), ("D", "e2", "RW", 1, 100.0),
        ("D", "e4", "OJ", 6, 100.0), ("E", "e1", "RL", 8, 100.0), ("E", "e2", "RW", 7, 100.0),
        ("F", "e1", "RL", 4, 100.0), ("F", "e2", "RW", 11, 100.0), ("F", "e4", "OJ", 7, 100.0),
    ]))
    tools = frame(spark, schemas.TOOLS, rows("occ_code,t2_type", [
        ("A", "Tools"), ("A", "Tools"), ("A", "Technology"), ("B", "Tools")]))
    occ2soc = frame(spark, schemas.OCC2SOC, rows("occ_code,occ_title,soc_code", [
        ("A", "Analyst", "S1"), ("B", "Builder", "S1"), ("C", "Clerk", "S2"), ("D", "Dancer", "S3"),
        ("E", "Engineer", "S4"), ("F", "Foreman", "S5")]))
    cip2soc = frame(spark, schemas.CIP2SOC, rows("cip_code,soc_code", [
        ("01.0100", "S1"), ("01.0100", "S2"), ("02.0100", "S2"), ("03.0100", "S3"),
        ("04.0100", "S4"), ("05.0100", "S5"), ("06.0100", "S9")]))
    wages = frame(spark, schemas.WAGES, rows("soc_code,tot_emp,a_mean,a_median", [
        ("S1", 100, "120000", "110000"), ("S2", 300, "50000", "48000"), ("S3", 50, "*", "*"),
        ("S4", 10, "90000", "88000"), ("S5", 20, "210000", "#")]))
    majors = frame(spark, schemas.MAJORS, rows("major_code,cip_1,cip_2,cip_3", [
        ("M1", "01.0100", "02.0100", ""), ("M2", "02.0100", "", ""), ("M3", "02.0100", "03.0100", ""),
        ("M4", "04.0100", "05.0100", ""), ("M5", "06.0100", "99.9999", "")]))
    element_dict = frame(spark, schemas.ELEMENT_DICT, rows("element_name,final_translation", [
        ("Math", "数学"), ("Art", "艺术"), ("Writing", "写作")]))
    empty_titles = frame(spark, schemas.TITLE_DICT, [])
    empty_majors = frame(spark, schemas.MAJOR_DICT, [])

    top = O.top_elements(ratings, k=2)
    req = O.occupation_requirements(education)
    tc = O.occupation_tool_counts(tools)
    xw = M.programme_crosswalk(cip2soc, occ2soc)
    master = M.programme_master(xw, top, req, tc, wages)
    mo = M.major_occupations(majors, xw)
    occ_el = M.occupation_elements(xw, top, req, tc, wages)
    eligible = M.eligible_elements(occ_el, mo)
    profiles = P.major_profiles(mo, M.element_lists(eligible))
    appendix = TR.translated_appendix(mo, eligible, element_dict, empty_titles, empty_majors)
    return dict(top=top, req=req, tc=tc, master=master, mo=mo, occ_el=occ_el, profiles=profiles,
                wage=P.major_entry_wage(profiles), appendix=appendix, eligible=eligible, ratings=ratings, education=education,
                tools=tools, occ2soc=occ2soc, cip2soc=cip2soc, wages=wages, majors=majors, element_dict=element_dict,
                title_dict=empty_titles, major_dict=empty_majors)


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_requirements_average_tied_modes_and_drop_scales_with_missing_shares(study):
    req = by(study["req"], "occ_code")
    assert tuple(req["A"][c] for c in ["oj", "pt", "rl", "rw"]) == (4, 1, 6, 3)
    assert tuple(req["C"][c] for c in ["oj", "pt", "rl", "rw"]) == (None, None, 3, 2)


def test_tool_counts_are_null_when_a_type_has_no_rows(study):
    tc = by(study["tc"], "occ_code")
    assert set(tc) == {"A", "B"}
    assert (tc["A"]["technology"], tc["A"]["tools"]) == (1, 2)
    assert (tc["B"]["technology"], tc["B"]["tools"]) == (None, 1)


def test_top_elements_keep_boundary_ties_and_skip_missing_values(study):
    top = study["top"].collect()
    assert len(top) == 10
    a_knowledge = sorted(r.element_name for r in top if r.occ_code == "A" and r.measure == "Knowledge")
    assert a_knowledge == ["Art", "Law", "Math"]
    assert [r.element_name for r in top if r.occ_code == "B"] == ["Repair"]


def test_master_keeps_a_name_in_its_first_measure_only(study):
    m = study["master"].collect()
    assert len(m) == 11
    a_names = [(r.measure, r.element_name) for r in m if r.occ_code == "A"]
    assert ("Skills", "Math") not in a_names and ("Skills", "Speaking") not in a_names
    unmatched = [r for r in m if r.cip_code == "06.0100"]
    assert len(unmatched) == 1 and unmatched[0].occ_code is None


def test_major_occupations(study):
    pairs = sorted((r.major_code, r.occ_code or "-") for r in study["mo"].collect())
    assert pairs == sorted([("M1", "A"), ("M1", "B"), ("M1", "C"), ("M2", "C"), ("M3", "C"), ("M3", "D"),
                            ("M4", "E"), ("M4", "F"), ("M5", "-")])


def test_occupation_elements_match_the_master_without_programme_columns(study):
    direct = study["master"].drop("cip_code", "cip_title", "soc_code", "soc_title").distinct()
    assert sorted(map(tuple, direct.collect()), key=str) == sorted(map(tuple, study["occ_el"].collect()), key=str)


def test_profiles_lists_and_wage_bands(study):
    p = study["profiles"].collect()
    assert len(p) == 7
    assert not [r for r in p if r.occ_title == "Engineer" or r.major_code == "M5"]
    analyst = [r for r in p if r.occ_title == "Analyst"][0]
    assert analyst.knowledge == "Math,Law,Art" and analyst.skills == "Writing"
    bands = {r.occ_title: r.wage_band for r in p}
    assert bands["Clerk"] is None and bands["Dancer"] is None and bands["Foreman"] == "15万-20万"


def test_entry_level_wage(study):
    w = by(study["wage"], "major_code")
    assert set(w) == {"M1", "M2", "M3"}
    assert w["M1"]["wage"] == pytest.approx(78000.0) and w["M1"]["wage_band"] == "5万-10万"
    assert w["M2"]["wage"] == pytest.approx(50000.0) and w["M2"]["wage_band"] is None
    assert w["M3"]["wage"] is None and w["M3"]["wage_band"] is None


def test_translated_lists_print_missing_translations_and_keep_report_order(study):
    a = study["appendix"].orderBy("position").collect()
    analyst = [r for r in a if r.occ_title == "Analyst"][0]
    assert analyst.knowledge == "数学,NA,艺术"
    assert [r.occ_title for r in a if r.major_code == "M1"] == ["Clerk", "Analyst", "Builder"]
    assert [r.position for r in a] == list(range(1, len(a) + 1))


def test_occupation_coverage(study):
    got = QA.occupation_coverage(*[study[x] for x in ("occ2soc", "ratings", "education", "tools", "wages")])
    assert sorted(map(tuple, got.collect())) == [
        ("A", "S1", 7, 4, 3, True), ("B", "S1", 1, 3, 1, True), ("C", "S2", 1, 3, 0, True),
        ("D", "S3", 1, 3, 0, False), ("E", "S4", 1, 2, 0, True), ("F", "S5", 1, 3, 0, True)]


def test_programme_coverage(study):
    got = QA.programme_coverage(*[study[x] for x in ("cip2soc", "occ2soc", "ratings", "wages")])
    assert sorted(map(tuple, got.collect())) == [
        ("01.0100", 2, 3, 3, 2), ("02.0100", 1, 1, 1, 1), ("03.0100", 1, 1, 1, 0), ("04.0100", 1, 1, 1, 1),
        ("05.0100", 1, 1, 1, 1), ("06.0100", 1, 0, 0, 0)]


def test_major_summary(study):
    got = MJ.major_summary(*[study[x] for x in ("majors", "cip2soc", "mo", "wage")])
    assert sorted(map(tuple, got.collect())) == [
        ("M1", 2, 2, 3, 78000.0, "5万-10万"), ("M2", 1, 1, 1, 50000.0, None), ("M3", 2, 2, 2, None, None),
        ("M4", 2, 2, 2, None, None), ("M5", 2, 1, 0, None, None)]


def test_untranslated_terms(study):
    got = TR.untranslated_terms(*[study[x] for x in ("eligible", "profiles", "element_dict", "title_dict", "major_dict")])
    assert sorted(map(tuple, got.collect())) == [
        ("element", "Balance", 1), ("element", "Directing", 1), ("element", "Law", 1), ("element", "Repair", 1),
        ("major", "M1", 3), ("major", "M2", 1), ("major", "M3", 2), ("major", "M4", 1),
        ("title", "Analyst", 1), ("title", "Builder", 1), ("title", "Clerk", 3), ("title", "Dancer", 1), ("title", "Foreman", 1)]


def test_major_paragraph(study):
    text = {r.major_code: r.text for r in TR.major_paragraphs(study["appendix"], study["wage"]).collect()}
    assert text["M1"] == ("以美国2015年的数据为例，NA所对应的主要就业岗位包括NA,NA,NA。根据美国职业信息库的调查,"
                          "该专业对应的初级岗位在美国平均工资区间为5万-10万美元。")
    assert text["M4"].endswith("包括NA。根据美国职业信息库的调查,该专业对应的初级岗位在美国平均工资区间为NA美元。")


def test_occupation_paragraph(spark, study):
    # A made-up edit of one title; the others have none.
    edits = frame(spark, schemas.PROFILE_EDITS, [dict(
        occ_title="Foreman", occ_label="工头", rw_band="高级", skills="指挥", knowledge=None, work_activities="巡查,报告")])
    labels = frame(spark, schemas.MAJOR_DICT, [dict(major_code="M4", major_label="建筑")])
    rows = TR.occupation_paragraphs(study["appendix"], edits, labels)
    text = {(r.major_code, r.occ_title): r.text for r in rows.collect()}
    assert len(text) == 7
    assert text["M4", "Foreman"] == ("建筑高级\n工头 (Foreman) 所需要的培训时间为NA。该岗位的工作任务包括巡查,报告。"
                                     "按重要性排列，要求掌握的技能有指挥；知识包括NA。\n")
    assert text["M2", "Clerk"].startswith("NANA\nNA (Clerk) 所需要的培训时间为NA。")
