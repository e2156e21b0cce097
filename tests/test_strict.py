"""Strict reads lose no line; sorts by a language's rules.  All rows are made up for the tests."""

import os

import pytest
from pyspark.sql import functions as F

from careerlens import schemas
from careerlens.operators.ranking import with_position
from careerlens.plans import jobs as J
from careerlens.plans import translation as TR
from careerlens.sources.strict import checked_lines, split_lines


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(text)


FITTING = ["A.01\tTools\t6\" wrench #2\t43000001\tWrench\tN", "A.01\tNA\t'\t-7\t\t ", "A.01\tTools\tx\tNA\tNA\tNA"]
FAULTY = {"A.02\tTools\tx": "too_few_fields", "": "too_few_fields", "B\tTools\tx\t1\tt\tN\textra": "too_many_fields", "B\tTools\tx\t1\tt\tN\t": "too_many_fields",
          "C\tTools\tx\t1.5\tt\tN": "bad_number", "C\tTools\tx\t \tt\tN": "bad_number", "C\tTools\tx\t99999999999999999999\tt\tN": "bad_number"}


def test_loaded_and_set_aside_lines_are_the_whole_file(spark, scratch):
    header = "O*NET-SOC Code\tT2 Type\tT2 Example\tCommodity Code\tCommodity Title\tHot Technology"
    write(f"{scratch}/tools/a.txt", "\n".join([header, *FITTING, *FAULTY, *FAULTY]) + "\n")
    # Another file with other columns first; its line fits its own header.
    write(f"{scratch}/tools/b.txt", "hot_technology\tocc_code\tt2_type\tt2_example\tcommodity_code\tcommodity_title\tNote\r\nY\tD\tTools\tsaw\t5\tSaw\tn\r\n")
    malformed = J.strict_load_job(spark, {"tools": f"{scratch}/tools"}, f"{scratch}/out")
    got = sorted(map(tuple, malformed.collect()))
    assert got == sorted([("tools", line.split("\t")[0], line.count("\t") + 1, reason, line) for line, reason in FAULTY.items()] * 2)
    rows = spark.read.parquet(f"{scratch}/out/tools.parquet")
    assert rows.schema == schemas.TOOLS
    assert sorted(map(tuple, rows.collect()), key=str) == sorted([
        ("A.01", "Tools", '6" wrench #2', 43000001, "Wrench", "N"), ("A.01", None, "'", -7, "", " "), ("A.01", "Tools", "x", None, None, None),
        ("D", "Tools", "saw", 5, "Saw", "Y")], key=str)


def test_numbers_are_read_as_written(spark, scratch):
    kind = schemas._schema(("occ_code", schemas.S), ("data_value", schemas.D), ("size", schemas.I))
    lines = ["a\t1e3\t1", "b\t.5\t+2", "c\tNaN\t1", "d\t5d\t1", "e\t1\t3000000000", "f\tNA\tNA"]
    write(f"{scratch}/x.txt", "\n".join(["occ_code\tdata_value\tsize", *lines]))
    good, bad = split_lines(checked_lines(spark, f"{scratch}/x.txt", kind, "x"))
    assert sorted(map(tuple, good.collect())) == [("a", 1000.0, 1), ("b", 0.5, 2), ("f", None, None)]
    assert sorted(r.occ_code for r in bad.collect()) == ["c", "d", "e"]
    with pytest.raises(ValueError, match="missing.* element_id"):
        checked_lines(spark, f"{scratch}/x.txt", schemas.EDUCATION, "education")


def test_a_line_is_split_once_and_not_for_every_column(spark, scratch):
    write(f"{scratch}/r.txt", "\t".join(schemas.RATINGS.names) + "\n" + "\t".join(["1"] * len(schemas.RATINGS)) + "\n")
    good, _ = split_lines(checked_lines(spark, f"{scratch}/r.txt", schemas.RATINGS, "ratings"))
    plan = good._jdf.queryExecution().optimizedPlan().toString()
    assert good.count() == 1
    # Once for the columns, and in the filter only for lines that its first test doesn't settle.
    projected = "\n".join(x for x in plan.splitlines() if "Filter" not in x)
    assert projected.count("split(") == 1


@pytest.mark.parametrize("language, words", [
    ("en", ["apiary", "Bakery", "cafe", "Cafe", "café", "Éclair maker", "Ecology", "Zoo"]), ("zh", ["八", "工程师", "会计", "教师", "医生"])])
def test_titles_sort_as_in_a_dictionary(spark, language, words):
    df = spark.createDataFrame([(w,) for w in sorted(words)], "entry string")
    got = [r.entry for r in with_position(df, TR.dictionary_order("entry", language)).orderBy("position").collect()]
    if language == "en":
        assert [w for w in got if w[0] in "aBZ"] == ["apiary", "Bakery", "Zoo"]
        assert got.index("Éclair maker") < got.index("Ecology") < got.index("Zoo") and got.index("café") < got.index("Éclair maker")
    else:
        assert got == words
    assert [r.entry for r in df.orderBy("entry").collect()] == sorted(words)  # code-point order stays the default


def test_title_index_lists_every_title_with_its_majors(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    index = J.title_index_job(spark, source, scratch).collect()
    appendix = spark.read.option("header", True).csv(f"{scratch}/en")
    english = [r for r in index if r.language == "en"]
    assert sorted(r.position for r in english) == [*range(1, len(english) + 1)] and appendix.count() == len(english)
    assert [r.entry for r in sorted(english, key=lambda r: r.position)] == [r.entry for r in appendix.orderBy(F.col("position").cast("int")).collect()]
    assert all(r.major_codes == sorted({*r.major_codes}) and r.major_codes for r in index)
