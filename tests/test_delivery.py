"""Delivered files are mapped by their own headers, and lead to the same reports as the tables."""

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from careerlens import queries as Q
from careerlens.plans import jobs as J
from careerlens.plans import master as M
from careerlens.plans import quality as QA
from careerlens.plans import translation as TR
from careerlens.session import checkpoint_dir
from careerlens.sources.sinks import write_csv
from careerlens.sources.tables import Tables
from oracle import multiset

LISTS = ["education", "tools", "occ2soc", "cip2soc", "wages", "majors", "major_dict", "title_dict", "element_dict", "profile_edits"]


def deliver(df, path, sep, backwards):
    """Write a table as one text file with NULL as NA, its columns perhaps in reverse."""
    os.makedirs(os.path.dirname(path), exist_ok=True)
    names = df.columns[::-1] if backwards else df.columns
    with open(path, "w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file, delimiter=sep, lineterminator="\n", quoting=csv.QUOTE_ALL if sep == "," else csv.QUOTE_NONE, quotechar='"' if sep == "," else None)
        writer.writerow(names)
        writer.writerows([["NA" if r[c] is None else r[c] for c in names] for r in df.collect()])


@pytest.fixture(scope="module")
def delivery(spark, data_dir, tmp_path_factory):
    source, folder = os.path.join(data_dir, "sf0.001"), str(tmp_path_factory.mktemp("delivery"))
    t, labels = Tables(spark, source), {}
    for measure in ("Abilities", "Knowledge", "Skills", "WorkActivities"):
        for half in (0, 1):
            rows = t.ratings.where(F.col("measure") == measure).where(F.pmod(F.xxhash64("occ_code"), F.lit(2)) == half).drop("measure")
            deliver(rows, f"{folder}/ratings/{measure} [{half}].txt", "\t", half)
            labels[f"{measure} [{half}].txt"] = measure
    for n, name in enumerate(LISTS):
        deliver(getattr(t, name), f"{folder}/{name}.txt", "\t" if name in ("education", "tools") else ",", n % 2)
    return source, {"ratings": f"{folder}/ratings"} | {name: f"{folder}/{name}.txt" for name in LISTS}, labels


def test_all_reports_equal_those_from_the_tables(spark, delivery, scratch):
    source, files, labels = delivery
    copies = f"{checkpoint_dir(spark).removeprefix('file:')}/careerlens"
    before = {*glob.glob(f"{copies}/*")}
    for _ in range(2):  # a rerun replaces earlier output
        wage = J.delivery_report_job(spark, files, labels, scratch, null_value="NA")
    assert {*glob.glob(f"{copies}/*")} == before  # no working copies are left
    assert multiset(wage.collect()) == multiset(Q.major_entry_wage(spark, source).collect())
    extracts = Q.major_extracts(spark, source)
    written = spark.read.schema(extracts.schema).parquet(f"{scratch}/major_extracts").select(*extracts.columns)
    assert multiset(written.collect()) == multiset(extracts.collect())
    appendix = Q.translated_appendix(spark, source).select(*TR.APPENDIX_COLUMNS)
    parts = [list(csv.reader(open(x, encoding="utf-8"))) for x in sorted(glob.glob(f"{scratch}/appendix/part-*.csv"))]
    assert sum(len(x) - 1 for x in parts if x) == appendix.count()
    for name, rows in (("major_paragraphs", Q.major_paragraphs(spark, source)), ("occupation_paragraphs", Q.occupation_paragraphs(spark, source))):
        text = "".join(open(x, encoding="utf-8").read() for x in sorted(glob.glob(f"{scratch}/{name}/part-*.txt")))
        assert sorted(x.strip("\n") for x in text.split("\n\n") if x.strip("\n")) == sorted(r.text.strip("\n") for r in rows.collect())


def test_rankings_and_requirements_are_found_once_for_all_reports(spark, delivery, scratch, monkeypatch):
    _, files, labels = delivery
    read, write = {}, J.write_table

    def noted(df, path, **options):
        read[os.path.basename(path)] = df.inputFiles()
        write(df, path, **options)

    monkeypatch.setattr(J, "write_table", noted)
    J.delivery_report_job(spark, files, labels, scratch, null_value="NA")
    for report in ("major_extracts", "major_entry_wage"):
        assert read[report] and not [x for x in read[report] if "/ratings.parquet/" in x or "/education.parquet/" in x]


def test_element_rows_found_before_give_the_same_master(spark):
    # Made-up rows: missing codes and names, repeated rows, and a name under two measures.
    top = spark.createDataFrame([
        ("A", "Skills", "2", "Reading", 5.0, "01/2010", 1), ("A", "Skills", "2", "Reading", 5.0, "01/2010", 1), ("A", "Abilities", "1", "Reading", 3.0, "01/2010", 1),
        ("A", "Skills", "3", None, 4.0, None, 2), ("A", "Skills", "4", None, 4.0, "02/2010", 2), (None, "Skills", "2", "Reading", 5.0, "01/2010", 1),
    ], "occ_code string, measure string, element_id string, element_name string, data_value double, rated_on string, rank int")
    crosswalk = spark.createDataFrame([("1", "p", "S", "s", "A", "a")] * 2 + [("2", "q", "S", "s", None, None), ("3", "r", None, None, "B", "b")], ", ".join(f"{c} string" for c in M.CROSSWALK_COLUMNS))
    requirements = spark.createDataFrame([("A", 1, 2, None, 4)], "occ_code string, oj int, pt int, rl int, rw int")
    tools = spark.createDataFrame([("A", 1, None)], "occ_code string, technology long, tools long")
    wages = spark.createDataFrame([("S", 5, "*", "1")] * 2 + [(None, 1, "1", "1")], "soc_code string, tot_emp long, a_mean string, a_median string")
    for build in (M.programme_master, M.occupation_elements):
        own = build(crosswalk, top, requirements, tools, wages)
        given = build(crosswalk, M.element_rows(top), requirements, tools, wages, top_is_distinct=True)
        assert multiset(given.collect()) == multiset(own.collect()) and own.count() > 3


def test_returned_terms_fill_the_dictionaries_once(spark, data_dir, scratch):
    source = os.path.join(data_dir, "sf0.001")
    missing = Q.untranslated_terms(spark, source).where("term is not null")
    returned = missing.select("kind", "term", F.concat(F.lit("new "), "term").alias("translation"))
    write_csv(returned, f"{scratch}/returned", null_text="")
    merged = J.translation_return_job(spark, source, f"{scratch}/returned", f"{scratch}/once")
    assert missing.count() > 0
    # The merged dictionaries beside the other tables leave nothing untranslated.
    t, new = Tables(spark, source), Tables(spark, f"{scratch}/once")
    s = Q.Study(spark, source)
    left = TR.untranslated_terms(s.eligible(), s.profiles(), new.element_dict, new.title_dict, new.major_dict)
    assert left.count() == 0
    again = TR.merged_dictionaries(new, returned.withColumn("translation", F.lit("other")))
    assert {k: multiset(v.collect()) for k, v in again.items()} == {k: multiset(getattr(new, k).collect()) for k in again}
    had = QA.dictionary_entries(t.title_dict, t.major_dict, t.element_dict).where("translation is not null")
    assert not multiset(had.collect()) - multiset(merged.collect())
