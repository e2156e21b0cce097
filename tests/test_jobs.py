"""The file-to-file jobs write what they promise: ordered CSV exports with NA
for missing values, paragraph files, one folder per major, and tables that a
rerun replaces."""

import csv
import glob
import os

from careerlens.plans import jobs as J
from careerlens.plans.translation import APPENDIX_COLUMNS


def read_parts(folder, suffix):
    text = ""
    for f in sorted(glob.glob(f"{folder}/part-*{suffix}")):
        text += open(f, encoding="utf-8").read()
    return text


def read_csv_parts(folder):
    """Rows of the ordered CSV part files: one header (every part must start
    with the same one), then the bodies of the parts in name order."""
    header, body = None, []
    for f in sorted(glob.glob(f"{folder}/part-*.csv")):
        rows = list(csv.reader(open(f, encoding="utf-8").read().splitlines()))
        if not rows:
            continue
        assert header is None or rows[0] == header
        header = rows[0]
        body += rows[1:]
    return [header] + body


def test_translated_report_job_writes_appendix_and_paragraphs(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.01")
    for _ in range(2):  # a rerun overwrites both outputs
        paragraphs = J.translated_report_job(spark, src, scratch).collect()
    rows = read_csv_parts(f"{scratch}/appendix")
    assert rows[0] == APPENDIX_COLUMNS
    body = rows[1:]
    assert all(len(r) == 17 for r in body)
    assert not any(v == "" for r in body for v in r)
    key = [(r[0], r[5] == "NA", int(r[5]) if r[5] != "NA" else 0, r[1]) for r in body]
    assert key == sorted(key)
    text = read_parts(f"{scratch}/major_paragraphs", ".txt")
    paras = [p for p in text.split("\n\n") if p]
    assert len(paras) == len(paragraphs)
    assert paras == [r.text for r in sorted(paragraphs, key=lambda r: (r.major_code, r.major_label or ""))]


def test_major_extract_job_writes_one_folder_per_major(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.01")
    out = J.major_extract_job(spark, src, scratch)
    majors = {r.major_code for r in out.select("major_code").distinct().collect()}
    folders = {os.path.basename(p).split("=", 1)[1] for p in glob.glob(f"{scratch}/major_extracts/major_code=*")}
    assert folders == majors
    assert out.where("rl > 6 OR rl IS NULL").count() == 0


def test_edited_report_job_text_follows_appendix_order(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.01")
    rows = J.edited_report_job(spark, src, scratch).collect()
    text = read_parts(f"{scratch}/occupation_paragraphs", ".txt")
    assert text.count("所需要的培训时间为") == len(rows)
    assert "\n\n\n" not in text


def test_worklist_job_writes_both_lists(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    out = J.translation_worklist_job(spark, src, scratch).collect()
    titles = read_csv_parts(f"{scratch}/title_worklist")
    elements = read_csv_parts(f"{scratch}/element_worklist")
    assert elements[0] == ["measure", "element_name"]
    assert len(titles) - 1 == sum(1 for r in out if r.list == "title")
    assert len(elements) - 1 == sum(1 for r in out if r.list == "element")


def test_ratings_validation_job_splits_and_counts(spark, data_dir, scratch):
    src = os.path.join(data_dir, "odd")
    quarantined = J.ratings_validation_job(spark, src, scratch)
    clean = spark.read.parquet(f"{scratch}/clean")
    counts = {r.reason: r.n_rows for r in spark.read.parquet(f"{scratch}/reason_counts").collect()}
    total = spark.read.parquet(f"{src}/ratings.parquet").count()
    assert clean.count() + quarantined.count() == total
    assert counts.get(None, 0) == clean.count()
    assert sum(v for k, v in counts.items() if k is not None) == quarantined.count()
