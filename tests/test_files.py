"""Readers and writers on small files written by the tests themselves.

All rows here are made up for the tests."""

import os

import pytest
from careerlens.sources.sinks import write_csv, write_paragraphs


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_sorted_csv_is_written_in_parallel_as_ordered_parts(spark, scratch):
    import csv
    import random

    keys = list(range(3000))
    random.Random(5).shuffle(keys)
    df = spark.createDataFrame([(k, f"t{k}") for k in keys], "k int, t string").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_csv(df, f"{scratch}/sorted", order=[df.k])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted(f for f in os.listdir(f"{scratch}/sorted") if f.startswith("part-"))
    assert len(parts) > 1
    body = []
    for f in parts:
        rows = list(csv.reader(open(f"{scratch}/sorted/{f}", encoding="utf-8").read().splitlines()))
        assert rows[0] == ["k", "t"]
        body += [int(r[0]) for r in rows[1:]]
    assert body == sorted(keys)
    assert spark.read.csv(f"{scratch}/sorted", header=True).count() == len(keys)


def test_paragraph_file_has_one_blank_line_between_paragraphs(spark, scratch):
    df = spark.createDataFrame([(2, "second\n"), (1, "first")], "k int, text string")
    write_paragraphs(df, f"{scratch}/p", "text", [df.k])
    parts = sorted(f for f in os.listdir(f"{scratch}/p") if f.startswith("part-"))
    text = "".join(open(f"{scratch}/p/{f}", encoding="utf-8").read() for f in parts)
    assert text == "first\n\nsecond\n\n"


def test_numeric_code_text(spark):
    from careerlens.functions.expressions import numeric_code_text

    df = spark.createDataFrame([("01.0100",), ("14.0000",)], "c string")
    assert [r[0] for r in df.select(numeric_code_text("c")).collect()] == ["1.01", "14"]
