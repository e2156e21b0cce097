"""Wage table products: numeric reads, bands, per-occupation lookups and
employment-weighted group means."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.functions.expressions import cast_numeric
from careerlens.operators.aggregates import strict_sum, weighted_mean
from careerlens.plans.profiles import wage_band


def load_wages(wages: DataFrame) -> DataFrame:
    """SOC code, employment and the two wage texts, plus the mean wage read as
    a number (suppression markers and other text give NULL, never an error)."""
    return wages.select(
        "soc_code", "tot_emp", "a_mean", cast_numeric("a_mean").alias("a_mean_num"), "a_median"
    )


# DuckDB expression: a_mean read as a plain decimal number, else NULL.
A_MEAN_NUM_SQL = (
    r"CASE WHEN regexp_matches(trim(a_mean), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') "
    r"THEN CAST(trim(a_mean) AS DOUBLE) END"
)

LOAD_WAGES_SQL = f"""
SELECT soc_code, tot_emp, a_mean, {A_MEAN_NUM_SQL} AS a_mean_num, a_median FROM wages
"""


def wage_bands(wages: DataFrame) -> DataFrame:
    """Every wage row's numeric mean wage and its band."""
    num = cast_numeric("a_mean")
    return wages.select("soc_code", num.alias("a_mean_num"), wage_band(num).alias("wage_band"))


WAGE_BANDS_SQL = f"""
SELECT soc_code, a_mean_num,
  CASE WHEN a_mean_num < 50000 THEN '5万以下' WHEN a_mean_num > 50000 AND a_mean_num <= 100000 THEN '5万-10万'
       WHEN a_mean_num > 100000 AND a_mean_num <= 150000 THEN '10万-15万' WHEN a_mean_num > 150000 THEN '15万-20万'
  END AS wage_band
FROM ({LOAD_WAGES_SQL}) w
"""


def distinct_wages(wages: DataFrame) -> DataFrame:
    """One wage row per SOC code (repeated rows of a code are copies)."""
    cols = ["soc_code", "soc_title", "o_group", "tot_emp", "a_mean", "a_median"]
    return wages.select(*cols).dropDuplicates(["soc_code"])


DISTINCT_WAGES_SQL = """
SELECT DISTINCT ON (soc_code) soc_code, soc_title, o_group, tot_emp, a_mean, a_median FROM wages
"""


def wage_lookup_by_occupation(occ2soc: DataFrame, wages: DataFrame) -> DataFrame:
    """Every occupation with its SOC code's wage rows; no match gives one row
    with NULL wage columns."""
    w = wages.select("soc_code", "tot_emp", "a_mean", "a_median")
    return occ2soc.select("occ_code", "soc_code").join(w, "soc_code", "left").select(
        "occ_code", "soc_code", "tot_emp", "a_mean", "a_median"
    )


WAGE_LOOKUP_BY_OCCUPATION_SQL = """
SELECT o.occ_code, o.soc_code, w.tot_emp, w.a_mean, w.a_median
FROM occ2soc o LEFT JOIN wages w ON o.soc_code = w.soc_code
"""


def soc_group_wage(wages: DataFrame) -> DataFrame:
    """Employment-weighted mean annual wage and total employment per SOC major
    group (first two characters), over detailed rows, repeats counted."""
    rows = wages.where(F.col("o_group") == "detailed").select(
        F.substring("soc_code", 1, 2).alias("soc_group"),
        cast_numeric("a_mean").alias("x"),
        F.col("tot_emp").alias("w"),
    )
    return rows.groupBy("soc_group").agg(
        weighted_mean("x", "w").alias("mean_wage"), strict_sum("w").alias("total_emp")
    )


SOC_GROUP_WAGE_SQL = f"""
SELECT soc_group,
  CASE WHEN bool_or(w IS NULL OR (x IS NULL AND w <> 0)) OR sum(w) = 0 THEN NULL
       ELSE sum(x * w) / sum(w) END AS mean_wage,
  CAST(CASE WHEN count(w) = count(*) THEN sum(w) END AS BIGINT) AS total_emp
FROM (SELECT substr(soc_code, 1, 2) AS soc_group, {A_MEAN_NUM_SQL} AS x, tot_emp AS w
      FROM wages WHERE o_group = 'detailed') t
GROUP BY soc_group
"""
