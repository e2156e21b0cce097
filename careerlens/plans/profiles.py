"""Major profiles and the entry-level wage of each major.

A profile row is one major and occupation title with its four element lists,
modal requirements, wages and bands.  The entry-level wage weights each
entry-level profile row by its SOC code's employment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careerlens.functions.expressions import band_values, cast_numeric
from careerlens.operators.aggregates import strict_sum, weighted_mean, weighted_quantiles
from careerlens.operators.reshape import pivot_values
from careerlens.plans.master import ELIGIBLE_ELEMENTS_SQL, MAJOR_OCCUPATIONS_SQL, element_lists_sql
from careerlens.plans.occupations import oj_band, rw_band
from careerlens.settings import (
    ENTRY_LEVEL_RW_BELOW,
    MAX_EDUCATION_LEVEL,
    MEASURE_COLUMNS,
    WAGE_BANDS,
)

PROFILE_KEYS = ["major_code", "occ_title", "oj", "pt", "rw", "tot_emp", "a_mean", "a_median"]
LIST_COLUMNS = list(MEASURE_COLUMNS.values())
BAND_COLUMNS = ["wage_band", "rw_band", "oj_band"]
PROFILE_COLUMNS = PROFILE_KEYS + LIST_COLUMNS + BAND_COLUMNS


def wage_band(c: str | Column) -> Column:
    return band_values(c, WAGE_BANDS)


def with_bands(profiles: DataFrame) -> DataFrame:
    """Read a_mean as a number and add the wage, experience and training bands."""
    return profiles.withColumn("a_mean", cast_numeric("a_mean")).withColumns({
        "wage_band": wage_band("a_mean"),
        "rw_band": rw_band("rw"),
        "oj_band": oj_band("oj"),
    })


def pivot_profiles(lists: DataFrame, keys: list[str], on_duplicate: str = "error") -> DataFrame:
    """One row per profile key with one list column per measure; two distinct
    rows for the same key and measure fail the query (or keep the first)."""
    return pivot_values(lists, keys, "measure", "elements", MEASURE_COLUMNS, on_duplicate)


def major_profiles(
    major_occ: DataFrame,
    eligible_lists: DataFrame,
    max_rl: int = MAX_EDUCATION_LEVEL,
    on_duplicate: str = "error",
) -> DataFrame:
    """Wide profile per major and occupation title: four element lists,
    requirements, wages and the three bands."""
    rows = major_occ.where(F.col("occ_code").isNotNull()).join(
        eligible_lists.where(F.col("rl") <= max_rl), "occ_code", "inner"
    )
    wide = pivot_profiles(rows, PROFILE_KEYS, on_duplicate)
    return with_bands(wide).select(*PROFILE_COLUMNS)


def major_entry_wage(
    profiles: DataFrame,
    rw_below: int = ENTRY_LEVEL_RW_BELOW,
    once_per_wage_row: bool = False,
    skip_nulls: bool = False,
) -> DataFrame:
    """Employment-weighted mean wage of each major's entry-level profile rows,
    with its band.

    By default a SOC code shared by several profile rows weighs once per row;
    ``once_per_wage_row`` counts each distinct (major, employment, wage) once
    instead.  ``skip_nulls`` leaves rows with a missing wage or employment out
    of both sums rather than making the mean missing.
    """
    rows = profiles.where(F.col("rw") < rw_below)
    if once_per_wage_row:
        rows = rows.select("major_code", "tot_emp", "a_mean").distinct()
    wage = rows.groupBy("major_code").agg(
        weighted_mean("a_mean", "tot_emp", skip_nulls).alias("wage")
    )
    return wage.withColumn("wage_band", wage_band("wage"))


def repriced(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The later wage release with each SOC code's employment from the earlier one."""
    employed = earlier.select("soc_code", "tot_emp").distinct()
    return later.select("soc_code", "a_mean", "a_median").distinct().join(employed, "soc_code", "left")


def wage_release_impact(old: DataFrame, new: DataFrame, same_mix: DataFrame) -> DataFrame:
    """Entry-level wages per major by two releases, and by the new one's pay with the old employment (``same_mix``).

    repriced_wage less old_wage is what pay changed; new_wage less repriced_wage is
    what the mix of employment changed.
    """
    def named(wages: DataFrame, wage: str, band: str) -> DataFrame:
        return wages.select("major_code", F.col("wage").alias(wage), F.col("wage_band").alias(band))

    rows = (named(new, "new_wage", "new_band").join(named(old, "old_wage", "old_band"), "major_code", "left")
            .join(named(same_mix, "repriced_wage", "_"), "major_code", "left"))
    return rows.select("major_code", "old_wage", "new_wage", "repriced_wage", "old_band", "new_band")


# Wage quartiles reported by major_wage_spread: output column -> fraction of employment.
WAGE_QUARTILES = {"wage_p25": (1, 4), "wage_median": (1, 2), "wage_p75": (3, 4)}


def major_wage_spread(
    profiles: DataFrame,
    rw_below: int = ENTRY_LEVEL_RW_BELOW,
    skip_nulls: bool = False,
) -> DataFrame:
    """Employment-weighted wage quartiles of each major's entry-level profile
    rows, and the spread between the upper and lower quartile.

    Read beside the weighted mean wage: the same rows and weights, but it shows
    how wide the range of entry-level pay is.  A quartile is the lowest mean
    wage at which the rows paying at most that much hold the quartile's share of
    the employment.  Missing wages or employment make the quartiles missing,
    as for the mean, unless ``skip_nulls`` leaves those rows out.
    """
    rows = profiles.where(F.col("rw") < rw_below)
    q = weighted_quantiles(
        rows, ["major_code"], "a_mean", "tot_emp", WAGE_QUARTILES, "total_emp", skip_nulls
    )
    return q.select(
        "major_code", "n_rows", "total_emp", *WAGE_QUARTILES,
        (F.col("wage_p75") - F.col("wage_p25")).alias("wage_spread"),
    )


def major_band_mix(profiles: DataFrame) -> DataFrame:
    """Per major and experience band: how many profile rows the major reaches
    in the band, their employment, and the band's share of the major's
    employment over all its profile rows.

    Shows whether a major leads mostly to entry-level or to senior work.  A
    missing experience level is its own (NULL) band; a missing employment makes
    that band's total and every share of the major missing.
    """
    per_band = profiles.groupBy("major_code", "rw_band").agg(
        F.count(F.lit(1)).alias("n_rows"),
        strict_sum("tot_emp").alias("total_emp"),
        F.count("tot_emp").alias("_known"),
    )
    major = Window.partitionBy("major_code")
    complete = F.sum("_known").over(major) == F.sum("n_rows").over(major)
    major_emp = F.sum("total_emp").over(major)
    share = F.when(complete & (major_emp != 0), F.col("total_emp") / major_emp)
    return per_band.select("major_code", "rw_band", "n_rows", "total_emp", share.alias("emp_share"))


def bands_sql(a_mean: str = "a_mean") -> str:
    return f"""
  CASE WHEN {a_mean} < 50000 THEN '5万以下' WHEN {a_mean} > 50000 AND {a_mean} <= 100000 THEN '5万-10万'
       WHEN {a_mean} > 100000 AND {a_mean} <= 150000 THEN '10万-15万' WHEN {a_mean} > 150000 THEN '15万-20万'
  END AS wage_band,
  CASE WHEN rw < 7 THEN '初级，2年以下' WHEN rw >= 7 AND rw < 11 THEN '中级，2-8年'
       WHEN rw = 11 THEN '高级，10年以上' END AS rw_band,
  CASE WHEN oj <= 3 THEN '0-3月' WHEN oj > 3 AND oj < 6 THEN '3-12月' WHEN oj >= 6 THEN '1年以上' END AS oj_band"""


def pivot_sql(rows: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    return f"""
SELECT {k},
  max(elements) FILTER (WHERE measure = 'Abilities') AS abilities,
  max(elements) FILTER (WHERE measure = 'Knowledge') AS knowledge,
  max(elements) FILTER (WHERE measure = 'Skills') AS skills,
  max(elements) FILTER (WHERE measure = 'WorkActivities') AS work_activities
FROM ({rows}) r GROUP BY {k}"""


def _profiles_sql() -> str:
    rows = f"""
SELECT mo.major_code, l.* FROM ({MAJOR_OCCUPATIONS_SQL}) mo
JOIN ({element_lists_sql(ELIGIBLE_ELEMENTS_SQL)}) l ON mo.occ_code = l.occ_code WHERE l.rl <= 6"""
    wide = pivot_sql(rows, PROFILE_KEYS)
    return f"""
SELECT major_code, occ_title, oj, pt, rw, tot_emp, a_mean, a_median,
  abilities, knowledge, skills, work_activities, {bands_sql()}
FROM (SELECT * REPLACE (TRY_CAST(a_mean AS DOUBLE) AS a_mean) FROM ({wide}) w) p"""


MAJOR_PROFILES_SQL = _profiles_sql()

MAJOR_ENTRY_WAGE_SQL = f"""
SELECT major_code, wage,
  CASE WHEN wage < 50000 THEN '5万以下' WHEN wage > 50000 AND wage <= 100000 THEN '5万-10万'
       WHEN wage > 100000 AND wage <= 150000 THEN '10万-15万' WHEN wage > 150000 THEN '15万-20万'
  END AS wage_band
FROM (
  SELECT major_code,
    CASE WHEN bool_or(tot_emp IS NULL OR (a_mean IS NULL AND tot_emp <> 0)) OR sum(tot_emp) = 0 THEN NULL
         ELSE sum(a_mean * tot_emp) / sum(tot_emp) END AS wage
  FROM ({MAJOR_PROFILES_SQL}) p WHERE rw < 7 GROUP BY major_code) g
"""


OCCUPATION_PROFILE_KEYS = ["occ_code", "occ_title", "oj", "pt", "rw", "rl", "tot_emp", "a_mean", "a_median"]


def occupation_profiles(element_lists_df: DataFrame) -> DataFrame:
    """One profile row per occupation (and distinct wage row), at any education
    level: the four element lists, requirements, wages and bands.

    The major-free counterpart of the major profiles, for browsing every
    occupation the crosswalk reaches.
    """
    wide = pivot_values(element_lists_df, OCCUPATION_PROFILE_KEYS, "measure", "elements", MEASURE_COLUMNS)
    return with_bands(wide).select(*OCCUPATION_PROFILE_KEYS, *LIST_COLUMNS, *BAND_COLUMNS)


def _occupation_profiles_sql() -> str:
    from careerlens.plans.master import OCCUPATION_ELEMENT_LISTS_SQL

    wide = pivot_sql(OCCUPATION_ELEMENT_LISTS_SQL, OCCUPATION_PROFILE_KEYS)
    return f"""
SELECT {', '.join(OCCUPATION_PROFILE_KEYS)}, abilities, knowledge, skills, work_activities, {bands_sql()}
FROM (SELECT * REPLACE (TRY_CAST(a_mean AS DOUBLE) AS a_mean) FROM ({wide}) w) p"""


OCCUPATION_PROFILES_SQL = _occupation_profiles_sql()


MAJOR_WAGE_SPREAD_SQL = f"""
WITH r AS (SELECT major_code, a_mean AS x, tot_emp AS w FROM ({MAJOR_PROFILES_SQL}) p WHERE rw < 7),
g AS (
  SELECT major_code, count(*) AS n_rows,
    CASE WHEN count(w) = count(*) THEN sum(w) END AS total_emp,
    NOT (bool_or(w IS NULL OR (x IS NULL AND w <> 0)) OR sum(w) = 0) AS usable,
    sum(w) AS total
  FROM r GROUP BY major_code),
c AS (
  SELECT major_code, x,
    sum(w) OVER (PARTITION BY major_code ORDER BY x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM r WHERE x IS NOT NULL),
q AS (
  SELECT c.major_code,
    min(x) FILTER (WHERE 4 * cum >= g.total) AS p25,
    min(x) FILTER (WHERE 2 * cum >= g.total) AS p50,
    min(x) FILTER (WHERE 4 * cum >= 3 * g.total) AS p75
  FROM c JOIN g ON c.major_code = g.major_code GROUP BY c.major_code)
SELECT g.major_code, g.n_rows, CAST(g.total_emp AS BIGINT) AS total_emp,
  CASE WHEN g.usable THEN q.p25 END AS wage_p25,
  CASE WHEN g.usable THEN q.p50 END AS wage_median,
  CASE WHEN g.usable THEN q.p75 END AS wage_p75,
  CASE WHEN g.usable THEN q.p75 - q.p25 END AS wage_spread
FROM g LEFT JOIN q ON g.major_code = q.major_code
"""


MAJOR_BAND_MIX_SQL = f"""
WITH b AS (
  SELECT major_code, rw_band, count(*) AS n_rows,
    CASE WHEN count(tot_emp) = count(*) THEN sum(tot_emp) END AS total_emp
  FROM ({MAJOR_PROFILES_SQL}) p GROUP BY major_code, rw_band),
m AS (
  SELECT major_code, CASE WHEN count(tot_emp) = count(*) THEN sum(tot_emp) END AS major_emp
  FROM ({MAJOR_PROFILES_SQL}) p GROUP BY major_code)
SELECT b.major_code, b.rw_band, b.n_rows, CAST(b.total_emp AS BIGINT) AS total_emp,
  CASE WHEN m.major_emp <> 0 THEN CAST(b.total_emp AS DOUBLE) / m.major_emp END AS emp_share
FROM b JOIN m ON b.major_code = m.major_code
"""
