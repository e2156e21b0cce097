"""Occupation-level reductions of the survey tables.

Education shares become modal requirement levels, tool lists become counts,
and level ratings become each occupation's highest-rated elements.  All of
them aggregate before anything is joined, so later joins carry one small row
per occupation (or per kept element) instead of raw survey rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.functions.expressions import band_values, cast_truncate, month_year_key
from careerlens.operators.aggregates import ordered_string_agg, strict_mean, strict_sum
from careerlens.operators.ranking import first_per_key, rows_at_group_max, top_k_with_ties
from careerlens.operators.reshape import pivot_aggregate
from careerlens.settings import (
    LEVEL_SCALE,
    MEASURE_COLUMNS,
    OJ_BANDS,
    REQUIREMENT_SCALES,
    RW_BANDS,
    TOP_K,
)


def education_modal_rows(education: DataFrame) -> DataFrame:
    """Education rows holding the largest share of their (occupation, element,
    scale) group; tied categories all kept, groups with a missing share dropped."""
    return rows_at_group_max(
        education.select("occ_code", "element_id", "scale_id", "category", "data_value"),
        ["occ_code", "element_id", "scale_id"],
        "data_value",
    ).select("occ_code", "scale_id", "category", "data_value")


EDUCATION_MODAL_ROWS_SQL = """
SELECT occ_code, scale_id, category, data_value FROM (
  SELECT *, max(data_value) OVER g AS top,
         count(*) FILTER (WHERE data_value IS NULL) OVER g AS n_missing
  FROM education WINDOW g AS (PARTITION BY occ_code, element_id, scale_id)) t
WHERE n_missing = 0 AND data_value = top
"""


def occupation_requirements(education: DataFrame, scales: dict[str, str] = REQUIREMENT_SCALES) -> DataFrame:
    """Modal category of each requirement scale per occupation, as integers.

    Tied modal categories are averaged and truncated toward zero (5 and 8 give
    6).  A scale whose group has a missing share gives NULL for that scale; an
    occupation with no usable scale has no row.
    """
    modal = education_modal_rows(education.where(F.col("scale_id").isin(list(scales))))
    wide = pivot_aggregate(modal, ["occ_code"], "scale_id", "category", scales, F.avg)
    return wide.select("occ_code", *[cast_truncate(c).alias(c) for c in scales.values()])


OCCUPATION_REQUIREMENTS_SQL = """
WITH modal AS (
  SELECT occ_code, scale_id, category FROM (
    SELECT *, max(data_value) OVER g AS top,
           count(*) FILTER (WHERE data_value IS NULL) OVER g AS n_missing
    FROM education WHERE scale_id IN ('OJ', 'PT', 'RL', 'RW')
    WINDOW g AS (PARTITION BY occ_code, element_id, scale_id)) t
  WHERE n_missing = 0 AND data_value = top)
SELECT occ_code,
  CAST(trunc(avg(category) FILTER (WHERE scale_id = 'OJ')) AS INTEGER) AS oj,
  CAST(trunc(avg(category) FILTER (WHERE scale_id = 'PT')) AS INTEGER) AS pt,
  CAST(trunc(avg(category) FILTER (WHERE scale_id = 'RL')) AS INTEGER) AS rl,
  CAST(trunc(avg(category) FILTER (WHERE scale_id = 'RW')) AS INTEGER) AS rw
FROM modal GROUP BY occ_code
"""


def rw_band(c) -> F.Column:
    return band_values(c, RW_BANDS)


def oj_band(c) -> F.Column:
    return band_values(c, OJ_BANDS)


def occupation_bands(requirements: DataFrame) -> DataFrame:
    """Experience and on-the-job training bands of each occupation's requirements."""
    return requirements.select(
        "occ_code", "rw", rw_band("rw").alias("rw_band"), "oj", oj_band("oj").alias("oj_band")
    )


OCCUPATION_BANDS_SQL = f"""
SELECT occ_code, rw,
  CASE WHEN rw < 7 THEN '初级，2年以下' WHEN rw >= 7 AND rw < 11 THEN '中级，2-8年'
       WHEN rw = 11 THEN '高级，10年以上' END AS rw_band,
  oj,
  CASE WHEN oj <= 3 THEN '0-3月' WHEN oj > 3 AND oj < 6 THEN '3-12月'
       WHEN oj >= 6 THEN '1年以上' END AS oj_band
FROM ({OCCUPATION_REQUIREMENTS_SQL}) r
"""


def occupation_tool_counts(tools: DataFrame) -> DataFrame:
    """Technology and tool item counts per occupation; a type with no rows is NULL."""
    def n(kind: str):
        return F.nullif(F.count(F.when(F.col("t2_type") == kind, F.lit(1))), F.lit(0))

    return tools.groupBy("occ_code").agg(
        n("Technology").alias("technology"), n("Tools").alias("tools")
    )


OCCUPATION_TOOL_COUNTS_SQL = """
SELECT occ_code,
  CAST(nullif(count(*) FILTER (WHERE t2_type = 'Technology'), 0) AS BIGINT) AS technology,
  CAST(nullif(count(*) FILTER (WHERE t2_type = 'Tools'), 0) AS BIGINT) AS tools
FROM tools GROUP BY occ_code
"""


def tool_type_counts(tools: DataFrame) -> DataFrame:
    """Rows per occupation and item type (NULL type its own group), repeats counted."""
    return tools.groupBy("occ_code", "t2_type").agg(F.count(F.lit(1)).alias("n"))


TOOL_TYPE_COUNTS_SQL = """
SELECT occ_code, t2_type, CAST(count(*) AS BIGINT) AS n FROM tools GROUP BY occ_code, t2_type
"""


def occupation_tool_lists(tools: DataFrame) -> DataFrame:
    """Per occupation and item type, the item names as one comma list in
    code-point order (then commodity code), repeats kept, with the row count."""
    return tools.groupBy("occ_code", "t2_type").agg(
        ordered_string_agg("t2_example", [("t2_example", False), ("commodity_code", False)]).alias("items"),
        F.count(F.lit(1)).alias("n_items"),
    )


OCCUPATION_TOOL_LISTS_SQL = """
SELECT occ_code, t2_type,
  string_agg(coalesce(t2_example, 'NA'), ',' ORDER BY t2_example COLLATE "C", commodity_code) AS items,
  CAST(count(*) AS BIGINT) AS n_items
FROM tools GROUP BY occ_code, t2_type
"""


def top_elements(ratings: DataFrame, k: int = TOP_K, scale: str = LEVEL_SCALE) -> DataFrame:
    """The k highest-rated elements per occupation and measure, ties kept.

    Only ``scale`` rows with a value are ranked; ``rank`` is 1 plus the number
    of rows of the group with a strictly larger value.
    """
    rows = ratings.where((F.col("scale_id") == scale) & F.col("data_value").isNotNull()).select(
        "occ_code", "measure", "element_id", "element_name", "data_value", "rated_on"
    )
    ranked = top_k_with_ties(rows, ["occ_code", "measure"], "data_value", k)
    return ranked.select(
        "occ_code", "measure", "element_id", "element_name", "data_value", "rated_on", "rank"
    )


TOP_ELEMENTS_SQL = """
SELECT occ_code, measure, element_id, element_name, data_value, rated_on, CAST(rnk AS INTEGER) AS rank
FROM (SELECT *, rank() OVER (PARTITION BY occ_code, measure ORDER BY data_value DESC) AS rnk
      FROM ratings WHERE scale_id = 'LV' AND data_value IS NOT NULL) t
WHERE rnk <= 10
"""


def top_element_frequency(top: DataFrame) -> DataFrame:
    """How many occupations have each element among their top elements, per measure."""
    return top.groupBy("measure", "element_id").agg(
        F.min("element_name").alias("element_name"),
        F.count_distinct("occ_code").alias("n_occupations"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min("rank").alias("best_rank"),
    )


TOP_ELEMENT_FREQUENCY_SQL = f"""
SELECT measure, element_id, min(element_name COLLATE "C") AS element_name,
  CAST(count(DISTINCT occ_code) AS BIGINT) AS n_occupations, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(min(rank) AS INTEGER) AS best_rank
FROM ({TOP_ELEMENTS_SQL}) t GROUP BY measure, element_id
"""


def measure_level_means(ratings: DataFrame, scale: str = LEVEL_SCALE) -> DataFrame:
    """Mean level per occupation, one column per measure.

    A cell is NULL when it has no rows or when any of its rows lacks a value.
    """
    rows = ratings.where(F.col("scale_id") == scale)
    cells = rows.groupBy("occ_code", "measure").agg(strict_mean("data_value").alias("mean"))
    return pivot_aggregate(cells, ["occ_code"], "measure", "mean", MEASURE_COLUMNS, F.max)


MEASURE_LEVEL_MEANS_SQL = """
WITH cells AS (
  SELECT occ_code, measure,
         CASE WHEN count(data_value) = count(*) THEN avg(data_value) END AS m
  FROM ratings WHERE scale_id = 'LV' GROUP BY occ_code, measure)
SELECT occ_code,
  max(m) FILTER (WHERE measure = 'Abilities') AS abilities,
  max(m) FILTER (WHERE measure = 'Knowledge') AS knowledge,
  max(m) FILTER (WHERE measure = 'Skills') AS skills,
  max(m) FILTER (WHERE measure = 'WorkActivities') AS work_activities
FROM cells GROUP BY occ_code
"""


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """The most recent rating per (occupation, element, scale).

    Order: latest month/year (unreadable dates last), then rows with a value,
    then the larger value, then the larger respondent count.
    """
    rows = ratings.select(
        "occ_code", "measure", "element_id", "element_name", "scale_id",
        "data_value", "n_resp", "rated_on",
    ).withColumn("_when", month_year_key("rated_on"))
    picked = first_per_key(
        rows,
        ["occ_code", "element_id", "scale_id"],
        [("_when", "desc", True), ("data_value", "desc", True), ("n_resp", "desc", True)],
    )
    return picked.drop("_when")


LATEST_RATINGS_SQL = """
SELECT occ_code, measure, element_id, element_name, scale_id, data_value, n_resp, rated_on FROM (
  SELECT *, row_number() OVER (PARTITION BY occ_code, element_id, scale_id ORDER BY
    CASE WHEN regexp_matches(rated_on, '^(0[1-9]|1[0-2])/[0-9]{4}$')
         THEN CAST(substr(rated_on, 4, 4) AS INTEGER) * 100 + CAST(substr(rated_on, 1, 2) AS INTEGER)
    END DESC NULLS LAST, data_value DESC NULLS LAST, n_resp DESC NULLS LAST,
    measure NULLS FIRST, element_name NULLS FIRST, rated_on NULLS FIRST) AS rn
  FROM ratings) t WHERE rn = 1
"""


def education_scale_totals(education: DataFrame) -> DataFrame:
    """Per occupation and scale: categories reported, missing shares, the total
    share (NULL when any is missing), the top share and how many rows hold it."""
    g = education.groupBy("occ_code", "scale_id").agg(
        F.count(F.lit(1)).alias("n_categories"),
        F.count(F.when(F.col("data_value").isNull(), F.lit(1))).alias("n_missing"),
        strict_sum("data_value").alias("total_share"),
        F.max("data_value").alias("top_share"),
        F.collect_list("data_value").alias("_shares"),
    )
    return g.select(
        "occ_code", "scale_id", "n_categories", "n_missing", "total_share", "top_share",
        F.size(F.filter("_shares", lambda s: s == F.col("top_share"))).cast("long").alias("n_top"),
    )


EDUCATION_SCALE_TOTALS_SQL = """
SELECT occ_code, scale_id, CAST(count(*) AS BIGINT) AS n_categories,
  CAST(count(*) FILTER (WHERE data_value IS NULL) AS BIGINT) AS n_missing,
  CASE WHEN count(data_value) = count(*) THEN sum(data_value) END AS total_share,
  max(data_value) AS top_share,
  CAST(count(*) FILTER (WHERE data_value = top) AS BIGINT) AS n_top
FROM (SELECT *, max(data_value) OVER (PARTITION BY occ_code, scale_id) AS top FROM education) t
GROUP BY occ_code, scale_id
"""
