"""Data checks: rating validation, ambiguous names and keys, and coverage of
occupations and programmes across the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.functions.expressions import MONTH_YEAR, cast_numeric
from careerlens.operators.reshape import union_labelled
from careerlens.plans.wages import A_MEAN_NUM_SQL
from careerlens.schemas import RATINGS

RATING_COLUMNS = [f.name for f in RATINGS.fields]

# Accepted value range per rating scale: importance 1-5, level 0-7.
SCALE_RANGES = {"IM": (1.0, 5.0), "LV": (0.0, 7.0)}


def rating_check(ratings: DataFrame) -> DataFrame:
    """Ratings with ``reason``: the first failed check, or NULL for a clean row.

    Checks in order: bad_scale (scale not exactly IM or LV), missing_value,
    out_of_range (outside the scale's range), bad_date (not MM/YYYY).
    """
    scale, v = F.col("scale_id"), F.col("data_value")
    in_range = None
    for s, (lo, hi) in SCALE_RANGES.items():
        term = (scale == s) & (v >= lo) & (v <= hi)
        in_range = term if in_range is None else in_range | term
    reason = (
        F.when(~F.coalesce(scale.isin(list(SCALE_RANGES)), F.lit(False)), F.lit("bad_scale"))
        .when(v.isNull(), F.lit("missing_value"))
        .when(~in_range, F.lit("out_of_range"))
        .when(~F.coalesce(F.col("rated_on").rlike(MONTH_YEAR), F.lit(False)), F.lit("bad_date"))
    )
    return ratings.select(*RATING_COLUMNS, reason.alias("reason"))


RATINGS_QUARANTINE_SQL = f"""
SELECT * FROM (
  SELECT {', '.join(RATING_COLUMNS)},
    CASE WHEN scale_id IS NULL OR scale_id NOT IN ('IM', 'LV') THEN 'bad_scale'
         WHEN data_value IS NULL THEN 'missing_value'
         WHEN (scale_id = 'IM' AND (data_value < 1 OR data_value > 5))
           OR (scale_id = 'LV' AND (data_value < 0 OR data_value > 7)) THEN 'out_of_range'
         WHEN rated_on IS NULL OR NOT regexp_matches(rated_on, '^(0[1-9]|1[0-2])/[0-9]{{4}}$') THEN 'bad_date'
    END AS reason
  FROM ratings) t WHERE reason IS NOT NULL
"""


def element_name_conflicts(ratings: DataFrame) -> DataFrame:
    """Element names standing for two or more (measure, element id) pairs."""
    pairs = ratings.select("element_name", "measure", "element_id").distinct()
    g = pairs.groupBy("element_name").agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.array_sort(F.collect_set("measure")).alias("measures"),
        F.array_sort(F.collect_set("element_id")).alias("element_ids"),
    )
    return g.where(F.col("n_elements") >= 2)


ELEMENT_NAME_CONFLICTS_SQL = """
SELECT element_name, CAST(count(*) AS BIGINT) AS n_elements,
  list_sort(list(DISTINCT measure) FILTER (WHERE measure IS NOT NULL)) AS measures,
  list_sort(list(DISTINCT element_id) FILTER (WHERE element_id IS NOT NULL)) AS element_ids
FROM (SELECT DISTINCT element_name, measure, element_id FROM ratings) p
GROUP BY element_name HAVING count(*) >= 2
"""


def title_conflicts(occ2soc: DataFrame) -> DataFrame:
    """Occupation titles held by two or more occupations, with their codes sorted."""
    g = occ2soc.groupBy("occ_title").agg(
        F.count_distinct("occ_code").alias("n_occupations"),
        F.array_sort(F.collect_set("occ_code")).alias("occ_codes"),
    )
    return g.where(F.col("n_occupations") >= 2)


TITLE_CONFLICTS_SQL = """
SELECT occ_title, CAST(count(DISTINCT occ_code) AS BIGINT) AS n_occupations,
  list_sort(list(DISTINCT occ_code)) AS occ_codes
FROM occ2soc GROUP BY occ_title HAVING count(DISTINCT occ_code) >= 2
"""


def dictionary_entries(title_dict: DataFrame, major_dict: DataFrame, element_dict: DataFrame) -> DataFrame:
    """The three translation dictionaries as one (dictionary, lookup_key,
    translation) table."""
    return union_labelled(
        {
            "title": title_dict.select(F.col("occ_title").alias("lookup_key"),
                                       F.col("final_translation").alias("translation")),
            "major": major_dict.select(F.col("major_code").alias("lookup_key"),
                                       F.col("major_label").alias("translation")),
            "element": element_dict.select(F.col("element_name").alias("lookup_key"),
                                           F.col("final_translation").alias("translation")),
        },
        "dictionary",
    ).select("dictionary", "lookup_key", "translation")


def dictionary_key_conflicts(entries: DataFrame) -> DataFrame:
    """Keys occurring twice or more in a dictionary and how many different
    translations they carry (a missing translation counts as one value)."""
    g = entries.groupBy("dictionary", "lookup_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("translation")
         + F.max(F.col("translation").isNull().cast("long"))).alias("n_values"),
    )
    return g.where(F.col("n_rows") >= 2)


DICTIONARY_KEY_CONFLICTS_SQL = """
WITH e AS (
  SELECT 'title' AS dictionary, occ_title AS lookup_key, final_translation AS translation FROM title_dict
  UNION ALL SELECT 'major', major_code, major_label FROM major_dict
  UNION ALL SELECT 'element', element_name, final_translation FROM element_dict)
SELECT dictionary, lookup_key, CAST(count(*) AS BIGINT) AS n_rows,
  CAST(count(DISTINCT translation) + max(CASE WHEN translation IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_values
FROM e GROUP BY dictionary, lookup_key HAVING count(*) >= 2
"""


def occupation_coverage(
    occ2soc: DataFrame, ratings: DataFrame, education: DataFrame, tools: DataFrame, wages: DataFrame
) -> DataFrame:
    """Per occupation: level ratings with a value, education scales with a
    value, tool rows, and whether its SOC code has a numeric wage."""
    n_rat = ratings.where((F.col("scale_id") == "LV") & F.col("data_value").isNotNull()).groupBy(
        "occ_code").agg(F.count(F.lit(1)).alias("n_level_ratings"))
    n_sc = education.where(F.col("data_value").isNotNull()).groupBy("occ_code").agg(
        F.count_distinct("scale_id").cast("int").alias("n_scales"))
    n_tl = tools.groupBy("occ_code").agg(F.count(F.lit(1)).alias("n_tools"))
    paid = wages.where(cast_numeric("a_mean").isNotNull()).select("soc_code").distinct().withColumn(
        "has_wage", F.lit(True))
    out = (
        occ2soc.select("occ_code", "soc_code")
        .join(n_rat, "occ_code", "left").join(n_sc, "occ_code", "left")
        .join(n_tl, "occ_code", "left").join(paid, "soc_code", "left")
    )
    return out.select(
        "occ_code", "soc_code",
        F.coalesce("n_level_ratings", F.lit(0)).alias("n_level_ratings"),
        F.coalesce("n_scales", F.lit(0)).alias("n_scales"),
        F.coalesce("n_tools", F.lit(0)).alias("n_tools"),
        F.coalesce("has_wage", F.lit(False)).alias("has_wage"),
    )


OCCUPATION_COVERAGE_SQL = f"""
SELECT o.occ_code, o.soc_code,
  CAST((SELECT count(*) FROM ratings r WHERE r.occ_code = o.occ_code AND r.scale_id = 'LV'
        AND r.data_value IS NOT NULL) AS BIGINT) AS n_level_ratings,
  CAST((SELECT count(DISTINCT scale_id) FROM education e WHERE e.occ_code = o.occ_code
        AND e.data_value IS NOT NULL) AS INTEGER) AS n_scales,
  CAST((SELECT count(*) FROM tools t WHERE t.occ_code = o.occ_code) AS BIGINT) AS n_tools,
  coalesce(o.soc_code IN (SELECT soc_code FROM wages WHERE {A_MEAN_NUM_SQL} IS NOT NULL), false) AS has_wage
FROM occ2soc o
"""


def programme_coverage(
    cip2soc: DataFrame, occ2soc: DataFrame, ratings: DataFrame, wages: DataFrame
) -> DataFrame:
    """Per programme code: SOC codes reached (other than NO MATCH), occupations
    reached, how many of those are rated, and how many SOC codes have a wage."""
    socs = cip2soc.where(F.col("soc_code") != "NO MATCH").select("cip_code", "soc_code").distinct()
    rated = ratings.where((F.col("scale_id") == "LV") & F.col("data_value").isNotNull()).select(
        "occ_code").distinct().withColumn("_rated", F.lit(1))
    paid = wages.where(cast_numeric("a_mean").isNotNull()).select("soc_code").distinct().withColumn(
        "_paid", F.lit(1))
    occs = socs.join(occ2soc.select("soc_code", "occ_code"), "soc_code", "inner").select(
        "cip_code", "occ_code").distinct().join(rated, "occ_code", "left")
    per_occ = occs.groupBy("cip_code").agg(
        F.count(F.lit(1)).alias("n_occupations"), F.count("_rated").alias("n_rated"))
    per_soc = socs.join(paid, "soc_code", "left").groupBy("cip_code").agg(
        F.count(F.lit(1)).alias("n_soc"), F.count("_paid").alias("n_paid_soc"))
    out = cip2soc.select("cip_code").distinct().join(per_soc, "cip_code", "left").join(
        per_occ, "cip_code", "left")
    return out.select(
        "cip_code", *[F.coalesce(c, F.lit(0)).alias(c) for c in ["n_soc", "n_occupations", "n_rated", "n_paid_soc"]]
    )


PROGRAMME_COVERAGE_SQL = f"""
WITH s AS (SELECT DISTINCT cip_code, soc_code FROM cip2soc WHERE soc_code <> 'NO MATCH'),
o AS (SELECT DISTINCT s.cip_code, x.occ_code FROM s JOIN occ2soc x ON s.soc_code = x.soc_code),
rated AS (SELECT DISTINCT occ_code FROM ratings WHERE scale_id = 'LV' AND data_value IS NOT NULL),
paid AS (SELECT DISTINCT soc_code FROM wages WHERE {A_MEAN_NUM_SQL} IS NOT NULL)
SELECT c.cip_code,
  CAST((SELECT count(*) FROM s WHERE s.cip_code = c.cip_code) AS BIGINT) AS n_soc,
  CAST((SELECT count(*) FROM o WHERE o.cip_code = c.cip_code) AS BIGINT) AS n_occupations,
  CAST((SELECT count(*) FROM o WHERE o.cip_code = c.cip_code AND o.occ_code IN (SELECT occ_code FROM rated)) AS BIGINT) AS n_rated,
  CAST((SELECT count(*) FROM s WHERE s.cip_code = c.cip_code AND s.soc_code IN (SELECT soc_code FROM paid)) AS BIGINT) AS n_paid_soc
FROM (SELECT DISTINCT cip_code FROM cip2soc) c
"""


# Edited list -> the measure whose elements it names.
EDITED_LIST_FIELDS = {
    "abilities": "Abilities", "knowledge": "Knowledge", "skills": "Skills", "work_activities": "WorkActivities",
}


def edited_text_reconciliation(
    profile_edits: DataFrame, title_dict: DataFrame, element_dict: DataFrame
) -> DataFrame:
    """Flag substantive hand edits in the editors' returned profiles.

    Each edited list (abilities, knowledge, skills, work activities) is split
    into items and every item is checked against the element dictionary's
    translations for the list's own measure, so an item moved to another list is
    flagged; the edited occupation label is checked against the title
    dictionary's translations of the same title.  One row per (title, list):
    item counts, the sorted distinct items the dictionary doesn't have for that
    list, whether the label is a dictionary translation, and ``substantive`` when
    either differs or the list was emptied.
    """
    vocab = element_dict.where(F.col("final_translation").isNotNull()).select(
        "measure", F.col("final_translation").alias("item")).distinct().withColumn("_known", F.lit(1))
    labels = title_dict.where(F.col("final_translation").isNotNull()).select(
        "occ_title", F.col("final_translation").alias("occ_label")).distinct().withColumn("_lab", F.lit(True))
    lists = profile_edits.select(
        "occ_title", "occ_label",
        F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.lit(m).alias("measure"), F.col(f).alias("text"))
                            for f, m in EDITED_LIST_FIELDS.items()])).alias("_l"),
    ).select("occ_title", "occ_label", "_l.field", "_l.measure", "_l.text")
    items = lists.select(
        "occ_title", "field", "measure",
        F.explode_outer(F.split(F.regexp_replace("text", "，", ","), ",")).alias("item"),
    ).withColumn("item", F.trim("item")).where(F.col("item") != "")
    checked = items.join(vocab, ["measure", "item"], "left")
    per_list = checked.groupBy("occ_title", "field").agg(
        F.count(F.lit(1)).alias("n_items"),
        F.count("_known").alias("n_known"),
        F.array_sort(F.collect_set(F.when(F.col("_known").isNull(), F.col("item")))).alias("unknown_items"),
    )
    label_ok = lists.select("occ_title", "occ_label", "field").join(
        labels, ["occ_title", "occ_label"], "left"
    ).select("occ_title", "field", F.coalesce("_lab", F.lit(False)).alias("label_in_dictionary"))
    out = label_ok.join(per_list, ["occ_title", "field"], "left").select(
        "occ_title", "field",
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("n_known", F.lit(0)).alias("n_known"),
        F.coalesce("unknown_items", F.array().cast("array<string>")).alias("unknown_items"),
        "label_in_dictionary",
    )
    return out.withColumn(
        "substantive", (F.size("unknown_items") > 0) | (F.col("n_items") == 0) | ~F.col("label_in_dictionary")
    )
