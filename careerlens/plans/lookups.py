"""Plain lookups and clean-ups of single tables: distinct rows, dictionary
lookups by exact text, edits matched on title and a stable occupation order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.operators.joins import dictionary_lookup
from careerlens.operators.ranking import with_position
from careerlens.schemas import CIP2SOC, RATINGS


def distinct_rows(df: DataFrame) -> DataFrame:
    """Whole-row duplicates removed (NULL equals NULL), values unchanged.

    Rows are shuffled first: few repeat, so removing repeats before the shuffle
    too would fill the memory of a task with its whole input and spill it.
    """
    return df.repartition(*df.columns).distinct()


DISTINCT_CROSSWALK_SQL = "SELECT DISTINCT cip_code, cip_title, soc_code, soc_title FROM cip2soc"
DISTINCT_RATINGS_SQL = f"SELECT DISTINCT {', '.join(f.name for f in RATINGS.fields)} FROM ratings"
CROSSWALK_COLUMNS = [f.name for f in CIP2SOC.fields]


def rated_occupations(occ2soc: DataFrame, ratings: DataFrame, scale: str = "LV") -> DataFrame:
    """Occupations with at least one rating on ``scale`` that has a value, once each."""
    rated = ratings.where((F.col("scale_id") == scale) & F.col("data_value").isNotNull()).select("occ_code")
    return occ2soc.join(rated, "occ_code", "left_semi").select("occ_code", "occ_title", "soc_code")


RATED_OCCUPATIONS_SQL = """
SELECT occ_code, occ_title, soc_code FROM occ2soc
WHERE occ_code IN (SELECT occ_code FROM ratings WHERE scale_id = 'LV' AND data_value IS NOT NULL)
"""


def title_translation_lookup(occ2soc: DataFrame, title_dict: DataFrame) -> DataFrame:
    """Each occupation with its title's translation (k dictionary rows give k rows)."""
    out = dictionary_lookup(
        occ2soc.select("occ_code", "occ_title"), title_dict, "occ_title", "occ_title",
        "final_translation", "occ_label",
    )
    return out.select("occ_code", "occ_title", "occ_label")


TITLE_TRANSLATION_LOOKUP_SQL = """
SELECT o.occ_code, o.occ_title, t.final_translation AS occ_label
FROM occ2soc o LEFT JOIN title_dict t ON o.occ_title = t.occ_title
"""


def element_translation_lookup(ratings: DataFrame, element_dict: DataFrame) -> DataFrame:
    """Each distinct rated element with its translation looked up by name only."""
    elements = ratings.select("measure", "element_id", "element_name").distinct()
    out = dictionary_lookup(
        elements, element_dict, "element_name", "element_name", "final_translation", "final_translation"
    )
    return out.select("measure", "element_id", "element_name", "final_translation")


ELEMENT_TRANSLATION_LOOKUP_SQL = """
SELECT e.measure, e.element_id, e.element_name, d.final_translation
FROM (SELECT DISTINCT measure, element_id, element_name FROM ratings) e
LEFT JOIN element_dict d ON e.element_name = d.element_name
"""

EDIT_COLUMNS = ["occ_label", "rw_band", "oj_band", "abilities", "knowledge", "skills", "work_activities"]


def titled_edits(occ2soc: DataFrame, profile_edits: DataFrame) -> DataFrame:
    """Each occupation with the edited attributes of the edit whose title equals
    its title exactly; without one, every edit column is NULL."""
    edits = profile_edits.select("occ_title", *EDIT_COLUMNS)
    return occ2soc.select("occ_code", "occ_title").join(edits, "occ_title", "left").select(
        "occ_code", "occ_title", *EDIT_COLUMNS
    )


TITLED_EDITS_SQL = f"""
SELECT o.occ_code, o.occ_title, {', '.join('e.' + c for c in EDIT_COLUMNS)}
FROM occ2soc o LEFT JOIN profile_edits e ON o.occ_title = e.occ_title
"""


def occupation_order(occ2soc: DataFrame) -> DataFrame:
    """All occupations numbered in order: SOC code ascending (missing last),
    title descending, occupation code ascending."""
    order = [F.col("soc_code").asc_nulls_last(), F.col("occ_title").desc(), F.col("occ_code").asc()]
    out = with_position(occ2soc.select("occ_code", "soc_code", "occ_title"), order)
    return out.select("position", "occ_code", "soc_code", "occ_title")


OCCUPATION_ORDER_SQL = """
SELECT CAST(row_number() OVER (ORDER BY soc_code COLLATE "C" ASC NULLS LAST,
         occ_title COLLATE "C" DESC NULLS LAST, occ_code COLLATE "C" ASC) AS BIGINT) AS position,
       occ_code, soc_code, occ_title
FROM occ2soc
"""
