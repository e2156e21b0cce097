"""Translation worklists, the translated appendix and the report paragraphs.

Translators work from two exported lists (one row per occupation title and
per element name); their dictionaries are then applied by exact text to
rebuild the profiles in Chinese, and editors' returned texts feed the
per-occupation paragraphs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careerlens.functions.expressions import render_template
from careerlens.operators.aggregates import aligned_string_agg, ordered_string_agg
from careerlens.operators.compare import fill_missing_values
from careerlens.operators.joins import dictionary_lookup
from careerlens.operators.ranking import first_per_key, with_position
from careerlens.plans.master import ELIGIBLE_ELEMENTS_SQL, LIST_KEYS, MAJOR_OCCUPATIONS_SQL
from careerlens.plans.profiles import (
    LIST_COLUMNS,
    MAJOR_ENTRY_WAGE_SQL,
    MAJOR_PROFILES_SQL,
    PROFILE_COLUMNS,
    bands_sql,
    pivot_profiles,
    pivot_sql,
    with_bands,
)
from careerlens.schemas import DICTIONARIES
from careerlens.settings import MAJOR_PARAGRAPH, MAX_EDUCATION_LEVEL, OCCUPATION_PARAGRAPH
from careerlens.sources.tables import Tables

APPENDIX_KEYS = ["major_code", "occ_title", "occ_label", "oj", "pt", "rw", "tot_emp", "a_mean", "a_median"]
APPENDIX_COLUMNS = (
    APPENDIX_KEYS + LIST_COLUMNS + ["wage_band", "rw_band", "oj_band", "major_label"]
)


def title_worklist(profiles: DataFrame) -> DataFrame:
    """First profile row per occupation title (by major code, then the other
    keys, NULLs last), for translators."""
    order = [(c, "asc", True) for c in ["major_code", "oj", "pt", "rw", "tot_emp", "a_mean", "a_median"]]
    return first_per_key(profiles, ["occ_title"], order).select(*PROFILE_COLUMNS)


def element_worklist(eligible: DataFrame) -> DataFrame:
    """One (measure, element name) per distinct eligible element name, the
    measure taken from its first row by occupation code then measure."""
    rows = eligible.where(F.col("element_name").isNotNull())
    first = rows.groupBy("element_name").agg(F.min(F.struct("occ_code", "measure")).alias("_f"))
    return first.select(F.col("_f.measure").alias("measure"), "element_name")


def translated_appendix(
    major_occ: DataFrame,
    eligible: DataFrame,
    element_dict: DataFrame,
    title_dict: DataFrame,
    major_dict: DataFrame,
    max_rl: int = MAX_EDUCATION_LEVEL,
    on_duplicate: str = "error",
) -> DataFrame:
    """Major profiles rebuilt from translated element names and titles, with
    bands, major labels and a ``position`` in report order.

    Element names, titles and majors are looked up by exact text; a miss prints
    as NA in the lists, and a key repeated k times in a dictionary gives k list
    entries (elements) or k rows (titles, majors).
    """
    rows = dictionary_lookup(
        eligible, element_dict, "element_name", "element_name", "final_translation", "_tr"
    )
    # List order: higher level first, then element id, then translation with
    # a missing translation after the present ones.
    lists = rows.where(F.col("measure").isNotNull()).withColumn(
        "_tr_missing", F.col("_tr").isNull()
    ).groupBy(*LIST_KEYS).agg(
        ordered_string_agg(
            "_tr", [("data_value", True), ("element_id", False), ("_tr_missing", False)]
        ).alias("elements")
    )
    prof = major_occ.where(F.col("occ_code").isNotNull()).join(
        lists.where(F.col("rl") <= max_rl), "occ_code", "inner"
    )
    # Titles are translated after the pivot: equal translations of one title give equal rows, not a collision.
    wide = with_bands(pivot_profiles(prof, [k for k in APPENDIX_KEYS if k != "occ_label"], on_duplicate))
    wide = dictionary_lookup(wide, title_dict, "occ_title", "occ_title", "final_translation", "occ_label")
    wide = dictionary_lookup(wide, major_dict, "major_code", "major_code", "major_label", "major_label")
    wide = wide.select(*APPENDIX_COLUMNS)
    order = [
        F.col("major_code").asc(), F.col("rw").asc_nulls_last(), F.col("occ_title").asc(),
        F.col("occ_label").asc(),
        *[F.col(c).asc() for c in APPENDIX_COLUMNS if c not in ("major_code", "rw", "occ_title", "occ_label")],
    ]
    return with_position(wide, order).select(*APPENDIX_COLUMNS, "position")


def major_paragraphs(appendix: DataFrame, entry_wage: DataFrame) -> DataFrame:
    """Per (major, label): aligned lists of translated titles and bands in
    appendix order, the entry-level wage band, and the introduction paragraph."""
    lists = aligned_string_agg(
        appendix,
        ["major_code", "major_label"],
        [("position", False)],
        {"occ_labels": "occ_label", "rw_bands": "rw_band", "oj_bands": "oj_band"},
    )
    out = lists.join(entry_wage.select("major_code", "wage_band"), "major_code", "left")
    return out.select(
        "major_code", "major_label", "occ_labels", "rw_bands", "oj_bands", "wage_band",
        render_template(MAJOR_PARAGRAPH).alias("text"),
    )


def edit_worklist(appendix: DataFrame) -> DataFrame:
    """First appendix row per occupation title, without the major code, for editors."""
    first = first_per_key(appendix, ["occ_title"], [("position", "asc", False)])
    return first.select(*[c for c in APPENDIX_COLUMNS if c != "major_code"])


def occupation_paragraphs(
    appendix: DataFrame, profile_edits: DataFrame, major_dict: DataFrame
) -> DataFrame:
    """One paragraph per appendix row from the editors' texts: every profile
    attribute comes from the edit matched by exact title (none gives NA)."""
    rows = appendix.select("major_code", "occ_title", "position")
    rows = rows.join(profile_edits, "occ_title", "left")
    rows = dictionary_lookup(rows, major_dict, "major_code", "major_code", "major_label", "major_label")
    return rows.select("major_code", "occ_title", render_template(OCCUPATION_PARAGRAPH).alias("text"), "position")


def untranslated_terms(
    eligible: DataFrame,
    profiles: DataFrame,
    element_dict: DataFrame,
    title_dict: DataFrame,
    major_dict: DataFrame,
) -> DataFrame:
    """Element names, titles and majors that have no usable translation, with
    how many report rows use each.

    Every use is unpivoted to one (kind, term) row, so the profiles are read in
    one pass for titles and majors, and one aggregate and one anti join against
    the three dictionaries stacked as (kind, term) serve all three kinds.
    """
    def use(kind: str, col: str) -> Column:
        return F.struct(F.lit(kind).alias("kind"), F.col(col).alias("term"))

    uses = eligible.select(use("element", "element_name").alias("u")).unionByName(
        profiles.select(F.explode(F.array(use("title", "occ_title"), use("major", "major_code"))).alias("u"))
    ).select("u.kind", "u.term").where(F.col("term").isNotNull())
    usable = (
        element_dict.where(F.col("final_translation").isNotNull())
        .select(F.lit("element").alias("kind"), F.col("element_name").alias("term"))
        .unionByName(title_dict.where(F.col("final_translation").isNotNull())
                     .select(F.lit("title").alias("kind"), F.col("occ_title").alias("term")))
        .unionByName(major_dict.where(F.col("major_label").isNotNull())
                     .select(F.lit("major").alias("kind"), F.col("major_code").alias("term")))
    )
    counted = uses.groupBy("kind", "term").agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.join(usable, ["kind", "term"], "left_anti")


def dictionary_order(c: str, language: str) -> list[Column]:
    """Sort keys for text in the dictionary order of ``language`` (an ICU locale such as 'en' or 'zh').

    Text that this order holds equal follows in code-point order.
    """
    return [F.collate(F.col(c), language), F.col(c)]


def title_index_entries(appendix: DataFrame) -> dict[str, DataFrame]:
    """By language, each occupation title of the appendix (``entry``) with the majors that lead there."""
    def entries(title: str) -> DataFrame:
        return appendix.where(F.col(title).isNotNull()).groupBy(F.col(title).alias("entry")).agg(
            F.array_sort(F.collect_set("major_code")).alias("major_codes"))

    return {"en": entries("occ_title"), "zh": entries("occ_label")}


def merged_dictionaries(tables: Tables, returned: DataFrame) -> dict[str, DataFrame]:
    """The three dictionaries by table name, with ``returned`` (kind, term, translation) where a term had no translation."""
    merged = {}
    for kind, (name, key, value) in DICTIONARIES.items():
        own = returned.where(F.col("kind") == kind).select(F.col("term").alias(key), F.col("translation").alias(value))
        merged[name] = fill_missing_values(getattr(tables, name), own, [key], value)
    return merged


def _appendix_sql() -> str:
    k = ", ".join(LIST_KEYS)
    lists = f"""
SELECT {k}, string_agg(coalesce(tr, 'NA'), ',' ORDER BY data_value DESC, element_id, tr NULLS LAST) AS elements
FROM (SELECT e.*, d.final_translation AS tr FROM ({ELIGIBLE_ELEMENTS_SQL}) e
      LEFT JOIN element_dict d ON e.element_name = d.element_name) x
WHERE measure IS NOT NULL GROUP BY {k}"""
    rows = f"""
SELECT mo.major_code, l.*, t.final_translation AS occ_label FROM ({MAJOR_OCCUPATIONS_SQL}) mo
JOIN ({lists}) l ON mo.occ_code = l.occ_code
LEFT JOIN title_dict t ON l.occ_title = t.occ_title
WHERE l.rl <= 6"""
    wide = pivot_sql(rows, APPENDIX_KEYS)
    banded = f"""
SELECT p.major_code, occ_title, occ_label, oj, pt, rw, tot_emp, a_mean, a_median,
  abilities, knowledge, skills, work_activities, {bands_sql()}, md.major_label
FROM (SELECT * REPLACE (TRY_CAST(a_mean AS DOUBLE) AS a_mean) FROM ({wide}) w) p
LEFT JOIN major_dict md ON p.major_code = md.major_code"""
    rest = [c for c in APPENDIX_COLUMNS if c not in ("major_code", "rw", "occ_title", "occ_label")]
    order = ", ".join(
        ["major_code NULLS FIRST", "rw NULLS LAST", "occ_title NULLS FIRST", "occ_label NULLS FIRST"]
        + [f"{c} NULLS FIRST" for c in rest]
    )
    return f"SELECT *, CAST(row_number() OVER (ORDER BY {order}) AS BIGINT) AS position FROM ({banded}) b"


TRANSLATED_APPENDIX_SQL = _appendix_sql()

MAJOR_PARAGRAPHS_SQL = f"""
WITH a AS ({TRANSLATED_APPENDIX_SQL}),
g AS (
  SELECT major_code, major_label,
    string_agg(coalesce(occ_label, 'NA'), ',' ORDER BY position) AS occ_labels,
    string_agg(coalesce(rw_band, 'NA'), ',' ORDER BY position) AS rw_bands,
    string_agg(coalesce(oj_band, 'NA'), ',' ORDER BY position) AS oj_bands
  FROM a GROUP BY major_code, major_label)
SELECT g.major_code, g.major_label, occ_labels, rw_bands, oj_bands, w.wage_band,
  '以美国2015年的数据为例，' || coalesce(g.major_label, 'NA') || '所对应的主要就业岗位包括' || occ_labels
  || '。根据美国职业信息库的调查,该专业对应的初级岗位在美国平均工资区间为' || coalesce(w.wage_band, 'NA') || '美元。' AS text
FROM g LEFT JOIN ({MAJOR_ENTRY_WAGE_SQL}) w ON g.major_code = w.major_code
"""

EDIT_WORKLIST_SQL = f"""
SELECT {', '.join(c for c in APPENDIX_COLUMNS if c != 'major_code')} FROM (
  SELECT *, row_number() OVER (PARTITION BY occ_title ORDER BY position) AS rn
  FROM ({TRANSLATED_APPENDIX_SQL}) a) t WHERE rn = 1
"""

OCCUPATION_PARAGRAPHS_SQL = f"""
SELECT a.major_code, a.occ_title,
  coalesce(md.major_label, 'NA') || coalesce(e.rw_band, 'NA') || chr(10) || coalesce(e.occ_label, 'NA')
  || ' (' || coalesce(a.occ_title, 'NA') || ') 所需要的培训时间为' || coalesce(e.oj_band, 'NA')
  || '。该岗位的工作任务包括' || coalesce(e.work_activities, 'NA') || '。按重要性排列，要求掌握的技能有'
  || coalesce(e.skills, 'NA') || '；知识包括' || coalesce(e.knowledge, 'NA') || '。' || chr(10) AS text
FROM ({TRANSLATED_APPENDIX_SQL}) a
LEFT JOIN profile_edits e ON a.occ_title = e.occ_title
LEFT JOIN major_dict md ON a.major_code = md.major_code
"""

_TITLE_ORDER = ["major_code", "oj", "pt", "rw", "tot_emp", "a_mean", "a_median"]

TITLE_WORKLIST_SQL = f"""
SELECT {', '.join(PROFILE_COLUMNS)} FROM (
  SELECT *, row_number() OVER (PARTITION BY occ_title ORDER BY
    {', '.join(c + ' NULLS LAST' for c in _TITLE_ORDER)},
    {', '.join(c + ' NULLS FIRST' for c in PROFILE_COLUMNS if c not in _TITLE_ORDER and c != 'occ_title')}) AS rn
  FROM ({MAJOR_PROFILES_SQL}) p) t WHERE rn = 1
"""

ELEMENT_WORKLIST_SQL = f"""
SELECT measure, element_name FROM (
  SELECT element_name, measure,
    row_number() OVER (PARTITION BY element_name ORDER BY occ_code, measure) AS rn
  FROM ({ELIGIBLE_ELEMENTS_SQL}) e WHERE element_name IS NOT NULL) t WHERE rn = 1
"""

UNTRANSLATED_TERMS_SQL = f"""
WITH e AS ({ELIGIBLE_ELEMENTS_SQL}), p AS ({MAJOR_PROFILES_SQL})
SELECT 'element' AS kind, element_name AS term, CAST(count(*) AS BIGINT) AS n_rows FROM e
WHERE element_name IS NOT NULL AND element_name NOT IN
  (SELECT element_name FROM element_dict WHERE final_translation IS NOT NULL)
GROUP BY element_name
UNION ALL
SELECT 'title', occ_title, CAST(count(*) AS BIGINT) FROM p
WHERE occ_title IS NOT NULL AND occ_title NOT IN
  (SELECT occ_title FROM title_dict WHERE final_translation IS NOT NULL)
GROUP BY occ_title
UNION ALL
SELECT 'major', major_code, CAST(count(*) AS BIGINT) FROM p
WHERE major_code IS NOT NULL AND major_code NOT IN
  (SELECT major_code FROM major_dict WHERE major_label IS NOT NULL)
GROUP BY major_code
"""

TRANSLATION_WORKLISTS_SQL = f"""
SELECT 'title' AS list, occ_title AS term, CAST(NULL AS VARCHAR) AS measure FROM ({TITLE_WORKLIST_SQL}) t
UNION ALL
SELECT 'element', element_name, measure FROM ({ELEMENT_WORKLIST_SQL}) e
"""
