"""Declared schemas of the study's input tables.

Every reader applies these, so a file with a changed type fails at the scan
rather than deep inside a join.  Codes are text throughout: programme codes
such as ``01.0100`` must keep their leading zero.
"""

from __future__ import annotations

from pyspark.sql import types as T

from careerlens.settings import MAJOR_SLOTS

S, D, I, L = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RATINGS = _schema(
    ("occ_code", S), ("measure", S), ("element_id", S), ("element_name", S),
    ("scale_id", S), ("data_value", D), ("n_resp", I), ("std_error", D),
    ("lower_ci", D), ("upper_ci", D), ("recommend_suppress", S),
    ("not_relevant", S), ("rated_on", S), ("domain_source", S),
)

EDUCATION = _schema(
    ("occ_code", S), ("element_id", S), ("element_name", S), ("scale_id", S),
    ("category", I), ("data_value", D), ("n_resp", I), ("std_error", D),
    ("recommend_suppress", S), ("rated_on", S), ("domain_source", S),
)

TOOLS = _schema(
    ("occ_code", S), ("t2_type", S), ("t2_example", S), ("commodity_code", L),
    ("commodity_title", S), ("hot_technology", S),
)

OCC2SOC = _schema(("occ_code", S), ("occ_title", S), ("soc_code", S), ("occ_description", S))

CIP2SOC = _schema(("cip_code", S), ("cip_title", S), ("soc_code", S), ("soc_title", S))

WAGES = _schema(
    ("soc_code", S), ("soc_title", S), ("o_group", S), ("tot_emp", L), ("emp_prse", D),
    ("h_mean", S), ("a_mean", S), ("a_median", S), ("annual", S),
)

SLOT_COLUMNS = [f"cip_{i}" for i in range(1, MAJOR_SLOTS + 1)]

MAJORS = _schema(("major_code", S), ("major_name", S), *[(c, S) for c in SLOT_COLUMNS])

MAJOR_DICT = _schema(("major_code", S), ("major_label", S))

TITLE_DICT = _schema(("occ_title", S), ("final_translation", S), ("machine_translation", S))

ELEMENT_DICT = _schema(
    ("measure", S), ("element_name", S), ("machine_translation", S), ("final_translation", S),
)

PROFILE_EDITS = _schema(
    ("occ_title", S), ("occ_label", S), ("rw_band", S), ("oj_band", S), ("abilities", S),
    ("knowledge", S), ("skills", S), ("work_activities", S),
)

#: Terms that come back from translators.
RETURNED_TERMS = _schema(("kind", S), ("term", S), ("translation", S))

MAJOR_LEVELS = _schema(("major_code", S), ("programme_level", S))

TABLES: dict[str, T.StructType] = {
    "ratings": RATINGS,
    "education": EDUCATION,
    "tools": TOOLS,
    "occ2soc": OCC2SOC,
    "cip2soc": CIP2SOC,
    "wages": WAGES,
    "majors": MAJORS,
    "major_dict": MAJOR_DICT,
    "title_dict": TITLE_DICT,
    "element_dict": ELEMENT_DICT,
    "profile_edits": PROFILE_EDITS,
    "profile_edits_next": PROFILE_EDITS,
    "major_levels": MAJOR_LEVELS,
}

#: Each translation dictionary's table, key column and translation column.
DICTIONARIES = {
    "title": ("title_dict", "occ_title", "final_translation"),
    "major": ("major_dict", "major_code", "major_label"),
    "element": ("element_dict", "element_name", "final_translation"),
}
