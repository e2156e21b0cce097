"""The programme master: programme codes joined through SOC codes to
occupations, their top elements, requirements, tool counts and wages.

The master is wide and fanned out (programmes x occupations x elements), so
the products that do not need the programme dimension are built from
occupation-level rows and the crosswalk's distinct pairs instead of from the
fanned-out table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careerlens.operators.aggregates import ordered_string_agg
from careerlens.operators.joins import compose_crosswalk, join_on
from careerlens.operators.ranking import first_per_key
from careerlens.operators.reshape import unpivot_slots
from careerlens.plans.occupations import (
    OCCUPATION_REQUIREMENTS_SQL,
    OCCUPATION_TOOL_COUNTS_SQL,
    TOP_ELEMENTS_SQL,
)
from careerlens.schemas import SLOT_COLUMNS
from careerlens.settings import MAX_EDUCATION_LEVEL

CROSSWALK_COLUMNS = ["cip_code", "cip_title", "soc_code", "soc_title", "occ_code", "occ_title"]
ELEMENT_COLUMNS = ["measure", "element_id", "element_name", "data_value", "rated_on"]
REQUIREMENT_COLUMNS = ["oj", "pt", "rl", "rw"]
TOOL_COLUMNS = ["technology", "tools"]
WAGE_COLUMNS = ["tot_emp", "a_mean", "a_median"]
MASTER_COLUMNS = CROSSWALK_COLUMNS + ELEMENT_COLUMNS + REQUIREMENT_COLUMNS + TOOL_COLUMNS + WAGE_COLUMNS
OCCUPATION_ELEMENT_COLUMNS = MASTER_COLUMNS[4:]
LIST_KEYS = ["occ_code", "occ_title", "measure", "oj", "pt", "rw", "rl", "tot_emp", "a_mean", "a_median"]
ELIGIBLE_COLUMNS = [c for c in OCCUPATION_ELEMENT_COLUMNS if c not in TOOL_COLUMNS]


def programme_crosswalk(cip2soc: DataFrame, occ2soc: DataFrame) -> DataFrame:
    """Programme code -> SOC code -> occupation; unmatched crosswalk rows kept
    with NULL occupation, repeated crosswalk rows kept."""
    occ = occ2soc.select("soc_code", "occ_code", "occ_title")
    return join_on(cip2soc, occ, ["soc_code"], "left", null_safe=True).select(*CROSSWALK_COLUMNS)


PROGRAMME_CROSSWALK_SQL = """
SELECT c.cip_code, c.cip_title, c.soc_code, c.soc_title, o.occ_code, o.occ_title
FROM cip2soc c LEFT JOIN occ2soc o ON c.soc_code IS NOT DISTINCT FROM o.soc_code
"""


def programme_occupation_pairs(cip2soc: DataFrame, occ2soc: DataFrame) -> DataFrame:
    """Distinct (programme, occupation) pairs; a programme reaching no
    occupation keeps one row with NULL occupation."""
    return compose_crosswalk(cip2soc, occ2soc, "cip_code", "soc_code", "occ_code")


PROGRAMME_OCCUPATION_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT c.cip_code, o.occ_code FROM cip2soc c LEFT JOIN occ2soc o ON c.soc_code = o.soc_code)
SELECT cip_code, occ_code FROM p WHERE occ_code IS NOT NULL
UNION ALL
SELECT cip_code, NULL FROM p GROUP BY cip_code HAVING count(occ_code) = 0
"""


def major_slots(majors: DataFrame) -> DataFrame:
    """Long bridge (major_code, slot, cip_code) of the filled programme slots,
    text exactly as stored; a code repeated in two slots gives two rows."""
    return unpivot_slots(majors, ["major_code"], SLOT_COLUMNS, "slot", "cip_code")


MAJOR_SLOTS_SQL = "\nUNION ALL\n".join(
    f"SELECT major_code, {i} AS slot, cip_{i} AS cip_code FROM majors "
    f"WHERE cip_{i} IS NOT NULL AND cip_{i} <> ''"
    for i in range(1, len(SLOT_COLUMNS) + 1)
)


def major_occupations(majors: DataFrame, crosswalk: DataFrame) -> DataFrame:
    """Distinct (major, occupation) pairs through the crosswalk; a slot code
    that reaches no occupation contributes a NULL occupation.  Repeats from
    repeated slots or crosswalk rows are removed once, at the end."""
    codes = major_slots(majors).select("major_code", "cip_code")
    reach = crosswalk.select("cip_code", "occ_code")
    return codes.join(reach, "cip_code", "left").select("major_code", "occ_code").distinct()


MAJOR_OCCUPATIONS_SQL = f"""
SELECT DISTINCT s.major_code, x.occ_code
FROM ({MAJOR_SLOTS_SQL}) s LEFT JOIN ({PROGRAMME_CROSSWALK_SQL}) x ON s.cip_code = x.cip_code
"""


def element_rows(top: DataFrame) -> DataFrame:
    """One top element per (occupation, element name): the first by measure,
    then higher level, element id and date.  A name rated under two measures
    survives only in the first measure."""
    rows = top.select("occ_code", *ELEMENT_COLUMNS)
    return first_per_key(
        rows,
        ["occ_code", "element_name"],
        [("measure", "asc", False), ("data_value", "desc", False),
         ("element_id", "asc", False), ("rated_on", "asc", False)],
    )


def crosswalk_pairs(crosswalk: DataFrame) -> DataFrame:
    """One crosswalk row per (programme, occupation): repeated rows collapse and
    an unmatched programme keeps its first SOC code."""
    return first_per_key(crosswalk, ["cip_code", "occ_code"], [("soc_code", "asc", False)])


def programme_master(
    crosswalk: DataFrame,
    top: DataFrame,
    requirements: DataFrame,
    tool_counts: DataFrame,
    wages: DataFrame,
    top_is_distinct: bool = False,
) -> DataFrame:
    """One row per (programme, occupation, element name) with the element's
    level, the occupation's requirements and tool counts, and the SOC code's
    wage rows (repeated wage rows multiply rows; wage text stays raw).

    Pass ``top_is_distinct`` where ``top`` comes from :func:`element_rows`.
    """
    m = _occupation_facts(crosswalk_pairs(crosswalk), requirements, tool_counts)
    m = m.join(top if top_is_distinct else element_rows(top), "occ_code", "left")
    m = m.join(wages.select("soc_code", *WAGE_COLUMNS), "soc_code", "left")
    return m.select(*MASTER_COLUMNS)


PROGRAMME_MASTER_SQL = f"""
WITH top AS ({TOP_ELEMENTS_SQL}),
req AS ({OCCUPATION_REQUIREMENTS_SQL}),
tc AS ({OCCUPATION_TOOL_COUNTS_SQL}),
x AS ({PROGRAMME_CROSSWALK_SQL}),
j AS (
  SELECT x.*, t.measure, t.element_id, t.element_name, t.data_value, t.rated_on
  FROM x LEFT JOIN top t ON x.occ_code = t.occ_code),
d AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY cip_code, occ_code, element_name
      ORDER BY measure, data_value DESC, element_id, rated_on, soc_code,
               cip_title, soc_title, occ_title) AS rn FROM j) WHERE rn = 1)
SELECT d.cip_code, d.cip_title, d.soc_code, d.soc_title, d.occ_code, d.occ_title,
  d.measure, d.element_id, d.element_name, d.data_value, d.rated_on,
  req.oj, req.pt, req.rl, req.rw, tc.technology, tc.tools, w.tot_emp, w.a_mean, w.a_median
FROM d LEFT JOIN req ON d.occ_code = req.occ_code
LEFT JOIN tc ON d.occ_code = tc.occ_code
LEFT JOIN wages w ON d.soc_code = w.soc_code
"""


def _occupation_facts(rows: DataFrame, requirements: DataFrame, tool_counts: DataFrame) -> DataFrame:
    """Add requirement levels and tool counts (one row per occupation each)."""
    return rows.join(requirements, "occ_code", "left").join(tool_counts, "occ_code", "left")


def occupation_elements(
    crosswalk: DataFrame,
    top: DataFrame,
    requirements: DataFrame,
    tool_counts: DataFrame,
    wages: DataFrame,
    top_is_distinct: bool = False,
) -> DataFrame:
    """The master without programme and SOC columns, distinct rows.

    Built without the programme fan-out: the element rows of an occupation do
    not depend on which programme reaches it, so each reached occupation is
    joined once; unmatched programmes add their first SOC code's wage rows.
    Reached rows are distinct by construction (one row per occupation and
    element name and distinct wage row), so only the small unmatched part
    needs a distinct.  ``top_is_distinct``: as in :func:`programme_master`.
    """
    w = wages.select("soc_code", *WAGE_COLUMNS).distinct()
    occupations = crosswalk.where(F.col("occ_code").isNotNull()).select(
        "occ_code", "occ_title", "soc_code").distinct()
    reached = _occupation_facts(
        occupations.join(top if top_is_distinct else element_rows(top), "occ_code", "left"), requirements, tool_counts
    ).join(w, "soc_code", "left").select(*OCCUPATION_ELEMENT_COLUMNS)
    unmatched = crosswalk_pairs(crosswalk.where(F.col("occ_code").isNull())).join(w, "soc_code", "left")
    schema = {f.name: f.dataType for f in reached.schema.fields}
    unmatched = unmatched.select(
        *[(F.col(c) if c in WAGE_COLUMNS or c in ("occ_code", "occ_title") else F.lit(None))
          .cast(schema[c]).alias(c) for c in OCCUPATION_ELEMENT_COLUMNS]
    ).distinct()
    return reached.unionByName(unmatched)


OCCUPATION_ELEMENTS_SQL = f"""
SELECT DISTINCT {', '.join(OCCUPATION_ELEMENT_COLUMNS)} FROM ({PROGRAMME_MASTER_SQL}) m
"""


def element_lists(rows: DataFrame) -> DataFrame:
    """Comma-joined element names per occupation and measure, highest level
    first (then element id, then date); a NULL name prints as NA.  Groups with
    a NULL measure are dropped; NULL key values group together."""
    return rows.where(F.col("measure").isNotNull()).groupBy(*LIST_KEYS).agg(
        ordered_string_agg(
            "element_name", [("data_value", True), ("element_id", False), ("rated_on", False)]
        ).alias("elements")
    )


def element_lists_sql(rows_sql: str) -> str:
    """SQL of :func:`element_lists` over the rows of ``rows_sql``."""
    keys = ", ".join(LIST_KEYS)
    return f"""
SELECT {keys},
  string_agg(coalesce(element_name, 'NA'), ',' ORDER BY data_value DESC, element_id, rated_on, element_name) AS elements
FROM ({rows_sql}) r WHERE measure IS NOT NULL
GROUP BY {keys}
"""


def eligible_elements(
    occ_elements: DataFrame, major_occ: DataFrame, max_rl: int = MAX_EDUCATION_LEVEL
) -> DataFrame:
    """Occupation element rows needing education level ``max_rl`` or less and
    reachable from some major, without tool counts; one row per distinct row.

    Tool counts are a function of the occupation, so dropping them keeps the
    distinct rows of ``occ_elements`` distinct and no further dedup is needed.
    """
    reachable = major_occ.where(F.col("occ_code").isNotNull()).select("occ_code")
    rows = occ_elements.where(F.col("rl") <= max_rl).join(reachable, "occ_code", "left_semi")
    return rows.select(*ELIGIBLE_COLUMNS)


ELIGIBLE_ELEMENTS_SQL = f"""
SELECT DISTINCT {', '.join(ELIGIBLE_COLUMNS)} FROM ({OCCUPATION_ELEMENTS_SQL}) e
WHERE rl <= 6 AND occ_code IN (SELECT occ_code FROM ({MAJOR_OCCUPATIONS_SQL}) mo WHERE occ_code IS NOT NULL)
"""


def major_extracts(
    majors: DataFrame,
    master: DataFrame,
    max_rl: int = MAX_EDUCATION_LEVEL,
    master_is_distinct: bool = False,
) -> DataFrame:
    """Distinct master rows of each major's programme codes, for occupations
    needing education level ``max_rl`` or less (codes matched as exact text).

    A master built from distinct wage rows has no repeated rows (one row per
    programme, occupation, element name and wage row); pass
    ``master_is_distinct`` for such a master to skip the final distinct, a
    shuffle of the whole fanned-out extract.
    """
    codes = major_slots(majors).select("major_code", "cip_code").distinct()
    rows = master.where(F.col("rl") <= max_rl).join(codes, "cip_code", "inner")
    rows = rows.select("major_code", *MASTER_COLUMNS)
    return rows if master_is_distinct else rows.distinct()


MAJOR_EXTRACTS_SQL = f"""
SELECT DISTINCT s.major_code, m.*
FROM (SELECT DISTINCT major_code, cip_code FROM ({MAJOR_SLOTS_SQL}) z) s
JOIN ({PROGRAMME_MASTER_SQL}) m ON s.cip_code = m.cip_code
WHERE m.rl <= 6
"""


OCCUPATION_ELEMENT_LISTS_SQL = element_lists_sql(OCCUPATION_ELEMENTS_SQL)
ELIGIBLE_ELEMENT_LISTS_SQL = element_lists_sql(ELIGIBLE_ELEMENTS_SQL)


def major_element_demand(major_occ: DataFrame, eligible: DataFrame) -> DataFrame:
    """How many of each major's reachable eligible occupations rank an element
    among their top elements, per measure, with the element's rank in the
    major (1 = shared by most occupations, ties share a rank).

    This tells a programme which skills, knowledge, abilities and activities
    its graduates' likely occupations ask for most often.
    """
    pairs = major_occ.where(F.col("occ_code").isNotNull()).select("major_code", "occ_code").distinct()
    rows = eligible.where(F.col("element_name").isNotNull()).select("occ_code", "measure", "element_name")
    counts = pairs.join(rows, "occ_code", "inner").groupBy("major_code", "measure", "element_name").agg(
        F.count_distinct("occ_code").alias("n_occupations"))
    w = Window.partitionBy("major_code", "measure").orderBy(F.col("n_occupations").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int"))


MAJOR_ELEMENT_DEMAND_SQL = f"""
WITH c AS (
  SELECT mo.major_code, e.measure, e.element_name, CAST(count(DISTINCT mo.occ_code) AS BIGINT) AS n_occupations
  FROM (SELECT DISTINCT major_code, occ_code FROM ({MAJOR_OCCUPATIONS_SQL}) m WHERE occ_code IS NOT NULL) mo
  JOIN ({ELIGIBLE_ELEMENTS_SQL}) e ON mo.occ_code = e.occ_code
  WHERE e.element_name IS NOT NULL
  GROUP BY mo.major_code, e.measure, e.element_name)
SELECT *, CAST(rank() OVER (PARTITION BY major_code, measure ORDER BY n_occupations DESC) AS INTEGER) AS rank FROM c
"""
