"""Majors and their programme-code slots: packed lists, repaired codes,
one summary line per major, and how widely each occupation is reached."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careerlens.functions.expressions import numeric_code_text, repair_programme_code
from careerlens.operators.reshape import pack_slots
from careerlens.plans.master import (
    MAJOR_OCCUPATIONS_SQL,
    MAJOR_SLOTS_SQL,
    PROGRAMME_OCCUPATION_PAIRS_SQL,
    major_slots,
)
from careerlens.plans.profiles import MAJOR_ENTRY_WAGE_SQL
from careerlens.schemas import SLOT_COLUMNS


def major_slot_lists(majors: DataFrame) -> DataFrame:
    """Each major's filled slot codes in slot order, repeats kept, and their number."""
    codes = pack_slots(SLOT_COLUMNS)
    return majors.select("major_code", codes.alias("codes"), F.size(codes).alias("n_codes"))


MAJOR_SLOT_LISTS_SQL = f"""
SELECT m.major_code, coalesce(list(s.cip_code ORDER BY s.slot) FILTER (WHERE s.cip_code IS NOT NULL), []) AS codes,
  CAST(count(s.cip_code) AS INTEGER) AS n_codes
FROM majors m LEFT JOIN ({MAJOR_SLOTS_SQL}) s ON m.major_code = s.major_code
GROUP BY m.major_code
"""


def repaired_major_slots(majors: DataFrame, cip2soc: DataFrame) -> DataFrame:
    """Each filled slot with its code respelled as NN.NNNN and whether the
    respelled code is in the crosswalk."""
    known = cip2soc.select("cip_code").distinct().withColumn("matched", F.lit(True))
    slots = major_slots(majors).select(
        "major_code", "slot", F.col("cip_code").alias("raw"),
        repair_programme_code("cip_code").alias("cip_code"),
    )
    out = slots.join(known, "cip_code", "left")
    return out.select("major_code", "slot", "raw", "cip_code",
                      F.coalesce("matched", F.lit(False)).alias("matched"))


REPAIRED_MAJOR_SLOTS_SQL = rf"""
WITH s AS (
  SELECT major_code, slot, cip_code AS raw,
    CASE WHEN regexp_matches(regexp_replace(cip_code, '^\s+|\s+$', '', 'g'), '^[0-9]\.[0-9]{{4}}$')
         THEN '0' || regexp_replace(cip_code, '^\s+|\s+$', '', 'g')
         ELSE regexp_replace(cip_code, '^\s+|\s+$', '', 'g') END AS cip_code
  FROM ({MAJOR_SLOTS_SQL}) z)
SELECT major_code, slot, raw, cip_code, cip_code IN (SELECT cip_code FROM cip2soc) AS matched FROM s
"""


def numeric_code_matches(majors: DataFrame, cip2soc: DataFrame) -> DataFrame:
    """SOC codes of each filled slot where a source has stored programme codes as numbers ('01.0100' as 1.01).

    Codes that are plain decimal numbers match by value, others only as equal text.
    A slot without a match keeps one row with NULL soc_code.
    """
    reach = cip2soc.select(numeric_code_text("cip_code").alias("_key"), "soc_code").distinct()
    slots = major_slots(majors).withColumn("_key", numeric_code_text("cip_code"))
    return slots.join(reach, "_key", "left").select("major_code", "slot", F.col("cip_code").alias("slot_code"), "soc_code")


def major_summary(
    majors: DataFrame, cip2soc: DataFrame, major_occ: DataFrame, entry_wage: DataFrame
) -> DataFrame:
    """One line per major: filled slots, distinct slot codes found in the
    crosswalk, occupations reached, and the entry-level wage and band."""
    slots = major_slots(majors)
    known = cip2soc.select("cip_code").distinct()
    n_codes = slots.groupBy("major_code").agg(F.count(F.lit(1)).cast("int").alias("n_codes"))
    n_matched = slots.join(known, "cip_code", "left_semi").groupBy("major_code").agg(
        F.count_distinct("cip_code").cast("int").alias("n_matched")
    )
    n_occ = major_occ.where(F.col("occ_code").isNotNull()).groupBy("major_code").agg(
        F.count_distinct("occ_code").alias("n_occupations")
    )
    out = (
        majors.select("major_code")
        .join(n_codes, "major_code", "left")
        .join(n_matched, "major_code", "left")
        .join(n_occ, "major_code", "left")
        .join(entry_wage.select("major_code", "wage", "wage_band"), "major_code", "left")
    )
    return out.select(
        "major_code",
        F.coalesce("n_codes", F.lit(0)).alias("n_codes"),
        F.coalesce("n_matched", F.lit(0)).alias("n_matched"),
        F.coalesce("n_occupations", F.lit(0)).alias("n_occupations"),
        "wage", "wage_band",
    )


MAJOR_SUMMARY_SQL = f"""
WITH s AS ({MAJOR_SLOTS_SQL}), mo AS ({MAJOR_OCCUPATIONS_SQL}), w AS ({MAJOR_ENTRY_WAGE_SQL})
SELECT m.major_code,
  CAST((SELECT count(*) FROM s WHERE s.major_code = m.major_code) AS INTEGER) AS n_codes,
  CAST((SELECT count(DISTINCT s.cip_code) FROM s WHERE s.major_code = m.major_code
        AND s.cip_code IN (SELECT cip_code FROM cip2soc)) AS INTEGER) AS n_matched,
  CAST((SELECT count(DISTINCT mo.occ_code) FROM mo WHERE mo.major_code = m.major_code) AS BIGINT) AS n_occupations,
  w.wage, w.wage_band
FROM majors m LEFT JOIN w ON m.major_code = w.major_code
"""


def occupation_reach(occ2soc: DataFrame, programme_pairs: DataFrame, major_occ: DataFrame) -> DataFrame:
    """Per occupation that some programme reaches: its title, how many
    programme codes and how many majors reach it (0 when no major lists one
    of those programmes).

    Separates generic outcomes, reached from many programmes and majors, from
    occupations that only one programme leads to.  Both inputs are distinct
    pairs, so each count is a plain row count per occupation, combined
    map-side before the shuffle however many pairs one occupation has.
    """
    def reach(pairs: DataFrame, name: str) -> DataFrame:
        return pairs.where(F.col("occ_code").isNotNull()).groupBy("occ_code").agg(
            F.count(F.lit(1)).alias(name)
        )

    programmes = reach(programme_pairs, "n_programmes")
    majors = reach(major_occ, "n_majors")
    return (
        occ2soc.select("occ_code", "occ_title")
        .join(programmes, "occ_code", "inner")
        .join(majors, "occ_code", "left")
        .select("occ_code", "occ_title", "n_programmes",
                F.coalesce("n_majors", F.lit(0)).alias("n_majors"))
    )


OCCUPATION_REACH_SQL = f"""
WITH p AS (SELECT occ_code, count(*) AS n_programmes FROM ({PROGRAMME_OCCUPATION_PAIRS_SQL}) x
           WHERE occ_code IS NOT NULL GROUP BY occ_code),
m AS (SELECT occ_code, count(*) AS n_majors FROM ({MAJOR_OCCUPATIONS_SQL}) y
      WHERE occ_code IS NOT NULL GROUP BY occ_code)
SELECT o.occ_code, o.occ_title, p.n_programmes, coalesce(m.n_majors, 0) AS n_majors
FROM occ2soc o JOIN p ON o.occ_code = p.occ_code LEFT JOIN m ON o.occ_code = m.occ_code
"""
