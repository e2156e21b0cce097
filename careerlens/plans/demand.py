"""What majors and skills stand for on the labour market: the elements and
technology a major's occupations ask for, what elements pay, whether the
occupations fit the level of the programme, and how sound the evidence is.

A major's occupations are those it reaches that need at most a given education
level.  "Other majors" and "occupations without an element" are complements: the
total less the group's own part, so no major is ever paired with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careerlens.functions.expressions import cast_numeric
from careerlens.operators.aggregates import complement_sums
from careerlens.operators.ranking import top_k_with_ties
from careerlens.plans.master import MAJOR_OCCUPATIONS_SQL
from careerlens.plans.occupations import OCCUPATION_REQUIREMENTS_SQL, TOP_ELEMENTS_SQL
from careerlens.settings import LEVEL_CUTOFFS, LEVEL_SCALE, MAX_EDUCATION_LEVEL, TOP_K


def eligible_occupations(major_occ: DataFrame, requirements: DataFrame, max_rl: int = MAX_EDUCATION_LEVEL) -> DataFrame:
    """Distinct (major_code, occ_code) of the occupations a major reaches that need education level ``max_rl`` or less."""
    eligible = requirements.where(F.col("rl") <= max_rl).select("occ_code")
    return major_occ.join(eligible, "occ_code").select("major_code", "occ_code").distinct()


ELIGIBLE_OCCUPATIONS_SQL = f"""
SELECT DISTINCT mo.major_code, mo.occ_code FROM ({MAJOR_OCCUPATIONS_SQL}) mo
JOIN ({OCCUPATION_REQUIREMENTS_SQL}) r ON mo.occ_code = r.occ_code WHERE r.rl <= 6
"""


def _ranked(df: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``rank``: 1 plus the rows of the group with more occupations."""
    return df.withColumn("rank", F.rank().over(Window.partitionBy(*keys).orderBy(F.col("n_occupations").desc())).cast("int"))


def element_requirement_gap(occupations: DataFrame, top: DataFrame) -> DataFrame:
    """Elements that a larger share of a major's occupations than of other majors' rank among their top elements.

    ``share`` is taken over the major's occupations rated in the measure;
    ``other_share`` over those of all other majors together, where an occupation
    counts once for every major that reaches it.  Shares are compared as whole
    numbers, so equal ones never pass for different.
    """
    has = top.select("occ_code", "measure", "element_id").distinct()
    rated = occupations.join(has.select("occ_code", "measure").distinct(), "occ_code").groupBy("major_code", "measure").agg(
        F.count("*").alias("n_rated"))
    counts = occupations.join(has, "occ_code").groupBy("major_code", "measure", "element_id").agg(F.count("*").alias("n_occupations"))
    both = (complement_sums(counts, ["measure", "element_id"], {"n_occupations": "n_others"})
            .join(complement_sums(rated, ["measure"], {"n_rated": "others_rated"}), ["major_code", "measure"]))
    wide = "decimal(19,0)"
    more = (F.col("n_occupations").cast(wide) * F.col("others_rated").cast(wide) > F.col("n_others").cast(wide) * F.col("n_rated").cast(wide))
    gap = both.where(more | (F.col("others_rated") == 0)).select(
        "major_code", "measure", "element_id", "n_occupations", (F.col("n_occupations") / F.col("n_rated")).alias("share"),
        F.coalesce(F.try_divide("n_others", "others_rated"), F.lit(0.0)).alias("other_share"))
    return _ranked(gap, ["major_code", "measure"])


ELEMENT_REQUIREMENT_GAP_SQL = f"""
WITH o AS ({ELIGIBLE_OCCUPATIONS_SQL}), h AS (SELECT DISTINCT occ_code, measure, element_id FROM ({TOP_ELEMENTS_SQL}) t),
r AS (SELECT major_code, measure, count(*) AS n FROM o JOIN (SELECT DISTINCT occ_code, measure FROM h) x ON o.occ_code = x.occ_code
      GROUP BY major_code, measure),
c AS (SELECT major_code, measure, element_id, count(*) AS n FROM o JOIN h ON o.occ_code = h.occ_code GROUP BY ALL),
s AS (
  SELECT c.major_code, c.measure, c.element_id, CAST(c.n AS BIGINT) AS n_occupations, c.n / r.n AS share,
    coalesce((sum(c.n) OVER (PARTITION BY c.measure, c.element_id) - c.n)
      / nullif((SELECT sum(n) FROM r q WHERE q.measure = c.measure) - r.n, 0), 0) AS other_share
  FROM c JOIN r ON c.major_code = r.major_code AND c.measure = r.measure)
SELECT *, CAST(rank() OVER (PARTITION BY major_code, measure ORDER BY n_occupations DESC) AS INTEGER) AS rank
FROM s WHERE share > other_share
"""


def element_wage_premium(occ2soc: DataFrame, wages: DataFrame, top: DataFrame) -> DataFrame:
    """What occupations with an element among their top ones pay, and what the others rated in the measure pay.

    Means are weighted by the employment of the occupation's SOC code.  Wages are
    summed as decimals: taking one exact sum from another leaves nothing behind
    where no occupation is left, which sums of doubles would.
    """
    paid = wages.where(F.col("tot_emp").isNotNull() & cast_numeric("a_mean").isNotNull()).select(
        "soc_code", F.col("tot_emp").alias("emp"), F.trim("a_mean").cast("decimal(18,4)").alias("wage")).distinct()
    occupations = occ2soc.select("occ_code", "soc_code").join(paid, "soc_code").select(
        "occ_code", "emp", (F.col("emp").cast("decimal(18,0)") * F.col("wage")).alias("pay"))
    has = top.select("occ_code", "measure", "element_id").distinct()

    def sums(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.join(occupations, "occ_code").groupBy(*keys).agg(
            F.count("*").alias("n"), F.sum("emp").alias("emp"), F.sum("pay").alias("pay"))

    own = sums(has, "measure", "element_id")
    everyone = sums(has.select("occ_code", "measure").distinct(), "measure").select(
        "measure", *[F.col(x).alias(f"all_{x}") for x in ("n", "emp", "pay")])

    def mean(pay, emp):
        return F.try_divide(pay.cast("double"), emp.cast("double"))

    rows = own.join(everyone, "measure").select(
        "measure", "element_id", F.col("n").alias("n_with"), (F.col("all_n") - F.col("n")).alias("n_without"),
        mean(F.col("pay"), F.col("emp")).alias("wage_with"),
        mean(F.col("all_pay") - F.col("pay"), F.col("all_emp") - F.col("emp")).alias("wage_without"))
    return rows.withColumn("wage_ratio", F.try_divide("wage_with", "wage_without"))


ELEMENT_WAGE_PREMIUM_SQL = f"""
WITH w AS (SELECT DISTINCT soc_code, CAST(tot_emp AS DOUBLE) AS emp, TRY_CAST(a_mean AS DOUBLE) AS wage FROM wages
           WHERE tot_emp IS NOT NULL AND TRY_CAST(a_mean AS DOUBLE) IS NOT NULL),
o AS (SELECT occ_code, emp, wage FROM occ2soc JOIN w ON occ2soc.soc_code = w.soc_code),
h AS (SELECT DISTINCT occ_code, measure, element_id FROM ({TOP_ELEMENTS_SQL}) t),
e AS (SELECT DISTINCT h.measure, element_id FROM h JOIN o ON h.occ_code = o.occ_code),
x AS (SELECT e.measure, e.element_id, o.emp, o.wage,
        EXISTS (SELECT 1 FROM h WHERE h.occ_code = o.occ_code AND h.measure = e.measure AND h.element_id = e.element_id) AS own
      FROM e JOIN (SELECT DISTINCT occ_code, measure FROM h) r ON e.measure = r.measure JOIN o ON o.occ_code = r.occ_code),
g AS (SELECT measure, element_id, count(*) FILTER (WHERE own) AS n_with, count(*) FILTER (WHERE NOT own) AS n_without,
        sum(emp * wage) FILTER (WHERE own) / nullif(sum(emp) FILTER (WHERE own), 0) AS wage_with,
        sum(emp * wage) FILTER (WHERE NOT own) / nullif(sum(emp) FILTER (WHERE NOT own), 0) AS wage_without
      FROM x GROUP BY measure, element_id)
SELECT *, wage_with / nullif(wage_without, 0) AS wage_ratio FROM g
"""


def major_level_fit(
    majors: DataFrame, major_levels: DataFrame, major_occ: DataFrame, requirements: DataFrame, cutoffs: dict[str, int] = LEVEL_CUTOFFS
) -> DataFrame:
    """How many of a major's occupations need less, just as much or more schooling than its programme awards.

    ``cutoffs`` gives each programme level's place on the required-education
    scale.  A major without a level, or with another one, has no such counts.
    """
    level = F.create_map(*[F.lit(x) for pair in cutoffs.items() for x in pair])
    rows = (majors.select("major_code").join(major_levels.select("major_code", "programme_level"), "major_code", "left")
            .withColumn("cutoff", F.get(F.array(level[F.col("programme_level")]), F.lit(0))))
    needs = (major_occ.where(F.col("occ_code").isNotNull()).select("major_code", "occ_code").distinct()
             .join(requirements.select("occ_code", "rl"), "occ_code", "left").groupBy("major_code", "rl").agg(F.count("*").alias("n")))

    def count(condition):
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    rl, cutoff = F.col("rl"), F.col("cutoff")
    return rows.join(needs, "major_code", "left").groupBy("major_code", "programme_level", "cutoff").agg(
        count(F.col("n").isNotNull()).alias("n_occupations"),
        *[F.when(cutoff.isNotNull(), count(x)).alias(name)
          for name, x in (("n_below", rl < cutoff), ("n_at", rl == cutoff), ("n_above", rl > cutoff))],
        count(rl.isNull()).alias("n_unknown")).drop("cutoff")


MAJOR_LEVEL_FIT_SQL = f"""
WITH m AS (
  SELECT m.major_code, l.programme_level,
    CASE l.programme_level WHEN 'certificate' THEN 3 WHEN 'associate' THEN 5 WHEN 'bachelor' THEN 6 END AS cutoff
  FROM majors m LEFT JOIN major_levels l ON m.major_code = l.major_code),
o AS (SELECT mo.major_code, mo.occ_code, r.rl FROM ({MAJOR_OCCUPATIONS_SQL}) mo
      LEFT JOIN ({OCCUPATION_REQUIREMENTS_SQL}) r ON mo.occ_code = r.occ_code WHERE mo.occ_code IS NOT NULL)
SELECT m.major_code, programme_level, count(occ_code) AS n_occupations,
  CASE WHEN cutoff IS NOT NULL THEN count(*) FILTER (WHERE rl < cutoff) END AS n_below,
  CASE WHEN cutoff IS NOT NULL THEN count(*) FILTER (WHERE rl = cutoff) END AS n_at,
  CASE WHEN cutoff IS NOT NULL THEN count(*) FILTER (WHERE rl > cutoff) END AS n_above,
  count(*) FILTER (WHERE occ_code IS NOT NULL AND rl IS NULL) AS n_unknown
FROM m LEFT JOIN o ON m.major_code = o.major_code GROUP BY m.major_code, programme_level, cutoff
"""


def major_technology_demand(occupations: DataFrame, tools: DataFrame) -> DataFrame:
    """The software and tools that a major's occupations list, how many list each, and whether it is in demand ("hot").

    ``share`` is taken over the major's occupations that list anything.  Items of
    an unknown type form a group of their own.
    """
    hot = F.max(F.coalesce(F.col("hot_technology") == "Y", F.lit(False))).alias("hot")
    items = tools.groupBy("occ_code", "t2_type", "t2_example").agg(hot)
    listing = occupations.join(tools.select("occ_code").distinct(), "occ_code").groupBy("major_code").agg(F.count("*").alias("n_listing"))
    counts = occupations.join(items, "occ_code").groupBy("major_code", "t2_type", "t2_example").agg(
        F.count("*").alias("n_occupations"), F.max("hot").alias("hot"))
    rows = counts.join(listing, "major_code").withColumn("share", F.col("n_occupations") / F.col("n_listing"))
    return _ranked(rows.select("major_code", "t2_type", "t2_example", "n_occupations", "share", "hot"), ["major_code", "t2_type"])


MAJOR_TECHNOLOGY_DEMAND_SQL = f"""
WITH o AS ({ELIGIBLE_OCCUPATIONS_SQL}),
c AS (SELECT major_code, t2_type, t2_example, count(DISTINCT o.occ_code) AS n_occupations,
        coalesce(bool_or(hot_technology = 'Y'), false) AS hot
      FROM o JOIN tools t ON o.occ_code = t.occ_code GROUP BY major_code, t2_type, t2_example),
n AS (SELECT major_code, count(*) AS n FROM o WHERE occ_code IN (SELECT occ_code FROM tools) GROUP BY major_code)
SELECT c.major_code, t2_type, t2_example, n_occupations, n_occupations / n.n AS share, hot,
  CAST(rank() OVER (PARTITION BY c.major_code, t2_type ORDER BY n_occupations DESC) AS INTEGER) AS rank
FROM c JOIN n ON c.major_code = n.major_code
"""


def major_rating_quality(occupations: DataFrame, ratings: DataFrame, k: int = TOP_K) -> DataFrame:
    """How many of the ratings behind a major's element lists the survey advises to suppress, per measure.

    The ratings are those of each occupation's ``k`` highest elements, ties and
    repeated rows included.  They are counted per occupation first, so what is
    joined to the majors is one row for each occupation and measure.
    """
    rows = ratings.where((F.col("scale_id") == LEVEL_SCALE) & F.col("data_value").isNotNull()).select(
        "occ_code", "measure", "data_value", "recommend_suppress")
    advised = F.col("recommend_suppress") == "Y"
    per_occupation = top_k_with_ties(rows, ["occ_code", "measure"], "data_value", k).groupBy("occ_code", "measure").agg(
        F.count("*").alias("n"), F.count(F.when(advised, 1)).alias("suppress"),
        F.count(F.when(F.col("recommend_suppress").isNull(), 1)).alias("unknown"))
    return occupations.join(per_occupation, "occ_code").groupBy("major_code", "measure").agg(
        F.count("*").alias("n_occupations"), F.sum("n").alias("n_ratings"), F.sum("suppress").alias("n_suppress"),
        F.sum("unknown").alias("n_unknown"), F.count(F.when(F.col("suppress") > 0, 1)).alias("n_affected"))


MAJOR_RATING_QUALITY_SQL = f"""
WITH r AS (
  SELECT occ_code, measure, recommend_suppress FROM (
    SELECT *, rank() OVER (PARTITION BY occ_code, measure ORDER BY data_value DESC) AS rank
    FROM ratings WHERE scale_id = 'LV' AND data_value IS NOT NULL) t WHERE rank <= 10)
SELECT o.major_code, r.measure, count(DISTINCT o.occ_code) AS n_occupations, count(*) AS n_ratings,
  count(*) FILTER (WHERE recommend_suppress = 'Y') AS n_suppress,
  count(*) FILTER (WHERE recommend_suppress IS NULL) AS n_unknown,
  count(DISTINCT o.occ_code) FILTER (WHERE recommend_suppress = 'Y') AS n_affected
FROM ({ELIGIBLE_OCCUPATIONS_SQL}) o JOIN r ON o.occ_code = r.occ_code GROUP BY o.major_code, r.measure
"""
