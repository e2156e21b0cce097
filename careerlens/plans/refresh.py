"""Keeping stored tables current: the programme master when ratings for some
occupations arrive later, the wage table when a new release arrives, and the
history of every rating while deliveries arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from careerlens.functions.expressions import month_year_key
from careerlens.plans import master as M
from careerlens.plans import occupations as O
from careerlens.sources.upsert import add_rows, read_combined, read_stored, replace_keys, store


class MasterInputs:
    """The non-rating inputs of the programme master."""

    def __init__(self, education: DataFrame, tools: DataFrame, cip2soc: DataFrame,
                 occ2soc: DataFrame, wages: DataFrame):
        self.education, self.tools, self.cip2soc, self.occ2soc = education, tools, cip2soc, occ2soc
        self.requirements = O.occupation_requirements(education)
        self.tool_counts = O.occupation_tool_counts(tools)
        self.crosswalk = M.programme_crosswalk(cip2soc, occ2soc)
        self.wages = wages

    def of(self, occupations: DataFrame) -> MasterInputs:
        """The inputs of some occupations (distinct ``occ_code``) only."""
        education, tools = (x.join(occupations, "occ_code", "left_semi") for x in (self.education, self.tools))
        some = MasterInputs(education, tools, self.cip2soc, self.occ2soc, self.wages)
        some.crosswalk = self.crosswalk.join(occupations, "occ_code", "left_semi")
        return some


def store_master(spark: SparkSession, path: str, ratings: DataFrame, inputs: MasterInputs) -> None:
    """Build the programme master and store it."""
    master = M.programme_master(inputs.crosswalk, O.top_elements(ratings), inputs.requirements,
                                inputs.tool_counts, inputs.wages)
    store(master, path)


def apply_ratings_change(spark: SparkSession, path: str, change: DataFrame, inputs: MasterInputs) -> None:
    """Apply a change set of ratings to the stored master.

    The change set holds the complete ratings of every occupation it touches
    (it replaces their earlier ratings).  Only those occupations' master rows
    are recomputed and written; applying the same change set again gives the same
    table.
    """
    touched = change.select("occ_code").where(F.col("occ_code").isNotNull()).distinct()
    own = inputs.of(touched)
    rows = M.programme_master(own.crosswalk, O.top_elements(change), own.requirements, own.tool_counts, own.wages)
    replace_keys(rows, path, ["occ_code"], replaced_keys=touched)


def read_master(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, ["occ_code"]).select(*M.MASTER_COLUMNS)


WAGE_TABLE_COLUMNS = ["soc_code", "soc_title", "tot_emp", "a_mean"]


def store_wage_table(spark: SparkSession, path: str, wages: DataFrame) -> None:
    """Store a wage table (one row per SOC code)."""
    store(wages.select(*WAGE_TABLE_COLUMNS), path)


def merge_wage_release(spark: SparkSession, path: str, release: DataFrame) -> None:
    """Merge a wage release into the stored table by SOC code: a code in the
    release takes the release's row, a code only in the table keeps its row.
    Repeated release rows of a code are copies, so one is kept."""
    rows = release.select(*WAGE_TABLE_COLUMNS).dropDuplicates(["soc_code"])
    replace_keys(rows, path, ["soc_code"])


def read_wage_table(spark: SparkSession, path: str) -> DataFrame:
    return read_stored(spark, path, ["soc_code"]).select(*WAGE_TABLE_COLUMNS)


RATING_KEYS = ["occ_code", "element_id", "scale_id"]
MONTH_KEYS = [*RATING_KEYS, "month"]


def monthly_ratings(ratings: DataFrame) -> DataFrame:
    """Each rating's value in each month that has rows: the largest one, NULL if all are missing.

    Rows whose date isn't a month and a year are left out.
    """
    month = month_year_key("rated_on")
    dated = ratings.withColumn("month", F.make_date(F.floor(month / 100).cast("int"), month % 100, F.lit(1)))
    return largest_values(dated.where(F.col("month").isNotNull()))


def largest_values(months: DataFrame) -> DataFrame:
    return months.groupBy(*MONTH_KEYS).agg(F.max("data_value").alias("data_value"))


def largest_stored_values(months: DataFrame) -> DataFrame:
    """``largest_values`` of stored months, in order of rating and month.

    Each delivery stores a month at most once, so combining rows before the shuffle
    would fill the memory of a task with its whole input, and no rating can fill a
    task.  Rows are shuffled by rating and sorted; the largest value, as a struct, is
    then found in that order without a hash table, and periods need no other shuffle or sort.
    """
    largest = F.max(F.struct("data_value")).alias("largest")
    return months.repartition(*RATING_KEYS).groupBy(*MONTH_KEYS).agg(largest).select(*MONTH_KEYS, "largest.data_value")


def apply_rating_delivery(spark: SparkSession, path: str, ratings: DataFrame) -> None:
    """Add a delivery of ratings to the history stored at ``path``, which the first delivery creates.

    The store keeps months, not periods: a late delivery may put a value between two
    months that held the same one.  The largest value of a month counts, so deliveries
    may arrive in any order and more than once, and adding one doesn't read the store.
    """
    add_rows(monthly_ratings(ratings), path, largest_stored_values)


def rating_periods(months: DataFrame) -> DataFrame:
    """The periods in which each rating held one value: valid_from up to, not including, valid_to (NULL: still valid)."""
    by_month = Window.partitionBy(*RATING_KEYS).orderBy("month")
    starts = (F.row_number().over(by_month) == 1) | ~F.lag("data_value").over(by_month).eqNullSafe(F.col("data_value"))
    return months.withColumn("_starts", starts).where("_starts").select(
        *RATING_KEYS, F.col("month").alias("valid_from"), F.lead("month").over(by_month).alias("valid_to"), "data_value")


def read_rating_history(spark: SparkSession, path: str) -> DataFrame:
    return rating_periods(read_combined(spark, path, largest_stored_values))


RATING_HISTORY_SQL = """
WITH m AS (
  SELECT occ_code, element_id, scale_id, max(data_value) AS data_value,
    make_date(CAST(rated_on[4:7] AS INTEGER), CAST(rated_on[1:2] AS INTEGER), 1) AS month
  FROM ratings WHERE regexp_full_match(rated_on, '(0[1-9]|1[0-2])/[0-9]{4}') GROUP BY ALL),
s AS (SELECT *, row_number() OVER w = 1 OR lag(data_value) OVER w IS DISTINCT FROM data_value AS starts
      FROM m WINDOW w AS (PARTITION BY occ_code, element_id, scale_id ORDER BY month))
SELECT occ_code, element_id, scale_id, month AS valid_from,
  lead(month) OVER (PARTITION BY occ_code, element_id, scale_id ORDER BY month) AS valid_to, data_value
FROM s WHERE starts
"""
