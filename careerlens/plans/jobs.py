"""File-to-file jobs: each reads the source tables, writes its outputs under
``output_dir`` (replacing earlier output) and returns its result rows.

When ``output_dir`` is not given, a new folder under the session's checkpoint
folder is used, which on a cluster is the shared storage named by
``spark.checkpoint.dir``.  Worklists are computed once, as a table there, from
which both the file and the returned rows come.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens import queries as Q
from careerlens.operators.ranking import with_position
from careerlens.operators.reshape import union_labelled
from careerlens.plans import master as M
from careerlens.plans import quality as QA
from careerlens.plans import translation as TR
from careerlens.schemas import RETURNED_TERMS, TABLES
from careerlens.session import stage, work_path, working_copies
from careerlens.sources import delimited as DL
from careerlens.sources.sinks import write_csv, write_paragraphs, write_table
from careerlens.sources.strict import checked_lines, split_lines
from careerlens.sources.tables import Tables, table_path


def _out(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return output_dir.rstrip("/") if output_dir else work_path(spark, name)


def entry_wage_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Entry-level wage per major from the raw tables, written as a table."""
    out = _out(spark, output_dir, "entry_wage")
    wage = Q.Study(spark, source_dir).entry_wage()
    write_table(wage, f"{out}/major_entry_wage")
    return spark.read.parquet(f"{out}/major_entry_wage").select("major_code", "wage", "wage_band")


def major_extract_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build the master from the raw tables and write each major's extract
    (occupations needing at most education level 6) to its own folder."""
    out = _out(spark, output_dir, "major_extracts")
    return _write_extracts(Q.Study(spark, source_dir), f"{out}/major_extracts")


def _write_extracts(s: Q.Study, path: str) -> DataFrame:
    """One folder per major with its extract rows, which are returned."""
    extracts = M.major_extracts(s.t.majors, s.distinct_master(), master_is_distinct=True)
    write_table(extracts, path, partition_by=["major_code"])
    return s.t.spark.read.schema(extracts.schema).parquet(path).select(*extracts.columns)


def translation_worklist_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the two translator worklists as CSV and return them tagged by list."""
    out = _out(spark, output_dir, "translation_worklists")
    s = Q.Study(spark, source_dir).stage_shared()
    titles = stage(TR.title_worklist(s.profiles()), "titles")
    elements = stage(TR.element_worklist(s.eligible()), "elements")
    write_csv(titles, f"{out}/title_worklist", order=[F.col("occ_title")])
    write_csv(elements, f"{out}/element_worklist", order=[F.col("element_name")])
    return titles.select(
        F.lit("title").alias("list"), F.col("occ_title").alias("term"), F.lit(None).cast("string").alias("measure")
    ).unionByName(
        elements.select(F.lit("element").alias("list"), F.col("element_name").alias("term"), "measure")
    )


def translated_report_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the translated appendix CSV and the per-major introduction
    paragraphs; return the paragraph rows."""
    out = _out(spark, output_dir, "translated_report")
    s = Q.Study(spark, source_dir).stage_shared()
    appendix = s.appendix()
    _write_appendix(appendix, f"{out}/appendix")
    paragraphs = TR.major_paragraphs(appendix, s.entry_wage())
    _write_major_paragraphs(paragraphs, f"{out}/major_paragraphs")
    return paragraphs


def _write_major_paragraphs(paragraphs: DataFrame, path: str) -> None:
    write_paragraphs(paragraphs, path, "text", [F.col("major_code"), F.col("major_label")])


def _write_occupation_paragraphs(s: Q.Study, path: str) -> DataFrame:
    """The paragraphs from the editors' texts in appendix order; their rows are returned."""
    paragraphs = TR.occupation_paragraphs(s.appendix(), s.t.profile_edits, s.t.major_dict)
    write_paragraphs(paragraphs, path, "text", [F.col("position")])
    return paragraphs.drop("position")


def _write_appendix(appendix: DataFrame, path: str) -> None:
    """The 17 appendix columns in report order, without the position column."""
    ordered = appendix.orderBy("position").select(*TR.APPENDIX_COLUMNS)
    write_csv(ordered, path)


def edited_report_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the per-occupation paragraphs from the appendix and the editors'
    returned texts, in appendix order; return the paragraph rows."""
    out = _out(spark, output_dir, "edited_report")
    return _write_occupation_paragraphs(Q.Study(spark, source_dir), f"{out}/occupation_paragraphs")


def ratings_validation_job(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split ratings into a clean table and a quarantine table with the first
    failed check, plus a count per reason; return the quarantined rows.

    The check is a per-row projection of the immutable input, so each of the two
    tables scans the input and recomputes it: cheaper than writing the checked
    table first, since nearly every row is clean.  Rows are counted in what was
    written, which for the clean ones reads no more than the files' footers."""
    out = _out(spark, output_dir, "ratings_validation")
    checked = QA.rating_check(Tables(spark, source_dir).ratings)
    write_table(checked.where(F.col("reason").isNull()).drop("reason"), f"{out}/clean")
    write_table(checked.where(F.col("reason").isNotNull()), f"{out}/quarantine")
    clean, quarantine = (spark.read.parquet(f"{out}/{name}") for name in ("clean", "quarantine"))
    reasons = clean.select(F.lit(None).cast("string").alias("reason")).union(quarantine.select("reason"))
    write_table(reasons.groupBy("reason").agg(F.count(F.lit(1)).alias("n_rows")), f"{out}/reason_counts")
    return quarantine


def load_tsv_job(spark: SparkSession, path: str, kind: str, output_dir: str | None = None) -> DataFrame:
    """Load a delivered tab-separated 'tools' or 'education' file into its typed table."""
    reader = {"tools": DL.read_tools, "education": DL.read_education}[kind]
    out = _out(spark, output_dir, f"{kind}_table")
    write_table(reader(spark, path), out)
    return spark.read.parquet(out)


def load_ratings_job(
    spark: SparkSession, folder: str, labels: dict[str, str], output_dir: str | None = None
) -> DataFrame:
    """Load the per-measure rating files of ``folder`` into the ratings table."""
    out = _out(spark, output_dir, "ratings_table")
    write_table(DL.read_rating_files(spark, folder, labels), out)
    return spark.read.parquet(out)


def load_study_job(
    spark: SparkSession, files: Mapping[str, str], labels: Mapping[str, str], output_dir: str | None = None,
    null_value: str | None = None,
) -> str:
    """Load the delivered files of a study into one folder of typed tables, which every query can read.

    ``files`` maps ratings (a folder), education, tools, occ2soc, cip2soc, majors
    and wages to their paths, and, where reports are to be translated, the three
    dictionaries and profile_edits; ``labels`` gives each rating file's measure.
    In CSV files ``null_value`` stands for a missing value, by default an empty
    field.  Returns the folder.
    """
    out = _out(spark, output_dir, "study_tables")

    def text(name: str) -> Callable[[SparkSession, str], DataFrame]:
        multi_line = name == "profile_edits"  # the editors' lists hold line breaks
        return lambda s, path: DL.read_csv_text(s, path, TABLES[name], name, null_value, multi_line)

    readers = {
        "ratings": lambda s, path: DL.read_rating_files(s, path, labels),
        "education": DL.read_education, "tools": DL.read_tools,
        **{name: text(name) for name in ("occ2soc", "cip2soc", "majors")},
        "wages": lambda s, path: DL.read_wage_file(s, path, null_value=null_value),
    }
    if missing := readers.keys() - files.keys():
        raise ValueError(f"no file given for {', '.join(sorted(missing))}")
    readers |= {name: text(name) for name in ("major_dict", "title_dict", "element_dict", "profile_edits") if name in files}
    for name, read in readers.items():
        write_table(read(spark, files[name]), table_path(out, name))
    return out


def delivery_report_job(
    spark: SparkSession, files: Mapping[str, str], labels: Mapping[str, str], output_dir: str | None = None,
    null_value: str | None = None,
) -> DataFrame:
    """From the delivered files (see ``load_study_job``) to every report, in one run.

    Under ``output_dir``: tables (the loaded study), major_extracts (a folder a
    major), major_entry_wage, appendix (CSV), major_paragraphs and
    occupation_paragraphs (text).  Returns the entry-level wages.  What several
    reports need is computed once.
    """
    out = _out(spark, output_dir, "delivery_report")
    if missing := {"major_dict", "title_dict", "element_dict", "profile_edits"} - files.keys():
        raise ValueError(f"no file given for {', '.join(sorted(missing))}")
    tables = load_study_job(spark, files, labels, f"{out}/tables", null_value)
    with working_copies(spark):
        s = Q.Study(spark, tables).stage_shared("elements", "requirements", "major_occupations", "eligible")
        _write_extracts(s, f"{out}/major_extracts")
        write_table(s.entry_wage(), f"{out}/major_entry_wage")
        wage = spark.read.parquet(f"{out}/major_entry_wage").select("major_code", "wage", "wage_band")
        _write_appendix(s.appendix(), f"{out}/appendix")
        _write_major_paragraphs(TR.major_paragraphs(s.appendix(), wage), f"{out}/major_paragraphs")
        _write_occupation_paragraphs(s, f"{out}/occupation_paragraphs")
    return wage


def strict_load_job(spark: SparkSession, files: Mapping[str, str], output_dir: str | None = None) -> DataFrame:
    """Load tab-separated survey files strictly; ``files`` maps table names to paths.

    Writes one typed table each, and a table ``malformed`` of the lines that don't
    fit, unchanged and with the reason; returns the latter.
    """
    out = _out(spark, output_dir, "strict_tables")
    malformed = []
    for name, path in files.items():
        good, bad = split_lines(checked_lines(spark, path, TABLES[name], name))
        write_table(good, table_path(out, name))
        malformed.append(bad)
    write_table(reduce(DataFrame.union, malformed), table_path(out, "malformed"))
    return spark.read.parquet(table_path(out, "malformed"))


def load_crosswalk_job(spark: SparkSession, path: str, output_dir: str | None = None) -> DataFrame:
    """Load the programme-to-SOC crosswalk CSV, every field as text."""
    out = _out(spark, output_dir, "cip2soc_table")
    write_table(DL.read_crosswalk(spark, path), out)
    return spark.read.parquet(out)


def load_profile_edits_job(spark: SparkSession, path: str, output_dir: str | None = None) -> DataFrame:
    """Load the editors' returned multi-line profile CSV."""
    out = _out(spark, output_dir, "profile_edits_table")
    write_table(DL.read_profile_edits(spark, path), out)
    return spark.read.parquet(out)


def load_dictionaries_job(
    spark: SparkSession, paths: dict[str, str], output_dir: str | None = None
) -> DataFrame:
    """Load the three returned translation dictionaries into one lookup table,
    partitioned by dictionary."""
    out = _out(spark, output_dir, "dictionaries")
    d = DL.read_dictionaries(spark, paths)
    write_table(d, out, partition_by=["dictionary"])
    return spark.read.schema(d.schema).parquet(out).select(*d.columns)


def translation_return_job(
    spark: SparkSession, source_dir: str, returned_path: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the translators' returned terms into the dictionaries of ``source_dir``.

    The returned CSV has kind (title, major or element), term and translation.
    Writes the three merged dictionaries as tables under ``output_dir`` and returns
    all their rows as (dictionary, lookup_key, translation).  Merging a file again
    changes nothing.
    """
    out = _out(spark, output_dir, "merged_dictionaries")
    returned = DL.read_csv_text(spark, returned_path, RETURNED_TERMS, "returned terms")
    merged = TR.merged_dictionaries(Tables(spark, source_dir), returned)
    for name, rows in merged.items():
        write_table(rows, table_path(out, name))
    t = Tables(spark, out)
    return QA.dictionary_entries(t.title_dict, t.major_dict, t.element_dict)


def majors_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The majors list read as text, as a long (major, slot, code) bridge."""
    return M.major_slots(Tables(spark, source_dir).majors)


def wage_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The wage table with the mean wage also read as a number."""
    return Q.wage_load(spark, source_dir)



def title_index_job(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the printed appendix's index, one CSV a language in dictionary order, and return its entries."""
    out = _out(spark, output_dir, "title_index")
    index = {}
    for language, entries in TR.title_index_entries(Q.Study(spark, source_dir).appendix()).items():
        index[language] = with_position(entries, TR.dictionary_order("entry", language))
        rows = index[language].orderBy("position").select("position", "entry", F.array_join("major_codes", " ").alias("major_codes"))
        write_csv(rows, f"{out}/{language}")
    return union_labelled(index, "language").select("language", "position", "entry", "major_codes")


def title_worklist_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the title worklist CSV (NULL as NA) and return its rows."""
    out = _out(spark, output_dir, "title_worklist")
    rows = stage(TR.title_worklist(Q.Study(spark, source_dir).profiles()), "titles")
    write_csv(rows, out, order=[F.col("occ_title")])
    return rows


def element_worklist_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the element worklist CSV (NULL as NA) and return its rows."""
    out = _out(spark, output_dir, "element_worklist")
    rows = stage(TR.element_worklist(Q.Study(spark, source_dir).eligible()), "elements")
    write_csv(rows, out, order=[F.col("element_name")])
    return rows


def translated_appendix_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the 17-column appendix CSV in report order and return the rows
    with their positions."""
    out = _out(spark, output_dir, "appendix")
    appendix = Q.Study(spark, source_dir).appendix()
    _write_appendix(appendix, out)
    return appendix


def edit_worklist_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the editors' worklist CSV (NULL as NA) and return its rows."""
    out = _out(spark, output_dir, "edit_worklist")
    rows = stage(TR.edit_worklist(Q.Study(spark, source_dir).appendix()), "edits")
    write_csv(rows, out, order=[F.col("occ_title")])
    return rows


def major_paragraphs_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the introduction paragraphs ordered by major and return the rows."""
    out = _out(spark, output_dir, "major_paragraphs")
    s = Q.Study(spark, source_dir).stage_shared()
    rows = TR.major_paragraphs(s.appendix(), s.entry_wage())
    _write_major_paragraphs(rows, out)
    return rows


def occupation_paragraphs_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the per-occupation paragraphs in appendix order and return the rows."""
    return edited_report_job(spark, source_dir, output_dir)


def major_extracts_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write one folder per major with its extract rows and return the rows."""
    return major_extract_job(spark, source_dir, output_dir)
