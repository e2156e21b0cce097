"""Every data product as a function of ``(spark, source_dir)``.

``source_dir`` is a folder holding one ``<table>.parquet`` per input table
(see :mod:`careerlens.schemas`).  Each function reads what it needs and
returns a lazy DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careerlens.operators.compare import changed_values
from careerlens.plans import demand as D
from careerlens.plans import lookups as LK
from careerlens.plans import majors as MJ
from careerlens.plans import master as M
from careerlens.plans import occupations as O
from careerlens.plans import profiles as P
from careerlens.plans import quality as QA
from careerlens.plans import translation as TR
from careerlens.plans import wages as W
from careerlens.schemas import PROFILE_EDITS
from careerlens.session import stage
from careerlens.sources.tables import Tables


def _once(method):
    """Build an intermediate product once per Study, so that one query plan
    refers to a single copy of it (and Spark can reuse its exchanges)."""
    name = f"_{method.__name__}"

    def wrapper(self):
        if name not in self.__dict__:
            self.__dict__[name] = method(self)
        return self.__dict__[name]

    wrapper.__name__ = method.__name__
    wrapper.__doc__ = method.__doc__
    return wrapper


#: Products that several others use and that don't depend on wages.
WITHOUT_WAGES = ["top", "requirements", "tool_counts", "crosswalk", "major_occupations"]


class Study:
    """The study's intermediate products over one source folder, built lazily."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.t = Tables(spark, source_dir)

    @_once
    def top(self) -> DataFrame:
        return O.top_elements(self.t.ratings)

    @_once
    def elements(self) -> DataFrame:
        """The top elements with one row per occupation and element name."""
        return M.element_rows(self.top())

    @_once
    def requirements(self) -> DataFrame:
        return O.occupation_requirements(self.t.education)

    @_once
    def tool_counts(self) -> DataFrame:
        return O.occupation_tool_counts(self.t.tools)

    @_once
    def crosswalk(self) -> DataFrame:
        return M.programme_crosswalk(self.t.cip2soc, self.t.occ2soc)

    @_once
    def master(self) -> DataFrame:
        return M.programme_master(
            self.crosswalk(), self.elements(), self.requirements(), self.tool_counts(), self.t.wages, top_is_distinct=True
        )

    @_once
    def distinct_master(self) -> DataFrame:
        """The master over distinct wage rows: the same distinct rows as the
        master, without repeats from repeated wage rows."""
        return M.programme_master(
            self.crosswalk(), self.elements(), self.requirements(), self.tool_counts(),
            self.t.wages.select("soc_code", *M.WAGE_COLUMNS).distinct(), top_is_distinct=True,
        )

    @_once
    def major_occupations(self) -> DataFrame:
        return M.major_occupations(self.t.majors, self.crosswalk())

    @_once
    def occupation_elements(self) -> DataFrame:
        return M.occupation_elements(
            self.crosswalk(), self.elements(), self.requirements(), self.tool_counts(), self.t.wages, top_is_distinct=True
        )

    @_once
    def eligible(self) -> DataFrame:
        return M.eligible_elements(self.occupation_elements(), self.major_occupations())

    @_once
    def profiles(self) -> DataFrame:
        return P.major_profiles(self.major_occupations(), M.element_lists(self.eligible()))

    @_once
    def entry_wage(self) -> DataFrame:
        return P.major_entry_wage(self.profiles())

    @_once
    def appendix(self) -> DataFrame:
        return TR.translated_appendix(
            self.major_occupations(), self.eligible(), self.t.element_dict,
            self.t.title_dict, self.t.major_dict,
        )

    @_once
    def eligible_occupations(self) -> DataFrame:
        return D.eligible_occupations(self.major_occupations(), self.requirements())

    def priced(self, wages: DataFrame) -> Study:
        """The same study with other wages; it shares the products that don't depend on them."""
        other = Study(self.t.spark, self.t.source_dir)
        other.t.__dict__["wages"] = wages
        for name in WITHOUT_WAGES:
            other.__dict__[f"_{name}"] = getattr(self, name)()
        return other

    def stage_shared(self, *names: str) -> Study:
        """Write products once, by default the major-occupation pairs and eligible element rows,
        for jobs that use them in more than one separately executed plan."""
        for name in names or ("major_occupations", "eligible"):
            self.__dict__[f"_{name}"] = stage(getattr(self, name)(), name)
        return self


# Occupation-level reductions ------------------------------------------------

def education_modal_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Education rows holding the largest share of their (occupation, element, scale) group; tied
    categories all kept, groups with a missing share dropped.
    """
    return O.education_modal_rows(Tables(spark, source_dir).education)


def occupation_requirements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Modal category of each requirement scale per occupation, as integers."""
    return Study(spark, source_dir).requirements()


def occupation_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Experience and on-the-job training bands of each occupation's requirements."""
    return O.occupation_bands(Study(spark, source_dir).requirements())


def occupation_tool_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Technology and tool item counts per occupation; a type with no rows is NULL."""
    return Study(spark, source_dir).tool_counts()


def tool_type_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per occupation and item type (NULL type its own group), repeats counted."""
    return O.tool_type_counts(Tables(spark, source_dir).tools)


def occupation_tool_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per occupation and item type, the item names as one comma list in code-point order (then
    commodity code), repeats kept, with the row count.
    """
    return O.occupation_tool_lists(Tables(spark, source_dir).tools)


def top_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    """The k highest-rated elements per occupation and measure, ties kept."""
    return Study(spark, source_dir).top()


def top_element_frequency(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many occupations have each element among their top elements, per measure."""
    return O.top_element_frequency(Study(spark, source_dir).top())


def measure_level_means(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean level per occupation, one column per measure."""
    return O.measure_level_means(Tables(spark, source_dir).ratings)


def latest_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recent rating per (occupation, element, scale)."""
    return O.latest_ratings(Tables(spark, source_dir).ratings)


def education_scale_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per occupation and scale: categories reported, missing shares, the total share (NULL when
    any is missing), the top share and how many rows hold it.
    """
    return O.education_scale_totals(Tables(spark, source_dir).education)


# Crosswalk and master --------------------------------------------------------

def programme_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Programme code -> SOC code -> occupation; unmatched crosswalk rows kept with NULL
    occupation, repeated crosswalk rows kept.
    """
    return Study(spark, source_dir).crosswalk()


def programme_occupation_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (programme, occupation) pairs; a programme reaching no occupation keeps one row
    with NULL occupation.
    """
    t = Tables(spark, source_dir)
    return M.programme_occupation_pairs(t.cip2soc, t.occ2soc)


def programme_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (programme, occupation, element name) with the element's level, the occupation's
    requirements and tool counts, and the SOC code's wage rows (repeated wage rows multiply
    rows; wage text stays raw).
    """
    return Study(spark, source_dir).master()


def major_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct master rows of each major's programme codes, for occupations needing education
    level ``max_rl`` or less (codes matched as exact text).
    """
    s = Study(spark, source_dir)
    return M.major_extracts(s.t.majors, s.distinct_master(), master_is_distinct=True)


def major_occupations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (major, occupation) pairs through the crosswalk; a slot code that reaches no
    occupation contributes a NULL occupation.  Repeats from repeated slots or crosswalk rows are
    removed once, at the end.
    """
    return Study(spark, source_dir).major_occupations()


def occupation_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    """The master without programme and SOC columns, distinct rows."""
    return Study(spark, source_dir).occupation_elements()


def occupation_element_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comma-joined element names per occupation and measure, highest level first (then element id,
    then date); a NULL name prints as NA.  Groups with a NULL measure are dropped; NULL key
    values group together.
    """
    return M.element_lists(Study(spark, source_dir).occupation_elements())


def eligible_elements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupation element rows needing education level ``max_rl`` or less and reachable from some
    major, without tool counts; one row per distinct row.
    """
    return Study(spark, source_dir).eligible()


def eligible_element_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Comma-joined element names per occupation and measure, highest level first (then element id,
    then date); a NULL name prints as NA.  Groups with a NULL measure are dropped; NULL key
    values group together.
    """
    return M.element_lists(Study(spark, source_dir).eligible())


def major_element_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many of each major's reachable eligible occupations rank an element among their top
    elements, per measure, with the element's rank in the major (1 = shared by most occupations,
    ties share a rank).
    """
    s = Study(spark, source_dir)
    return M.major_element_demand(s.major_occupations(), s.eligible())


# Demand ------------------------------------------------------------------------

def element_requirement_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The elements that a major's occupations rank among their top elements more often than other majors' do."""
    s = Study(spark, source_dir)
    return D.element_requirement_gap(s.eligible_occupations(), s.top())


def element_wage_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per element, what occupations with it among their top elements pay, and what those without it pay."""
    s = Study(spark, source_dir)
    return D.element_wage_premium(s.t.occ2soc, s.t.wages, s.top())


def major_level_fit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per major, how many of its occupations need less, as much or more schooling than the programme awards."""
    s = Study(spark, source_dir)
    return D.major_level_fit(s.t.majors, s.t.major_levels, s.major_occupations(), s.requirements())


def major_technology_demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per major, the software and tools that its occupations list and how many list each."""
    s = Study(spark, source_dir)
    return D.major_technology_demand(s.eligible_occupations(), s.t.tools)


def major_rating_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per major and measure, how many ratings behind its element lists the survey advises to suppress."""
    s = Study(spark, source_dir)
    return D.major_rating_quality(s.eligible_occupations(), s.t.ratings)


# Profiles and wages ------------------------------------------------------------

def major_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide profile per major and occupation title: four element lists, requirements, wages and the
    three bands.
    """
    return Study(spark, source_dir).profiles()


def major_entry_wage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employment-weighted mean wage of each major's entry-level profile rows, with its band."""
    return Study(spark, source_dir).entry_wage()


def wage_release_impact(spark: SparkSession, source_dir: str, earlier: DataFrame) -> DataFrame:
    """Each major's entry-level wage by an ``earlier`` wage release and by the study's own, and whether pay or employment moved it."""
    s = Study(spark, source_dir).stage_shared(*WITHOUT_WAGES)
    later = s.t.wages
    old, new, same_mix = (s.priced(wages).entry_wage() for wages in (earlier, later, P.repriced(earlier, later)))
    return P.wage_release_impact(old, new, same_mix)


def major_wage_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employment-weighted lower, middle and upper wage quartiles of each major's entry-level
    profile rows, with the spread between the outer two."""
    return P.major_wage_spread(Study(spark, source_dir).profiles())


def major_band_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per major and experience band: profile rows reached, their employment and the band's share
    of the major's employment."""
    return P.major_band_mix(Study(spark, source_dir).profiles())


def occupation_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reached occupation: its title and how many programme codes and majors reach it."""
    s = Study(spark, source_dir)
    pairs = M.programme_occupation_pairs(s.t.cip2soc, s.t.occ2soc)
    return MJ.occupation_reach(s.t.occ2soc, pairs, s.major_occupations())


def occupation_profiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per reached occupation at any education level: four element
    lists, requirements, wages and bands."""
    return P.occupation_profiles(M.element_lists(Study(spark, source_dir).occupation_elements()))


def profile_edit_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per occupation title, the attributes that changed between two returned editor files."""
    t = Tables(spark, source_dir)
    return changed_values(t.profile_edits, t.profile_edits_next, "occ_title", t.profile_edits.columns[1:])


PROFILE_EDIT_HISTORY_SQL = "\nUNION ALL\n".join(f"""
SELECT coalesce(a.occ_title, b.occ_title) AS occ_title, '{c}' AS attribute,
  CASE WHEN a.occ_title IS NULL THEN 'added' WHEN b.occ_title IS NULL THEN 'removed' ELSE 'changed' END AS change,
  a.{c} AS old_value, b.{c} AS new_value
FROM profile_edits a FULL JOIN profile_edits_next b ON a.occ_title = b.occ_title WHERE a.{c} IS DISTINCT FROM b.{c}
""" for c in PROFILE_EDITS.names[1:])


# Translation and reports -------------------------------------------------------

def title_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """First profile row per occupation title (by major code, then the other keys, NULLs last), for
    translators.
    """
    return TR.title_worklist(Study(spark, source_dir).profiles())


def element_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """One (measure, element name) per distinct eligible element name, the measure taken from its
    first row by occupation code then measure.
    """
    return TR.element_worklist(Study(spark, source_dir).eligible())


def translated_appendix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Major profiles rebuilt from translated element names and titles, with bands, major labels
    and a ``position`` in report order.
    """
    return Study(spark, source_dir).appendix()


def major_paragraphs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (major, label): aligned lists of translated titles and bands in appendix order, the
    entry-level wage band, and the introduction paragraph.
    """
    s = Study(spark, source_dir).stage_shared()
    return TR.major_paragraphs(s.appendix(), s.entry_wage())


def edit_worklist(spark: SparkSession, source_dir: str) -> DataFrame:
    """First appendix row per occupation title, without the major code, for editors."""
    return TR.edit_worklist(Study(spark, source_dir).appendix())


def occupation_paragraphs(spark: SparkSession, source_dir: str) -> DataFrame:
    """One paragraph per appendix row from the editors' texts: every profile attribute comes from
    the edit matched by exact title (none gives NA).
    """
    s = Study(spark, source_dir)
    out = TR.occupation_paragraphs(s.appendix(), s.t.profile_edits, s.t.major_dict)
    return out.drop("position")


def untranslated_terms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Element names, titles and majors that have no usable translation, with how many report rows
    use each.
    """
    s = Study(spark, source_dir).stage_shared()
    return TR.untranslated_terms(
        s.eligible(), s.profiles(), s.t.element_dict, s.t.title_dict, s.t.major_dict
    )


# Wages -------------------------------------------------------------------------

def wage_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every wage row's numeric mean wage and its band."""
    return W.wage_bands(Tables(spark, source_dir).wages)


def wage_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """SOC code, employment and the two wage texts, plus the mean wage read as a number
    (suppression markers and other text give NULL, never an error).
    """
    return W.load_wages(Tables(spark, source_dir).wages)


def distinct_wages(spark: SparkSession, source_dir: str) -> DataFrame:
    """One wage row per SOC code (repeated rows of a code are copies)."""
    return W.distinct_wages(Tables(spark, source_dir).wages)


def wage_lookup_by_occupation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every occupation with its SOC code's wage rows; no match gives one row with NULL wage
    columns.
    """
    t = Tables(spark, source_dir)
    return W.wage_lookup_by_occupation(t.occ2soc, t.wages)


def soc_group_wage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employment-weighted mean annual wage and total employment per SOC major group (first two
    characters), over detailed rows, repeats counted.
    """
    return W.soc_group_wage(Tables(spark, source_dir).wages)


# Majors ------------------------------------------------------------------------

def major_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Long bridge (major_code, slot, cip_code) of the filled programme slots, text exactly as
    stored; a code repeated in two slots gives two rows.
    """
    return M.major_slots(Tables(spark, source_dir).majors)


def major_slot_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each major's filled slot codes in slot order, repeats kept, and their number."""
    return MJ.major_slot_lists(Tables(spark, source_dir).majors)


def repaired_major_slots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each filled slot with its code respelled as NN.NNNN and whether the respelled code is in the
    crosswalk.
    """
    t = Tables(spark, source_dir)
    return MJ.repaired_major_slots(t.majors, t.cip2soc)


def major_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One line per major: filled slots, distinct slot codes found in the crosswalk, occupations
    reached, and the entry-level wage and band.
    """
    s = Study(spark, source_dir)
    return MJ.major_summary(s.t.majors, s.t.cip2soc, s.major_occupations(), s.entry_wage())


# Lookups -----------------------------------------------------------------------

def distinct_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Crosswalk rows with exact repeats removed (NULL equals NULL)."""
    return LK.distinct_rows(Tables(spark, source_dir).cip2soc)


def distinct_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings with exact repeated rows removed (NULL equals NULL), values unchanged."""
    return LK.distinct_rows(Tables(spark, source_dir).ratings)


def rated_occupations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupations with at least one rating on ``scale`` that has a value, once each."""
    t = Tables(spark, source_dir)
    return LK.rated_occupations(t.occ2soc, t.ratings)


def title_translation_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each occupation with its title's translation (k dictionary rows give k rows)."""
    t = Tables(spark, source_dir)
    return LK.title_translation_lookup(t.occ2soc, t.title_dict)


def element_translation_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct rated element with its translation looked up by name only."""
    t = Tables(spark, source_dir)
    return LK.element_translation_lookup(t.ratings, t.element_dict)


def titled_edits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each occupation with the edited attributes of the edit whose title equals its title exactly;
    without one, every edit column is NULL.
    """
    t = Tables(spark, source_dir)
    return LK.titled_edits(t.occ2soc, t.profile_edits)


def occupation_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """All occupations numbered in order: SOC code ascending (missing last), title descending,
    occupation code ascending.
    """
    return LK.occupation_order(Tables(spark, source_dir).occ2soc)


# Checks ------------------------------------------------------------------------

def ratings_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ratings rows that fail a check, each with the first failed check as reason."""
    checked = QA.rating_check(Tables(spark, source_dir).ratings)
    return checked.where(F.col("reason").isNotNull())


def element_name_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Element names standing for two or more (measure, element id) pairs."""
    return QA.element_name_conflicts(Tables(spark, source_dir).ratings)


def title_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupation titles held by two or more occupations, with their codes sorted."""
    return QA.title_conflicts(Tables(spark, source_dir).occ2soc)


def dictionary_key_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys occurring twice or more in a dictionary and how many different translations they carry
    (a missing translation counts as one value).
    """
    t = Tables(spark, source_dir)
    return QA.dictionary_key_conflicts(QA.dictionary_entries(t.title_dict, t.major_dict, t.element_dict))


def occupation_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per occupation: level ratings with a value, education scales with a value, tool rows, and
    whether its SOC code has a numeric wage.
    """
    t = Tables(spark, source_dir)
    return QA.occupation_coverage(t.occ2soc, t.ratings, t.education, t.tools, t.wages)


def programme_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per programme code: SOC codes reached (other than NO MATCH), occupations reached, how many
    of those are rated, and how many SOC codes have a wage.
    """
    t = Tables(spark, source_dir)
    return QA.programme_coverage(t.cip2soc, t.occ2soc, t.ratings, t.wages)


def edited_text_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag substantive hand edits in the editors' returned profiles."""
    t = Tables(spark, source_dir)
    return QA.edited_text_reconciliation(t.profile_edits, t.title_dict, t.element_dict)
