"""Each product equals an independent DuckDB statement of it, as multisets of
rows, on the small scale and on the copy with nulls and repeated keys."""

import os

import pytest

from careerlens import queries as Q
from careerlens.plans import jobs as J
from careerlens.plans import demand, lookups, majors, master, occupations, profiles, quality, translation, wages
from oracle import assert_same

CASES = {
    "education_modal_rows": (Q.education_modal_rows, occupations.EDUCATION_MODAL_ROWS_SQL),
    "occupation_requirements": (Q.occupation_requirements, occupations.OCCUPATION_REQUIREMENTS_SQL),
    "occupation_bands": (Q.occupation_bands, occupations.OCCUPATION_BANDS_SQL),
    "occupation_tool_counts": (Q.occupation_tool_counts, occupations.OCCUPATION_TOOL_COUNTS_SQL),
    "tool_type_counts": (Q.tool_type_counts, occupations.TOOL_TYPE_COUNTS_SQL),
    "occupation_tool_lists": (Q.occupation_tool_lists, occupations.OCCUPATION_TOOL_LISTS_SQL),
    "top_elements": (Q.top_elements, occupations.TOP_ELEMENTS_SQL),
    "top_element_frequency": (Q.top_element_frequency, occupations.TOP_ELEMENT_FREQUENCY_SQL),
    "measure_level_means": (Q.measure_level_means, occupations.MEASURE_LEVEL_MEANS_SQL),
    "latest_ratings": (Q.latest_ratings, occupations.LATEST_RATINGS_SQL),
    "education_scale_totals": (Q.education_scale_totals, occupations.EDUCATION_SCALE_TOTALS_SQL),
    "programme_crosswalk": (Q.programme_crosswalk, master.PROGRAMME_CROSSWALK_SQL),
    "programme_occupation_pairs": (Q.programme_occupation_pairs, master.PROGRAMME_OCCUPATION_PAIRS_SQL),
    "major_slots": (Q.major_slots, master.MAJOR_SLOTS_SQL),
    "major_occupations": (Q.major_occupations, master.MAJOR_OCCUPATIONS_SQL),
    "programme_master": (Q.programme_master, master.PROGRAMME_MASTER_SQL),
    "occupation_elements": (Q.occupation_elements, master.OCCUPATION_ELEMENTS_SQL),
    "occupation_element_lists": (Q.occupation_element_lists, master.OCCUPATION_ELEMENT_LISTS_SQL),
    "eligible_elements": (Q.eligible_elements, master.ELIGIBLE_ELEMENTS_SQL),
    "eligible_element_lists": (Q.eligible_element_lists, master.ELIGIBLE_ELEMENT_LISTS_SQL),
    "major_extracts": (Q.major_extracts, master.MAJOR_EXTRACTS_SQL),
    "major_element_demand": (Q.major_element_demand, master.MAJOR_ELEMENT_DEMAND_SQL),
    "element_requirement_gap": (Q.element_requirement_gap, demand.ELEMENT_REQUIREMENT_GAP_SQL),
    "element_wage_premium": (Q.element_wage_premium, demand.ELEMENT_WAGE_PREMIUM_SQL),
    "major_level_fit": (Q.major_level_fit, demand.MAJOR_LEVEL_FIT_SQL),
    "major_technology_demand": (Q.major_technology_demand, demand.MAJOR_TECHNOLOGY_DEMAND_SQL),
    "major_rating_quality": (Q.major_rating_quality, demand.MAJOR_RATING_QUALITY_SQL),
    "profile_edit_history": (Q.profile_edit_history, Q.PROFILE_EDIT_HISTORY_SQL),
    "major_profiles": (Q.major_profiles, profiles.MAJOR_PROFILES_SQL),
    "occupation_profiles": (Q.occupation_profiles, profiles.OCCUPATION_PROFILES_SQL),
    "major_entry_wage": (Q.major_entry_wage, profiles.MAJOR_ENTRY_WAGE_SQL),
    "major_wage_spread": (Q.major_wage_spread, profiles.MAJOR_WAGE_SPREAD_SQL),
    "major_band_mix": (Q.major_band_mix, profiles.MAJOR_BAND_MIX_SQL),
    "occupation_reach": (Q.occupation_reach, majors.OCCUPATION_REACH_SQL),
    "title_worklist": (Q.title_worklist, translation.TITLE_WORKLIST_SQL),
    "element_worklist": (Q.element_worklist, translation.ELEMENT_WORKLIST_SQL),
    "translated_appendix": (Q.translated_appendix, translation.TRANSLATED_APPENDIX_SQL),
    "major_paragraphs": (Q.major_paragraphs, translation.MAJOR_PARAGRAPHS_SQL),
    "edit_worklist": (Q.edit_worklist, translation.EDIT_WORKLIST_SQL),
    "occupation_paragraphs": (Q.occupation_paragraphs, translation.OCCUPATION_PARAGRAPHS_SQL),
    "untranslated_terms": (Q.untranslated_terms, translation.UNTRANSLATED_TERMS_SQL),
    "wage_bands": (Q.wage_bands, wages.WAGE_BANDS_SQL),
    "wage_load": (Q.wage_load, wages.LOAD_WAGES_SQL),
    "distinct_wages": (Q.distinct_wages, wages.DISTINCT_WAGES_SQL),
    "wage_lookup_by_occupation": (Q.wage_lookup_by_occupation, wages.WAGE_LOOKUP_BY_OCCUPATION_SQL),
    "soc_group_wage": (Q.soc_group_wage, wages.SOC_GROUP_WAGE_SQL),
    "major_slot_lists": (Q.major_slot_lists, majors.MAJOR_SLOT_LISTS_SQL),
    "repaired_major_slots": (Q.repaired_major_slots, majors.REPAIRED_MAJOR_SLOTS_SQL),
    "major_summary": (Q.major_summary, majors.MAJOR_SUMMARY_SQL),
    "distinct_crosswalk": (Q.distinct_crosswalk, lookups.DISTINCT_CROSSWALK_SQL),
    "distinct_ratings": (Q.distinct_ratings, lookups.DISTINCT_RATINGS_SQL),
    "rated_occupations": (Q.rated_occupations, lookups.RATED_OCCUPATIONS_SQL),
    "title_translation_lookup": (Q.title_translation_lookup, lookups.TITLE_TRANSLATION_LOOKUP_SQL),
    "element_translation_lookup": (Q.element_translation_lookup, lookups.ELEMENT_TRANSLATION_LOOKUP_SQL),
    "titled_edits": (Q.titled_edits, lookups.TITLED_EDITS_SQL),
    "occupation_order": (Q.occupation_order, lookups.OCCUPATION_ORDER_SQL),
    "ratings_quarantine": (Q.ratings_quarantine, quality.RATINGS_QUARANTINE_SQL),
    "element_name_conflicts": (Q.element_name_conflicts, quality.ELEMENT_NAME_CONFLICTS_SQL),
    "title_conflicts": (Q.title_conflicts, quality.TITLE_CONFLICTS_SQL),
    "dictionary_key_conflicts": (Q.dictionary_key_conflicts, quality.DICTIONARY_KEY_CONFLICTS_SQL),
    "occupation_coverage": (Q.occupation_coverage, quality.OCCUPATION_COVERAGE_SQL),
    "programme_coverage": (Q.programme_coverage, quality.PROGRAMME_COVERAGE_SQL),
    "entry_wage_job": (J.entry_wage_job, profiles.MAJOR_ENTRY_WAGE_SQL),
    "major_extract_job": (J.major_extract_job, master.MAJOR_EXTRACTS_SQL),
    "translated_report_job": (J.translated_report_job, translation.MAJOR_PARAGRAPHS_SQL),
    "translation_worklist_job": (J.translation_worklist_job, translation.TRANSLATION_WORKLISTS_SQL),
    "edited_report_job": (J.edited_report_job, translation.OCCUPATION_PARAGRAPHS_SQL),
    "ratings_validation_job": (J.ratings_validation_job, quality.RATINGS_QUARANTINE_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_dir, scale, name):
    source = os.path.join(data_dir, scale)
    if not os.path.isdir(source):
        pytest.skip(f"no {scale} tables")
    fn, sql = CASES[name]
    assert_same(fn(spark, source), source, sql)
