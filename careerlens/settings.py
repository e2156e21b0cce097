"""Study constants: measures, scales, band tables and report templates.

These values define the study's outputs.  They are plain data so that a caller
can pass other ones to the functions that use them.
"""

from __future__ import annotations

# The four rated measures and the wide column each one becomes.
MEASURE_COLUMNS = {
    "Abilities": "abilities",
    "Knowledge": "knowledge",
    "Skills": "skills",
    "WorkActivities": "work_activities",
}

# Education scales that become requirement columns: on-the-job training,
# on-site training, required education level, related work experience.
REQUIREMENT_SCALES = {"OJ": "oj", "PT": "pt", "RL": "rl", "RW": "rw"}

# The rating scale ranked for top elements (level), and the kept depth.
LEVEL_SCALE = "LV"
TOP_K = 10

# Highest required education level a profile may need ("below a bachelor").
MAX_EDUCATION_LEVEL = 6

# The required-education level that each programme level prepares for.
LEVEL_CUTOFFS = {"certificate": 3, "associate": 5, "bachelor": 6}

# Experience band under which a profile counts as entry level.
ENTRY_LEVEL_RW_BELOW = 7

# Text printed for a missing value inside lists, paragraphs and CSV files.
NULL_TEXT = "NA"

# Band tables: (label, lower bound, lower inclusive, upper bound, upper inclusive);
# None is an open end.  A value in no range gets no band.
# Mean annual wage in US dollars; exactly 50000 falls in no band.
WAGE_BANDS = [
    ("5万以下", None, False, 50000, False),
    ("5万-10万", 50000, False, 100000, True),
    ("10万-15万", 100000, False, 150000, True),
    ("15万-20万", 150000, False, None, False),
]
# Related work experience category (RW 1-11); the commas are full-width.
RW_BANDS = [
    ("初级，2年以下", None, False, 7, False),
    ("中级，2-8年", 7, True, 11, False),
    ("高级，10年以上", 11, True, 11, True),
]
# On-the-job training category (OJ 1-9).
OJ_BANDS = [
    ("0-3月", None, False, 3, True),
    ("3-12月", 3, False, 6, False),
    ("1年以上", 6, True, None, False),
]

# Paragraph templates.  ``{name}`` is a column; missing values print as NULL_TEXT.
MAJOR_PARAGRAPH = (
    "以美国2015年的数据为例，{major_label}所对应的主要就业岗位包括{occ_labels}"
    "。根据美国职业信息库的调查,该专业对应的初级岗位在美国平均工资区间为{wage_band}美元。"
)
OCCUPATION_PARAGRAPH = (
    "{major_label}{rw_band}\n{occ_label} ({occ_title}) 所需要的培训时间为{oj_band}"
    "。该岗位的工作任务包括{work_activities}。按重要性排列，要求掌握的技能有{skills}"
    "；知识包括{knowledge}。\n"
)

# Number of slot columns in the majors table (cip_1 .. cip_14).
MAJOR_SLOTS = 14
