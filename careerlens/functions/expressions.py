"""Column expressions: numeric reads of text, bands, templates and codes.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from careerlens.settings import NULL_TEXT

# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# A code that a spreadsheet would take for a number.
PLAIN_CODE = r"^[0-9]+(\.[0-9]+)?\z"

# A rating date: month 01-12, a slash, a four-digit year.
MONTH_YEAR = r"^(0[1-9]|1[0-2])/([0-9]{4})\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def all_of(conditions: Sequence[Column]) -> Column:
    """Whether every one of ``conditions`` holds."""
    return reduce(Column.__and__, conditions, F.lit(True))


def cast_numeric(c: str | Column) -> Column:
    """Text to double; suppression markers ('*', '#'), blanks and any text that
    is not a plain decimal number give NULL instead of an error."""
    c = _col(c)
    return F.when(F.trim(c).rlike(PLAIN_NUMBER), F.trim(c).try_cast("double"))


def cast_truncate(c: str | Column) -> Column:
    """Double to integer toward zero (6.5 gives 6); NULL stays NULL."""
    return _col(c).try_cast("int")


def band_values(c: str | Column, bands: Sequence[tuple]) -> Column:
    """Label a number by ranges.

    ``bands`` holds ``(label, low, low_inclusive, high, high_inclusive)`` with
    None for an open end.  A value in no range, NaN or NULL gets NULL.
    """
    x = _col(c)
    x = F.when(~F.isnan(x), x)
    out = None
    for label, low, low_inc, high, high_inc in bands:
        cond = F.lit(True)
        if low is not None:
            cond = cond & ((x >= low) if low_inc else (x > low))
        if high is not None:
            cond = cond & ((x <= high) if high_inc else (x < high))
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def text_or_null(c: str | Column, null_text: str = NULL_TEXT) -> Column:
    """A value as text, with NULL printed as ``null_text``."""
    return F.coalesce(_col(c).cast("string"), F.lit(null_text))


_FIELD = re.compile(r"\{([A-Za-z_][A-Za-z0-9_]*)\}")


def render_template(template: str, null_text: str = NULL_TEXT) -> Column:
    """Build a text column from a template such as ``"{a} and {b}."``.

    Each ``{name}`` is replaced by that column, missing values printed as
    ``null_text``; everything else is literal text.
    """
    parts: list[Column] = []
    pos = 0
    for m in _FIELD.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(text_or_null(m.group(1), null_text))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def month_year_key(c: str | Column) -> Column:
    """'MM/YYYY' as the sortable integer YYYYMM; unreadable text gives NULL."""
    c = _col(c)
    return F.when(
        c.rlike(MONTH_YEAR),
        F.substring(c, 4, 4).cast("int") * 100 + F.substring(c, 1, 2).cast("int"),
    )


def repair_programme_code(c: str | Column) -> Column:
    """Respell a programme code as NN.NNNN: trim surrounding white space and add
    the leading zero lost by a numeric read ('1.0101' gives '01.0101')."""
    t = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.when(t.rlike(r"^[0-9]\.[0-9]{4}$"), F.concat(F.lit("0"), t)).otherwise(t)


def numeric_code_text(c: str | Column) -> Column:
    """The text a numeric read of a code turns into: '01.0100' read as a number prints as '1.01'.

    Use it as a join key to match codes from a source that stored them as numbers.
    Only digits, or digits, a point and digits, are a number: zeros at the start, and
    at the end of the fraction, go.  Equal numbers get equal text however long they
    are, since nothing is converted.  Any other text stays, white space included, and
    so matches only itself.
    """
    c = _col(c)
    short = F.regexp_replace(c, r"^0+(?=[0-9])", "")
    short = F.when(F.contains(short, F.lit(".")), F.regexp_replace(short, r"\.?0*\z", "")).otherwise(short)
    return F.when(c.rlike(PLAIN_CODE), short).otherwise(c)
