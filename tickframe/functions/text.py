"""Column expressions for cleaning and rendering text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(s) -> Column:
    """Strip spaces and tabs from both ends (``trim`` leaves tabs)."""
    return F.regexp_replace(_col(s), r"^[ \t]+|[ \t]+$", "")


def trim_line_ends(s) -> Column:
    """Strip spaces, tabs, carriage returns and line feeds from both ends."""
    return F.regexp_replace(_col(s), r"^[ \t\r\n]+|[ \t\r\n]+$", "")


def clean_string(s) -> Column:
    """Strip NUL padding and white space, in any mix, from both ends."""
    return F.regexp_replace(_col(s), r"^[\x00\s]+|[\x00\s]+$", "")


def scrub_text(s) -> Column:
    """Remove every '[', ']', single quote and space, inner ones included."""
    return F.translate(_col(s), "[]' ", "")


def missing_to_null(x) -> Column:
    """NaN to NULL, so that missing numbers never compare or sum."""
    c = _col(x)
    return F.when(~F.isnan(c), c)


def csv_quote(s) -> Column:
    """Quote a text field when it holds a comma, double quote or line break."""
    c = _col(s)
    needs = c.rlike('[,"\r\n]')
    return F.when(needs, F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(c)


def shortest_decimal(x) -> Column:
    """A double as the shortest decimal that reads back to it, never in
    exponent form and with at least one digit after the point."""
    plain = _col(x).cast("string")
    form = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, first, more = (F.regexp_extract(plain, form, i) for i in (1, 2, 3))
    shift = F.regexp_extract(plain, form, 4).try_cast("int")
    digits = F.concat(first, F.when(more != "0", more).otherwise(""))
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -shift - 1), digits)
    # The point moves right by the exponent, past zeros if the digits run out.
    filled = F.concat(digits, F.repeat(F.lit("0"), shift + 1 - F.length(digits)))
    rest = F.substr(filled, shift + 2)
    large = F.concat(sign, F.substr(filled, F.lit(1), shift + 1), F.lit("."), F.when(rest != "", rest).otherwise("0"))
    return F.when(~plain.contains("E"), plain).when(shift < 0, small).otherwise(large)


def whole_number(text, type_name: str = "bigint") -> Column:
    """Integer from text written ``100`` or ``100.0``; a fraction is unreadable."""
    t = _col(text)
    digits = F.regexp_extract(t, r"^([+-]?\d+)(?:\.0*)?$", 1)
    return F.when(t.rlike(r"^[+-]?\d+(?:\.0*)?$"), digits.try_cast(type_name))
