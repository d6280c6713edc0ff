"""Column expressions for the text cells of staff sheets and exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: U+0009-U+000D, U+001C-U+001F,
# U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A, U+2028, U+2029, U+202F,
# U+205F and U+3000.  Spark's trim() only removes U+0020, so stripping passes
# this set explicitly.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Spreadsheet cells that read as missing values: the empty string and the
# usual "not available" spellings.  Matching is exact and case-sensitive.
NULL_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "n/a",
    "nan",
    "null",
)

# Text written for a missing first or last name when the two are joined.
MISSING_NAME_PART = "nan"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: str | Column) -> Column:
    """Remove Unicode white space from both ends; inner text is untouched."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def null_if_token(c: str | Column, tokens: tuple[str, ...] = NULL_TOKENS) -> Column:
    """Turn a cell that is exactly one of ``tokens`` into null."""
    c = _col(c)
    return F.when(~c.isin(*tokens), c)


def full_name(first: str | Column, last: str | Column, missing: str = MISSING_NAME_PART) -> Column:
    """``first + ' ' + last`` with each part as stored and a null part written as ``missing``."""
    return F.concat(
        F.coalesce(_col(first), F.lit(missing)),
        F.lit(" "),
        F.coalesce(_col(last), F.lit(missing)),
    )


def sql_string(s: str) -> str:
    """A Spark SQL string literal for ``s``; non-ASCII and control characters as \\u escapes."""
    out = []
    for ch in s:
        if ch in "'\\":
            out.append("\\" + ch)
        elif ch.isascii() and ch.isprintable():
            out.append(ch)
        else:
            out.append("\\u%04x" % ord(ch))
    return "'" + "".join(out) + "'"


def strip_whitespace_sql(expr: str) -> str:
    """SQL text of ``strip_whitespace`` applied to the SQL expression ``expr``."""
    return f"btrim({expr}, {sql_string(WHITESPACE)})"


def null_if_token_sql(expr: str, tokens: tuple[str, ...] = NULL_TOKENS) -> str:
    """SQL text of ``null_if_token`` applied to the SQL expression ``expr``."""
    listed = ", ".join(sql_string(t) for t in tokens)
    return f"CASE WHEN {expr} IN ({listed}) THEN NULL ELSE {expr} END"


def canonical_email(c: str | Column) -> Column:
    """An e-mail's comparison form: stripped, then lower-cased by Unicode rules."""
    return F.lower(strip_whitespace(c))


def matching_form(c: str | Column) -> Column:
    """A name or e-mail as people mean it: composed, lower-case, single spaces, none at the ends.

    Texts that differ only in case, in white space or in how accents are encoded
    (Unicode's composed or decomposed form) become equal.  Null stays null.
    """
    c = _col(c)
    composed = F.when(c.rlike(r"[^\x00-\x7F]"), F.java_method(F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), c, F.lit(False))).otherwise(c)
    return F.trim(F.regexp_replace(F.lower(composed), f"[{WHITESPACE}]+", " "))
