"""Column expressions for cleaning and parsing text.

All helpers return native Spark ``Column`` expressions, so they stay inside
whole-stage code generation and compose with ``select``/``withColumns``.
They are written for ANSI mode: failed parses give NULL, never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The missing-value tokens a standard CSV reader (pandas) recognises, besides the empty string.
NA_TOKENS = [
    "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Null marker of tab-separated dumps.
DUMP_NULL = "\\N"

# One run of white space as Python's str.split sees it: Unicode White_Space plus \x1c-\x1f.
SPACE = r"(?U)[\s\x1c-\x1f]+"

# A finite decimal number in ASCII: optional sign, digits with an optional point
# (or point and digits), optional exponent.
FINITE_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A number as a dataframe library parses one: a finite number or an infinity.
NUMBER_OR_INF = r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity))$"

# The same, allowing white space around it (one anchored match instead of a trim).
PADDED_NUMBER_OR_INF = (
    r"(?U)^[\s\x1c-\x1f]*(?:[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|[+-]?(?i:inf|infinity))[\s\x1c-\x1f]*$"
)

# Only white space (or nothing): matched without rewriting the text.
BLANK = r"(?U)^[\s\x1c-\x1f]*$"

# A plain decimal: ASCII digits with an optional '.' fraction, optional sign.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

YEAR = r"((?:19|20)[0-9]{2})"
DETAIL_NAME_YEAR = r"^[0-9]+_((?:19|20)[0-9]{2})_"
FOUR_DIGITS = r"([0-9]{4})"

# Running-time text: minutes first, else hours plus optional minutes.
RUNTIME_MINUTES = r"([0-9]+)\s*(?:minutes|minute|min)\b"
RUNTIME_HOURS = r"([0-9]+)\s*h"
RUNTIME_SHORT_MINUTES = r"([0-9]+)\s*m"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def squish(col) -> Column:
    """Collapse white-space runs (Unicode, no-break included) to one space and trim."""
    return F.trim(F.regexp_replace(_c(col), SPACE, " "))


def strip_ws(col) -> Column:
    """Remove leading and trailing white space (Unicode), keeping inner text as is."""
    return F.regexp_replace(_c(col), r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$", "")


def match_key(col) -> Column:
    """Lower-case and delete everything outside a-z and 0-9 (accents vanish, not folded)."""
    return F.regexp_replace(F.lower(_c(col)), "[^a-z0-9]+", "")


def is_na(col) -> Column:
    """Missing as a CSV reader with standard NA tokens sees it: null, empty or a token."""
    c = _c(col)
    return c.isNull() | (c == "") | c.isin(NA_TOKENS)


def is_blank_or_na(col, extra_tokens: list[str] | None = None) -> Column:
    """Missing for profiling: NA as above, a listed extra token, or white space only."""
    c = _c(col)
    cond = is_na(c) | c.rlike(BLANK)
    if extra_tokens:
        cond = cond | c.isin(extra_tokens)
    return cond


def na_to_null(col) -> Column:
    """The value unchanged, or NULL when it is missing (null, empty, NA token)."""
    c = _c(col)
    return F.when(~is_na(c), c)


def finite_number(col) -> Column:
    """The double value of a trimmed finite ASCII number, else NULL."""
    t = strip_ws(col)
    return F.when(t.rlike(FINITE_NUMBER), t.try_cast("double"))


def integral_number(col) -> Column:
    """The integer when the trimmed text is a finite number with an integral value.

    ``'1990.0'`` gives 1990; ``'1990.5'``, NA tokens and other text give NULL.
    """
    v = finite_number(col)
    return F.when(
        (v == F.floor(v)) & (F.abs(v) <= F.lit(2147483647.0)), v.cast("long").cast("int")
    )


def plain_decimal(col) -> Column:
    """The value of a trimmed plain decimal ('6.4', '7'), else NULL ('7,5' gives NULL)."""
    t = strip_ws(col)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def ascii_digits_int(col) -> Column:
    """The integer when the text is only ASCII digits, else NULL ('73.0', '' give NULL)."""
    c = _c(col)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def first_match_int(col, pattern: str, group: int = 1) -> Column:
    """The first regex group as an integer, NULL when the pattern does not occur."""
    return F.nullif(F.regexp_extract(_c(col), pattern, group), F.lit("")).try_cast("int")


def year_in_text(col) -> Column:
    """The first 19xx or 20xx in the text, even inside a longer number, else NULL."""
    return first_match_int(col, YEAR)


def year_in_detail_name(col) -> Column:
    """Detail page file names ``SEQ_YYYY_slug.html``: the year after the leading digits."""
    return first_match_int(col, DETAIL_NAME_YEAR)


def year_in_list_name(col) -> Column:
    """List page file names: the first four consecutive ASCII digits anywhere."""
    return first_match_int(col, FOUR_DIGITS)


def key_in_detail_name(col) -> Column:
    """Entity id from a detail page name: drop every '.html', take the text after the
    second '_', or the whole stem when it has fewer than two."""
    stem = F.replace(_c(col), F.lit(".html"), F.lit(""))
    parts = F.split(stem, "_", 3)
    return F.when(F.size(parts) >= 3, F.get(parts, 2)).otherwise(stem)


def slug_of_href(col) -> Column:
    """Text after the first '/wiki/' and before any '#', still percent-encoded."""
    after = F.get(F.split(_c(col), "/wiki/", 2), 1)
    return F.substring_index(after, "#", 1)


def absolute_url(page_url, slug) -> Column:
    """The address of an article, on the host of the page that links it."""
    return F.concat(F.regexp_extract(_c(page_url), r"^[^:/?#]+://[^/?#]*", 0), F.lit("/wiki/"), _c(slug))


def duration_minutes(col) -> Column:
    """Minutes in running-time text, on lower-cased ASCII digits.

    The first "N min/minute/minutes" ending a word wins; otherwise the first
    "N h" times 60 plus the first "N m" (0 when absent); otherwise NULL.
    So '1h 30m' is 90, '1 hour 30 minutes' 30, '95 mins' NULL, '1.5 hours' 300.
    """
    t = F.lower(_c(col))
    minutes = F.nullif(F.regexp_extract(t, RUNTIME_MINUTES, 1), F.lit("")).try_cast("long")
    hours = F.nullif(F.regexp_extract(t, RUNTIME_HOURS, 1), F.lit("")).try_cast("long")
    short = F.nullif(F.regexp_extract(t, RUNTIME_SHORT_MINUTES, 1), F.lit("")).try_cast("long")
    total = F.coalesce(minutes, hours * 60 + F.coalesce(short, F.lit(0)))
    return F.when(total <= F.lit(2147483647), total.cast("int"))


def critic_score(col) -> Column:
    """A critic's score as a share of 100: ``85``, ``85%``, ``85.0`` and ``8.5/10`` all give 85.

    NULL for anything else, and for more than the most there is.
    """
    number = r"([0-9]+(?:\.[0-9]+)?)"
    text = strip_ws(col)
    plain = F.regexp_extract(text, f"^{number}%?$", 1).try_cast("double")
    part, most = (F.regexp_extract(text, f"^{number}/{number}$", k).try_cast("double") for k in (1, 2))
    return F.when(plain <= 100, plain).when((most > 0) & (part <= most), 100 * part / most)


def digits_only(col) -> Column:
    """Delete every non-digit ('85%' -> '85', '85.0' -> '850', '7/10' -> '710')."""
    return F.regexp_replace(_c(col), "[^0-9]", "")


def token_sorted(col, lower: bool = False) -> Column:
    """Split on white space, sort the tokens by code point and join them with one space."""
    c = F.lower(_c(col)) if lower else _c(col)
    tokens = F.filter(F.split(c, SPACE), lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")


def csv_field(col) -> Column:
    """One CSV field with minimal quoting: wrap in '"' (inner quotes doubled) when the
    text holds ',', '"', CR or LF; null becomes the empty field."""
    c = _c(col).cast("string")
    quoted = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(c.rlike('[,"\r\n]'), quoted).otherwise(c), F.lit(""))


def csv_record(*cols) -> Column:
    """Fields joined by ',' with minimal quoting."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
