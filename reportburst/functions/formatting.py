"""Percentages, display labels and the display formatting of report cells and KPIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain decimal text of a double: the shortest digits that read back to the same value, never in
# exponent form. DecimalFormat keeps at most 340 fraction digits for a double.
_PLAIN_DOUBLE_PATTERN = "0.0" + "#" * 340


def safe_pct(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator * 100`` in doubles, rounded half-up to 1 decimal.

    NULL when the denominator is 0 or either input is NULL; the result may exceed 100.
    """
    num, den = numerator.cast("double"), denominator.cast("double")
    return F.when(den != 0, F.round(num / den * 100, 1))


def chars(text: Column) -> Column:
    """Array of the code points of ``text`` as one-character strings."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def title_label(text: Column) -> Column:
    """Underscores become spaces; a letter that starts the text or follows a non-letter is
    upper-cased and every other letter lower-cased. Unicode letters included."""
    cs = chars(F.translate(text, "_", " "))
    out = F.transform(
        cs,
        lambda c, i: F.when((i == 0) | ~F.get(cs, i - 1).rlike(r"^\p{L}$"), F.upper(c)).otherwise(F.lower(c)),
    )
    return F.array_join(out, "")


def title_text(name: str) -> str:
    """Python counterpart of :func:`title_label`, for labels known when the plan is built."""
    out, prev_letter = [], False
    for ch in name.replace("_", " "):
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)


def is_percent_name(name: str) -> bool:
    """Columns whose name contains ``rate`` or ``pct`` hold percentages."""
    return "rate" in name or "pct" in name


def plain_double(x: Column) -> Column:
    """Shortest text that reads back to the same double, always with a '.' and no exponent."""
    return F.call_function("format_number", x, F.lit(_PLAIN_DOUBLE_PATTERN))


def percent_text(x: Column) -> Column:
    """A rate below 1 is scaled by 100 first; then exactly 1 decimal and '%', no grouping.

    Rounding is to nearest on the exact double, ties to even.
    """
    scaled = F.when(x < 1, x * 100).otherwise(x)
    return F.concat(F.call_function("format_number", scaled, F.lit("0.0")), F.lit("%"))


def format_cell(x: Column, dtype: T.DataType, name: str) -> Column:
    """Display text of one report cell: NULL is '-', percentages by name, grouped numbers."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = percent_text(x) if is_percent_name(name) else F.format_number(x, 2)
    elif isinstance(dtype, (T.IntegerType, T.LongType, T.ShortType, T.ByteType)):
        text = F.format_number(x, 0)
    elif isinstance(dtype, T.DateType):
        text = F.date_format(x, "yyyy-MM-dd")
    else:
        text = x.cast("string")
    return F.coalesce(text, F.lit("-"))


def format_kpi(x: Column, dtype: T.DataType, key: str) -> Column:
    """Display text of one KPI: rates as percentages, other doubles as whole euros, ints grouped."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = percent_text(x) if "rate" in key else F.concat(F.lit("€"), F.format_number(x, 0))
    elif isinstance(dtype, (T.IntegerType, T.LongType)):
        text = F.format_number(x, 0)
    else:
        text = x.cast("string")
    return F.coalesce(text, F.lit("-"))


def html_escape(text: Column) -> Column:
    """Escape the five HTML-significant characters so data can never become markup."""
    out = F.replace(text, F.lit("&"), F.lit("&amp;"))
    for raw, esc in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#x27;")):
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def json_string(text: Column) -> Column:
    """JSON string literal of ``text`` with ASCII-only output: quotes, backslashes and control
    characters escaped, every non-ASCII character as ``\\uXXXX`` (surrogate pairs beyond U+FFFF)."""
    def one(c: Column) -> Column:
        utf16 = F.lower(F.hex(F.encode(c, "UTF-16BE")))
        return (F.when(c == '"', F.lit('\\"'))
                .when(c == "\\", F.lit("\\\\"))
                .when(c == "\n", F.lit("\\n"))
                .when(c == "\r", F.lit("\\r"))
                .when(c == "\t", F.lit("\\t"))
                .when(c == "\b", F.lit("\\b"))
                .when(c == "\f", F.lit("\\f"))
                .when(F.octet_length(c) > 1,
                      F.when(F.length(utf16) == 8,
                             F.concat(F.lit("\\u"), F.substring(utf16, 1, 4), F.lit("\\u"), F.substring(utf16, 5, 4)))
                      .otherwise(F.concat(F.lit("\\u"), utf16)))
                .when(F.ascii(c) < 32, F.concat(F.lit("\\u00"), F.lower(F.lpad(F.hex(F.ascii(c)), 2, "0"))))
                .otherwise(c))
    return F.concat(F.lit('"'), F.array_join(F.transform(chars(text), one), ""), F.lit('"'))
