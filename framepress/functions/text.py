"""Text cleaning and parsing of manifest values."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.strip() removes: the Unicode White_Space set plus the
# four ASCII information separators. Written for Java and RE2 regular expressions.
WHITESPACE_CLASS = (
    r"\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
)
STRIP_PATTERN = rf"^[{WHITESPACE_CLASS}]+|[{WHITESPACE_CLASS}]+$"

# A plain number: optional sign, ASCII digits with an optional point, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

# Flag words of the manifest, compared after stripping and lower-casing.
TRUE_WORDS = ["true", "1", "yes", "y", "downloaded"]
FALSE_WORDS = ["false", "0", "no", "n", "not downloaded"]


def strip_ws(col: Column) -> Column:
    """Remove Unicode white space at both ends, as Python's ``str.strip``."""
    return F.regexp_replace(col, STRIP_PATTERN, "")


def parse_number(stripped: Column) -> Column:
    """Double value of an already stripped plain decimal or exponent number, else null.

    ``nan``, ``inf``, ``1_0``, full-width digits, ISO durations and units are not numbers.
    """
    return F.when(stripped.rlike(NUMBER_PATTERN), stripped.try_cast("double"))


def parse_duration_minutes(raw: Column) -> Column:
    """Minutes from raw duration text, or null when it is not a plain number."""
    return parse_number(strip_ws(raw))


def parse_flag(raw: Column) -> Column:
    """True, false, or null for an unknown flag word."""
    w = F.lower(strip_ws(raw))
    return F.when(w.isin(TRUE_WORDS), F.lit(True)).when(w.isin(FALSE_WORDS), F.lit(False))


def is_known_flag(stripped: Column) -> Column:
    return F.lower(stripped).isin(TRUE_WORDS + FALSE_WORDS)


def _letter_mark(char: str) -> str:
    """``L`` for a Latin letter, ``N`` for any other letter, else nothing."""
    if not unicodedata.category(char).startswith("L"):
        return ""
    return "L" if "LATIN" in unicodedata.name(char, "") else "N"


LETTER_COUNTS = T.StructType([T.StructField("letters", T.LongType()), T.StructField("non_latin", T.LongType())])


@F.pandas_udf(LETTER_COUNTS)
def title_letter_counts(titles: pd.Series) -> pd.DataFrame:
    """Letters and non-Latin letters of each title after NFKC normalisation.

    Spark has no NFKC function and no access to Unicode character names, so
    this one step runs in Python, vectorised over Arrow batches.
    """
    plain = [unicodedata.normalize("NFKC", t or "") for t in titles]
    marks = {ord(c): _letter_mark(c) for c in set().union(*plain)}
    marked = pd.Series([t.translate(marks) for t in plain], dtype=object)
    return pd.DataFrame({"letters": marked.map(len), "non_latin": marked.map(lambda m: m.count("N"))}).astype("int64")


def title_ratio(counts: Column) -> Column:
    """Non-Latin share of a ``title_letter_counts`` struct, 0 without letters."""
    return F.when(counts["letters"] > 0, counts["non_latin"] / counts["letters"]).otherwise(F.lit(0.0))


def title_counts(title: Column) -> Column:
    """Letter counts of a title: ASCII titles are counted in the JVM (every ASCII letter is
    Latin and NFKC leaves ASCII unchanged); only other titles are sent to Python."""
    ascii_only = ~F.coalesce(title, F.lit("")).rlike(r"[^\x00-\x7F]")
    jvm = F.struct(
        F.length(F.regexp_replace(F.coalesce(title, F.lit("")), "[^A-Za-z]", "")).cast("long").alias("letters"),
        F.lit(0).cast("long").alias("non_latin"),
    )
    return F.when(ascii_only, jvm).otherwise(title_letter_counts(F.when(~ascii_only, title)))


@F.pandas_udf(T.StringType())
def bare_word(words: pd.Series) -> pd.Series:
    """Words as they are compared: compatibility form, lower case, nothing but letters and digits at both ends."""

    def bare(word: str | None) -> str:
        word = unicodedata.normalize("NFKC", word or "").lower()
        kept = [i for i, c in enumerate(word) if unicodedata.category(c)[0] in "LN"]
        return word[kept[0] : kept[-1] + 1] if kept else ""

    known = {w: bare(w) for w in words.unique()}
    return words.map(known)
