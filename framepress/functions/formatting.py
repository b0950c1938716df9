"""Rendering values as they appear in exported files and in the state store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def two_decimals(x: Column) -> Column:
    """A double with exactly two decimals, rounded half-even on its exact binary value.

    ``format_number`` rounds the exact binary value (0.125 -> 0.12, 2.675 -> 2.67),
    as Python's ``'%.2f'`` does; its grouping commas are removed.
    """
    return F.regexp_replace(F.format_number(x, 2), ",", "")


def python_bool_text(b: Column) -> Column:
    """'True' or 'False', as Python prints booleans."""
    return F.when(b, F.lit("True")).when(~b, F.lit("False"))


def uri_list_json(uris: Column) -> Column:
    """JSON text of a list of strings as Python's ``json.dumps`` writes it.

    Elements are separated by ', ' and every non-ASCII character is a \\u escape
    (characters outside the Basic Multilingual Plane as surrogate pairs).
    """
    return F.concat(
        F.lit("["),
        F.array_join(F.transform(uris, lambda u: F.coalesce(_json_string(u), F.lit("null"))), ", "),
        F.lit("]"),
    )


def _json_string(s: Column) -> Column:
    # to_json of a one-field struct gives {"v":"..."}: standard escaping of quotes,
    # backslashes and control characters; non-ASCII is then escaped separately.
    quoted = F.regexp_extract(F.to_json(F.struct(s.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
    utf16 = F.encode(quoted, "UTF-16BE")
    hexed = F.hex(utf16)
    # Re-build the text four hex digits (one UTF-16 unit) at a time, escaping units above 0x7F.
    units = F.regexp_extract_all(hexed, F.lit("(....)"), 1)
    return F.when(
        s.isNotNull(),
        F.array_join(
            F.transform(
                units,
                lambda u: F.when(
                    F.conv(u, 16, 10).cast("int") < 128,
                    F.decode(F.unhex(u), "UTF-16BE"),
                ).otherwise(F.concat(F.lit("\\u"), F.lower(u))),
            ),
            "",
        ),
    )


def parse_uri_list_json(text: Column) -> Column:
    """The list of strings held by JSON text, or null unless the text is a JSON list of strings.

    Numbers, nested lists, null elements and non-list values are rejected
    rather than converted.
    """
    v = F.try_parse_json(text)
    kind = F.schema_of_variant(v)
    ok = kind.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.coalesce(
        F.exists(F.from_json(text, "array<string>"), lambda x: x.isNull()), F.lit(False)
    )
    return F.when(ok, F.coalesce(F.from_json(text, "array<string>"), F.array().cast("array<string>")))
