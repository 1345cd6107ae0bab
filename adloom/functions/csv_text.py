"""Strict parsing of a single CSV record.

Spark's CSV parser silently repairs stray and unclosed quotes. Loads must reject such
malformed lines, so each line is validated against the CSV grammar first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear in time and avoid stack overflows on long lines.
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"\r\n]*+)'
_RECORD = rf"^{_FIELD}(?:,{_FIELD})*+\z"


def split_csv(line: Column) -> Column:
    """Split a CSV record into unquoted fields, or return null if it is malformed.

    A field containing a comma, quote or line break must be enclosed in double quotes, with inner
    quotes doubled. Backslash is not an escape character.
    """
    is_plain = ~(line.contains('"') | line.contains("\n") | line.contains("\r"))
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(is_plain, F.split(line, ",")).when(
        line.rlike(_RECORD), F.transform(quoted_fields, _unquote)
    )


def _unquote(field: Column) -> Column:
    inner = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
