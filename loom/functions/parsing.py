"""Strict parsing of comma-separated 64-bit integer lists.

A list is valid when, after its trailing commas are dropped, every comma
separated field is a base-10 integer (optional sign, optional spaces around it)
that fits in a signed 64-bit integer. Each field is checked on its own, its shape
by a regular expression and its range by a non-failing cast: a line may be of any
length, and a bad one yields ``valid = false`` instead of an error or a silent NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field: spaces, an optional sign, decimal digits, spaces. Anchored with
# \A ... \z, because "$" would also accept a final line break.
FIELD_PATTERN = r"\A *[-+]?[0-9]+ *\z"
# Trailing commas, which are dropped before validation.
TRAILING_COMMAS_PATTERN = r",+\z"


def strip_trailing_commas(text: Column) -> Column:
    return F.regexp_replace(text, TRAILING_COMMAS_PATTERN, "")


def integer_list(text: Column) -> Column:
    """``struct(valid boolean, values array<bigint>)`` for a comma-separated list.

    ``values`` is NULL when the text is not a valid list.
    """
    stripped = strip_trailing_commas(text)
    fields = F.split(stripped, ",")
    shaped = F.coalesce(F.forall(fields, lambda field: field.rlike(FIELD_PATTERN)), F.lit(False))
    values = F.transform(fields,
                         lambda field: F.trim(field).try_cast("bigint"))
    in_range = ~F.exists(values, lambda v: v.isNull())
    valid = shaped & in_range
    return F.struct(valid.alias("valid"),
                    F.when(valid, values).alias("values"))
