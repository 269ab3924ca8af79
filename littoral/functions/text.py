"""String expressions: name cleaning and strict number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number written with a dot: optional sign, digits, optional fraction.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*$"


def parse_decimal(text: Column) -> Column:
    """Text as a double when it is a plain dotted decimal number, else NULL."""
    return F.when(text.rlike(DECIMAL_PATTERN), (F.trim(text)).try_cast("double"))


def title_case_runs(text: Column) -> Column:
    """Upper-case the first letter of every run of Unicode letters, lower the rest.

    Spark's ``initcap`` only splits on spaces; here every maximal run of
    letters is its own word, and all other characters are kept as they are.
    """
    parts = F.regexp_extract_all(text, F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(
        parts,
        lambda p: F.when(p.rlike(r"^\p{L}"),
                         F.concat(F.upper(F.substring(p, 1, 1)),
                                  F.lower(F.substring(p, 2, 1 << 30))))
        .otherwise(p))
    return F.when(text.isNotNull(), F.array_join(cased, ""))


def clean_site_name(raw: Column) -> Column:
    """Site name as published: dots dropped, slashes to underscores, title case."""
    return title_case_runs(F.replace(F.replace(raw, F.lit("."), F.lit("")),
                                     F.lit("/"), F.lit("_")))
