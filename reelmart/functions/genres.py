"""Expressions for parsing the catalogue's pipe-delimited ``genres`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, array_remove, expr


def split_genres_sql(genres: str) -> str:
    """Build SQL that splits ``genres`` into an array of raw names, including empty ones."""
    return f"split({genres}, '[|]')"


def split_and_trim_genres_sql(genres: str) -> str:
    """Build SQL that splits ``genres`` into an array of names trimmed of Unicode whitespace, including empty ones.

    Trimming before the split avoids a higher-order function, so the expression stays eligible for codegen.
    """
    return split_genres_sql(
        rf"regexp_replace({genres}, r'(?U)(?<![^|])\s++|(?<!\s)\s++(?![^|])', '')"
    )


def parse_genres(genres: str) -> Column:
    """Parse ``genres`` into an array of distinct, trimmed, non-empty names."""
    return array_distinct(array_remove(expr(split_and_trim_genres_sql(genres)), ""))
