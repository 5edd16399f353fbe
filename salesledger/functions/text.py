"""Text standardisation of ids and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character that is neither a Unicode letter or digit nor a space.
_SEPARATOR = r"([^\p{L}\p{N} ])"


def clean_id(c: Column) -> Column:
    """Trim spaces (only spaces; tabs stay) and upper-case an identifier."""
    return F.upper(F.trim(c))


def title_case(c: Column) -> Column:
    """Upper-case the first character of every run of letters and digits, lower-case the rest.

    A word starts after any character that is not a letter or digit, so
    ``in-STORE`` becomes ``In-Store`` and ``MoMo`` becomes ``Momo``. Spark's
    ``initcap`` only splits on spaces and would give ``In-store``.
    """
    # Spark's initcap starts words only after a space. A space is put after
    # every other separator, initcap runs, and exactly that space is removed
    # again, so everything stays inside code-generated JVM expressions.
    spaced = F.regexp_replace(c, _SEPARATOR, "$1 ")
    return F.regexp_replace(F.initcap(spaced), _SEPARATOR + " ", "$1")


def clean_label(c: Column) -> Column:
    """Trim spaces and title-case a label."""
    return title_case(F.trim(c))


def sql_title_case(x: str) -> str:
    """DuckDB text of ``title_case``: capitalise every maximal run of letters and digits."""
    return ("array_to_string(list_transform(regexp_extract_all(" + x + r", '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), "
            "lambda p: upper(p[1]) || lower(p[2:])), '')")
