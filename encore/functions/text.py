"""Text helpers for matching and for reading free-text fields.

Only :func:`normal_form` needs Python: Spark has no built-in for Unicode
normalization or full case folding.  It is an Arrow-batched pandas UDF, and
callers apply it to distinct values before joining, so it runs once per
distinct title or name rather than once per event.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def normal_form(col: Column | str) -> Column:
    """Unicode NFC, outer white space removed, then full Unicode case folding.

    The function is defined here, not at module level, so Spark ships it to
    the Python workers by value and they need not import this package.
    """

    def normal(values: pd.Series) -> pd.Series:
        return values.map(lambda v: unicodedata.normalize("NFC", v).strip().casefold(), na_action="ignore")

    return F.pandas_udf(normal, StringType())(col)


# Client platforms recognised in a user-agent string, tried in this order;
# each is a case-sensitive substring and the platform name it implies.
PLATFORM_RULES = (
    ("iPhone", "iOS"),
    ("Android", "Android"),
    ("Windows", "Windows"),
    ("Macintosh", "Mac"),
    ("Linux", "Linux"),
)


def platform(user_agent: Column | str) -> Column:
    """Client platform read from a user-agent string: first matching rule wins."""
    ua = F.col(user_agent) if isinstance(user_agent, str) else user_agent
    expr = F.when(ua.isNull(), F.lit("Unknown"))
    for needle, name in PLATFORM_RULES:
        expr = expr.when(ua.contains(needle), F.lit(name))
    return expr.otherwise(F.lit("Other"))


def state_codes(location: Column | str) -> Column:
    """Distinct state codes of a 'City, ST[-ST]' location, as an array.

    The state part is the text after the last ', '; it is split on '-'.
    A null location or one without ', ' gives null.
    """
    loc = F.col(location) if isinstance(location, str) else location
    has_sep = F.instr(loc, ", ") > 0
    state_part = F.substring_index(loc, ", ", -1)
    return F.when(has_sep, F.array_distinct(F.split(state_part, "-", -1)))
