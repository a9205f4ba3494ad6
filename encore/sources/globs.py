"""Choosing files by path pattern among staged lines, as Spark's file readers choose them on storage."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def glob_regex(glob: str) -> str:
    """Regular expression for a file pattern: ``*``, ``?``, ``[a-c]`` and ``{a,b}`` stay within one name."""

    def translate(token: re.Match) -> str:
        t = token[0]
        if t[0] == "{":
            return "(?:" + "|".join(map(glob_regex, t[1:-1].split(","))) + ")"
        return {"*": "[^/]*", "?": "[^/]"}.get(t) or (t if len(t) > 1 else re.escape(t))

    return re.sub(r"\{[^{}]*\}|\[[^\]]+\]|[^\w/]", translate, glob)


def matching_files(lines: DataFrame, glob: str) -> DataFrame:
    """The ``(path, line_no, line)`` rows of the files that ``glob`` chooses.

    These are the files it matches and those directly inside directories it
    matches, none deeper; names that start with ``.`` or ``_`` are hidden.  A
    pattern that chooses no file is an error, as a mistyped one would
    otherwise replace tables with empty ones.
    """
    chosen = lines.where(F.col("path").rlike(f"^{glob_regex(glob.rstrip('/'))}(?:/[^/]+)?$")
                         & ~F.col("path").rlike(r"(?:^|/)[._][^/]*$"))
    if chosen.isEmpty():
        raise FileNotFoundError(f"no file matches {glob!r}")
    return chosen
