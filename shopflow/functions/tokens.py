"""Token splitting with the rules of Java's ``String.split(sep)``.

The line is cut at every occurrence of the separator; trailing empty tokens are
then dropped, so a line made only of separators gives no token, while an empty
line gives the single token ''. Leading and inner empty tokens are kept.
Spark's ``split`` keeps trailing empty tokens, so we trim them with array
functions, all inside the JVM."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def separator_regex(separator: str) -> str:
    """Regex matching `separator` literally."""
    return re.sub(r"([\\^$.|?*+()\[\]{}])", r"\\\1", separator)


def split_keep_inner(line: Column | str, separator: str) -> Column:
    """Array of tokens of `line` split on the literal `separator`."""
    line = F.col(line) if isinstance(line, str) else line
    parts = F.split(line, separator_regex(separator), -1)
    # 1-based position, counted from the end, of the last non-empty token (0 if none).
    last_filled = F.array_position(F.reverse(F.transform(parts, lambda t: t != F.lit(""))), True)
    keep = F.when(last_filled == 0, F.lit(0)).otherwise(F.size(parts) - last_filled + 1)
    trimmed = F.slice(parts, F.lit(1), keep.cast("int"))
    return F.when(line == F.lit(""), F.array(F.lit(""))).otherwise(trimmed)
