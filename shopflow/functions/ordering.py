"""Sort keys that order nulls last inside a struct.

``min(struct(...))`` picks the first row of a group in one partial aggregate,
without sorting or shuffling whole groups. Spark orders null struct fields
first, so each nullable field is preceded by its null flag to push nulls last."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*names: str, prefix: str = "k") -> list[Column]:
    """Struct fields (flag, value) per column, for use inside ``F.struct``."""
    fields: list[Column] = []
    for i, name in enumerate(names):
        fields.append(F.col(name).isNull().alias(f"{prefix}{i}_null"))
        fields.append(F.col(name).alias(name))
    return fields
