"""Column expressions shared by the operators. All are built-in Spark
expressions, so they run inside the JVM and keep whole-stage code generation."""

from shopflow.functions.json_fields import json_object, json_is_integer, json_text, json_bigint, with_json_object
from shopflow.functions.timefmt import utc_date_text, utc_hour_text, epoch_ms, align_down
from shopflow.functions.tokens import split_keep_inner, separator_regex
from shopflow.functions.ordering import nulls_last_key

__all__ = [
    "json_object", "json_is_integer", "json_text", "json_bigint", "with_json_object",
    "utc_date_text", "utc_hour_text", "epoch_ms", "align_down",
    "split_keep_inner", "separator_regex", "nulls_last_key",
]
