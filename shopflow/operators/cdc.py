"""Order change capture: filter and flatten change entries, bring the order
snapshot up to date, and publish orders as JSON messages.

An entry holds rows; each row has a before and an after image, an array of
(name, value, is_null) columns with values as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.schemas import ORDER_COLUMNS
from shopflow.sources.change_feed import row_count

ORDER_TABLE = "order_info"
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def first_deliveries(entries: DataFrame) -> DataFrame:
    """Entries without redeliveries: of entries sharing a (log_file, log_pos),
    only the first landed (smallest entry_id) is kept, whatever the others
    hold. Copies of one position are few, so the window's groups are tiny."""
    first = Window.partitionBy("log_file", "log_pos").orderBy("entry_id")
    return entries.withColumn("_n", F.row_number().over(first)).where(F.col("_n") == 1).drop("_n")


def kept_inserts(entries: DataFrame, table: str = ORDER_TABLE) -> DataFrame:
    """ROWDATA INSERT entries of exactly `table` (case-sensitive) with at least one row."""
    return entries.where((F.col("entry_type") == "ROWDATA") & (F.col("table_name") == F.lit(table))
                         & (F.col("event_type") == "INSERT") & (F.size("rows") > 0))


def insert_entries(entries: DataFrame, table: str = ORDER_TABLE) -> DataFrame:
    """One row per kept insert entry with its row count."""
    return kept_inserts(entries, table).select("entry_id", "log_file", "log_pos", row_count().alias("n_rows"))


def after_columns(kept: DataFrame, ids: list[str]) -> DataFrame:
    """One row per after-image column of each row: `ids`, row_index,
    col_index (0-based), name, value (as given) and is_null."""
    rows = kept.select(*ids, F.posexplode("rows").alias("row_index", "row"))
    cols = rows.select(*ids, "row_index", F.posexplode("row.after").alias("col_index", "c"))
    return cols.select(*ids, F.col("row_index").cast("int"), F.col("col_index").cast("int"),
                       F.col("c.name").alias("name"), F.col("c.value").alias("value"),
                       F.col("c.is_null").alias("is_null"))


def image_value(image: Column, name: str) -> Column:
    """Text value of column `name` in an image; null when absent or SQL NULL."""
    hit = F.try_element_at(F.filter(image, lambda c: c["name"] == F.lit(name)), F.lit(1))
    return F.when(~F.coalesce(hit["is_null"], F.lit(False)), hit["value"])


def _typed(text: Column, dtype) -> Column:
    name = dtype.simpleString()
    if name == "timestamp":
        return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(TIME_FORMAT + " Z"))
    if name == "string":
        return text
    return text.try_cast(dtype)


def order_from_image(image: Column) -> list[Column]:
    """The 18 order columns read from an image and converted to their types."""
    return [_typed(image_value(image, n), t).alias(n) for n, t in ORDER_COLUMNS]


def order_changes(entries: DataFrame, table: str = ORDER_TABLE) -> DataFrame:
    """One row per changed order row of the log: op_id, pos (its place in the
    log), execute_time, and op, the after image's order with a `deleted` flag.

    Entries apply in (log_file, log_pos) order, rows in array order; INSERT
    and UPDATE upsert the after image's order, DELETE removes the before
    image's id. Redelivered entries (a position seen before) are dropped first."""
    changes = first_deliveries(entries).where((F.col("entry_type") == "ROWDATA") & (F.col("table_name") == F.lit(table))
                            & F.col("event_type").isin("INSERT", "UPDATE", "DELETE"))
    rows = changes.select("log_file", "log_pos", "execute_time", "event_type",
                          F.posexplode("rows").alias("row_index", "row"))
    is_delete = F.col("event_type") == "DELETE"
    order_id = F.when(is_delete, image_value(F.col("row.before"), "id")) \
        .otherwise(image_value(F.col("row.after"), "id")).try_cast("bigint")
    return rows.select(order_id.alias("op_id"), F.struct("log_file", "log_pos", "row_index").alias("pos"), "execute_time",
                       F.struct(is_delete.alias("deleted"), *order_from_image(F.col("row.after"))).alias("op")) \
        .where(F.col("op_id").isNotNull())


def merge_orders(snapshot: DataFrame, entries: DataFrame, table: str = ORDER_TABLE) -> DataFrame:
    """The snapshot after applying the change log (see `order_changes`).

    Only each order's last change matters, so the log is reduced with one
    aggregate per id (a max over the change position) instead of being replayed
    in sequence. Applying the same entries to the result again changes nothing."""
    last = order_changes(entries, table).groupBy("op_id").agg(F.max_by("op", "pos").alias("op"))
    names = [n for n, _ in ORDER_COLUMNS]
    upserts = last.where(~F.col("op.deleted")).select(*[F.col(f"op.{n}").alias(n) for n in names])
    untouched = snapshot.join(last.select(F.col("op_id").alias("id")), "id", "left_anti")
    return untouched.select(*names).unionByName(upserts)


def inserted_orders(entries: DataFrame, table: str = ORDER_TABLE) -> DataFrame:
    """Each row of the kept insert entries as an order."""
    rows = kept_inserts(entries, table).select(F.explode("rows.after").alias("after"))
    return rows.select(*order_from_image(F.col("after")))


def order_messages(orders: DataFrame, topic: str = "canal") -> DataFrame:
    """Each order as a JSON message: id as an integer, total_amount as text
    with two decimals, the three times as epoch milliseconds, other columns as
    text; null columns are left out."""
    fields = []
    for name, dtype in ORDER_COLUMNS:
        c = F.col(name)
        if name == "total_amount":
            c = c.cast("decimal(16,2)").cast("string")
        elif dtype.simpleString() == "timestamp":
            c = F.unix_millis(c)
        fields.append(c.alias(name))
    value = F.to_json(F.struct(*fields), {"ignoreNullFields": "true"})
    return orders.select("id", F.lit(topic).alias("topic"), value.alias("value"))
