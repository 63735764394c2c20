"""Order database: change entries, inserted columns, the merged order table,
order messages and the bounded table read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import cdc, order_history
from shopflow.schemas import ORDER_COLUMNS, ORDER_INFO
from shopflow.session import run_folder
from shopflow.sinks.loads import add_load, read_latest
from shopflow.sinks.topics import publish, read_published
from shopflow.sources import bounded_query, change_headers, read_landed


def source_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Header fields and row counts of every landed change entry."""
    return change_headers(read_landed(spark, root, "change_entries"))


def cdc_inserts(spark: SparkSession, root: str) -> DataFrame:
    """Non-empty INSERT entries on order_info, redeliveries included."""
    return cdc.insert_entries(read_landed(spark, root, "change_entries"))


def cdc_columns(spark: SparkSession, root: str) -> DataFrame:
    """One (name, value) pair per after-image column of the kept inserts."""
    kept = cdc.kept_inserts(read_landed(spark, root, "change_entries"))
    return cdc.after_columns(kept, ["entry_id"])


def merged_orders(spark: SparkSession, root: str) -> DataFrame:
    """The order snapshot with the whole change log applied (not written)."""
    return cdc.merge_orders(read_landed(spark, root, "order_info"), read_landed(spark, root, "change_entries"))


def write_merged_orders(spark: SparkSession, snapshot_path: str, entries_path: str, out_path: str) -> None:
    """Batch job: apply the change log at `entries_path` to the snapshot at
    `snapshot_path` and write the merged order table to `out_path`."""
    merged = cdc.merge_orders(spark.read.schema(ORDER_INFO).parquet(snapshot_path), spark.read.parquet(entries_path))
    merged.write.mode("overwrite").parquet(out_path)


def cdc_order_merge(spark: SparkSession, root: str) -> DataFrame:
    """Runs the merge job into a fresh folder and reads the table back."""
    out = run_folder(spark, "order_merge") + "/orders"
    write_merged_orders(spark, f"{root}/order_info.parquet", f"{root}/change_entries.parquet", out)
    return spark.read.schema(ORDER_INFO).parquet(out)


def order_status_daily(spark: SparkSession, root: str) -> DataFrame:
    """Orders in each status at the end of each day of the change log."""
    return order_history.orders_by_status_daily(read_landed(spark, root, "order_info"), read_landed(spark, root, "change_entries"))


def write_order_history(spark: SparkSession, orders: DataFrame, entries_path: str, table: str) -> None:
    """Batch job: store every version of each order as a new load of `table`.

    `orders` is the snapshot, from `sources.read_jdbc_table` or its landing. A
    rerun on the same input gives the same table; a failed one leaves the last
    load in place."""
    add_load(order_history.order_versions(orders, spark.read.parquet(entries_path)), table)


def order_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Runs the order history job into a fresh table and reads it back."""
    table = run_folder(spark, "order_history")
    write_order_history(spark, read_landed(spark, root, "order_info"), f"{root}/change_entries.parquet", table)
    return read_latest(spark, table)


def order_messages(spark: SparkSession, root: str) -> DataFrame:
    """Each order as a JSON message for topic 'canal'."""
    return cdc.order_messages(read_landed(spark, root, "order_info"))


def sink_topic(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the order messages to their topic and reads the topic back."""
    out = run_folder(spark, "topics")
    publish(order_messages(spark, root).select("topic", "value"), out)
    return read_published(spark, out)


def scan_jdbc(spark: SparkSession, root: str) -> DataFrame:
    """The bounded read (id >= 1, first two columns) applied to the order
    table. Here the table comes from its Parquet landing; `sources.jdbc`
    issues the same read against a live database."""
    return bounded_query(read_landed(spark, root, "order_info"), "id", lower=1)


def row_count(spark: SparkSession, root: str) -> DataFrame:
    """One row: the number of rows of the bounded order read."""
    return scan_jdbc(spark, root).agg(F.count(F.lit(1)).alias("n"))


# ---- the same results in DuckDB SQL --------------------------------------------

# Header fields and row counts of every entry.
SOURCE_CHANGE_FEED_SQL = """
SELECT entry_id, log_file, log_pos, execute_time, table_name, entry_type, event_type,
       CAST(coalesce(len(rows), 0) AS INTEGER) AS n_rows
FROM change_entries"""

_KEPT = """
SELECT * FROM change_entries
WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type = 'INSERT' AND len(rows) > 0"""

# Non-empty order inserts.
CDC_INSERTS_SQL = f"SELECT entry_id, log_file, log_pos, CAST(len(rows) AS INTEGER) AS n_rows FROM ({_KEPT})"

# After-image columns of kept inserts.
CDC_COLUMNS_SQL = f"""
WITH r AS (SELECT entry_id, rows, unnest(range(len(rows))) AS row_index FROM ({_KEPT})),
a AS (SELECT entry_id, row_index, rows[row_index + 1].after AS after FROM r),
c AS (SELECT entry_id, row_index, after, unnest(range(len(after))) AS col_index FROM a WHERE len(after) > 0)
SELECT entry_id, CAST(row_index AS INTEGER) AS row_index, CAST(col_index AS INTEGER) AS col_index,
       after[col_index + 1].name AS name, after[col_index + 1].value AS value,
       after[col_index + 1].is_null AS is_null
FROM c"""


def _text_sql(image: str, name: str) -> str:
    hit = f"list_filter({image}, lambda x: x.name = '{name}')[1]"
    return f"CASE WHEN NOT coalesce({hit}.is_null, false) THEN {hit}.value END"


def _image_sql(image: str, name: str, dtype) -> str:
    text = _text_sql(image, name)
    kind = dtype.simpleString()
    if kind == "timestamp":
        return f"timezone('UTC', try_strptime({text}, '%Y-%m-%d %H:%M:%S'))"
    if kind.startswith("decimal"):
        return f"TRY_CAST({text} AS DECIMAL(16,2))"
    if kind == "bigint":
        return f"TRY_CAST({text} AS BIGINT)"
    return text


_ORDER_NAMES = ", ".join(n for n, _ in ORDER_COLUMNS)
_UPSERT_COLS = ",\n       ".join(f"{_image_sql('after', n, t)} AS {n}" for n, t in ORDER_COLUMNS)

# Every change of an order row, redeliveries left out.
OPS_SQL = f"""
WITH u AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY log_file, log_pos ORDER BY entry_id) AS rn
                          FROM change_entries) WHERE rn = 1),
ch AS (SELECT * FROM u
            WHERE entry_type = 'ROWDATA' AND table_name = 'order_info' AND event_type IN ('INSERT', 'UPDATE', 'DELETE')),
r AS (SELECT log_file, log_pos, execute_time, event_type, rows, unnest(range(len(rows))) AS row_index FROM ch),
ops AS (SELECT log_file, log_pos, row_index, execute_time, event_type, event_type = 'DELETE' AS deleted,
               rows[row_index + 1].after AS after,
               TRY_CAST(CASE WHEN event_type = 'DELETE' THEN {_text_sql('rows[row_index + 1].before', 'id')}
                             ELSE {_text_sql('rows[row_index + 1].after', 'id')} END AS BIGINT) AS op_id
        FROM r)"""

# The snapshot with all inserts, updates and deletes applied.
CDC_ORDER_MERGE_SQL = f"""{OPS_SQL},
last AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY op_id ORDER BY log_file DESC, log_pos DESC, row_index DESC) AS rn
                        FROM ops WHERE op_id IS NOT NULL) WHERE rn = 1)
SELECT {_ORDER_NAMES} FROM order_info WHERE id NOT IN (SELECT op_id FROM last)
UNION ALL
SELECT {_UPSERT_COLS}
FROM last WHERE NOT deleted"""

# The merge repeated for each day with the entries up to it, counted by status.
ORDER_STATUS_DAILY_SQL = f"""{OPS_SQL},
days AS (SELECT DISTINCT CAST(execute_time AS DATE) AS day FROM change_entries),
upto AS (SELECT day, op_id, arg_max(struct_pack(deleted := deleted, after := after), (log_file, log_pos, row_index)) AS last
         FROM days JOIN ops ON CAST(execute_time AS DATE) <= day WHERE op_id IS NOT NULL GROUP BY ALL),
held AS (SELECT day, order_status FROM days, order_info
         WHERE NOT EXISTS (SELECT 1 FROM upto WHERE upto.day = days.day AND op_id = order_info.id)
         UNION ALL SELECT day, {_text_sql('last.after', 'order_status')} FROM upto WHERE NOT last.deleted)
SELECT CAST(day AS VARCHAR) AS log_date, order_status, count(*) AS n_orders FROM held GROUP BY ALL"""

# Each state of an order, numbered, up to its next change.
ORDER_HISTORY_SQL = f"""{OPS_SQL},
states AS (SELECT id AS op_id, false AS deleted, '' AS log_file, 0 AS log_pos, 0 AS row_index, NULL AS made_at, {_ORDER_NAMES} FROM order_info
           UNION ALL
           SELECT op_id, deleted, log_file, log_pos, row_index, execute_time, {_UPSERT_COLS} FROM ops WHERE op_id IS NOT NULL),
timed AS (SELECT *, lead(made_at) OVER (PARTITION BY op_id ORDER BY log_file, log_pos, row_index) AS valid_to FROM states)
SELECT {_ORDER_NAMES},
       CAST(row_number() OVER (PARTITION BY op_id ORDER BY log_file, log_pos, row_index) AS INTEGER) AS version,
       made_at AS valid_from, valid_to
FROM timed WHERE NOT deleted"""

# Bounded read of the order table.
SCAN_JDBC_SQL = "SELECT id, consignee FROM order_info WHERE id >= 1"
ROW_COUNT_SQL = "SELECT count(*) AS n FROM order_info WHERE id >= 1"
