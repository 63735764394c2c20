"""Fixed schemas of the landed inputs and of the tables the jobs write.

Streams are always read with these schemas: nothing is inferred from data."""

from pyspark.sql import types as T

TOPIC_MESSAGE = T.StructType([
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("topic", T.StringType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("broker_time", T.TimestampType()),
])

COLLECTOR_POST = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

ORDER_COLUMNS = [
    ("id", T.LongType()), ("consignee", T.StringType()), ("consignee_tel", T.StringType()),
    ("total_amount", T.DecimalType(16, 2)), ("order_status", T.StringType()),
    ("user_id", T.StringType()), ("payment_way", T.StringType()),
    ("delivery_address", T.StringType()), ("order_comment", T.StringType()),
    ("out_trade_no", T.StringType()), ("trade_body", T.StringType()),
    ("create_time", T.TimestampType()), ("operate_time", T.TimestampType()),
    ("expire_time", T.TimestampType()), ("tracking_no", T.StringType()),
    ("parent_order_id", T.StringType()), ("img_url", T.StringType()),
    ("province_id", T.StringType()),
]
ORDER_INFO = T.StructType([T.StructField(n, t) for n, t in ORDER_COLUMNS])

COLUMN_IMAGE = T.ArrayType(T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("is_null", T.BooleanType()),
]))

CHANGE_ENTRY = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("log_file", T.StringType()),
    T.StructField("log_pos", T.LongType()),
    T.StructField("execute_time", T.TimestampType()),
    T.StructField("schema_name", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("entry_type", T.StringType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("rows", T.ArrayType(T.StructType([
        T.StructField("before", COLUMN_IMAGE),
        T.StructField("after", COLUMN_IMAGE),
    ]))),
])

TEXT_LINE = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])

LANDED = {
    "collector_posts": COLLECTOR_POST,
    "startup_msgs": TOPIC_MESSAGE,
    "event_msgs": TOPIC_MESSAGE,
    "campaign_msgs": TOPIC_MESSAGE,
    "order_info": ORDER_INFO,
    "change_entries": CHANGE_ENTRY,
    "line_feed": TEXT_LINE,
}

# The daily active device table: one launch per (log_date, mid).
DAU_COLUMNS = ["mid", "uid", "app_id", "area", "os", "channel", "log_type", "version",
               "ts", "log_date", "log_hour"]
DAU_TABLE = T.StructType(
    [T.StructField(c, T.StringType()) for c in DAU_COLUMNS[:8]]
    + [T.StructField("ts", T.LongType()), T.StructField("log_date", T.StringType()),
       T.StructField("log_hour", T.StringType())])
