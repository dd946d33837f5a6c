"""Declared schemas shared by every module.

Nothing in the package infers a schema: frames, trades, log records and candles
all have the fixed shapes below.
"""

from pyspark.sql import types as T

# A landed websocket frame: the JSON text as received plus landing metadata.
FRAME = T.StructType(
    [
        T.StructField("frame_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)

# The trade record carried in each log message (the Avro record's fields).
TRADE_FIELDS = T.StructType(
    [
        T.StructField("trade_conditions", T.ArrayType(T.StringType(), True), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("volume", T.DoubleType(), True),
        T.StructField("timestamp", T.LongType(), True),
    ]
)

# Decoded trades in arrival order, as stored in the trade record table.
TRADE_RECORD = T.StructType([T.StructField("seq", T.LongType(), True)] + TRADE_FIELDS.fields)

# One message of the trade log, in the shape of Spark's Kafka source.
LOG_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
    ]
)

# The producer's delivery callbacks.
DELIVERY_REPORT = T.StructType(
    [
        T.StructField("msg_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("error", T.StringType(), True),
        T.StructField("reported_at", T.TimestampType(), True),
    ]
)

# Symbols the feed is asked for, with the period each subscription was active.
SUBSCRIPTION = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("added_at", T.TimestampType(), True),
        T.StructField("removed_at", T.TimestampType(), True),
    ]
)

CANDLE_COLUMNS = ["symbol", "window_start", "window_end", "open", "high", "low", "close", "volume"]

CANDLE = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("window_start", T.TimestampType(), True),
        T.StructField("window_end", T.TimestampType(), True),
    ]
    + [T.StructField(name, T.DoubleType(), True) for name in ("open", "high", "low", "close", "volume")]
)

# The Avro schema of one log message, as JSON text (bare datum, no header).
TRADE_AVRO_SCHEMA = """{
  "type": "record",
  "name": "Trade",
  "fields": [
    {"name": "trade_conditions", "type": ["null", {"type": "array", "items": "string"}], "default": null},
    {"name": "symbol", "type": "string"},
    {"name": "price", "type": "double"},
    {"name": "volume", "type": "double"},
    {"name": "timestamp", "type": "long"}
  ]
}"""

TABLE_SCHEMAS = {
    "feed_frames": FRAME,
    "trade_records": TRADE_RECORD,
    "trade_log": LOG_RECORD,
    "relay_log": LOG_RECORD,
    "delivery_reports": DELIVERY_REPORT,
    "subscriptions": SUBSCRIPTION,
}
