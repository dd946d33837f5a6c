"""tickbars: market trades to OHLCV candles on Spark.

The package turns raw websocket feed frames into validated trades, writes and
reads them as bare Avro messages on a log (Kafka, or a Parquet table with the
same columns), and aggregates trades into per-symbol open/high/low/close/volume
candles.  Every transform is a ``DataFrame -> DataFrame`` function that works on
batch and streaming DataFrames alike; the I/O modules are the only ones that care
whether the input is a stream.

Layout
------
``functions``  column expressions: event time, window bounds, order keys, Avro.
``operators``  DataFrame transforms: feed parsing, wire codec, candles, audits.
``sources``    readers and writers: landed frames, the trade log, tables.
``streaming``  Structured Streaming jobs: live candles, ingest, dedup.
``plans``      whole jobs, one per report or table, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
