"""Trades on the wire: Avro payloads to and from the log.

``encode_trades`` adds the payload column; ``decode_log`` turns log rows back
into trades.  Decoding has two modes:

* ``failfast`` (the default): any payload that does not decode fails the job;
* ``permissive``: undecodable payloads are dropped from the trades and can be
  kept aside with ``undecodable_rows`` (a quarantine).

Null payloads (tombstones) are dropped in both modes.  Both functions work on
batch and streaming DataFrames and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbars.functions import avro

FAILFAST = "failfast"
PERMISSIVE = "permissive"
DECODED = "_decoded"
TRADE_COLUMNS = ["trade_conditions", "symbol", "price", "volume", "timestamp"]


def encode_trades(trades: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``value``, the bare Avro datum of each trade."""
    keep = list(keep or [])
    return avro.with_encoded(trades.select(*keep, *TRADE_COLUMNS), keep=keep)


def with_decoded(log: DataFrame, value: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Log rows with a non-null payload, their columns ``keep`` (default: all) and the decode result in ``_decoded``."""
    return avro.with_decoded(log.where(F.col(value).isNotNull()), value, DECODED, keep)


def decode_log(log: DataFrame, mode: str = FAILFAST, keep: list[str] | None = None) -> DataFrame:
    """Decoded trades of the log's non-null payloads, with ``keep`` log columns in front."""
    keep = ["topic", "partition", "offset"] if keep is None else list(keep)
    decoded = with_decoded(log.select("value", *[c for c in keep if c != "value"]), keep=keep)
    err = F.col(f"{DECODED}.error")
    if mode == FAILFAST:
        check = F.when(err.isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("undecodable Avro payload: "), err))
        )
        decoded = decoded.where(check)
    elif mode == PERMISSIVE:
        decoded = decoded.where(err.isNull())
    else:
        raise ValueError(f"unknown decode mode {mode!r}")
    return decoded.select(*keep, *[F.col(f"{DECODED}.{c}").alias(c) for c in TRADE_COLUMNS])


def undecodable_rows(log: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Log rows whose non-null payload does not decode, with the reason in ``error``."""
    keep = ["topic", "partition", "offset", "value"] if keep is None else list(keep)
    decoded = with_decoded(log)
    return decoded.where(F.col(f"{DECODED}.error").isNotNull()).select(
        *keep, F.col(f"{DECODED}.error").alias("error")
    )


def roundtrip_status(log: DataFrame) -> DataFrame:
    """Every log row with ``status``: null, undecodable, same or differs.

    ``same`` means decoding and re-encoding gives back the exact bytes.
    """
    decoded = avro.with_decoded(log.select("topic", "partition", "offset", "value"), "value", DECODED)
    fields = [f"_d_{c}" for c in TRADE_COLUMNS]
    flat = decoded.select(
        "topic", "partition", "offset", "value", F.col(f"{DECODED}.error").alias("_error"),
        *[F.col(f"{DECODED}.{c}").alias(f) for c, f in zip(TRADE_COLUMNS, fields)],
    )
    again = avro.with_encoded(flat, "_again", fields, strict=False)
    status = (
        F.when(F.col("value").isNull(), F.lit("null"))
        .when(F.col("_error").isNotNull(), F.lit("undecodable"))
        .when(F.col("_again") == F.col("value"), F.lit("same"))
        .otherwise(F.lit("differs"))
    )
    return again.select("topic", "partition", "offset", status.alias("status"))
