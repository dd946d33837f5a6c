import json

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, duck, duck_rows, spark_rows
from tickbars.plans import feed_jobs

CASES = [
    ("frame_source", feed_jobs.frame_source, feed_jobs.FRAME_SOURCE_SQL),
    ("frame_parse", feed_jobs.frame_parse, feed_jobs.FRAME_PARSE_SQL),
    ("trade_frame_filter", feed_jobs.trade_frame_filter, feed_jobs.TRADE_FRAMES_SQL),
    ("trade_normalize", feed_jobs.trade_normalize, feed_jobs.TRADE_NORMALIZE_SQL),
    ("schema_enforce", feed_jobs.schema_enforce, feed_jobs.SCHEMA_ENFORCE_SQL),
    ("malformed_frames", feed_jobs.malformed_frames, feed_jobs.MALFORMED_FRAMES_SQL),
    ("frame_type_counts", feed_jobs.frame_type_counts, feed_jobs.FRAME_TYPE_COUNTS_SQL),
    ("trade_reject_summary", feed_jobs.trade_reject_summary, feed_jobs.REJECT_SUMMARY_SQL),
    ("frame_trade_counts", feed_jobs.frame_trade_counts, feed_jobs.FRAME_TRADE_COUNTS_SQL),
    ("symbol_subscription", feed_jobs.symbol_subscription, feed_jobs.SYMBOL_SUBSCRIPTION_SQL),
    ("unsubscribed_trades", feed_jobs.unsubscribed_trades, feed_jobs.UNSUBSCRIBED_TRADES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_matches_reference_sql(spark, small_dir, odd_dir, name, job, sql, which):
    tables = small_dir if which == "small" else odd_dir
    assert_same_rows(spark_rows(job(spark, tables)), duck_rows(duck(tables), sql))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_unnest_items_parse_to_the_same_json(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir

    def canon(rows):
        return [r[:3] + (json.dumps(json.loads(r[3]), sort_keys=True),) for r in rows]

    got = canon(spark_rows(feed_jobs.trade_unnest(spark, tables)))
    want = canon(duck_rows(duck(tables), feed_jobs.TRADE_UNNEST_SQL))
    assert_same_rows(got, want)


def _frames(spark, texts):
    rows = [(i, None, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "frame_id long, received_at timestamp, value string")


def test_feed_plan_has_no_shuffle_or_python(spark, small_dir):
    plan = feed_jobs.trade_normalize(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert F is not None
