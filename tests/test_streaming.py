"""Streaming analyses: final state equals the batch analysis, across restarts and late files."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_root
from orderlens.plans import loyalty, orders
from orderlens.sources.schemas import CUSTOMER_ORDERS, DINER_SALES
from orderlens.sources.tables import RawTables
from orderlens.streaming import analyses as S
from orderlens.streaming.incremental import compact, current_result, run_to_completion, stream_source


def test_loyalty_stream_in_pieces(spark, scratch_dir):
    root = data_root("odd")
    t = RawTables(spark, root)
    landing = os.path.join(scratch_dir, "sales")
    os.makedirs(landing)
    sales = t.diner_sales
    folder = os.path.join(scratch_dir, "state")
    parts = [F.col("order_date") < "2021-01-01", F.col("order_date") >= "2021-01-01", F.col("order_date").isNull()]
    for i, part in enumerate(parts):
        sales.where(part).write.parquet(os.path.join(landing, f"part-{i}"))
        stream = stream_source(spark, os.path.join(landing, "*"), DINER_SALES)
        current = run_to_completion(spark, S.loyalty_points_updates(stream, t.menu), ["customer_id"], folder)
    expected = loyalty.loyalty_points(sales, t.menu).toPandas()
    assert_same_rows(current.toPandas(), expected)


def test_compaction_keeps_the_result(spark, scratch_dir):
    root = data_root("odd")
    t = RawTables(spark, root)
    landing = os.path.join(scratch_dir, "sales")
    os.makedirs(landing)
    folder = os.path.join(scratch_dir, "state")
    sales = t.diner_sales
    months = [F.month("order_date") == m for m in range(1, 13)] + [F.col("order_date").isNull()]
    for i, part in enumerate(months):
        sales.where(part).write.parquet(os.path.join(landing, f"part-{i}"))
        stream = stream_source(spark, os.path.join(landing, "*"), DINER_SALES)
        # Compact every few batches, so reads combine a snapshot with later batches.
        current = run_to_completion(spark, S.loyalty_points_updates(stream, t.menu), ["customer_id"], folder, compact_after=3)
    expected = loyalty.loyalty_points(sales, t.menu).toPandas()
    assert_same_rows(current.toPandas(), expected)
    schema = current.schema
    snapshots = os.path.join(folder, "snapshots")
    compact(spark, os.path.join(folder, "result"), ["customer_id"], schema, snapshots)
    after = current_result(spark, os.path.join(folder, "result"), ["customer_id"], schema, snapshots)
    assert_same_rows(after.toPandas(), expected)
    assert os.path.isdir(snapshots)


def test_long_running_stream_picks_up_new_files(spark, scratch_dir):
    from orderlens.streaming.incremental import start_incremental

    root = data_root("odd")
    t = RawTables(spark, root)
    landing = os.path.join(scratch_dir, "lines")
    os.makedirs(landing)
    lines = t.customer_orders
    lines.where(F.hour("order_time") < 12).write.parquet(os.path.join(landing, "am"))
    stream = stream_source(spark, os.path.join(landing, "*"), CUSTOMER_ORDERS)
    result = S.hourly_volume_updates(stream)
    output, checkpoint = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "checkpoint")
    query = start_incremental(result, output, checkpoint, available_now=False, processing_time="1 second")
    try:
        query.processAllAvailable()
        lines.where((F.hour("order_time") >= 12) | F.col("order_time").isNull()).write.parquet(
            os.path.join(landing, "pm")
        )
        query.processAllAvailable()
    finally:
        query.stop()
    current = current_result(spark, output, ["hour_of_day"], result.schema)
    assert_same_rows(current.toPandas(), orders.volume_by_hour(lines).toPandas())
