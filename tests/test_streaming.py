"""Streaming jobs: stops, restarts, re-delivered lines and retried batches."""

import os

from pyspark.sql import functions as F

from ledgerhouse import jobs
from ledgerhouse.operators import mart
from ledgerhouse.operators.vault import hub_account_rows
from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.sources import landing, tables
from ledgerhouse.streaming.hubs import start_account_hub
from ledgerhouse.streaming.ingest import stage_increment, start_landing_ingest
from ledgerhouse.streaming.totals import start_daily_totals


def _split(df, folder, parts, salt_columns):
    """Write ``df`` as ``parts`` Parquet files, one per hash bucket of the salt columns."""
    bucket = F.abs(F.xxhash64(*salt_columns)) % parts
    os.makedirs(folder, exist_ok=True)
    for i in range(parts):
        df.where(bucket == i).coalesce(1).write.parquet(f"{folder}/part_{i}")
    return [f"{folder}/part_{i}" for i in range(parts)]


def _arrive(spark, chunk_dirs, target, names):
    for name in names:
        spark.read.parquet(chunk_dirs[name]).coalesce(1).write.mode("append").parquet(target)


def test_incremental_ingest_survives_restarts_and_redelivery(spark, small_dir, scratch_dir):
    lines = tables.landing(spark, small_dir)
    chunks = _split(lines, f"{scratch_dir}/chunks", 4, ["src_file", "line_no"])
    source = f"{scratch_dir}/arrivals"
    wh = Warehouse(spark, f"{scratch_dir}/wh", name="stream_ingest", buckets=4).create()
    checkpoint = f"{scratch_dir}/checkpoint"
    # First two chunks arrive, the job runs one file per trigger and stops.
    _arrive(spark, chunks, source, [0, 1])
    start_landing_ingest(spark, source, wh, checkpoint, max_files_per_trigger=1).awaitTermination()
    # Two more chunks and a re-delivery of the first one arrive; the job restarts.
    _arrive(spark, chunks, source, [2, 3, 0])
    start_landing_ingest(spark, source, wh, checkpoint, max_files_per_trigger=1).awaitTermination()
    start_landing_ingest(spark, source, wh, checkpoint).awaitTermination()
    wh.refresh()

    judged = landing.judge_lines(lines)
    expected = sorted(tuple(r) for r in landing.accepted_transactions(judged).collect())
    staged = wh.transactions().select("src_file", F.col("src_line").alias("line_no"), *mart_columns())
    assert sorted(tuple(r) for r in staged.collect()) == expected
    expected_rates = sorted(tuple(r) for r in landing.accepted_currencies(judged).collect())
    rates = wh.currencies().select(
        "src_file", F.col("src_line").alias("line_no"), "date_update", "currency_code", "currency_code_with",
        "currency_with_div",
    )
    assert sorted(tuple(r) for r in rates.collect()) == expected_rates
    expected_rejects = sorted(tuple(r) for r in landing.rejected_lines(judged).collect())
    assert sorted(tuple(r) for r in wh.rejects().select("src_file", "line_no", "line", "reason").collect()) == expected_rejects

    # Retrying an increment that was already staged changes nothing.
    again = stage_increment(wh, spark.read.parquet(chunks[2]))
    assert again == {"staging_currencies": 0, "staging_transactions": 0, "rejects": 0}
    wh.refresh()
    assert wh.transactions().count() == len(expected)


def mart_columns():
    return [
        "operation_id", "account_number_from", "account_number_to", "currency_code", "country", "status",
        "transaction_type", "amount", "transaction_dt",
    ]


def test_daily_totals_stream_matches_batch(spark, small_dir, scratch_dir):
    payments = tables.payments(spark, small_dir)
    chunks = _split(payments, f"{scratch_dir}/chunks", 3, ["src_file", "src_line"])
    source, checkpoint = f"{scratch_dir}/arrivals", f"{scratch_dir}/checkpoint"
    wh = Warehouse(spark, f"{scratch_dir}/wh", name="stream_totals", buckets=4).create()
    _arrive(spark, chunks, source, [2])
    start_daily_totals(spark, source, wh, checkpoint, max_files_per_trigger=1).awaitTermination()
    _arrive(spark, chunks, source, [0, 1])
    start_daily_totals(spark, source, wh, checkpoint, max_files_per_trigger=1).awaitTermination()
    wh.refresh()
    expected = mart.daily_currency_aggregates(payments).select(
        "date_update", "currency_code", "amount_sum", "row_count", "operation_count"
    )
    assert sorted(map(tuple, wh.vault("daily_currency_totals").collect()), key=str) == sorted(
        map(tuple, expected.collect()), key=str
    )


def test_account_hub_stream_matches_batch(spark, small_dir, scratch_dir):
    payments = tables.payments(spark, small_dir)
    chunks = _split(payments, f"{scratch_dir}/chunks", 3, ["src_file", "src_line"])
    source = f"{scratch_dir}/arrivals"
    wh = Warehouse(spark, f"{scratch_dir}/wh", name="stream_hub", buckets=4).create()
    checkpoint = f"{scratch_dir}/checkpoint"
    _arrive(spark, chunks, source, [0, 1])
    start_account_hub(spark, source, wh, checkpoint, "2022-11-07 00:00:00", max_files_per_trigger=1).awaitTermination()
    _arrive(spark, chunks, source, [2, 0])
    start_account_hub(spark, source, wh, checkpoint, "2022-11-07 00:00:00", max_files_per_trigger=1).awaitTermination()
    wh.refresh()
    empty = spark.createDataFrame([], wh.vault("h_accounts").schema)
    expected = hub_account_rows(payments, empty, "2022-11-07 00:00:00")
    assert sorted(map(tuple, wh.vault("h_accounts").collect()), key=str) == sorted(
        map(tuple, expected.collect()), key=str
    )


def test_jobs_read_a_table_of_one_file_or_many(spark, small_dir, scratch_dir):
    for name in (tables.PAYMENTS, tables.LANDING):
        spark.read.parquet(f"{small_dir}/{name}.parquet").repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (jobs.streaming_daily_totals, jobs.streaming_hub_accounts, jobs.incremental_ingest):
        one, many = (sorted(map(str, job(spark, folder).drop("load_dt").collect())) for folder in (small_dir, scratch_dir))
        assert one and one == many
