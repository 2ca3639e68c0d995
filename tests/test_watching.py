"""Stuck operations and live valuation: made-up rows that arrive in any order, with restarts in between."""

import datetime as dt
from decimal import Decimal

from ledgerhouse.plans.warehouse import Warehouse
from ledgerhouse.schemas import PAYMENT_SCHEMA, RATE_SCHEMA
from ledgerhouse.streaming.live_rates import VALUED_SCHEMA, start_live_valuation
from ledgerhouse.streaming.stuck import operations_so_far, start_stuck_watch, stuck_notices, stuck_operations, update_list


def at(day, hour=0):
    return dt.datetime(2022, 10, day, hour)


def rows_of(spark, schema, rows):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in rows], schema)


def deliver(spark, folder, schema, rows):
    rows_of(spark, schema, rows).coalesce(1).write.mode("append").parquet(folder)


def statuses(*rows):
    return [dict(zip(("operation_id", "status", "transaction_dt"), row, strict=True)) for row in rows]


def test_operations_are_reported_once_and_withdrawn(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", name="stuck_watch", buckets=2).create()
    source = f"{scratch_dir}/payments"
    noted = 0

    def after(*rows):
        """Operations on the list after the next run, and what that run noted."""
        nonlocal noted
        if rows:
            deliver(spark, source, PAYMENT_SCHEMA, statuses(*rows))
        start_stuck_watch(spark, source, wh, f"{scratch_dir}/checkpoint").awaitTermination()
        notices = [(r.operation_id, r.stuck) for r in stuck_notices(wh).orderBy("batch", "operation_id").collect()]
        new, noted = notices[noted:], len(notices)
        return [r.operation_id for r in stuck_operations(wh).orderBy("operation_id").collect()], new

    first = [("a", "queued", at(1)), ("b", "queued", at(1, 12)), ("e", "done", at(1)), ("timeless", "queued", None)]
    assert after(*first) == ([], [])
    # Nothing new about "a", but a day has passed; one hour less would not do.
    assert after(("d", None, at(1, 23))) == ([], [])
    assert after(("d", "queued", at(2))) == (["a"], [("a", True)])
    assert after() == (["a"], [])
    # A row without an operation id moves the time on; one more row of "a" is no second report.
    assert after((None, "done", at(5)), ("a", "in_progress", at(1, 3))) == (["a", "b", "d"], [("b", True), ("d", True)])
    a = stuck_operations(wh).where("operation_id = 'a'").first()
    assert tuple(a) == ("a", at(1), at(1, 3), ["in_progress", "queued"])
    # Final statuses count however late; older rows of finished operations put nothing back.
    assert after(("a", "done", None), ("e", "queued", at(1))) == (["b", "d"], [("a", False)])
    assert after(("a", "queued", at(1)), ("b", "reversed", at(1)), ("d", "Done", at(1))) == (["d"], [("b", False)])


def test_repeated_micro_batch_changes_nothing(spark, scratch_dir):
    wh = Warehouse(spark, f"{scratch_dir}/wh", name="stuck_retry", buckets=2).create()
    source = f"{scratch_dir}/payments"
    deliver(spark, source, PAYMENT_SCHEMA, statuses(("a", "queued", at(1)), ("b", "queued", at(3))))
    start_stuck_watch(spark, source, wh, f"{scratch_dir}/checkpoint").awaitTermination()
    changed = operations_so_far(rows_of(spark, PAYMENT_SCHEMA, statuses(("a", "done", at(1)), ("c", "queued", at(4)))))
    seen = []
    for _ in range(2):
        update_list(changed, 1, wh)
        seen.append((sorted(stuck_operations(wh).collect()), sorted(map(tuple, stuck_notices(wh).drop("statuses").collect()))))
    assert seen[0] == seen[1]
    assert [r.operation_id for r in seen[0][0]] == ["b"] and len(seen[0][1]) == 3


def payment(line, code, when, amount=10, sender=1):
    return {"src_file": "f", "src_line": line, "currency_code": code, "transaction_dt": when, "amount": amount, "account_number_from": sender}


def quote(day, code, rate, base="840"):
    return {"date_update": dt.date(2022, 10, day), "currency_code": code, "currency_code_with": base, "currency_with_div": rate and Decimal(rate)}


def valuation(spark, folder, delay=None):
    start_live_valuation(
        spark, f"{folder}/payments", f"{folder}/quotes", f"{folder}/valued", f"{folder}/checkpoint", "840", delay, 1
    ).awaitTermination()
    valued = spark.read.schema(VALUED_SCHEMA).parquet(f"{folder}/valued")
    return sorted((r.src_line, str(r.rate), r.amount_converted and str(r.amount_converted)) for r in valued.collect())


def test_payments_are_valued_once_both_sides_are_there(spark, scratch_dir):
    give = lambda name, schema, *rows: deliver(spark, f"{scratch_dir}/{name}", schema, rows)
    # Lines 3 to 5: no time, the system account, no sender.
    give(
        "payments", PAYMENT_SCHEMA,
        payment(1, "978", at(1, 23)), payment(2, "840", None, 7), payment(3, "978", None), payment(4, "978", at(1), sender=-1),
        payment(5, "840", at(1), sender=None), payment(6, None, at(1)), payment(7, "978", at(2)),
    )
    give("quotes", RATE_SCHEMA, quote(3, "978", "1.5"), quote(1, "978", "9", "643"), quote(1, "840", "2"), quote(2, "978", None))
    in_base = (2, "1.000000", "7.000000")
    assert valuation(spark, scratch_dir) == [in_base]
    give("quotes", RATE_SCHEMA, quote(1, "978", "0.5"), quote(1, "978", "0.5"), quote(1, "978", "0.6"))
    one = [(1, "0.500000", "5.000000")] * 2 + [(1, "0.600000", "6.000000")]
    assert valuation(spark, scratch_dir) == [*one, in_base]
    assert valuation(spark, scratch_dir) == [*one, in_base]
    give("payments", PAYMENT_SCHEMA, payment(8, "978", at(3), None), payment(9, "978", at(3), -(2**63)))
    late = [(8, "1.500000", None), (9, "1.500000", "-13835058055282163712.000000")]
    assert valuation(spark, scratch_dir) == [*one, in_base, *late]


def test_valuation_with_a_delay_forgets_old_days_only(spark, scratch_dir):
    for day in (1, 2, 4, 3, 20):
        deliver(spark, f"{scratch_dir}/payments", PAYMENT_SCHEMA, [payment(day, "978", at(day, 5))])
        deliver(spark, f"{scratch_dir}/quotes", RATE_SCHEMA, [quote(day, "978", "2")])
        valued = valuation(spark, scratch_dir, "3 days")
    assert [line for line, *_ in valued] == [1, 2, 3, 4, 20]
    deliver(spark, f"{scratch_dir}/payments", PAYMENT_SCHEMA, [payment(21, "978", at(2)), payment(22, "978", at(18)), payment(23, "978", at(20))])
    deliver(spark, f"{scratch_dir}/quotes", RATE_SCHEMA, [quote(18, "978", "2")])
    assert [line for line, *_ in valuation(spark, scratch_dir, "3 days")] == [1, 2, 3, 4, 20, 22, 23]
