"""Vault loads checked against a brute-force replay, and the approximate mart."""

import re

from ledgerhouse import jobs
from ledgerhouse.operators import vault
from ledgerhouse.sources import tables


def _replay_by_batch(payments, rates):
    """Plain-Python replay of the five loaders after each batch file."""
    hub_c, sat_c, hub_a, link_ops, sat_t = set(), set(), set(), set(), set()
    rate_rows = [tuple(r) for r in rates]
    out = []
    for step in range(1, 11):
        staged = [r for r in payments if _batch(r.src_file) is not None and _batch(r.src_file) <= step]
        codes = {r[1] for r in rate_rows} | {r[2] for r in rate_rows}
        new_c = codes - hub_c
        hub_c |= new_c
        quotes = {(r[1], r[2], r[0], r[3]) for r in rate_rows}
        new_q = {q for q in quotes if q[:3] not in sat_c}
        sat_c |= {q[:3] for q in new_q}
        accounts = {str(r.account_number_from) for r in staged if r.account_number_from not in (None, -1)}
        accounts |= {None if r.account_number_to is None else str(r.account_number_to) for r in staged}
        new_a = accounts - hub_a
        hub_a |= new_a
        links = set()
        for r in staged:
            sender = None if r.account_number_from is None else str(r.account_number_from)
            if sender is None or sender not in hub_a:
                continue
            receiver = None if r.account_number_to is None else str(r.account_number_to)
            to_key = receiver if receiver is not None and receiver in hub_a else None
            ccy_key = r.currency_code if r.currency_code is not None and r.currency_code in hub_c else None
            links.add((r.operation_id, sender, to_key, ccy_key))
        new_l = {k for k in links if k[0] is None or k[0] not in link_ops}
        link_ops |= {k[0] for k in new_l if k[0] is not None}
        details = {
            (r.operation_id, r.status, r.transaction_type, r.amount, r.country, r.transaction_dt)
            for r in staged
            if r.account_number_from is not None and r.account_number_from != -1
        }
        new_t = {d for d in details if d[:2] not in sat_t}
        sat_t |= {d[:2] for d in new_t}
        out += [
            (step, "h_currency", len(new_c)),
            (step, "s_currency_history", len(new_q)),
            (step, "h_accounts", len(new_a)),
            (step, "l_transactions", len(new_l)),
            (step, "s_transaction_details", len(new_t)),
        ]
    return out


def _batch(src_file):
    match = re.search(r"transactions_batch_([0-9]+)\.csv$", src_file or "")
    return int(match.group(1)) if match else None


def test_vault_load_by_batch_matches_replay(spark, small_dir):
    payments = tables.payments(spark, small_dir).collect()
    rates = tables.rates(spark, small_dir).collect()
    got = sorted(tuple(r) for r in jobs.vault_load_by_batch(spark, small_dir).collect())
    assert got == sorted(_replay_by_batch(payments, rates))


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approximate_mart_within_bounds(spark, small_dir):
    folder = small_dir.replace("sf0.001", "sf0.01")
    exact = {(r[0], r[1]): r for r in jobs.global_metrics(spark, folder).collect()}
    approx = {(r[0], r[1]): r for r in jobs.approx_global_metrics(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        assert tuple(approx[key])[:5] == tuple(row)[:5]
        assert _within(approx[key][5], row[5]), key


def test_approximate_senders_within_bounds(spark, small_dir):
    from pyspark.sql import functions as F

    folder = small_dir.replace("sf0.001", "sf0.01")
    payments = tables.payments(spark, folder).where("account_number_from IS NOT NULL AND account_number_from <> -1")
    truth = {
        r.currency_code: (r.rows, r.senders)
        for r in payments.groupBy("currency_code")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("account_number_from").alias("senders"))
        .collect()
    }
    estimates = {
        r.currency_code: (r.staged_rows, r.senders_estimate)
        for r in jobs.approx_senders_per_currency(spark, folder).collect()
    }
    assert estimates.keys() == truth.keys()
    for code, (rows, senders) in truth.items():
        assert estimates[code][0] == rows
        assert _within(estimates[code][1], senders), code


def test_keys_that_share_a_hash_are_told_apart(spark):
    stored = spark.createDataFrame([(7, "a"), (8, None)], "pk long, code string")
    rows = spark.createDataFrame([(7, "a"), (7, "b"), (8, None), (8, "c")], "pk long, code string")
    new = vault._new_keys(rows, stored, "pk", "code")
    assert sorted(map(tuple, new.collect())) == [(7, "b"), (8, "c")]
