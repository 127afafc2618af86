"""Streaming jobs on small made-up batches, with a stop and restart in the middle."""

import collections
import os
import tempfile

from billfold.operators import identity
from billfold.plans.tables import ACCOUNT_COLUMNS, ORDER_COLUMNS, ORDER_LINE_COLUMNS, PAYMENT_COLUMNS
from billfold.streaming import accounts, order_lines, payments


def _row(columns, **values):
    return tuple(values.get(c) for c in columns)


def _batch(spark, root, name, i, columns, rows):
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).coalesce(1).write.parquet(
        f"{root}/{name}/batch_{i:03d}"
    )


def _payment(key, nic, day, state="done", amount="100"):
    return _row(PAYMENT_COLUMNS, CLEPAIEMENT=key, NIC=nic, DATE_PAIEMENT=f"{day} 10:00:00", ETAT=state, AMOUNTINCENTS=amount)


def test_clean_payments_and_daily_totals_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="run-")
    first = [_payment("P1", "10", "2016-01-02"), _payment("P1", "10", "2016-01-02"), _payment("0", "10", "2016-01-02"),
             _payment("P2", "null", "2016-01-03"), _payment("P3", "11", "2016-01-03", state="failed")]
    late = [_payment("P4", "12", "2016-01-02", amount="x"), _payment("P5", "12", "2015-12-31")]
    _batch(spark, root, "in", 0, PAYMENT_COLUMNS, first)

    def run():
        for q in payments.clean_payments_stream(spark, f"{root}/in/*", f"{root}/clean", f"{root}/bad", f"{root}/ck"):
            q.awaitTermination()
        payments.daily_totals_stream(spark, f"{root}/in/*", f"{root}/daily", f"{root}/ck_daily").awaitTermination()

    run()
    _batch(spark, root, "in", 1, PAYMENT_COLUMNS, late)
    run()
    run()  # nothing new: nothing may be repeated
    cleaned = collections.Counter(r["CLEPAIEMENT"] for r in spark.read.parquet(f"{root}/clean").collect())
    assert cleaned == collections.Counter({"P1": 2, "P3": 1, "P4": 1, "P5": 1})
    bad = spark.read.parquet(f"{root}/bad").collect()
    assert sorted(r["failed_columns"][0] for r in bad) == ["CLEPAIEMENT", "NIC"]
    totals = {r["day"]: (r["n_payments"], r["amount_cents"]) for r in payments.current_daily_totals(spark, f"{root}/daily").collect()}
    assert totals == {"2016-01-02": (3, 200), "2015-12-31": (1, 100)}


def test_lines_wait_for_their_order(spark):
    root = tempfile.mkdtemp(prefix="run-")
    lines = [_row(ORDER_LINE_COLUMNS, CLE="1", CLECOMMANDE="100"), _row(ORDER_LINE_COLUMNS, CLE="2", CLECOMMANDE="100"),
             _row(ORDER_LINE_COLUMNS, CLE="2", CLECOMMANDE="100"), _row(ORDER_LINE_COLUMNS, CLE="3", CLECOMMANDE="200")]
    order = _row(ORDER_COLUMNS, NICPROPRIO="5", CLECOMMANDE="100")
    _batch(spark, root, "lines", 0, ORDER_LINE_COLUMNS, lines)
    _batch(spark, root, "orders", 0, ORDER_COLUMNS, [_row(ORDER_COLUMNS, NICPROPRIO="5", CLECOMMANDE="300")])

    def run():
        order_lines.parent_check_stream(spark, f"{root}/lines/*", f"{root}/orders/*", f"{root}/out", f"{root}/ck").awaitTermination()

    run()
    assert not os.path.exists(f"{root}/out") or spark.read.parquet(f"{root}/out").count() == 0
    _batch(spark, root, "orders", 1, ORDER_COLUMNS, [order, order])
    run()
    _batch(spark, root, "orders", 2, ORDER_COLUMNS, [order])  # the order again
    run()
    released = collections.Counter(r["CLE"] for r in spark.read.parquet(f"{root}/out").collect())
    assert released == collections.Counter({"1": 1, "2": 2})
    waiting = order_lines.waiting_lines(spark.read.parquet(f"{root}/lines/*"), spark.read.parquet(f"{root}/orders/*"))
    assert [r["CLE"] for r in waiting.collect()] == ["3"]


def test_waiting_lines_are_kept_on_disk(spark):
    root = tempfile.mkdtemp(prefix="run-")
    lines = [_row(ORDER_LINE_COLUMNS, CLE=str(i), CLECOMMANDE=str(100 + i % 2)) for i in range(1, 7)]
    _batch(spark, root, "lines", 0, ORDER_LINE_COLUMNS, lines)
    _batch(spark, root, "orders", 0, ORDER_COLUMNS, [_row(ORDER_COLUMNS, NICPROPRIO="5", CLECOMMANDE="100")])

    def run():
        query = order_lines.parent_check_stream(spark, f"{root}/lines/*", f"{root}/orders/*", f"{root}/out", f"{root}/ck")
        query.awaitTermination()
        # No operator holds rows in the memory of its tasks between batches.
        assert all(not p["stateOperators"] for p in query.recentProgress)
        return sorted(r["CLE"] for r in spark.read.parquet(f"{root}/out").collect())

    assert run() == ["2", "4", "6"]
    _batch(spark, root, "orders", 1, ORDER_COLUMNS, [_row(ORDER_COLUMNS, NICPROPRIO="5", CLECOMMANDE="101")])
    _batch(spark, root, "lines", 1, ORDER_LINE_COLUMNS, [_row(ORDER_LINE_COLUMNS, CLE="8", CLECOMMANDE="100")])
    assert run() == ["1", "2", "3", "4", "5", "6", "8"]


def test_arriving_lines_and_orders_are_read_once(spark):
    root = tempfile.mkdtemp(prefix="run-")
    lines = [_row(ORDER_LINE_COLUMNS, CLE=key, CLECOMMANDE=order) for key, order in
             [("1", "100"), ("1", "100"), ("2", "200"), ("3", None), (None, "100"), ("4", "null")]]
    orders = [_row(ORDER_COLUMNS, NICPROPRIO=owner, CLECOMMANDE=order) for owner, order in
              [("5", "100"), ("5", "100"), (None, "200"), ("5", None)]]
    _batch(spark, root, "lines", 0, ORDER_LINE_COLUMNS, lines)
    _batch(spark, root, "orders", 0, ORDER_COLUMNS, orders)
    query = order_lines.parent_check_stream(spark, f"{root}/lines/*", f"{root}/orders/*", f"{root}/out", f"{root}/ck")
    query.awaitTermination()
    assert sum(p["numInputRows"] for p in query.recentProgress) <= len(lines) + len(orders)
    assert [r["CLE"] for r in spark.read.parquet(f"{root}/out").collect()] == ["1", "1"]
    assert [r["CLE"] for r in spark.read.parquet(f"{root}/out/_state/waiting/batch_0").collect()] == ["2"]


def _account(nic, email):
    return _row(ACCOUNT_COLUMNS, NIC=nic, EMAIL=email, NOM="n")


def test_account_upserts_and_identity_map_do_not_depend_on_batching(spark):
    all_rows = [_account("12", "a@x"), _account("10", "a@x"), _account("9", "a@x"), _account("20", "b@x"),
                _account("30", None), _account("31", ""), _account("0", "a@x"), _account("12", "a@x")]
    batchings = [[all_rows], [all_rows[:3], all_rows[3:5], all_rows[5:]], [[r] for r in reversed(all_rows)]]
    expected_map = collections.Counter(
        tuple(r) for r in identity.identity_map(
            spark.createDataFrame(all_rows, ", ".join(f"{c} string" for c in ACCOUNT_COLUMNS)).where("NIC <> '0'")
        ).collect()
    )
    for batches in batchings:
        root = tempfile.mkdtemp(prefix="run-")
        for i, rows in enumerate(batches):
            _batch(spark, root, "in", i, ACCOUNT_COLUMNS, rows)
            accounts.upsert_accounts_stream(spark, f"{root}/in/*", f"{root}/unique", f"{root}/ck_u").awaitTermination()
            accounts.identity_map_stream(spark, f"{root}/in/*", f"{root}/map", f"{root}/ck_m").awaitTermination()
        unique = sorted(r["NIC"] for r in accounts.current_unique_accounts(spark, f"{root}/unique").collect())
        assert unique == ["20", "30", "9"]
        got = collections.Counter(tuple(r) for r in accounts.current_identity_map(spark, f"{root}/map").collect())
        assert got == expected_map
    changes = accounts.master_changes(spark, f"{root}/map").select("id", "old_master_id", "new_master_id").collect()
    # The last batching sends 12 first, then 9: account 12 moves from itself to 9.
    assert ("12", "12", "9") in [tuple(r) for r in changes]


def test_a_batch_of_accounts_reads_earlier_batches_once(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-")
    schema = ", ".join(f"{c} string" for c in ACCOUNT_COLUMNS)
    batches = [
        [_account("12", "a@x"), _account("12", "a@x"), _account("30", None), _account("40", "c@x"), _account(None, "c@x")],
        [_account("9", "a@x"), _account("12", "a@x"), _account("7", ""), _account("41", "c@x"), _account("50", "d@x")],
    ]
    read, publish = [], accounts.publish_batch

    def watched(spark, log, batch_id, df):
        # Files that this output reads by itself, not through a table kept for all outputs.
        read.extend((f"/batch_{batch_id}/", file) for file in df.inputFiles())
        return publish(spark, log, batch_id, df)

    monkeypatch.setattr(accounts, "publish_batch", watched)
    for i in (0, 1, 1):  # a replayed batch changes nothing
        accounts.apply_account_batch(spark, root, spark.createDataFrame(batches[i], schema), i)
    assert all(own in file for own, file in read)
    changes = accounts.master_changes(spark, root).select("id", "email", "old_master_id", "new_master_id").collect()
    assert sorted(tuple(r) for r in changes) == [("12", "a@x", "12", "9"), ("30", "", "30", "7")]
    current = sorted(tuple(r) for r in accounts.current_identity_map(spark, root).collect())
    assert current == [("12", "a@x", "9"), ("30", "", "7"), ("40", "c@x", "40"), ("41", "c@x", "40"),
                       ("50", "d@x", "50"), ("7", "", "7"), ("9", "a@x", "9")]
