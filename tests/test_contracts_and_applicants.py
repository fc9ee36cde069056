"""Hand-worked and brute-force cases of the applicant history, the month-end book and the wide tables.

All people, orders and payments are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from leaselens.operators.applicants import applicant_history
from leaselens.operators.delinquency import last_month_end, month_end_book, roll_rates
from leaselens.operators.repayment import dated_schedule
from leaselens.plans.facts import OrderModel
from tests.builders import SKU, frame, money, tables, ts


def _instalment(seq, order, period, due, paid=None, amount=100, status=1):
    return dict(seq=seq, order_id=order, sort=period, status=status, refund_date=due and ts(due), reality_refund_date=paid and ts(paid),
                money=None if amount is None else money(amount), real_pay_money=money(amount or 0) if paid else None)


def test_history_never_looks_ahead(spark):
    orders = [(1, "2025-03-01 09:00", "a"), (2, "2025-04-01 09:00", "a"), (3, "2025-04-01 09:00", "a"), (4, "2025-04-02 09:00", "a"),
              (5, "2025-04-02 09:00", None), (6, "2025-04-02 10:00", "b")]
    orders = spark.createDataFrame([(i, ts(t), p) for i, t, p in orders], "order_id long, create_time timestamp_ntz, person string")
    schedule = frame(spark, "instalments", [
        _instalment(1, 1, 1, "2025-03-31", "2025-04-01 09:00"),     # paid at the very moment of orders 2 and 3: still overdue then
        _instalment(2, 1, 2, "2025-04-01 09:00", None, None),       # due at that moment: overdue from order 4 on, with no amount
        _instalment(3, 3, 1, "2025-03-15", None, 70),               # due before its own order, so known from the next order on
        _instalment(4, 1, 3, "2025-03-20", "2025-03-10"),           # paid before it was due
        _instalment(5, 1, 4, None), _instalment(6, 4, 1, "2025-04-01"), _instalment(7, 5, 1, "2025-04-01")])
    rows = {r.order_id: tuple(r)[1:] for r in applicant_history(orders, schedule).collect()}
    assert rows == {1: (0, 1, 1, False, False, 0, money(0)), 2: (1, 1, 1, False, False, 1, money(100)), 3: (2, 2, 2, False, False, 1, money(100)),
                    4: (3, 1, 3, False, False, 2, money(70)), 5: (None,) * 7, 6: (0, 1, 1, False, False, 0, money(0))}


def test_history_of_a_very_active_person(spark):
    """One person with most orders, against a plain count over all pairs."""
    rng = random.Random(3)
    start = ts("2025-03-28")
    when = lambda: start + dt.timedelta(hours=rng.randint(0, 24 * 12))
    orders = [(i, when(), "hot" if i % 3 else f"p{i % 5}") for i in range(240)]
    owed = [dict(seq=i, order_id=rng.randrange(240), sort=i, status=1, refund_date=when(), reality_refund_date=rng.choice([None, when()]), money=money(i)) for i in range(300)]
    found = applicant_history(spark.createDataFrame(orders, "order_id long, create_time timestamp_ntz, person string"), frame(spark, "instalments", owed))
    expected = {}
    for i, t, person in orders:
        earlier = [(j, u) for j, u, other in orders if other == person and (u, j) < (t, i)]
        today, month = (1 + sum(u.strftime(f) == t.strftime(f) for _, u in earlier) for f in ("%Y%m%d", "%Y%m"))
        ids = {j for j, _ in earlier}
        late = [r["money"] for r in owed if r["order_id"] in ids and r["refund_date"] < t and (r["reality_refund_date"] is None or r["reality_refund_date"] >= t)]
        expected[i] = (len(earlier), today, month, today >= 5, month >= 10, len(late), money(sum(late)))
    assert {r.order_id: tuple(r)[1:] for r in found.collect()} == expected


def test_last_month_end():
    days = {"2025-09-14": "2025-08-31", "2025-08-31": "2025-08-31", "2025-03-01": "2025-02-28", "2025-01-15": "2024-12-31"}
    assert {d: last_month_end(dt.date.fromisoformat(d)).isoformat() for d in days} == days


def test_month_end_book(spark):
    schedule = frame(spark, "instalments", [
        _instalment(1, 1, 1, "2025-01-31", "2025-01-31 20:00"), _instalment(2, 1, 2, "2025-02-28", "2025-04-02"), _instalment(3, 1, 3, "2025-03-30", "2025-03-31"),
        _instalment(4, 2, 1, "2025-03-05", None, 40), _instalment(5, 2, 2, "2025-02-20", "2025-02-25"), _instalment(6, 2, 3, None),
        _instalment(7, 3, 1, "2025-05-01"), _instalment(8, 4, 1, "2024-12-01", None, None)])
    book = month_end_book(schedule, dt.date(2025, 4, 30))
    rows = {(r.order_id, r.month_end.isoformat()): (r.from_bucket, r.bucket, r.overdue_amount) for r in book.collect()}
    assert rows == {
        (1, "2025-01-31"): ("new", "current", money(0)), (1, "2025-02-28"): ("current", "current", money(0)),
        (1, "2025-03-31"): ("current", "d31_60", money(100)), (1, "2025-04-30"): ("d31_60", "closed", money(0)),
        (2, "2025-02-28"): ("new", "current", money(0)), (2, "2025-03-31"): ("current", "d1_30", money(40)), (2, "2025-04-30"): ("d1_30", "d31_60", money(40)),
        (4, "2024-12-31"): ("new", "d1_30", money(0)), (4, "2025-01-31"): ("d1_30", "d61_90", money(0)), (4, "2025-02-28"): ("d61_90", "d61_90", money(0)),
        (4, "2025-03-31"): ("d61_90", "d91_plus", money(0)), (4, "2025-04-30"): ("d91_plus", "d91_plus", money(0))}
    rolled = {(r.month_end.isoformat(), r.from_bucket, r.to_bucket): (r.contracts, r.overdue_amount, r.roll_rate) for r in roll_rates(book).collect()}
    assert rolled["2025-03-31", "current", "d31_60"] == (1, money(100), 0.5)
    assert rolled["2025-03-31", "current", "d1_30"] == (1, money(40), 0.5)
    assert rolled["2025-04-30", "d91_plus", "d91_plus"] == (1, money(0), 1.0)


def test_schedule_is_shuffled_once(spark):
    rows = [_instalment(1, 1, 1, "2025-03-01"), _instalment(2, 1, 1, "2025-03-05"), _instalment(3, 1, 2, "2025-04-01", "2025-04-01"), _instalment(4, 2, 1, None)]
    dated = dated_schedule(frame(spark, "instalments", rows), "2025-04-10")
    dated_rows = {(r.order_id, r.sort): (r.seq, r.days_late, r.first_overdue_due) for r in dated.collect()}
    assert dated._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1].count("Exchange hashpartitioning") == 1
    assert dated_rows == {(1, 1): (2, 36, dt.date(2025, 3, 5)), (1, 2): (3, 0, dt.date(2025, 3, 5)), (2, 1): (4, None, None)}


def _order(n, user, mobile, at="2025-06-10 09:00", status=4, **more):
    return dict(id=n, order_number=f"N{n}", create_time=ts(at), update_time=ts(at), status=status, user_id=user, user_mobile=mobile,
                merchant_id=1, merchant_name="店", channel="京东", order_type="JD_ORDER") | more


def test_orders_differ_by_their_own_mobile(spark):
    """Deduplication goes by the mobile on the order, whatever the renter's account says."""
    created = ts("2025-06-10 08:00")
    raw = tables(
        spark, rental_orders=[_order(1, 10, "m1"), _order(2, 10, "m2"), _order(3, 11, "m1"), _order(4, 10, "m1", status=13)],
        renters=[dict(id=u, true_name="甲乙", id_card_num="110101199001010011", mobile=m, register_time=created) for u, m in ((10, "x"), (11, "y"))],
        order_lines=[dict(seq=n, order_id=n, product_id=1, sku_id=1, sku_attributes=SKU) for n in (1, 2, 3, 4)])
    assert {r.id for r in OrderModel(raw).kept.select("id").collect()} == {2, 3}


def test_wide_orders_keep_every_real_order(spark):
    at = ts("2025-06-10 08:00")
    raw = tables(
        spark,
        rental_orders=[_order(1, 10, "m1"), _order(1, 10, "m1", status=5) | {"update_time": ts("2025-06-11")}, _order(2, 10, "m1", status=None), _order(3, 10, None),
                       _order(4, 10, "m1", activity_type=4), _order(5, 12, "m1"), _order(6, 13, "m1"), _order(7, 14, "m1")],
        renters=[dict(id=10, true_name="甲", register_time=at), dict(id=12, true_name="内测员甲", register_time=at), dict(id=13, register_time=at)],
        order_lines=[dict(seq=5, order_id=1, product_id=1, sku_id=1, product_name="late"), dict(seq=4, order_id=1, product_id=1, sku_id=1, product_name="99新 iPhone 15 Pro Max")],
        order_notes=[dict(seq=2, order_id=1, describes="b", create_time=at), dict(seq=1, order_id=1, describes=None, create_time=at)],
        transfers=[dict(seq=1, order_id=1, reason="old", transfer_time=at), dict(seq=2, order_id=1, reason=None, transfer_time=at)])
    rows = {r.order_id: r for r in OrderModel(raw).wide.collect()}
    assert set(rows) == {1, 2}
    assert (rows[1].status, rows[1].device_model, rows[1].notes, rows[1].transfer_reason, rows[1].channel) == (5, "iPhone15ProMax", [None, "b"], None, "京东")
    assert rows[2].notes is None and rows[2].trace_id is None
