"""The wide ledger, the forecast and the cleaned order fact on a few made-up contracts, with expected rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from leaselens.operators.forecast import payment_shares, rent_forecast
from leaselens.plans import jobs, queries, repayment
from leaselens.sources.tables import SCHEMAS
from tests.builders import SKU, frame, money, ts

PEOPLE = "110101199001010011", "110101198512310024"


def _instalment(seq, order, period, due, paid_at=None, amount="100", paid=None, status=1):
    return dict(seq=seq, order_id=order, sort=period, status=status, refund_date=due and ts(due), reality_refund_date=paid_at and ts(paid_at),
                money=amount and money(amount), real_pay_money=paid and money(paid))


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A snapshot folder with three orders: two contracts and one cancelled order."""
    at = ts("2025-03-01 10:00")
    order = lambda n, status, **more: dict(
        id=n, order_number=f"N{n}", create_time=at, update_time=at, status=status, user_id=n, user_mobile=f"m{n}", merchant_id=1, merchant_name="店 ",
        channel="京东", order_type="JD_ORDER", all_money=money(1200), all_rental=money(900), all_deposit=money(300), purchase_amount=money(3000)) | more
    rows = {
        "rental_orders": [order(1, 4, has_actual=1), order(2, 8, delivery_province_name="甲", delivery_city_name="乙", delivery_county_name="丙", delivery_detail_address="丁"), order(3, 13)],
        "renters": [dict(id=n, true_name=f"租客{n}", id_card_num=PEOPLE[n % 2], mobile=f"r{n}", register_time=at) for n in (1, 2, 3)],
        "order_lines": [dict(seq=n, order_id=n, product_id=1, sku_id=1, product_name="全新 iPhone 15 Pro 256G", sku_attributes=SKU, new_actual_money=money(4000)) for n in (1, 2, 3)],
        "instalments": [
            _instalment(1, 1, 1, "2025-03-05", "2025-03-05", paid="100", status=3), _instalment(2, 1, 2, "2025-04-05", "2025-04-15", paid="60", status=3),
            _instalment(3, 1, 2, "2025-04-01", "2025-04-01", paid="1", status=3), _instalment(4, 1, 3, "2025-05-05"), _instalment(5, 1, 13, "2025-12-05"),
            _instalment(6, 2, 1, "2025-03-10", "2025-03-10", paid="100", status=3)],
        "order_payments": [dict(seq=1, order_id=1, pay_type="late", status=2, pay_time=ts("2025-03-02")), dict(seq=2, order_id=1, pay_type="ZFBYSQ", status=2, pay_time=at)]}
    folder = tmp_path_factory.mktemp("snapshot")
    for name in SCHEMAS:
        frame(spark, name, rows.get(name, [])).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_pivot_has_one_cell_per_period(spark, root):
    rows = {r.order_id: r for r in repayment.instalment_pivot(spark, root, "2025-05-10").collect()}
    one = rows[1]
    assert set(rows) == {1, 2}
    # Of the repeated second period, the copy with the later due date counts.
    assert (one.p02_due_date, one.p02_due_amount, one.p02_paid_amount, one.p02_discount) == (ts("2025-04-05"), money(100), money(60), money(40))
    assert (one.p01_status, one.p02_status, one.p03_status) == ("未逾期,已还清", "已逾期,部分还款", "已逾期,未还款")
    assert (one.p01_pay_type, one.p03_pay_type) == ("ZFBYSQ", None)
    assert (one.p04_period, one.p04_due_date, one.p04_status) == (4, None, None)
    assert not any(c.startswith("p13") for c in rows[1].asDict())


def test_ledger_has_one_row_per_contract(spark, root):
    rows = {r.order_id: r for r in repayment.contract_ledger(spark, root, "2025-05-10").collect()}
    assert set(rows) == {1, 2}
    one, two = rows[1], rows[2]
    # The earliest late instalment stands for the contract; without any, the earliest one.
    assert (one.snapshot_period, one.snapshot_days_late, one.is_overdue, one.first_overdue_due, one.overdue_periods) == (2, 10, True, dt.date(2025, 4, 5), 2)
    assert (two.snapshot_period, two.snapshot_days_late, two.is_overdue, two.first_overdue_due, two.overdue_periods) == (1, 0, False, None, 0)
    assert (one.merchant_name, one.device_model, one.storage, one.buyout_label, one.buyout_date, one.address) == ("店", "iPhone15Pro", "256G", "已买断", dt.date(2025, 3, 1), None)
    assert (two.address, two.buyout_label, two.product_name) == ("甲乙丙丁", None, "全新 iPhone 15 Pro 256G")


def test_contracts_by_instalment(spark, root):
    rows = {(r.order_id, r.sort): r for r in repayment.contract_wide(spark, root, "2025-05-10").collect()}
    assert set(rows) == {(1, 1), (1, 2), (1, 3), (1, 13), (2, 1)}
    late = rows[1, 2]
    assert (late.days_late, late.state, late.discount, late.first_overdue_due, late.pay_type) == (10, "已逾期,部分还款", money(40), dt.date(2025, 4, 5), "ZFBYSQ")
    assert (late.status, late.instalment_status, late.mobile, late.merchant_name) == (4, 3, "r1", "店 ")


def test_clean_orders_and_flags(spark, root):
    fact = {r.order_id: r for r in jobs.clean_orders(spark, root).collect()}
    flags = {r.order_id: r for r in queries.funnel_flags(spark, root).collect()}
    assert set(fact) == set(flags) == {1, 2, 3}
    assert [(flags[n].applied, flags[n].shipped, flags[n].is_own, flags[n].second_hand) for n in (1, 2, 3)] == [(1, 1, 1, 0), (1, 1, 1, 0), (0, 0, 1, 0)]


def test_forecast(spark):
    as_of = dt.date(2025, 3, 31)
    schedule = frame(spark, "instalments", [
        _instalment(1, 1, 1, "2025-03-01", "2025-03-01"), _instalment(2, 2, 1, "2025-03-01", "2025-03-03"), _instalment(3, 3, 1, "2025-03-01", "2025-03-03"),
        _instalment(4, 4, 1, "2025-03-01"), _instalment(5, 5, 1, "2025-03-30", amount="80"), _instalment(6, 6, 1, "2025-04-29", "2025-05-02", amount="10"), _instalment(7, 7, 1, None)])
    # Watched at lag 0: all but the one not yet due; one of them paid.  Watched at lag 2: the three left of those due on 1 March; two paid.
    assert {r.lag: r.share for r in payment_shares(schedule, as_of).collect()} == {0: pytest.approx(1 / 5), 2: pytest.approx(2 / 3)}
    rows = {r.month.isoformat(): (r.due_amount, r.expected_amount) for r in rent_forecast(schedule, as_of).collect()}
    # The 80 can only come in on 1 April.  The 10 comes in on 29 April, or else on 1 May.
    assert rows == {"2025-03-01": (money(180), 0.0), "2025-04-01": (money(10), pytest.approx(80 * 2 / 3 + 10 / 5)), "2025-05-01": (money(0), pytest.approx(10 * 4 / 5 * 2 / 3))}
