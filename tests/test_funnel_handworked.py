"""Eleven orders on one day, one per person, exercising every funnel stage.

The people, id numbers and merchants are made up for the test.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from leaselens.config import LEGACY_POLICY
from leaselens.operators import funnel as fn
from leaselens.plans.facts import OrderModel
from tests.builders import SKU, tables, ts

OWN = "优享租官方旗舰店"
PARTNER = "转单合作商01"


def _decision(trace, rejected="[]", result="通过", tips=None, qvt=0):
    parts = [f'"traceid":"{trace}"', f'"result":"{result}"', f'"queue_verify_type":{qvt}']
    if rejected is not None:
        parts.append(f'"rejected":{rejected}')
    if tips is not None:
        parts.append(f'"tips":"{tips}"')
    return "{" + ",".join(parts) + "}"


# order no -> (status, merchant, decision document, risk document)
ORDERS = {
    1: (13, OWN, _decision("t1", result="黑名单用户"), '{"is_vip":0,"status":0,"queue_verify_type":0}'),
    2: (1, OWN, _decision("t2", rejected=None), '{"is_vip":0,"status":0,"queue_verify_type":0}'),
    3: (13, OWN, _decision("t3"), '{"is_vip":0,"status":0,"queue_verify_type":0}'),
    4: (10, OWN, _decision("t4"), '{"is_vip":0,"status":0,"queue_verify_type":0}'),
    5: (10, OWN, _decision("t5"), '{"is_vip":0,"status":0,"queue_verify_type":0}'),
    6: (10, OWN, _decision("t6"), '{"is_vip":0,"status":0,"queue_verify_type":0}'),
    7: (4, OWN, _decision("t7"), '{"is_vip":0,"status":0,"queue_verify_type":0}'),
    8: (4, OWN, _decision("t8"), '{"is_vip":0,"status":0,"queue_verify_type":0}'),
    9: (4, OWN, _decision("t9", tips="策略241205", qvt=1), '{"is_vip":0,"status":0,"queue_verify_type":0}'),
    10: (4, PARTNER, _decision("t10"), '{"is_vip":0,"status":0,"queue_verify_type":0}'),
    11: (4, PARTNER, _decision("t11"), '{"is_vip":0,"status":0,"queue_verify_type":0}'),
}


@pytest.fixture(scope="module")
def raw(spark):
    created = ts("2025-06-10 09:00:00")
    decided = ts("2025-06-10 12:00:00")
    orders, renters, lines, risk = [], [], [], []
    for n, (status, merchant, decision, risk_doc) in ORDERS.items():
        orders.append(dict(id=n, order_number=f"ZR{n:04d}", create_time=created, update_time=created, status=status,
                           user_id=100 + n, user_mobile=f"1380000{n:04d}", channel="京东", channel_type_id=7,
                           merchant_id=1, merchant_name=merchant, order_method=0, order_type="JD_ORDER"))
        renters.append(dict(id=100 + n, true_name=f"租客{n}", id_card_num=f"11010119900101{n:04d}",
                            mobile=f"1380000{n:04d}", register_time=created))
        lines.append(dict(seq=n, order_id=n, product_id=1, sku_id=1, product_name="全新 iPhone 15 256G",
                          sku_attributes=SKU))
        risk.append(dict(order_id=n, decision_result=decision, risk=risk_doc, update_time=decided))
    return tables(
        spark,
        rental_orders=orders, renters=renters, order_lines=lines, order_risk=risk,
        order_notes=[dict(seq=1, order_id=5, describes="审核不通过：x$", create_time=created)],
        auto_verdicts=[dict(seq=1, trace_id="t4", id_card="x", time=decided, data='{"status":"1"}')],
        risk_exams=[dict(seq=1, risk_trace_id="t8", id_card="y", time=decided, data='{"status":1}'),
                    dict(seq=2, risk_trace_id=None, id_card="110101199001010011", time=ts("2025-06-10 11:00:00"),
                         data='{"status":"1"}')],
        transfers=[dict(seq=1, order_id=10, reason="系统风控拒绝转移", transfer_time=decided),
                   dict(seq=2, order_id=11, reason="人工审核转移", transfer_time=decided)],
    )


def _counts(df):
    row = df.collect()
    assert len(row) == 1
    return row[0].asDict()


EXPECTED = {
    "current": dict(orders=11, applied=8, auto_reject=5, auto_pass=4, manual_reject=1, risk_pass=3,
                    preship_reject=1, cancelled=1, shipped=2),
    "inclusive": dict(orders=11, applied=8, auto_reject=2, auto_pass=6, manual_reject=1, risk_pass=5,
                      preship_reject=3, cancelled=1, shipped=5),
    "legacy": dict(orders=11, applied=8, auto_reject=2, auto_pass=6, manual_reject=1, risk_pass=5,
                   preship_reject=2, cancelled=1, shipped=2),
}


@pytest.mark.parametrize("variant", ["current", "inclusive", "legacy"])
def test_stage_counts(raw, variant):
    model = OrderModel(raw, LEGACY_POLICY) if variant == "legacy" else OrderModel(raw)
    fact = model.fact if variant == "current" else model.inclusive_fact
    got = _counts(fn.funnel(fact, ["order_date", "channel"], variant))
    for key, want in EXPECTED[variant].items():
        assert got[key] == want, (variant, key, got[key], want)


def test_current_rates(raw):
    got = _counts(fn.funnel(OrderModel(raw).fact, ["order_date", "channel"], "current"))
    assert round(got["apply_rate"], 4) == 0.7273
    assert got["auto_reject_rate"] == 0.625
    assert got["ship_rate"] == 0.25
    assert got["ship_rate_with_recovered"] == 0.375
    assert got["review_conversion"] == 0.5
    assert got["r_ship"] == 1


def test_review_states(raw):
    states = {r["order_id"]: r["review_state"] for r in OrderModel(raw).enriched.collect()}
    assert states[1] == "pre_blocked"
    assert states[2] == "not_applied"
    assert states[3] == "pre_cancelled"
    assert states[4] == "auto_reject"
    assert states[5] == "manual_reject"
    assert states[6] == "status_10"
    assert states[7] == "shipped"
    assert states[8] == "preship_reject"


def test_transfer_and_recovery_marks(raw):
    fact = {r["order_id"]: r for r in OrderModel(raw).fact.collect()}
    assert fact[10]["c_auto"] and not fact[10]["c_pre"]
    assert fact[11]["c_pre"]
    assert fact[9]["c_r_auto"] and fact[9]["c_r_pre"] and fact[9]["c_r_ship"]
    assert not any(fact[n]["is_own"] for n in (9, 10, 11))
