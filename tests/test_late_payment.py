"""Ranking of reject rules by late contracts, and the score of late payment, against plain brute-force versions."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from leaselens.operators.coverage import rank_rules
from leaselens.operators.scoring import INTERCEPT, late_probability, learn_weights
from leaselens.plans import repayment
from leaselens.plans.facts import OrderModel
from tests.builders import SKU, tables, ts


def _ranked(contracts):
    """Rank one rule at a time over all contracts that no earlier rule flags."""
    rules = {r for _, named in contracts for r in named or ()}
    left, out, flagged = list(contracts), [], 0
    while True:
        added = [(-sum(late for late, named in left if r in (named or ())), sum(not late for late, named in left if r in (named or ())), r) for r in rules]
        late, punctual, rule = min(added, default=(0, 0, ""))
        if not late:
            return out
        flagged -= late
        out.append((len(out) + 1, rule, sum(rule in (named or ()) for _, named in contracts), -late, punctual, flagged / sum(c[0] for c in contracts)))
        left = [c for c in left if rule not in (c[1] or ())]


@pytest.mark.parametrize("seed", range(3))
def test_rules_rank_by_what_they_add(spark, seed):
    """Many rules of similar strength, so that places depend on ties and on rules outside the strongest ones."""
    rng = random.Random(seed)
    names = [f"rule {i}" for i in range(30)] + ["规则", "RULE 1", "it's"]
    contracts = [(rng.random() < 0.4, rng.choice([None, [], rng.choices(names, k=rng.randint(1, 4))])) for _ in range(250)]
    found = rank_rules(spark.createDataFrame(contracts, "late boolean, rules array<string>")).orderBy("rank").collect()
    assert [tuple(r) for r in found] == _ranked(contracts)


def test_no_late_contract_ranks_no_rule(spark):
    schema = "late boolean, rules array<string>"
    assert rank_rules(spark.createDataFrame([(False, ["a"]), (True, None)], schema)).count() == 0
    assert rank_rules(spark.createDataFrame([], schema)).count() == 0


def _least_loss(rows, penalty):
    """Newton's method on the penalised mean log loss; returns the weights by attribute value and the intercept."""
    values = sorted({(i, v) for *known, _ in rows for i, v in enumerate(known)}, key=str)
    x = np.array([[1.0] + [float(row[i] == v) for i, v in values] for row in rows])
    y = np.array([float(row[-1]) for row in rows])
    ridge = np.diag([0.0] + [2 * penalty] * len(values))
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        gradient = x.T @ (p - y) / len(y) + ridge @ w
        w -= np.linalg.solve((x.T * (p * (1 - p))) @ x / len(y) + ridge, gradient)
    return dict(zip(values, w[1:], strict=True)), w[0]


def test_weights_have_least_loss(spark):
    rng = random.Random(5)
    rows = []
    for _ in range(400):
        a, b = rng.choice([None, "", "null", "x", "X"]), rng.choice(["p", "q", None])
        rows.append((a, b, "same", rng.random() < 0.2 + 0.3 * (a == "x") + 0.2 * (b is None)))
    attributes = ["a", "b", "c"]
    weights = learn_weights(spark.createDataFrame(rows, "a string, b string, c string, late boolean"), attributes)
    expected, intercept = _least_loss(rows, 0.005)
    found = {(r.attribute, r.value): r.weight for r in weights.collect()}
    assert found.pop((INTERCEPT, None)) == pytest.approx(intercept, abs=1e-6)
    assert found == {(attributes[i], v): pytest.approx(w, abs=1e-6) for (i, v), w in expected.items()}
    new = spark.createDataFrame([(1, "x", None, "same"), (2, "unseen", "q", None)], "id int, a string, b string, c string")
    scores = {r.id: r.probability for r in late_probability(new, attributes, weights).collect()}
    odds = {1: intercept + expected[0, "x"] + expected[1, None] + expected[2, "same"], 2: intercept + expected[1, "q"]}
    assert scores == {n: pytest.approx(1 / (1 + math.exp(-o)), abs=1e-6) for n, o in odds.items()}


def test_one_outcome_teaches_nothing(spark):
    for rows in ([("x", True)], []):
        weights = learn_weights(spark.createDataFrame(rows, "a string, late boolean"), ["a"])
        assert weights.count() == 0
        assert late_probability(spark.createDataFrame([("x",)], "a string"), ["a"], weights).first().probability is None


def test_outcomes_and_attributes_of_orders(spark):
    """Worked out by hand: order 1 pays its second instalment 31 days late, order 2 only its fourth, still unpaid when order 3 is placed."""
    at = {1: "2025-03-01 10:00", 2: "2025-03-02 10:00", 3: "2025-07-01 10:00", 4: "2025-07-02 10:00"}
    instalment = lambda seq, order, sort, due, paid: dict(seq=seq, order_id=order, sort=sort, status=3, refund_date=ts(due), reality_refund_date=paid and ts(paid))
    raw = tables(
        spark,
        rental_orders=[dict(id=n, order_number=f"N{n}", create_time=ts(t), update_time=ts(t), status=13 if n == 4 else 4, user_id=7, user_mobile="m", merchant_id=1,
                            merchant_name="店", channel="京东", order_type="JD_ORDER") for n, t in at.items()],
        renters=[dict(id=7, true_name="甲", id_card_num="110101199001010011", mobile="m", register_time=ts(at[1]))],
        order_lines=[dict(seq=n, order_id=n, product_id=1, sku_id=1, sku_attributes=SKU, product_name="99新 iPhone 15") for n in at],
        order_risk=[dict(order_id=1, update_time=ts(at[1]), decision_result='{"rejected":[" A ","a","A",""," ",null]}', risk='{"is_vip":"1"}')],
        instalments=[instalment(1, 1, 1, "2025-03-01", "2025-03-01"), instalment(2, 1, 2, "2025-04-01", "2025-05-02"),
                     instalment(3, 2, 1, "2025-03-02", "2025-04-01"), instalment(4, 2, 4, "2025-06-02", None)])
    m = OrderModel(raw)
    rows = {r.order_id: r for r in repayment.scored_orders(m).collect()}
    assert {n: (r.late, r.owes_rent) for n, r in rows.items()} == {1: (True, "false"), 2: (False, "false"), 3: (None, "true")}
    assert (rows[1].gender, rows[1].age_decade, rows[1].storage, rows[1].is_vip, rows[2].is_vip) == ("男", "3", "256G", "1", None)
    contracts = {r.order_id: (r.late, r.rules) for r in repayment.flagged_contracts(m).collect()}
    assert contracts == {1: (True, ["A", "a", "A"]), 2: (True, None)}
