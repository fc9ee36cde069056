"""Hand-worked cases and edge cases of individual operators, on frames built here."""

from __future__ import annotations

import datetime as dt
import math
import random
import re

from pyspark.sql import functions as F

from leaselens.functions import identity
from leaselens.functions.json import is_valid_json
from leaselens.functions.numbers import growth, percent_text
from leaselens.functions.text import text_after_marker
from leaselens.operators import drift, periods, retrieval, sessions
from leaselens.operators import repayment as rp
from leaselens.operators.asof import asof_latest_before
from leaselens.operators.orders import channel_attribution, dedup_person_day
from leaselens.plans.facts import OrderModel
from leaselens.plans.queries import review_cohort
from tests.builders import SKU, frame, money, tables, ts


def test_person_day_prefers_unranked_status(spark):
    rows = [(1, 13), (2, 8), (3, 5)]
    df = spark.createDataFrame(
        [(i, s, "甲", "138", "id1", ts("2025-06-10 10:00:00")) for i, s in rows],
        "id long, status int, true_name string, user_mobile string, id_card_num string, create_time timestamp_ntz")
    assert [r["status"] for r in dedup_person_day(df).collect()] == [5]


def test_person_day_ranked_priority_and_id_tie(spark):
    rows = [(1, 13), (2, 10), (3, 12), (4, 12)]
    df = spark.createDataFrame(
        [(i, s, "甲", None, "id1", ts("2025-06-10 10:00:00")) for i, s in rows],
        "id long, status int, true_name string, user_mobile string, id_card_num string, create_time timestamp_ntz")
    assert [r["id"] for r in dedup_person_day(df).collect()] == [4]


def test_channel_rule_four_concatenates_source_and_type(spark):
    df = spark.createDataFrame([("s", None, 0, 48, "JD_ORDER"), ("s", None, 0, 48, None), (None, None, 1, 2, None)],
                               "s string, a string, m int, t int, o string")
    out = df.select(channel_attribution(F.col("s"), F.col("a"), F.col("m"), F.col("t"), F.col("o")).alias("c"))
    assert [r["c"] for r in out.collect()] == ["sJD_ORDER", "s", "芝麻租物"]


def test_asof_picks_latest_strictly_earlier_exam(spark):
    orders = spark.createDataFrame([(1, "p", ts("2025-06-10 12:00:00")), (2, "p", ts("2025-06-12 08:00:00")),
                                    (3, "q", ts("2025-06-10 12:00:00")), (4, None, ts("2025-06-10 12:00:00"))],
                                   "order_id long, person string, at timestamp_ntz")
    exams = spark.createDataFrame([
        (10, "p", ts("2025-06-10 10:00:00"), "1"), (11, "p", ts("2025-06-10 11:00:00"), "0"),
        (12, "p", ts("2025-06-10 12:00:00"), "1"), (13, "p", ts("2025-06-10 11:00:00"), "1"),
        (14, "q", ts("2025-06-10 12:00:00"), "1")], "seq long, id_card string, time timestamp_ntz, status string")
    out = {r["order_id"]: r["match"] for r in
           asof_latest_before(orders, exams, "person", "at", "id_card", "time", "seq", ["status"], "order_id").collect()}
    # equal times go to the greater seq; an exam at the decision time itself is not before it
    assert out[1]["seq"] == 13
    # a later day carries the latest exam of earlier days
    assert out[2]["seq"] == 12
    assert out[3] is None and out[4] is None


def test_date_spine_pads_sixteen_days(spark):
    daily = spark.createDataFrame([("c", dt.date(2025, 6, 10), 3), ("c", dt.date(2025, 6, 12), 1)],
                                  "channel string, order_date date, orders long")
    rows = periods.date_spine(daily, "channel", dt.date(2025, 6, 13)).orderBy("order_date").collect()
    assert len(rows) == 16
    assert rows[0]["order_date"] == dt.date(2025, 5, 29) and rows[-1]["order_date"] == dt.date(2025, 6, 13)
    assert sum(r["orders"] for r in rows) == 4


def test_complete_weeks_keep_only_full_weeks(spark):
    days = [(dt.date(2025, 6, 4) + dt.timedelta(days=i), 1) for i in range(14)]
    daily = spark.createDataFrame(days, "order_date date, orders long")
    rows = periods.complete_weeks(daily, ["orders"]).collect()
    assert [(r["week_label"], r["orders"]) for r in rows] == [("20250609-20250615", 7)]


def test_week_end_keys(spark):
    df = spark.createDataFrame([(dt.date(2025, 6, 11),)], "d date")
    got = df.select(*[periods.week_end(F.col("d"), k).alias(str(k)) for k in (1, 5, 6, 7, "Saturday")]).first()
    assert got["1"] == dt.date(2025, 6, 16) and got["5"] == dt.date(2025, 6, 13)
    assert got["6"] == got["7"] == dt.date(2025, 6, 15) and got["Saturday"] == dt.date(2025, 6, 14)


def test_growth_signed_infinities(spark):
    df = spark.createDataFrame([(5, 0), (0, 0), (5, 4), (1, None)], "c long, p long")
    got = [r["g"] for r in df.select(growth(F.col("c"), F.col("p")).alias("g")).collect()]
    assert got[0] == math.inf and got[1] == -math.inf and got[2] == 0.25 and got[3] is None


def test_psi_hand_worked(spark):
    expected = spark.createDataFrame([("f", "a"), ("f", "b")], "feature string, bucket string")
    actual = spark.createDataFrame([("f", "a"), ("f", "b"), ("f", "b"), ("f", "c")], "feature string, bucket string")
    assert round(drift.psi(expected, actual).first()["psi"], 6) == 0.173287
    assert drift.psi(actual, actual).first()["psi"] == 0.0


def test_instalment_paid_late_same_day_and_overpaid(spark):
    rows = [dict(seq=1, order_id=1, sort=1, status=3, refund_date=ts("2025-06-01 00:00:00"),
                 reality_refund_date=ts("2025-06-01 09:00:00"), money=money(100), real_pay_money=money(100)),
            dict(seq=2, order_id=1, sort=2, status=3, refund_date=ts("2025-07-01 00:00:00"),
                 reality_refund_date=ts("2025-06-30 09:00:00"), money=money(100), real_pay_money=money(120)),
            dict(seq=3, order_id=1, sort=2, status=1, refund_date=ts("2025-06-30 00:00:00"))]
    sched = rp.instalment_dedup(frame(spark, "instalments", rows))
    late = {r["sort"]: r["days_late"] for r in rp.overdue_days(sched).collect()}
    state = {r["sort"]: (r["state"], r["discount"]) for r in rp.instalment_status(sched).collect()}
    assert late == {1: 0, 2: 0}
    assert state[1][0] == "已逾期,已还清"
    assert state[2] == ("未逾期,部分还款", money(-20))


def test_age_on_leap_birthday(spark):
    df = spark.createDataFrame([("110101200002291234", ts("2025-02-28 10:00:00")),
                                ("110101200002291234", ts("2025-03-01 10:00:00")),
                                ("11010120000230123X", ts("2025-03-01 10:00:00")),
                                ("110101000229123", ts("2025-03-01 10:00:00")), (None, ts("2025-03-01 10:00:00"))],
                               "c string, t timestamp_ntz")
    got = df.select(identity.age_at(F.col("c"), F.col("t")).alias("a"), identity.gender(F.col("c")).alias("g")).collect()
    assert [r["a"] for r in got] == [24, 25, None, None, None]
    assert [r["g"] for r in got] == ["男", "男", "男", "女", None]


def test_percent_text(spark):
    df = spark.createDataFrame([(1, 32), (0, 0), (1, 0), (2, 3)], "n long, d long")
    got = [r["p"] for r in df.select(percent_text(F.col("n"), F.col("d")).alias("p")).collect()]
    assert got == ["3.12%", "nan%", "inf%", "66.67%"]


def test_marker_text_stops_at_dollar_or_next_marker(spark):
    df = spark.createDataFrame([("客户申请取消：　换机 $后面",), ("无",), ("客户申请取消：a客户申请取消：b",),
                                ("客户申请取消：$",), (None,)], "t string")
    got = [r["r"] for r in df.select(text_after_marker(F.col("t"), "客户申请取消：").alias("r")).collect()]
    assert got == ["换机", None, "a", "", None]


def test_rrf_scores(spark):
    merged = spark.createDataFrame([(1, 10, 1, 2), (1, 11, 1, None)],
                                   "query_id long, doc_id long, bm25_rank int, vector_rank int")
    got = {r["doc_id"]: round(r["rrf_score"], 6) for r in retrieval.rrf(merged).collect()}
    assert got == {10: 0.032522, 11: 0.016393}


def test_sessions_split_after_more_than_an_hour(spark):
    ev = spark.createDataFrame([(1, ts("2024-01-01 00:00:00"), "a"), (1, ts("2024-01-01 01:00:00"), "b"),
                                (1, ts("2024-01-01 02:00:01"), "a"), (1, ts("2024-01-01 02:00:01"), "a"),
                                (None, ts("2024-01-01 02:00:01"), "a"), (2, None, "a")],
                               "user_id long, ts timestamp_ntz, event_type string")
    got = sorted((r["session_start"], r["events"], r["event_types"]) for r in sessions.sessionize(ev).collect())
    assert [(g[1], g[2]) for g in got] == [(2, ["a", "b"]), (2, ["a"])]


def test_cosine_topk_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    vecs = [(i, [rnd.uniform(-1, 1) for _ in range(8)]) for i in range(60)]
    vecs.append((60, [0.0] * 8))
    vecs.append((61, None))
    df = spark.createDataFrame(vecs, "id long, vec array<float>")
    got = retrieval.cosine_topk(df, df, k=5, exclude_self=True, block_rows=16).collect()

    import numpy as np
    arr = {i: np.array(v, dtype=np.float32).astype(np.float64) for i, v in vecs if v is not None and any(v)}
    want = {}
    for i, u in arr.items():
        scores = sorted(((-round(float(u @ v / np.linalg.norm(u) / np.linalg.norm(v)), 9), j)
                         for j, v in arr.items() if j != i))
        want[i] = [j for _, j in scores[:5]]
    have = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        have.setdefault(r["query_id"], []).append(r["cand_id"])
    assert have == want


def test_cosine_topk_meets_every_block(spark):
    """No pair of blocks is lost when many tasks share them."""
    import numpy as np

    rng = np.random.default_rng(3)
    vecs = rng.normal(size=(90, 4)).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id long, vec array<float>")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        got = retrieval.cosine_topk(df, df, k=3, exclude_self=True, block_rows=10).collect()
    finally:
        spark.conf.set(coalesce, "true")
    unit = vecs.astype(np.float64) / np.linalg.norm(vecs.astype(np.float64), axis=1)[:, None]
    sims = np.round(unit @ unit.T, 9)
    np.fill_diagonal(sims, -2)
    want = {(i, r + 1): int(j) for i in range(90) for r, j in enumerate(np.argsort(-sims[i], kind="stable")[:3])}
    assert {(r["query_id"], r["rank"]): r["cand_id"] for r in got} == want


def test_large_blocks_are_compared_in_slices(monkeypatch):
    """Few vectors are in double precision at a time, and equal ones in different slices are still ranked by id."""
    import numpy as np
    import pyarrow as pa

    rng = np.random.default_rng(5)
    vecs = rng.normal(size=(10_000, 4)).astype(np.float32)
    vecs[9_000:] = vecs[:1_000]
    ids, norms = rng.permutation(10_000), np.linalg.norm(vecs.astype(np.float64), axis=1)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(vecs.ravel()), 4).cast(pa.list_(pa.float32()))
    block = pa.table({"c_id": ids, "c_vec": lists, "c_norm": norms})
    queries = block.slice(0, 300).rename_columns(["id", "vec", "norm"])
    sizes, unit_vectors = [], retrieval._unit_vectors
    monkeypatch.setattr(retrieval, "_unit_vectors", lambda v, n: sizes.append(len(n)) or unit_vectors(v, n))
    out = pa.schema([("query_id", pa.int64()), ("cand_id", pa.int64()), ("cosine", pa.float64()), ("key", pa.float64())])
    got = retrieval._block_topk(5, True, out)(queries, block)
    assert max(sizes) <= 4096

    unit = vecs.astype(np.float64) / norms[:, None]
    want = []
    for i in range(300):
        keys = np.round(unit @ unit[i], 9)
        keys[i] = -2
        want += [(ids[i], ids[j]) for j in np.lexsort((ids, -keys))[:5]]
    assert list(zip(got["query_id"].to_pylist(), got["cand_id"].to_pylist(), strict=True)) == want


def test_encoder_gets_few_texts_at_a_time(spark):
    import pandas as pd

    def encode(texts):
        return pd.Series([[float(len(texts)), float(len(t or ""))] for t in texts])

    rows = spark.range(1000).coalesce(1).selectExpr("id", "if(id = 7, null, repeat('a', cast(id % 5 as int))) as text")
    got = {r["id"]: r["vec"] for r in retrieval.embed(rows, "text", encode).collect()}
    assert max(v[0] for v in got.values()) <= 256
    assert {i: v[1] for i, v in got.items()} == {i: 0.0 if i == 7 else float(i % 5) for i in range(1000)}


def test_filtered_vectors_are_encoded_once(spark):
    import pandas as pd

    encoded = spark.sparkContext.accumulator(0)

    def encode(texts):
        encoded.add(len(texts))
        return pd.Series([[float(len(t)), 1.0] for t in texts])

    rows = spark.range(100).selectExpr("id", "repeat('a', cast(id as int)) as text")
    vectors = retrieval.embed(rows, "text", encode).select("id", "vec")
    found = retrieval.cosine_topk(vectors, spark.createDataFrame([(1, [1.0, 0.0])], "id long, vec array<float>"), k=1)
    assert found.count() == 100
    assert encoded.value == 100


def test_fusion_encodes_each_text_once(spark, tmp_path):
    import pandas as pd

    from leaselens.plans.text import rrf_fusion

    encoded = spark.sparkContext.accumulator(0)

    def encode(texts):
        encoded.add(len(texts))
        return pd.Series([[float("tree" in t), float("fox" in t), 1.0] for t in texts])

    docs = [(10, "red fox"), (11, "blue fox"), (12, "green tree"), (13, "blue sky"), (14, "sky")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "red fox")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = [(r["doc_id"], r["bm25_rank"], r["vector_rank"], round(r["rrf_score"], 9))
           for r in sorted(rrf_fusion(spark, str(tmp_path), encoder=encode).collect(), key=lambda r: r["rrf_rank"])]
    assert got == [(10, 1, 1, round(2 / 61, 9)), (11, 2, 2, round(2 / 62, 9)), (13, None, 3, round(1 / 63, 9)),
                   (14, None, 4, round(1 / 64, 9)), (12, None, 5, round(1 / 65, 9))]
    assert encoded.value == 6


def test_hybrid_search_holds_few_long_texts_at_a_time(spark, tmp_path):
    """However many long texts a task has, its encoder gets a few megabytes of them at once."""
    import pandas as pd

    from leaselens.plans.text import hybrid_candidates

    texts, too_large = spark.sparkContext.accumulator(0), spark.sparkContext.accumulator(0)

    def encode(batch):
        texts.add(len(batch))
        too_large.add(int(batch.str.len().sum() > 5_000_000))
        return pd.Series([[float(len(t)), 1.0] for t in batch])

    spark.range(0, 120, 1, 1).selectExpr("id as doc_id", "concat('fox ', repeat('a', 100000 + cast(id as int))) as text").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, "fox")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    settings = dict(spark.conf.getAll)
    found = hybrid_candidates(spark, str(tmp_path), k=3, encoder=encode).collect()
    assert sorted(r["doc_id"] for r in found if r["bm25_rank"]) == [0, 1, 2]
    assert sum(r["vector_rank"] is not None for r in found) == 3
    assert (texts.value, too_large.value) == (121, 0)
    assert dict(spark.conf.getAll) == settings


def test_left_join_non_null_equals_plain_left_join(spark):
    from leaselens.operators.joins import left_join_non_null

    left = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, None), (4, None), (5, "z")],
                                 "order_id long, trace_id string")
    first = spark.createDataFrame([("a", "x1"), ("b", "x2")], "trace_id string, s1 string")
    second = spark.createDataFrame([("b", "y2"), ("z", None)], "trace_id string, s2 string")
    got = left_join_non_null(left, [first, second], "trace_id")
    want = left.join(first, "trace_id", "left").join(second, "trace_id", "left")
    assert got.columns == ["order_id", "trace_id", "s1", "s2"]
    assert sorted(got.collect()) == sorted(want.select(*got.columns).collect())


def test_asof_matches_brute_force_at_every_bucket_size(spark):
    rng = random.Random(7)
    start = dt.datetime(2025, 1, 1)
    keys = ["a", "b", "c", None]
    exams = [(rng.choice(keys), start + dt.timedelta(minutes=rng.randrange(0, 4000)), seq, f"d{seq}")
             for seq in range(300)]
    exams += [("a", exams[0][1], 1000, "tie")]  # same key and time as another exam: greater seq wins
    probes = [(i, rng.choice(keys), start + dt.timedelta(minutes=rng.randrange(0, 4000)) if i % 9 else None)
              for i in range(120)]
    left = spark.createDataFrame(probes, "order_id long, card string, t timestamp")
    right = spark.createDataFrame(exams, "card string, time timestamp, seq long, data string")

    def brute(key, t):
        if key is None or t is None:
            return None
        found = [e for e in exams if e[0] == key and e[1] < t]
        return max(found, key=lambda e: (e[1], e[2]))[2] if found else None

    want = {i: brute(k, t) for i, k, t in probes}
    for unit in ("minute", "hour", "day"):
        got = asof_latest_before(left, right, "card", "t", "card", "time", "seq", ["data"], "order_id", unit)
        seen = {r["order_id"]: (r["match"]["seq"] if r["match"] else None) for r in got.collect()}
        assert seen == want, unit


def test_psi_of_a_null_feature(spark):
    from leaselens.operators.drift import psi

    sample = lambda *counts: spark.createDataFrame([(None, b) for b, n in zip("xy", counts) for _ in range(n)] + [("f", "x")], "feature string, bucket string")
    got = {r.feature: r.psi for r in psi(sample(1, 3), sample(3, 1)).collect()}
    assert got["f"] == 0
    assert abs(got[None] - 2 * 0.5 * 1.0986122887) < 1e-9


def test_sessions_with_a_ten_minute_gap(spark):
    from leaselens.operators.sessions import sessionize

    at = lambda minute: dt.datetime(2025, 3, 3, 10, minute)
    events = spark.createDataFrame([(1, at(m), "view") for m in (0, 9, 19, 30, 55)], "user_id long, ts timestamp, event_type string")
    got = sorted((r.session_start, r.events) for r in sessionize(events, 600).collect())
    assert got == [(at(0), 3), (at(30), 1), (at(55), 1)]


def test_valid_json_is_one_value_and_nothing_else(spark):
    valid = ['{"status":"1"}', '{"status":"1","status":"2"}', ' [1, {"a": null}] ', "null", "7"]
    invalid = ['{"status":"1"} tail', '{"a":1},{"b":2}', '{"a":1}]', '{"a":1', "{'a':1}", '{"a":NaN}', "", " ", None]
    rows = spark.createDataFrame([(t, t in valid) for t in valid + invalid], "text string, valid boolean")
    assert [r["text"] for r in rows.filter(is_valid_json(F.col("text")) != F.col("valid")).collect()] == []


def test_asof_shuffles_by_key_alone_only_after_aggregation(spark, capsys, tmp_path):
    frame_path = str(tmp_path / "exams")
    spark.createDataFrame([("a", ts("2025-01-01 10:00:00"), 1, "d")], "card string, time timestamp, seq long, data string").write.parquet(frame_path)
    left = spark.createDataFrame([(1, "a", ts("2025-01-01 11:00:00"))], "order_id long, card string, t timestamp")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        asof_latest_before(left, spark.read.parquet(frame_path), "card", "t", "card", "time", "seq", ["data"], "order_id").explain()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    plan = capsys.readouterr().out
    by_key = re.split(r"Exchange hashpartitioning\(_k#\d+, \d+\)", plan)[1:]
    assert by_key and "hashpartitioning(_k" in plan
    for below in by_key:
        assert "Aggregate" in below and below.index("Aggregate") < below.index("Scan")


def test_review_cohort_judges_orders_that_deduplication_drops(spark):
    """A person's first order was rejected automatically; a later one of the same day is kept by deduplication."""
    order = {"user_mobile": "138", "merchant_id": 101, "merchant_name": "自营", "order_type": "JD_ORDER", "activity_type": 1}
    people = {7: "110101199001010011", 8: "110101199001010038"}
    orders = [dict(order, id=i, user_id=u, status=s, create_time=ts(t), update_time=ts(t)) for i, u, s, t in [
        (1, 7, 10, "2025-06-10 09:00:00"), (2, 7, 2, "2025-06-10 12:00:00"), (3, 8, 2, "2025-06-10 09:00:00")]]
    risk = [{"order_id": i, "decision_result": f'{{"traceid":"t{i}"}}', "risk": '{"is_vip":"0","status":"0"}',
             "update_time": ts("2025-06-10 09:00:00")} for i in (1, 2, 3)]
    verdicts = [{"seq": i, "trace_id": f"t{i}", "time": ts("2025-06-10 09:00:00"), "data": f'{{"status":"{int(i == 1)}"}}'} for i in (1, 2, 3)]
    t = tables(spark, rental_orders=orders, order_risk=risk, auto_verdicts=verdicts,
               renters=[{"id": i, "true_name": "甲", "id_card_num": c, "mobile": "138"} for i, c in people.items()],
               order_lines=[{"seq": i, "order_id": i, "sku_attributes": SKU, "product_name": "x"} for i in (1, 2, 3)])
    model = OrderModel(t)
    assert sorted(r["id"] for r in model.kept.collect()) == [2, 3]
    assert sorted((r["grouping"], r["orders"]) for r in review_cohort(model).collect()) == [("day", 1), ("merchant", 1)]


def _plan(spark, capsys, make, mode: str) -> str:
    """The plan of a frame without broadcast joins, as Spark makes it for large inputs."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        make().explain(mode=mode)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    return capsys.readouterr().out


def test_asof_reads_and_shuffles_the_right_rows_once(spark, capsys, tmp_path):
    path = str(tmp_path / "exams")
    spark.createDataFrame([("a", ts("2025-01-01 10:00:00"), 1, "d")], "card string, time timestamp_ntz, seq long, data string").write.parquet(path)
    left = spark.createDataFrame([(1, "a", ts("2025-01-01 11:00:00"))], "order_id long, card string, t timestamp_ntz")
    plan = _plan(spark, capsys, lambda: asof_latest_before(
        left, spark.read.parquet(path), "card", "t", "card", "time", "seq", ["data"], "order_id"), "simple")
    assert plan.count("FileScan parquet") == 1
    assert "ReusedExchange" in plan


def test_asof_of_repeated_ids_and_incomplete_rows(spark):
    at = lambda day, hour: dt.datetime(2025, 1, day, hour)
    left = spark.createDataFrame([(1, "a", at(3, 9)), (1, "a", at(5, 9)), (2, "a", at(1, 9)), (None, "a", at(5, 9)), (3, None, at(5, 9)), (4, "a", None)],
                                 "order_id long, card string, t timestamp_ntz")
    right = spark.createDataFrame([("a", at(3, 8), 1, None), ("a", at(3, 9), 2, "x"), ("a", None, 3, "y"), (None, at(3, 8), 4, "z")],
                                  "card string, time timestamp_ntz, seq long, data string")
    found = asof_latest_before(left, right, "card", "t", "card", "time", "seq", ["data"], "order_id").collect()
    got = sorted(((r.order_id or 0, r.match and r.match.seq, r.match and r.match.data) for r in found), key=str)
    # Every row of a repeated id gets the matches of all rows of that id.
    assert got == [(0, None, None), (1, 1, None), (1, 1, None), (1, 2, "x"), (1, 2, "x"), (2, None, None), (3, None, None), (4, None, None)]


def test_scoped_orders_are_shuffled_only_for_versions_renters_and_person_days(spark, capsys):
    """Lines and notes meet the orders where their versions were compared; both sides of the renter join move, too."""
    plan = _plan(spark, capsys, lambda: OrderModel(tables(spark)).kept.select("id"), "simple")
    keys = re.findall(r"Exchange hashpartitioning\((\w+)#", plan)
    assert sorted(keys) == ["id", "order_id", "order_id", "true_name", "user_id", "user_id"]


def test_latest_orders_are_shuffled_with_their_channel_not_with_its_inputs(spark, capsys):
    plan = _plan(spark, capsys, lambda: OrderModel(tables(spark)).latest.select("id", "channel"), "formatted")
    moved = re.search(r"\) Exchange\nInput \[\d+\]: (.*)", plan)[1]
    assert "channel#" in moved and "activity_name#" not in moved and "order_type#" not in moved


def test_scope_keeps_rows_of_odd_orders_as_they_are(spark):
    """Repeated renters repeat their orders; orders without mobile, line attributes or a known renter are left out."""
    order = {"user_mobile": "138", "merchant_id": 101, "merchant_name": "自营", "status": 2, "user_id": 7, "order_type": "JD_ORDER"}
    changes = [{}, {"user_mobile": None}, {"user_id": 9}, {"user_id": None}, {"status": None}, {"activity_type": 4}, {}, {}, {}]
    orders = [dict(order, id=i, create_time=ts("2025-06-10 09:00:00"), update_time=ts("2025-06-10 09:00:00")) | c for i, c in enumerate(changes, 1)]
    lines = [{"seq": i, "order_id": i, "sku_attributes": None if i == 7 else SKU} for i in range(1, 9)]
    notes = [{"seq": 1, "order_id": 8, "describes": "刷单"}, {"seq": 2, "order_id": 1, "describes": None}]
    renters = [{"id": i, "true_name": "甲", "id_card_num": c} for i, c in ((7, "c"), (7, "d"), (7, None), (8, "c"))]
    scoped = OrderModel(tables(spark, rental_orders=orders, order_lines=lines, order_notes=notes, renters=renters)).scoped
    assert sorted((r.id, r.id_card_num, r.channel, r.note_count) for r in scoped.collect()) == [(1, "c", "京东渠道", 1), (1, "d", "京东渠道", 1)]


def test_cosines_closer_than_single_precision_are_ranked(spark):
    """Single precision takes all these cosines for 1; they differ from the eighth decimal on."""
    candidates = [(i, [1.0, 1e-4 * (60 - i) ** 0.5]) for i in range(60)]
    found = retrieval.cosine_topk(spark.createDataFrame([(100, [1.0, 0.0])], "id long, vec array<float>"),
                                  spark.createDataFrame(candidates, "id long, vec array<float>"), k=5).collect()
    assert [r.cand_id for r in sorted(found, key=lambda r: r["rank"])] == [59, 58, 57, 56, 55]


def test_cosine_search_of_odd_vectors(spark):
    """Vectors without a cosine find nothing and are not found; repeated ids are left out of their own results."""
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [0.0, 0.0]), (6, None), (7, [None, 1.0]),
            (8, [1.0]), (9, []), (10, [3e38, 3e38]), (11, [-1.0, 0.0])]
    df = spark.createDataFrame(rows, "id long, vec array<float>")
    found = retrieval.cosine_topk(df, df, k=3, exclude_self=True).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r["rank"])):
        got.setdefault(r.query_id, []).append((r.cand_id, round(r.cosine, 3)))
    assert got == {1: [(2, 0.707), (2, 0.707), (10, 0.707)], 2: [(10, 1.0), (1, 0.707), (1, 0.707)],
                   10: [(2, 1.0), (1, 0.707), (1, 0.707)], 11: [(2, -0.707), (10, -0.707), (1, -1.0)]}


def test_only_near_pairs_are_computed_in_double_precision(monkeypatch):
    import numpy as np
    import pyarrow as pa

    vecs = np.random.default_rng(6).normal(size=(6_000, 16)).astype(np.float32)
    vecs[5_000:] = vecs[0]  # many copies of one vector
    lists = pa.FixedSizeListArray.from_arrays(pa.array(vecs.ravel()), 16).cast(pa.list_(pa.float32()))
    norms = np.linalg.norm(vecs.astype(np.float64), axis=1)
    block = pa.table({"c_id": np.arange(6_000), "c_vec": lists, "c_norm": norms})
    sizes, einsum = [], np.einsum
    monkeypatch.setattr(np, "einsum", lambda how, a, b, **more: sizes.append(len(a)) or einsum(how, a, b, **more))
    out = pa.schema([("query_id", pa.int64()), ("cand_id", pa.int64()), ("cosine", pa.float64()), ("key", pa.float64())])
    got = retrieval._block_topk(5, True, out)(block.slice(0, 200).rename_columns(["id", "vec", "norm"]), block)
    assert max(sizes) <= 2048 and 0 < sum(sizes) < 200 * 6_000 / 20
    unit = vecs.astype(np.float64) / norms[:, None]
    sims = np.round(unit[:200] @ unit.T, 9)
    np.fill_diagonal(sims, -2)
    assert got["cand_id"].to_pylist() == [int(j) for row in sims for j in np.lexsort((np.arange(6_000), -row))[:5]]
