"""Cart replay against a plain-Python walk of the rules (brute force)."""

import datetime as dt
from decimal import Decimal as D

import cart_model
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplake.operators import carts
from shoplake.plans import carts as plans
from shoplake.sources.tables import SCHEMAS, read_table

AS_OF = dt.datetime(2024, 4, 1)


def _spark_results(events_df, as_of, busy=carts.BUSY):
    folded = carts.replay(events_df, as_of, busy=busy).persist()
    got = {r.user_id: ([i.asDict() for i in r["items"]], r.updatedAt)
           for r in carts.carts_at(folded, as_of).collect()}
    exp = sorted(tuple(r) for r in carts.expired_carts(folded, as_of).collect())
    ref = {(r.action, r.reason): r.refused for r in carts.command_rejections(folded).collect()}
    return got, exp, ref


def _check(spark, events_df, as_of, busy=carts.BUSY):
    rows = [r.asDict() for r in events_df.collect()]
    m_carts, m_exp, m_ref, _, _ = cart_model.replay(rows, as_of)
    got, exp, ref = _spark_results(events_df, as_of, busy)
    assert got == m_carts
    assert exp == sorted(m_exp)
    assert ref == m_ref
    _, _, _, m_emit, m_max = cart_model.replay(rows, None)
    all_folded = carts.segments(carts.distinct_events(events_df))
    emitted = {r.user_id: ([i.asDict() for i in r["items"]], r.updatedAt) for r in
               carts.last_emitted(all_folded, F.lit(m_max).cast("timestamp_ntz")).collect()}
    assert emitted == m_emit


def test_replay_matches_model_on_table(spark, small_dir):
    _check(spark, read_table(spark, small_dir, "cart_events"), AS_OF)


def test_replay_matches_model_on_odd_table(spark, data_root):
    _check(spark, read_table(spark, f"{data_root}/odd", "cart_events"), AS_OF)


def test_hand_worked_cart(spark):
    def h(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)

    ev = [
        (1, h(0), 1, "add", "X", "Kettle", D("10.00"), None, 2),
        (2, h(1), 1, "add", "X", "Kettle", D("99.00"), None, 1),
        (3, h(2), 1, "add", "Y", "Cup", D("5.00"), None, None),
        (4, h(3), 1, "add", "Z", "Pan", D("0.00"), None, 1),
        (5, h(4), 1, "update", "Y", None, None, None, 0),
        (6, h(20), 1, "remove", "Z", None, None, None, None),
        (7, h(29), 1, "add", "Y", "Cup", D("5.00"), None, 2),
    ]
    df = spark.createDataFrame(ev, SCHEMAS["cart_events"])
    got, exp, ref = _spark_results(df, h(30))
    items, updated = got[1]
    assert [(i["asin"], i["quantity"]) for i in items] == [("Y", 2)] and updated == h(29)
    assert exp == [(1, h(28), 1, 3, D("30.00"))]
    assert ref == {("add", "invalid_item"): 1, ("remove", "not_in_cart"): 1}
    _check(spark, df, h(30))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_funnel_matches_model(spark, data_root, name):
    folder = f"{data_root}/{name}"
    events, checkouts = ([r.asDict() for r in read_table(spark, folder, t).collect()] for t in ("cart_events", "cart_checkouts"))
    want = {day: (*n, 1 - n[2] / n[1] if n[1] else None) for day, n in cart_model.funnel(events, checkouts).items()}
    assert any(n[2] for n in want.values())
    assert {r.day: tuple(r)[1:] for r in plans.cart_funnel_daily(spark, folder).collect()} == want


def test_totals_have_every_user(spark, small_dir):
    events = [r.asDict() for r in read_table(spark, small_dir, "cart_events").collect()]
    held = {user: items for user, (items, _) in cart_model.replay(events, AS_OF)[0].items()}
    want = {e["user_id"]: (sum(i["quantity"] for i in held.get(e["user_id"], [])),
                           sum((i["quantity"] * i["price"] for i in held.get(e["user_id"], [])), D(0))) for e in events}
    assert {r.user_id: (r.total_items, r.total_price) for r in plans.cart_totals(spark, small_dir).collect()} == want


def test_totals_replay_only_users_who_may_have_a_cart(spark, scratch, monkeypatch):
    def add(n, user, hours, action="add", quantity=2):
        return (n, AS_OF - dt.timedelta(hours=hours), user, action, "A", "Cup", D("5.00"), None, quantity)

    rows = [add(1, 1, 40), add(2, 1, 23), add(3, 2, 24), add(4, 3, 25), add(5, 3, 2, "get"), add(6, 4, 30), add(7, 4, 10, "update", 3),
            add(8, 5, 1), add(9, 5, 0), add(10, 6, 30), add(11, 6, -1), add(12, 7, 3), add(13, 7, 2, "clear")]
    rows += [rows[1], add(14, 8, 20), add(15, 8, 1, "update", 3)]
    spark.createDataFrame(rows, SCHEMAS["cart_events"]).write.parquet(f"{scratch}/cart_events.parquet")
    replayed, replay = [], carts.replay
    monkeypatch.setattr(carts, "replay", lambda events, *rest: (replayed.append(events), replay(events, *rest))[1])
    got = {r.user_id: (r.total_items, r.total_price) for r in plans.cart_totals(spark, scratch).collect()}
    assert got == {1: (4, D(20)), 2: (0, 0), 3: (0, 0), 4: (3, D(15)), 5: (2, D(10)), 6: (0, 0), 7: (0, 0), 8: (3, D(15))}
    assert {r.user_id for r in replayed[0].select("user_id").collect()} == {1, 4, 5, 7, 8}


def test_carts_at_a_time_replay_only_users_who_may_have_one(spark, small_dir, monkeypatch):
    events = [r.asDict() for r in read_table(spark, small_dir, "cart_events").collect()]
    last = max(e["ts"] for e in events if e["action"] == "add" and e["ts"] < AS_OF)
    replayed, replay = [], carts.replay
    monkeypatch.setattr(carts, "replay", lambda events, *rest: (replayed.append(events), replay(events, *rest))[1])
    for as_of in (last + dt.timedelta(minutes=1), last - dt.timedelta(days=20), last + dt.timedelta(days=400)):
        got = {r.user_id: ([i.asDict() for i in r["items"]], r.updatedAt) for r in plans.cart_replay(spark, small_dir, as_of).collect()}
        assert got == cart_model.replay(events, as_of)[0]
        users = {r.user_id for r in replayed.pop().select("user_id").distinct().collect()}
        assert users >= got.keys()
        assert users <= {e["user_id"] for e in events if as_of - dt.timedelta(hours=24) < e["ts"] < as_of}


def test_a_busy_user_is_spread_over_days(spark):
    # One user, 90 days, a command every two minutes, never silent and never cleared.
    rows = spark.range(65_000).selectExpr(
        "id event_id", "timestampadd(MINUTE, id * 2, timestamp_ntz'2024-01-01') ts", "1L user_id",
        "case when id % 50 = 7 then 'remove' when id % 3 = 1 then 'update' else 'add' end action", "concat('P', id % 7) asin",
        "'T' title", "cast(1 as decimal(10,2)) price", "cast(null as string) image", "cast(id % 5 + 1 as int) quantity").persist()
    judged = carts.replay(rows, AS_OF)
    want = cart_model.replay([r.asDict() for r in rows.collect()], AS_OF)[0][1]
    got = carts.carts_at(judged, AS_OF).first()
    assert ([i.asDict() for i in got["items"]], got.updatedAt) == want
    # Small tasks would be joined here, although they need not run together.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = carts.with_earlier(judged, ["user_id"], n=(F.max, F.col("event_id"))).groupBy(F.spark_partition_id()).agg(F.count("n").alias("rows"))
        assert max(r.rows for r in tasks.collect()) < 30_000
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    rows.unpersist()


ACTIONS = st.sampled_from(["add", "add", "update", "remove", "clear", "get"])


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 120), st.integers(1, 2), ACTIONS,
                          st.sampled_from(["A", "B", "", None]),
                          st.sampled_from([D("1.50"), D("0.00"), None]),
                          st.sampled_from([None, -1, 0, 1, 3])), min_size=1, max_size=25))
def test_random_command_logs_match_model(spark, cmds):
    base = dt.datetime(2024, 2, 1)
    ev = [(k, base + dt.timedelta(hours=t), u, a, asin, "T" if k % 4 else None, price, None, q)
          for k, (t, u, a, asin, price, q) in enumerate(cmds)]
    ev += ev[::5]  # repeated deliveries are identical copies
    df = spark.createDataFrame(ev, SCHEMAS["cart_events"])
    _check(spark, df, base + dt.timedelta(hours=100), busy=8)  # judges some users by day
