"""The keyed state of live carts against a plain walk of the rules, without Spark."""

import datetime as dt
import json
import random
from decimal import Decimal as D

import cart_model
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row

from shoplake.streaming.live_carts import COMMAND, GroupedCarts, LiveCarts, _millis, _unpacked


class Value:
    def __init__(self):
        self.value = None

    def exists(self):
        return self.value is not None

    def get(self):
        return self.value

    def update(self, value):
        self.value = value


class Map:
    def __init__(self):
        self.values, self.reads = {}, 0

    def getValue(self, key):
        self.reads += 1
        return self.values[key]

    def updateValue(self, key, value):
        self.values[key] = value


class Handle:
    """State and timers of one user, kept in memory."""

    def __init__(self):
        self.timers, self.map = set(), Map()

    def getMapState(self, *_):
        return self.map

    def getValueState(self, *_):
        return Value()

    def registerTimer(self, at):
        self.timers.add(at)

    def deleteTimer(self, at):
        self.timers.discard(at)


class Expired:
    def __init__(self, at):
        self.getExpiryTimeInMs = lambda: at


def _matters(e):
    """Whether a command can change any cart."""
    if e["action"] == "add":
        return bool(e["asin"] and e["title"] and e["price"])
    return e["action"] == "clear" or (e["asin"] is not None and (e["action"] == "remove" or (e["action"] == "update" and e["quantity"] is not None)))


class User:
    def __init__(self):
        self.handle, self.carts, self.clock = Handle(), LiveCarts(), 0
        self.carts.init(self.handle)

    def batch(self, events):
        """Take a batch, then fire the timers that its times make due."""
        rows = [Row(**{c: e[c] for c in COMMAND}) for e in events if _matters(e)]
        out = list(self.carts.handleInputRows((1,), iter(rows), None))
        self.clock = max([self.clock, *(_millis(e["ts"]) for e in events)])
        for at in sorted(t for t in self.handle.timers if t <= self.clock):
            self.handle.timers.discard(at)
            out += self.carts.handleExpiredTimer((1,), None, Expired(at))
        return out


def _event(n, hour, action, asin="A", price=D("1.50"), quantity=None):
    return {"event_id": n, "ts": dt.datetime(2024, 2, 1) + dt.timedelta(hours=hour), "user_id": 1, "action": action,
            "asin": asin, "title": "T", "price": price, "image": None, "quantity": quantity}


COMMANDS = st.lists(st.tuples(
    st.integers(0, 150), st.sampled_from(["add", "add", "update", "remove", "clear", "get"]), st.sampled_from(["A", "B", "", None]),
    st.sampled_from([D("1.50"), D("0.00"), None]), st.sampled_from([None, -1, 0, 1, 3])), min_size=1, max_size=30)


@settings(max_examples=300, deadline=None)
@given(COMMANDS, st.randoms(use_true_random=False), st.integers(1, 8))
def test_any_order_and_split_gives_the_same_last_cart(commands, rng, size):
    events = [_event(n, *c) for n, c in enumerate(commands)]
    events += events[::4]  # repeated deliveries are identical copies
    rng.shuffle(events)
    user, emitted = User(), []
    for k in range(0, len(events), size):
        emitted += user.batch(events[k : k + size])
    want = cart_model.replay(events)[3].get(1)
    assert [r.place for r in emitted] == list(range(1, len(emitted) + 1))
    if want is None:
        assert not emitted
    else:
        got = [dict(zip(["asin", "title", "price", "image", "quantity", "addedAt"], i, strict=True)) for i in emitted[-1]["items"]]
        assert (got, emitted[-1].updatedAt) == want


def test_each_change_and_expiry_is_emitted():
    user = User()
    found = user.batch([_event(1, 0, "add"), _event(2, 1, "add"), _event(3, 30, "update", "A", None, 5), _event(4, 31, "add", "B")])
    assert [r.totalItems for r in found] == [1, 2, 0, 1]
    assert [r.totalItems for r in user.batch([_event(5, 60, "get")])] == [0]


def test_a_command_reads_its_own_day_only():
    user = User()
    for day in range(300):
        user.batch([_event(day, 24 * day + 10, "add")])
    user.handle.map.reads = 0
    assert user.batch([_event(1000, 24 * 299 + 11, "add")])[-1].totalItems == 2
    assert user.handle.map.reads == 1
    # A late command changes the days after it only as long as their carts differ.
    assert user.batch([_event(1001, 24 * 290 + 11, "add")]) == user.batch([])


class Watermark:
    def __init__(self, now):
        self.getCurrentWatermarkInMs = lambda: now


def test_users_of_a_group_share_calls_to_state(monkeypatch):
    writes = []
    for kind, name in ((Value, "update"), (Map, "updateValue")):
        monkeypatch.setattr(kind, name, lambda self, *given, write=getattr(kind, name): (writes.append(given), write(self, *given)))
    rng = random.Random(5)
    events = [_event(n, rng.randrange(150), rng.choice(["add", "add", "update", "remove", "clear"]), rng.choice("ABC"), quantity=rng.randrange(4))
              | {"user_id": rng.randrange(200)} for n in range(3000)]
    carts, handle, clock, last = GroupedCarts(), Handle(), 0, {}
    carts.init(handle)
    for k in range(0, 3000, 1000):
        some, before = events[k : k + 1000], len(writes)
        texts = [json.dumps({c: e[c] for c in ["user_id", *COMMAND]} | {"ts": e["ts"].isoformat(), "price": 1.5}) for e in some]
        found = list(carts.handleInputRows((1,), iter([Row(users=1, command=t) for t in texts]), None))
        clock = max(clock, *(_millis(e["ts"]) for e in some))
        for at in sorted(t for t in handle.timers if t <= clock):
            handle.timers.discard(at)
            found += carts.handleExpiredTimer((1,), Watermark(clock), Expired(at))
        assert len(writes) - before <= 5  # two weeks of commands, and the carts once or twice
        for text in found:
            packed = json.loads(text.packed)
            for c in packed["carts"]:
                assert c["place"] == last.get(c["user_id"], [0])[0] + 1
                last[c["user_id"]] = c["place"], [(packed["lines"][i][0], packed["lines"][i][4]) for i in c["items"]]
    want = cart_model.replay(events)[3]
    assert {u: items for u, (_, items) in last.items()} == {u: [(i["asin"], i["quantity"]) for i in items] for u, (items, _) in want.items()}


def _text(e):
    price = "null" if e["price"] is None else str(e["price"])
    fields = {c: e[c] for c in ["user_id", *COMMAND]} | {"ts": e["ts"].isoformat(), "price": "PRICE"}
    return Row(users=1, command=json.dumps(fields).replace('"PRICE"', price))


def test_totals_come_from_the_lines(spark):
    # More commands than are read at a time, a repeated one, a missing quantity and price, and a cart emptied at the end.
    events = [_event(n, n / 60, "add", f"P{n % 7}", D("19.99") + n % 7, None if n % 5 else 3) for n in range(250)]
    events += [events[3], _event(300, 6, "update", "P1", None, 2), _event(301, 7, "add", "P1") | {"user_id": 2}, _event(302, 8, "clear", None, None) | {"user_id": 2}]
    user, carts = User(), GroupedCarts()
    carts.init(Handle())
    want = user.batch([e for e in events if e["user_id"] == 1])
    packed = list(carts.handleInputRows((1,), map(_text, events), None))
    assert all(c.keys() == {"user_id", "place", "items", "updatedAt"} for p in packed for c in json.loads(p.packed)["carts"])
    got = _unpacked(spark.createDataFrame(packed, "packed string")).orderBy("user_id", "place").collect()
    assert [tuple(r)[1:] for r in got if r.user_id == 1] == [tuple(r)[1:] for r in want[:251]]
    assert [(r["items"], r.totalItems, r.totalPrice, r.updatedAt) for r in got if r.user_id == 2][-1] == ([], 0, D(0), None)
