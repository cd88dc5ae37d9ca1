"""Live carts as keyed state: every user's commands by day, and a timer for the cart's expiry.

Commands apply in the order they were sent, however late they arrive. So a user's
state keeps, for each day, the cart as the day began and the day's commands. A
command of today replays today alone. A late one replays its own day, and each
following day only if it now begins with another cart. What a batch costs thus
depends on its own commands, not on how long the shop has been running.

The watermark is the newest time seen, so that carts expire on time. Spark drops
rows that are older than the watermark; commands must not be, so they carry no
event time themselves. Each comes with a second row that holds only its time and
goes no further than the watermark.

Calls to Spark's state, and converting rows and state field by field, take longer
than the carts themselves. So users share state in small groups, commands and carts
pass between Spark and Python as texts, and state is pickled. Spark adds up the carts.
"""

from __future__ import annotations

import datetime as dt
import json
import pickle
from collections.abc import Callable, Iterable, Iterator
from decimal import Decimal
from itertools import islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, StatefulProcessor

from shoplake.functions import carts as rules
from shoplake.functions.calendar import epoch_millis

COMMAND = ["event_id", "ts", "action", "asin", "title", "price", "image", "quantity"]
EMITTED = (f"user_id bigint, place bigint, items {rules.ITEMS_TYPE}, totalItems bigint, totalPrice decimal(38,2), "
           "updatedAt timestamp_ntz")

# Groups of users that share state. It cannot change for a stream that has a checkpoint.
GROUPS = 2**15
_EPOCH = dt.datetime(1970, 1, 1)


class Cart(NamedTuple):
    """Items by product code, in the order they were added, and the last successful change."""

    items: dict[str, tuple]
    updated: dt.datetime | None


EMPTY = Cart({}, None)


def apply(cart: Cart, command: tuple, lifetime: dt.timedelta) -> tuple[Cart, bool]:
    """The cart after a command that is not refused outright, and whether it succeeded."""
    _, ts, action, asin, title, price, image, quantity = command
    if cart.updated is not None and ts >= cart.updated + lifetime:
        cart = EMPTY
    if action == "clear":
        return EMPTY, True
    line = cart.items.get(asin)
    if action == "add":
        added = 1 if quantity is None else quantity
        new = (asin, title, price, image, added, ts) if line is None else (*line[:4], line[4] + added, line[5])
    elif line is None:
        return cart, False
    else:
        new = (*line[:4], quantity, line[5]) if action == "update" and quantity > 0 else None
    items = cart.items | {asin: new}
    if new is None:
        del items[asin]
    return Cart(items, ts), True


def matters() -> Column:
    """The commands that can change a cart: neither reads nor malformed ones."""
    return F.coalesce(rules.effect().isin(rules.ADD, rules.SET, rules.DROP, rules.CLEAR), F.lit(False))


class LiveCarts(StatefulProcessor):
    """Emits a user's cart after each successful change or clear, and empty once it expires.

    ``emitted`` makes what is emitted from the user, the cart's place and the cart.
    """

    def __init__(self, ttl_hours: int = rules.TTL_HOURS, emitted: Callable[[int, int, Cart], tuple] | None = None):
        self.lifetime = dt.timedelta(hours=ttl_hours)
        self.emitted = emitted or _emitted

    def init(self, handle) -> None:
        self.handle = handle
        # Of each day: the user's previous day with commands, items and last change of the cart
        # as the day began, and the day's commands.
        self.days = handle.getMapState("days", "day int", "pickled binary")
        # The last day with commands, the cart's items and last change, whether it expired, and its place.
        self.now = handle.getValueState("now", "pickled binary")

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        new: dict[int, dict[int, tuple]] = {}
        for command in rows:
            new.setdefault((command[1] - _EPOCH).days, {})[command[0]] = tuple(command)
        if not new:
            return
        last, old, expired, place = None, EMPTY, False, 0
        if self.now.exists():
            last, items, updated, expired, place = self.now.get()
            old = _cart(items, updated)
        known, day = {}, last
        while day is not None and day >= min(new):
            before, items, updated, commands = self.days.getValue((day,))
            known[day] = before, _cart(items, updated), {c[0]: c for c in commands}
            day = before
        # The cart as each known day ends is the one the next begins with.
        ends = dict(zip([day, *sorted(known)], [*(begun for _, (_, begun, _) in sorted(known.items())), old], strict=True))
        cart, before = ends[day], day
        newest = max(((c[1], c[0]) for c in known[last][2].values()), default=None) if known else None
        shown, changed = EMPTY if expired else old, False
        for day in sorted(known.keys() | new.keys()):
            linked, begun, commands = known.get(day, (None, None, {}))
            fresh = new.get(day, {}).keys() - commands.keys()
            ordered = sorted((commands | new.get(day, {})).values(), key=lambda c: (c[1], c[0]))
            if fresh or begun != cart or linked != before:
                self.days.updateValue((day,), (before, list(cart.items.values()), cart.updated, ordered))
            if not fresh and begun == cart:
                cart = ends[day]
            else:
                for command in ordered:
                    # Commands sent before known ones only show in the cart that results today.
                    live = newest is None or (command[1], command[0]) > newest
                    if live and shown == cart != EMPTY and self._due(cart) <= _millis(command[1]):
                        place, shown = place + 1, EMPTY
                        yield self.emitted(key[0], place, EMPTY)
                    cart, succeeded = apply(cart, command, self.lifetime)
                    changed |= succeeded
                    if live and succeeded:
                        place, shown = place + 1, cart
                        yield self.emitted(key[0], place, cart)
            before = day
        if shown != cart or (changed and not place):
            place += 1
            yield self.emitted(key[0], place, cart)
        self.now.update((before, list(cart.items.values()), cart.updated, False, place))
        if old.updated != cart.updated and old.updated is not None and not expired:
            self.handle.deleteTimer(self._due(old))
        if cart.updated is not None:
            self.handle.registerTimer(self._due(cart))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        day, items, updated, expired, place = self.now.get()
        cart = _cart(items, updated)
        if not expired and cart.updated is not None and self._due(cart) <= expiredTimerInfo.getExpiryTimeInMs():
            # The cart itself stays, for commands that were sent in time but arrive later.
            self.now.update((day, list(cart.items.values()), updated, True, place + 1))
            yield self.emitted(key[0], place + 1, EMPTY)

    def _due(self, cart: Cart) -> int:
        return _millis(cart.updated + self.lifetime)


class Members:
    """State and timers of a group of users, offered to ``LiveCarts`` as those of one ``user``.

    Each call to Spark's state takes longer than a cart, so the group's users share its
    values: one with their carts, one for each week with commands, and the earliest timer.
    """

    def __init__(self, handle):
        self.handle = handle
        self.shared = handle.getValueState("carts", "pickled binary")
        self.by_week = handle.getMapState("weeks", "week int", "pickled binary")

    def getValueState(self, *_):
        return self

    def getMapState(self, *_):
        return self

    def load(self) -> None:
        self.carts, self.due, self.stored, self.timer = {}, {}, set(), None
        if self.shared.exists():
            self.carts, self.due, self.stored, self.timer = pickle.loads(self.shared.get()[0])
        self.weeks, self.changed = {}, set()

    def save(self) -> None:
        for week in self.changed:
            self.by_week.updateValue((week,), (pickle.dumps(self.weeks[week], 5),))
        first = min(self.due.values(), default=None)
        if first != self.timer:
            if self.timer is not None:
                self.handle.deleteTimer(self.timer)
            if first is not None:
                self.handle.registerTimer(first)
        self.shared.update((pickle.dumps((self.carts, self.due, self.stored | self.changed, first), 5),))

    def exists(self) -> bool:
        return self.user in self.carts

    def get(self) -> tuple:
        return self.carts[self.user]

    def update(self, value: tuple) -> None:
        self.carts[self.user] = value

    def _week(self, week: int) -> dict[tuple[int, int], tuple]:
        if week not in self.weeks:
            self.weeks[week] = pickle.loads(self.by_week.getValue((week,))[0]) if week in self.stored else {}
        return self.weeks[week]

    def getValue(self, key: tuple[int]) -> tuple:
        return self._week(key[0] // 7)[self.user, key[0]]

    def updateValue(self, key: tuple[int], value: tuple) -> None:
        self._week(key[0] // 7)[self.user, key[0]] = value
        self.changed.add(key[0] // 7)

    def registerTimer(self, at: int) -> None:
        self.due[self.user] = at

    def deleteTimer(self, at: int) -> None:
        self.due.pop(self.user, None)


class GroupedCarts(StatefulProcessor):
    """``LiveCarts`` for groups of users. Commands come and carts leave as texts."""

    def __init__(self, ttl_hours: int = rules.TTL_HOURS):
        self.users = LiveCarts(ttl_hours, lambda *cart: cart)

    def init(self, handle) -> None:
        self.members = Members(handle)
        self.users.init(self.members)

    def close(self) -> None:
        pass

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        commands: dict[int, list[tuple]] = {}
        texts = (command for *_, command in rows)
        while some := ",".join(islice(texts, 100)):
            for command in _read(f"[{some}]"):
                user, event_id, ts, *rest = command.values()
                commands.setdefault(user, []).append((event_id, dt.datetime.fromisoformat(ts), *rest))
        return self._each(commands, lambda user: self.users.handleInputRows((user,), commands[user], timerValues))

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.members.load()
        self.members.timer = None  # Spark deletes the timer that fired
        now = timerValues.getCurrentWatermarkInMs()
        due = {user: at for user, at in self.members.due.items() if at <= now}
        for user in due:
            del self.members.due[user]
        return self._each(due, lambda user: self.users.handleExpiredTimer((user,), timerValues, ExpiredTimerInfo(due[user])), False)

    def _each(self, users: Iterable[int], carts: Callable[[int], Iterator[Row]], load: bool = True) -> Iterator[Row]:
        if load:
            self.members.load()

        def found() -> Iterator[Row]:
            for self.members.user in users:
                yield from carts(self.members.user)

        yield from _packed(found())
        self.members.save()


_read = json.JSONDecoder(parse_float=str).decode  # prices stay as they are written


def _packed(carts: Iterator[tuple[int, int, Cart]]) -> Iterator[Row]:
    """Up to a hundred carts a text. Successive carts share most lines, so they refer to them by number."""
    while some := list(islice(carts, 100)):
        lines: dict[tuple, int] = {}
        found = [{"user_id": user, "place": place, "items": [lines.setdefault(i, len(lines)) for i in cart.items.values()],
                  "updatedAt": cart.updated} for user, place, cart in some]
        yield Row(packed=json.dumps({"lines": list(lines), "carts": found}, default=str, check_circular=False))


_PACKED = "lines array<array<string>>, carts array<struct<user_id:bigint,place:bigint,items:array<int>,updatedAt:string>>"


def _unpacked(packed: DataFrame) -> DataFrame:
    """One row per cart from the texts of ``GroupedCarts``."""
    def line(values: Column) -> Column:
        return F.struct(*[values[n] for n in range(6)]).cast(rules.ITEM_TYPE)

    def cart(c: Column) -> Column:
        items = F.transform(c["items"], lambda n: F.col("lines")[n])
        return F.struct(c["user_id"].alias("user_id"), c["place"].alias("place"), items.alias("items"),
                        c["updatedAt"].cast("timestamp_ntz").alias("updatedAt"))

    read = packed.select(F.from_json("packed", _PACKED, {"mode": "FAILFAST"}).alias("p"))
    return (read.select(F.transform("p.lines", line).alias("lines"), "p.carts")
            .select(F.inline(F.transform("carts", cart)))
            .select("user_id", "place", "items", rules.total_items(F.col("items")).alias("totalItems"),
                    rules.total_price(F.col("items")).alias("totalPrice"), "updatedAt"))


def _millis(ts: dt.datetime) -> int:
    """Milliseconds since 1970, rounded up."""
    since = ts - _EPOCH
    return since.days * 86_400_000 + since.seconds * 1000 - -since.microseconds // 1000


def _cart(items: list, updated: dt.datetime | None) -> Cart:
    return Cart({i[0]: tuple(i) for i in items}, updated)


def _emitted(user_id: int, place: int, cart: Cart) -> Row:
    lines = list(cart.items.values())
    return Row(user_id=user_id, place=place, items=lines, totalItems=sum(i[4] for i in lines),
               totalPrice=sum((i[2] * i[4] for i in lines), Decimal(0)), updatedAt=cart.updated)


def live_carts(events: DataFrame, ttl_hours: int = rules.TTL_HOURS) -> DataFrame:
    """A stream of every cart as it changes and expires; ``place`` counts a user's emitted carts."""
    as_text = {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    command = F.when(matters(), F.to_json(F.struct("user_id", *COMMAND), as_text)).alias("command")
    clock = F.timestamp_millis(epoch_millis(F.col("ts"))).alias("clock")
    group = F.pmod(F.xxhash64("user_id"), F.lit(GROUPS)).cast("int").alias("users")
    rows = events.select(group, F.inline(F.array(
        F.struct(F.lit(None).cast("timestamp").alias("clock"), command),
        F.struct(clock, F.lit(None).cast("string").alias("command")))))
    timed = rows.where("command is not null or clock is not null").withWatermark("clock", "0 seconds").where("clock is null").drop("clock")
    packed = timed.groupBy("users").transformWithState(GroupedCarts(ttl_hours), "packed string", "update", "eventTime")
    # A busy user's carts come from one task; many read and write them.
    return _unpacked(packed.repartition("packed"))
