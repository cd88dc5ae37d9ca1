"""Carts rebuilt from the cart command log.

Commands of a user apply in (ts, event_id) order; repeated event ids count once.
No command is replayed one after the other. Whether a product is in the cart
follows from the latest command that left or removed its line, and its quantity
from the latest one that set it and the sum of what was added since. A user's
timeline falls into epochs that each begin with an empty cart: after a clear, and
after an expiry. So maxima and sums over (user, epoch, product) tell all. Those of a
busy user are taken by day first, so that the user's days spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions import carts as rules
from shoplake.session import saved

CART_SCHEMA = (
    f"user_id bigint, items {rules.ITEMS_TYPE}, totalItems bigint, totalPrice decimal(38,2), "
    "updatedAt timestamp_ntz"
)
_AT = ["ts", "event_id"]
#: Commands of one user that a single task may take.
BUSY = 50_000


def distinct_events(events: DataFrame) -> DataFrame:
    """Repeated deliveries of one event_id are identical: keep one."""
    return events.dropDuplicates(["event_id"])


def with_earlier(rows: DataFrame, keys: list[str], by_day: bool = True,
                 **values: tuple[Callable[[Column], Column], Column]) -> DataFrame:
    """Add the maximum or sum (F.max, F.sum) of columns over all earlier rows with the same keys.

    With ``by_day`` a window only ever spans one day; what the days before it add
    comes from one row per day.
    """
    def over(*parts: str) -> dict[str, Column]:
        here = Window.partitionBy(*keys, *parts).orderBy(*_AT).rowsBetween(Window.unboundedPreceding, -1)
        return {name: f(c).over(here) for name, (f, c) in values.items()}

    if not by_day:
        return rows.withColumns(over())
    past = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(*keys, "day").agg(*[f(c).alias(name) for name, (f, c) in values.items()])
    days = days.select(*keys, "day", *[f(name).over(past).alias(f"_{name}") for name, (f, _) in values.items()])
    return rows.join(days, [*keys, "day"]).withColumns(over("day")).withColumns({
        name: F.greatest(name, f"_{name}") if f is F.max else F.coalesce(name, F.lit(0)) + F.coalesce(f"_{name}", F.lit(0))
        for name, (f, _) in values.items()
    }).drop(*[f"_{name}" for name in values])


def _in_epochs(rows: DataFrame, by_day: bool) -> DataFrame:
    """Move rows to the epoch that the latest ``start`` up to them begins."""
    known = with_earlier(rows, ["user_id"], by_day, begun=(F.max, F.col("start")))
    return known.withColumn("epoch", F.greatest("epoch", "begun", "start")).drop("begun", "start")


def _judge(rows: DataFrame, by_day: bool, ttl_hours: int) -> DataFrame:
    """Find epochs and successes.

    Epochs first begin after clears and after silence. Within one, a cart may still
    expire while commands are refused. Such gaps between successful changes begin new
    epochs, in which later commands may be refused that seemed to succeed. So users
    with gaps are judged again until none is left.
    """
    def settle(found: DataFrame, name: str) -> DataFrame:
        """Keep the results of long plans; plain windows share one shuffle and need none of it."""
        return saved(found, name) if by_day else found

    at, effect = F.struct(*_AT), F.col("effect")
    columns = [*rows.columns, "epoch"]
    rows = with_earlier(rows, ["user_id"], by_day, previous=(F.max, F.struct(*_AT, "effect")))
    after = F.col("previous")
    starts = after.isNull() | (F.col("ts") >= rules.expires_at(after["ts"], ttl_hours)) | (after["effect"] == rules.CLEAR)
    rows = rows.withColumn("start", F.when(starts, at)).withColumn("epoch", F.lit(None).cast("struct<ts:timestamp_ntz,event_id:bigint>"))
    rows, settled = _in_epochs(settle(rows.drop("previous"), "cart-commands"), by_day), []
    while True:
        known = with_earlier(
            rows, ["user_id", "epoch", "asin"], by_day,
            line=(F.max, F.when(effect.isin(rules.ADD, rules.DROP), F.struct(*_AT, "effect"))),
            dropped=(F.max, F.when(effect == rules.DROP, at)), was_set=(F.max, F.when(effect == rules.SET, at)))
        known = known.withColumn("present", F.coalesce(F.col("line.effect") == rules.ADD, F.lit(False))).drop("line")
        done = effect.isin(rules.ADD, rules.CLEAR) | (effect.isin(rules.SET, rules.DROP) & F.col("present"))
        known = known.withColumn("done", F.coalesce(done, F.lit(False)))
        known = with_earlier(known, ["user_id", "epoch"], by_day, changed=(F.max, F.when(F.col("done"), F.col("ts"))))
        late = F.col("done") & (F.col("ts") >= rules.expires_at(F.col("changed"), ttl_hours))
        known = saved(known.withColumn("start", F.when(late, at)).drop("changed"), "judged-commands")
        open_users = known.where("start is not null").select("user_id").distinct()
        if open_users.isEmpty():
            return reduce(DataFrame.unionByName, [*settled, known]).drop("start")
        settled.append(known.join(open_users, "user_id", "left_anti"))
        rows = _in_epochs(known.join(open_users, "user_id", "left_semi").select(*columns, "start"), by_day)


def segments(events: DataFrame, ttl_hours: int = rules.TTL_HOURS, busy: int = BUSY) -> DataFrame:
    """Every command with its epoch, whether its product was in the cart, and whether it succeeded.

    An epoch is named by its first command. Users with more than ``busy`` commands
    are judged by day.
    """
    rows = events.select(
        "user_id", *_AT, "action", "title", "price", "image", "quantity", F.to_date("ts").alias("day"),
        F.coalesce("asin", F.lit("")).alias("asin"), rules.effect().alias("effect"))
    users = saved(events.groupBy("user_id").count().where(F.col("count") > busy).select("user_id"), "busy-users")
    if users.isEmpty():
        return _judge(rows, False, ttl_hours)
    return _judge(rows.join(users, "user_id", "left_anti"), False, ttl_hours).unionByName(
        _judge(rows.join(users, "user_id", "left_semi"), True, ttl_hours))


def of_recent_users(events: DataFrame, as_of: dt.datetime, ttl_hours: int = rules.TTL_HOURS) -> DataFrame:
    """The commands of users who may have a cart at ``as_of``.

    A cart outlives its last change by ``ttl_hours``. So all others have none, whatever they sent before.
    """
    end = F.lit(as_of).cast("timestamp_ntz")
    lasting = (F.col("ts") < end) & (F.col("ts") > rules.expires_at(end, -ttl_hours))
    changes = events.where(lasting & rules.effect().isin(rules.ADD, rules.SET, rules.DROP))
    # Once saved, their size is known, and the log need not be shuffled to find a few users' commands.
    users = saved(changes.select("user_id").distinct(), "recent-users")
    return events.join(users, "user_id", "left_semi")


def replay(events: DataFrame, as_of: dt.datetime, ttl_hours: int = rules.TTL_HOURS, busy: int = BUSY) -> DataFrame:
    """The judged commands sent before ``as_of``."""
    # Copies of a command are identical, so the filter may go first and reaches the scan.
    before = events.where(F.col("ts") < F.lit(as_of).cast("timestamp_ntz"))
    return segments(distinct_events(before), ttl_hours, busy)


def _lines(judged: DataFrame) -> DataFrame:
    """The lines left when each epoch ends: user_id, epoch, added (time and id), item."""
    effect = F.col("effect")
    changes = judged.where(F.col("done") & (effect != rules.CLEAR)).withColumn(
        "set_at", F.greatest("was_set", F.when(effect == rules.SET, F.struct(*_AT))))
    # A line lives until it is dropped; its quantity starts anew whenever it is set.
    line = ["user_id", "epoch", "asin", "dropped"]
    parts = changes.groupBy(*line, "set_at").agg(
        F.sum(F.when(effect == rules.ADD, F.coalesce("quantity", F.lit(1))).when(effect == rules.SET, F.col("quantity"))).alias("quantity"),
        F.min(F.when(effect == rules.ADD, F.struct(*_AT, "title", "price", "image"))).alias("first"),
        F.count_if(effect == rules.DROP).alias("drops"))
    whole = parts.groupBy(*line).agg(
        F.max(F.struct("set_at", "quantity"))["quantity"].cast("int").alias("quantity"),
        F.min("first").alias("first"), F.sum("drops").alias("drops"))
    item = F.struct("asin", "first.title", "first.price", "first.image", "quantity", F.col("first.ts").alias("addedAt"))
    return whole.where("drops = 0").select("user_id", "epoch", F.struct("first.ts", "first.event_id").alias("added"), item.alias("item"))


def _carts(judged: DataFrame) -> DataFrame:
    """The cart at the end of each epoch: items, updated, cleared (by which command), changed, is_last."""
    done, clear = F.col("done"), F.col("effect") == rules.CLEAR
    ends = judged.groupBy("user_id", "epoch").agg(
        F.max(F.when(done & ~clear, F.col("ts"))).alias("updated"), F.max(F.when(clear, F.col("event_id"))).alias("cleared"),
        F.max("done").alias("changed"))
    items = _lines(judged).groupBy("user_id", "epoch").agg(F.sort_array(F.collect_list(F.struct("added", "item"))).alias("lines"))
    last = judged.groupBy("user_id").agg(F.max("epoch").alias("last"))
    return ends.join(items, ["user_id", "epoch"], "left").join(last, "user_id").select(
        "user_id", "epoch", F.coalesce(F.col("lines.item").cast(rules.ITEMS_TYPE), rules.empty_items()).alias("items"),
        "updated", "cleared", "changed", (F.col("epoch") == F.col("last")).alias("is_last"))


def _cart_row(items: Column, updated: Column) -> list[Column]:
    return [
        items.alias("items"), rules.total_items(items).alias("totalItems"),
        rules.total_price(items).alias("totalPrice"), updated.alias("updatedAt"),
    ]


def carts_at(judged: DataFrame, as_of: dt.datetime, ttl_hours: int = rules.TTL_HOURS) -> DataFrame:
    """Every non-empty cart at ``as_of``."""
    alive = rules.expires_at(F.col("updated"), ttl_hours) > F.lit(as_of).cast("timestamp_ntz")
    live = _carts(judged).where(F.col("is_last") & F.col("cleared").isNull() & alive & (F.size("items") > 0))
    return live.select("user_id", *_cart_row(F.col("items"), F.col("updated")))


def cart_totals(events: DataFrame, carts: DataFrame) -> DataFrame:
    """Badge count and value for every user who ever sent a command; 0 without a cart."""
    users = events.select("user_id").distinct()
    return users.join(carts, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("totalItems"), F.lit(0).cast("bigint")).alias("total_items"),
        F.coalesce(F.col("totalPrice"), F.lit(0).cast("decimal(38,2)")).alias("total_price"),
    )


def expired_carts(judged: DataFrame, as_of: dt.datetime, ttl_hours: int = rules.TTL_HOURS) -> DataFrame:
    """Every non-empty cart that expired, at or before ``as_of``."""
    due = rules.expires_at(F.col("updated"), ttl_hours)
    gone = _carts(judged).where(F.col("cleared").isNull() & (F.size("items") > 0) & (due <= F.lit(as_of).cast("timestamp_ntz")))
    return gone.select(
        "user_id", due.alias("expired_at"), F.size("items").cast("int").alias("lines"),
        rules.total_items(F.col("items")).alias("total_items"), rules.total_price(F.col("items")).alias("total_price"),
    )


def command_rejections(judged: DataFrame) -> DataFrame:
    """Refused commands by (action, reason)."""
    effect = F.col("effect")
    reason = F.when(effect.isin(rules.INVALID_ITEM, rules.MISSING_FIELD), effect).otherwise(rules.NOT_IN_CART)
    refused = judged.where(effect.isNotNull() & ~F.col("done"))
    return refused.groupBy("action", reason.alias("reason")).agg(F.count(F.lit(1)).alias("refused"))


def last_emitted(judged: DataFrame, until: Column, ttl_hours: int = rules.TTL_HOURS) -> DataFrame:
    """The last cart a live cart stream emits per user, given the newest time seen.

    A user's cart is emitted after every successful command (a clear emits an
    empty cart) and once more, empty, when it expires by ``until``. Users
    whose commands were all refused or read-only never emit.
    """
    carts = _carts(judged)
    ever = carts.where("changed").select("user_id").distinct()
    there = F.col("cleared").isNull() & (rules.expires_at(F.col("updated"), ttl_hours) > until)
    items = F.when(there, F.col("items")).otherwise(rules.empty_items())
    return carts.where("is_last").join(ever, "user_id", "left_semi").select(
        "user_id", *_cart_row(items, F.when(there, F.col("updated"))))


def funnel(judged: DataFrame, checkouts: DataFrame) -> DataFrame:
    """Per day: products added, carts begun, how many of these became orders, and the rate of the others.

    A cart begins when a product is added to none. It becomes an order if it is there
    when a clear comes that the shop sent after creating an order; ``checkouts`` has
    the clear's event id. All other carts are abandoned, also those still open.
    """
    effect, done = F.col("effect"), F.col("done")
    change = F.when((effect == rules.ADD) & ~F.col("present"), 1).when((effect == rules.DROP) & done, -1).otherwise(0)
    held = with_earlier(judged.withColumn("change", change), ["user_id", "epoch"], held=(F.sum, F.col("change")))
    begins = (effect == rules.ADD) & (F.col("held") == 0)
    days = held.where(effect == rules.ADD).groupBy("day").agg(F.count(F.lit(1)).alias("adds"), F.count_if(begins).alias("carts"))
    ordered = checkouts.where("status_code = 201").select(F.col("clear_event_id").alias("cleared")).distinct()
    ends = held.groupBy("user_id", "epoch").agg(
        F.max(F.when(begins, F.col("day"))).alias("day"), F.sum("change").alias("lines"),
        F.max(F.when(effect == rules.CLEAR, F.col("event_id"))).alias("cleared"))
    sold = ends.where("lines > 0").join(ordered, "cleared", "left_semi").groupBy("day").agg(F.count(F.lit(1)).alias("checkouts"))
    rate = 1 - F.try_divide(F.col("checkouts").cast("double"), F.col("carts"))
    return days.join(sold, "day", "left").select(
        "day", "adds", "carts", F.coalesce("checkouts", F.lit(0).cast("bigint")).alias("checkouts")).withColumn("abandonment_rate", rate)
