"""A plain-Python model of the cart rules, used as the brute-force check of the replay.

It walks each user's commands one at a time, exactly as the rules read, with
no segmentation or Spark at all.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

TTL = dt.timedelta(hours=24)


def _totals(items):
    return (sum(i["quantity"] for i in items),
            sum((i["price"] * i["quantity"] for i in items), Decimal("0")))


def replay(events, as_of=None):
    """events: dicts with event_id, ts, user_id, action, asin, title, price, image, quantity.

    Returns (carts, expired, refusals, last_emitted, max_ts) where ``carts``
    maps user -> (items, updated) at ``as_of`` (non-empty only), ``expired``
    lists (user, expired_at, lines, total_items, total_price), ``refusals``
    counts (action, reason), and ``last_emitted`` maps user -> (items, updated)
    as a live stream over all events would last emit it.
    """
    seen, per_user = set(), defaultdict(list)
    for e in events:
        if e["event_id"] in seen:
            continue
        seen.add(e["event_id"])
        if as_of is not None and e["ts"] >= as_of:
            continue
        per_user[e["user_id"]].append(e)
    max_ts = max((e["ts"] for e in events), default=None)
    carts, expired, refusals, emitted = {}, [], defaultdict(int), {}
    for user, evs in per_user.items():
        evs.sort(key=lambda e: (e["ts"], e["event_id"]))
        items, updated, last_emit = [], None, None

        def expire_check(now):
            nonlocal items, updated
            if updated is not None and now >= updated + TTL:
                if items:
                    q, p = _totals(items)
                    expired.append((user, updated + TTL, len(items), q, p))
                items, updated = [], None
                return True
            return False

        for e in evs:
            expire_check(e["ts"])
            a, asin, q = e["action"], e["asin"], e["quantity"]
            pos = next((k for k, i in enumerate(items) if asin is not None and i["asin"] == asin), None)
            if a == "add":
                if not asin or not e["title"] or e["price"] is None or e["price"] == 0:
                    refusals[("add", "invalid_item")] += 1
                    continue
                qty = 1 if q is None else q
                if pos is None:
                    items.append({"asin": asin, "title": e["title"], "price": e["price"],
                                  "image": e["image"], "quantity": qty, "addedAt": e["ts"]})
                else:
                    items[pos]["quantity"] += qty
                updated = e["ts"]
            elif a == "update":
                if asin is None or q is None:
                    refusals[("update", "missing_field")] += 1
                    continue
                if pos is None:
                    refusals[("update", "not_in_cart")] += 1
                    continue
                if q <= 0:
                    items.pop(pos)
                else:
                    items[pos]["quantity"] = q
                updated = e["ts"]
            elif a == "remove":
                if pos is None:
                    refusals[("remove", "not_in_cart")] += 1
                    continue
                items.pop(pos)
                updated = e["ts"]
            elif a == "clear":
                items, updated = [], None
            else:
                continue
            last_emit = ([dict(i) for i in items], updated)
        if as_of is not None:
            expire_check(as_of)
            if items:
                carts[user] = ([dict(i) for i in items], updated)
        if last_emit is not None:
            its, upd = last_emit
            if upd is None or (max_ts is not None and upd + TTL <= max_ts):
                emitted[user] = ([], None)
            else:
                emitted[user] = (its, upd)
    return carts, expired, dict(refusals), emitted, max_ts


def funnel(events, checkouts):
    """Per day: [adds, carts begun, carts checked out], by walking each user's commands.

    checkouts: dicts with status_code and clear_event_id.
    """
    paid = {c["clear_event_id"] for c in checkouts if c["status_code"] == 201}
    per_user, days = defaultdict(dict), defaultdict(lambda: [0, 0, 0])
    for e in events:
        per_user[e["user_id"]][e["event_id"]] = e
    for evs in per_user.values():
        held, updated, begun = set(), None, None
        for e in sorted(evs.values(), key=lambda e: (e["ts"], e["event_id"])):
            if updated is not None and e["ts"] >= updated + TTL:
                held, updated = set(), None
            a, asin, q = e["action"], e["asin"], e["quantity"]
            if a == "add" and asin and e["title"] and e["price"]:
                days[e["ts"].date()][0] += 1
                if not held:
                    begun = e["ts"].date()
                    days[begun][1] += 1
                held.add(asin)
            elif a == "clear":
                if held and e["event_id"] in paid:
                    days[begun][2] += 1
                held, updated = set(), None
                continue
            elif asin in held and (a == "remove" or (a == "update" and q is not None)):
                if a == "remove" or q <= 0:
                    held.discard(asin)
            else:
                continue
            updated = e["ts"]
    return dict(days)
