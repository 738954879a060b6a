"""The fallback order of the user fact's last activity, against a row-by-row statement of it in plain Python."""

import datetime as dt
import random
from itertools import product

from kitemart.plans.warehouse import builders as B
from kitemart.sources.tables import AD_LOG, USER_EVENTS, USER_TRANSACTIONS, USERS, WarehouseSources

T0 = dt.datetime(2024, 1, 1)


def latest(values):
    return max((v for v in values if v is not None), default=None)


def last_activity(user, users, purchases, events, ads):
    """The latest time over all combinations of a user's purchase days, ads and events. Each gives the event's own time and the
    first known one of registration, purchase, ad, anything behind the client, and event."""
    ident, client, registered = user

    def ads_behind(x):
        return [t for i, c, _ in users if i == x and any(p == x for p, _ in purchases) for a, t in ads if a == c and a is not None]

    def groups(values, none):
        return list(set(values)) or [none]

    days = groups([d for p, d in purchases if p == ident], None)
    ad_times = groups(ads_behind(client), None)
    behind_client = latest([*ads_behind(client), *[t for i, _, t in events if i == client and client is not None]])
    own = groups([(kind, t) for i, kind, t in events if i == ident], (None, None))
    found = []
    for day, ad, (kind, event) in product(days, ad_times, own):
        first = next((t for t in (registered, day, ad, behind_client, event) if t is not None), None)
        found += [first, registered if kind == "NULL" else event]
    return latest(found)


def test_every_fallback(spark):
    rng = random.Random(11)

    def time(unknown=0.3):
        return None if rng.random() < unknown else T0 + dt.timedelta(days=rng.randint(0, 300))

    def some_id():
        return rng.choice([None, *range(1, 45)])

    # Made-up rows with many unknown times, so that every step of the order decides for some user.
    users = [(i, some_id(), time(0.7)) for i in range(1, 41)]
    purchases = [(some_id(), time(0.5)) for _ in range(40)]
    events = [(some_id(), rng.choice(["login", "NULL", None, "click"]), time(0.5)) for _ in range(40)]
    ads = [(some_id(), time(0.4)) for _ in range(60)]
    src = WarehouseSources(
        users=spark.createDataFrame([(i, c, None, None, None, None, None, r and r.date()) for i, c, r in users], USERS),
        transactions=spark.createDataFrame([(i, d and d.date()) for i, d in purchases], USER_TRANSACTIONS),
        events=spark.createDataFrame([(i, k, t, None, T0) for i, k, t in events], USER_EVENTS),
        facebook=spark.createDataFrame([(i, "A", None, None, t) for i, t in ads[::2]], AD_LOG),
        instagram=spark.createDataFrame([(i, "A", None, None, t) for i, t in ads[1::2]], AD_LOG))
    want = {u[0]: last_activity(u, users, purchases, events, ads) for u in users}
    assert {r["user_id"]: r["last_activity"] for r in B.fact_user_performance(src).collect()} == want
    assert {r["user_id"]: r["last_activity"] for r in B.user_last_activity(src).collect()} == want
    assert sum(t is not None for t in want.values()) > 25
