"""A made-up three-user warehouse example whose results were worked out by hand.

User 1's client is user 2 and user 2's client is user 1, so the user fact's client-id
join crosses over; user 3 has no client and no registration date.
"""

from __future__ import annotations

import datetime as dt

from kitemart.sources.tables import (AD_LOG, USER_EVENTS, USER_TRANSACTIONS, USERS,
                                     WarehouseSources)

D, TS = dt.date, dt.datetime

USERS_ROWS = [
    (1, 2, "Ana", "Lee", "a@example.com", "F", D(2000, 12, 31), D(2023, 1, 1)),
    (2, 1, None, "Kim", "b@example.com", "M", D(1990, 1, 1), D(2023, 6, 1)),
    (3, None, "Cy", "Ng", "c@example.com", "M", None, None),
]
TX_ROWS = [(1, D(2024, 1, 2)), (1, D(2024, 1, 2)), (1, D(2024, 2, 1)), (2, D(2024, 1, 3)),
           (3, D(2024, 3, 1))]
EVENT_ROWS = [
    (1, "login", TS(2024, 1, 7, 10), '{"k":1}', TS(2024, 1, 7, 10, 0, 5)),
    (1, "conversion", TS(2024, 1, 8, 9), '{"k":2}', TS(2024, 1, 8, 9, 0, 5)),
    (2, "login", TS(2023, 5, 1, 8), None, TS(2023, 5, 1, 8, 0, 5)),
]
FB_ROWS = [(2, "A", "Desktop", "d1", TS(2024, 1, 7, 23)), (2, "A", "Desktop", "d2", TS(2024, 1, 7, 23)),
           (9, "A", "iOS", "d3", TS(2024, 1, 8, 0))]
IG_ROWS = [(2, "B", "Android", "d4", TS(2024, 1, 9, 12)), (1, "A", "IOS", "d5", TS(2024, 1, 8, 6))]


def golden_sources(spark) -> WarehouseSources:
    return WarehouseSources(
        users=spark.createDataFrame(USERS_ROWS, USERS),
        events=spark.createDataFrame(EVENT_ROWS, USER_EVENTS),
        transactions=spark.createDataFrame(TX_ROWS, USER_TRANSACTIONS),
        facebook=spark.createDataFrame(FB_ROWS, AD_LOG),
        instagram=spark.createDataFrame(IG_ROWS, AD_LOG),
    )
