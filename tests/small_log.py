"""A small random clean log for tests; all users and events are made up."""

import random
from collections import namedtuple
from datetime import datetime, timedelta, timezone

SCHEMA = ("userId long, sessionId long, itemInSession long, ts timestamp, page string, level string, "
          "registration timestamp, length double, artist string")
Event = namedtuple("Event", "userId sessionId itemInSession ts page level registration length artist")
BEGIN = datetime(2018, 10, 1, 5, tzinfo=timezone.utc)
PAGES = ["NextSong", "Home", "Thumbs Down", "Roll Advert", "Downgrade", "Cancel", "Cancellation Confirmation"]


def small_log(seed: int, users: int = 12, events: int = 500, days: int = 80) -> list[Event]:
    r, rows = random.Random(seed), []
    registered = {u: BEGIN - timedelta(hours=r.randint(-900, 3000)) if u % 6 else None for u in range(users)}
    for _ in range(events):
        user = min(r.randrange(users), r.randrange(users))
        at = BEGIN + timedelta(seconds=int(r.choice([days, days, 9]) * 86400 * r.random() ** (1 + user % 3)))
        rows.append(Event(user, r.randrange(3), r.choice([None, *range(9)]), at,
                          r.choices(PAGES, [30, 12, 6, 6, 4, 1, 0.6])[0], r.choice(["free", "free", "paid", None]),
                          registered[user], r.choice([200.5, 90.25, 4000.0, None, 0.0]), r.choice("ABCDE") + "é"))
    return rows + rows[::9]


def latest(rows: list[Event]) -> Event:
    """The last event, as profiles and tiers take it."""
    return min(rows, key=lambda x: (-x.ts.timestamp(), -x.sessionId, x.itemInSession is None, -(x.itemInSession or 0),
                                    x.level is not None, x.level or ""))
