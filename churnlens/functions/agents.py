"""Classify HTTP user agents into client attributes with ordered substring rules.

A rule is ``(output, alternatives)``. An alternative is a tuple of substrings
that must all occur; a substring starting with ``!`` must not occur. Matching
is case-sensitive and the first matching rule wins. NULL and empty agents
fall through to the default, ``Other`` (or 0 for the flags).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Browser family rules, in priority order.
BROWSER_RULES = [
    ("Edge", [("Edg",)]),
    ("Opera", [("OPR/",)]),
    ("IE", [("Trident/",), ("MSIE",)]),
    ("Firefox", [("Firefox/",)]),
    ("Chromium", [("Chromium/",)]),
    ("Chrome", [("Chrome/",)]),
    ("Mobile Safari", [("Safari/", "Mobile")]),
    ("Safari", [("Safari/",)]),
]

#: Operating-system family rules, in priority order.
OS_RULES = [
    ("iOS", [("iPhone",), ("iPad",)]),
    ("Android", [("Android",)]),
    ("Windows", [("Windows",)]),
    ("Mac OS X", [("Mac OS X",)]),
    ("Ubuntu", [("Ubuntu",)]),
    ("Linux", [("Linux",)]),
]

#: Device family rules, in priority order.
DEVICE_RULES = [
    ("iPad", [("iPad",)]),
    ("iPhone", [("iPhone",)]),
    ("Mac", [("Macintosh",)]),
]

#: Form factor rules; at most one flag is set, in this priority order.
FORM_FACTOR_RULES = [
    ("is_tablet", [("iPad",), ("Android", "!Mobile")]),
    ("is_phone", [("iPhone",), ("Android",)]),
    ("is_computer", [("Windows NT",), ("Macintosh",), ("X11",)]),
]

AGENT_ATTRIBUTES = ["browser", "os", "device", "is_phone", "is_tablet", "is_computer"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _matches(agent: Column, alternatives) -> Column:
    def one(alt):
        terms = [~agent.contains(s[1:]) if s.startswith("!") else agent.contains(s)
                 for s in alt]
        return reduce(lambda a, b: a & b, terms)
    return reduce(lambda a, b: a | b, [one(alt) for alt in alternatives])


def classify(agent, rules, default="Other") -> Column:
    """First-match classification of an agent column by ordered rules."""
    a = _col(agent)
    expr = None
    for output, alternatives in rules:
        cond = F.coalesce(_matches(a, alternatives), F.lit(False))
        expr = F.when(cond, F.lit(output)) if expr is None else expr.when(cond, F.lit(output))
    return expr.otherwise(F.lit(default))


def browser_family(agent, rules=None) -> Column:
    return classify(agent, rules or BROWSER_RULES)


def os_family(agent, rules=None) -> Column:
    return classify(agent, rules or OS_RULES)


def device_family(agent, rules=None) -> Column:
    return classify(agent, rules or DEVICE_RULES)


def form_factor_flags(agent, rules=None) -> dict[str, Column]:
    """The three 0/1 form-factor flags; the first matching flag wins."""
    kind = classify(agent, rules or FORM_FACTOR_RULES, default="none")
    names = [name for name, _ in (rules or FORM_FACTOR_RULES)]
    return {name: (kind == F.lit(name)).cast("int") for name in names}


def agent_attributes(agent) -> dict[str, Column]:
    """All six client attributes of an agent column, by name."""
    flags = form_factor_flags(agent)
    return {
        "browser": browser_family(agent),
        "os": os_family(agent),
        "device": device_family(agent),
        "is_phone": flags["is_phone"],
        "is_tablet": flags["is_tablet"],
        "is_computer": flags["is_computer"],
    }
