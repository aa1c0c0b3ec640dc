"""Client enrichment: browser, OS, device and form factor of each event.

Classification is a pure function of the agent string, written as built-in
``contains`` rules. Enrichment therefore needs no join: the six attributes
are computed in the same projection as the scan, with no shuffle and no
broadcast whose size would grow with the number of distinct agents. The
dimension table is still available for reporting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.functions.agents import AGENT_ATTRIBUTES, agent_attributes


def agent_dimension(log: DataFrame, col: str = "userAgent") -> DataFrame:
    """One row per distinct agent (NULL as one row) with its six attributes."""
    agents = log.select(F.col(col).alias("user_agent")).distinct()
    attrs = agent_attributes(F.col("user_agent"))
    return agents.select("user_agent", *[attrs[a].alias(a) for a in AGENT_ATTRIBUTES])


def enrich_with_agent(log: DataFrame, col: str = "userAgent") -> DataFrame:
    """Add the six client attributes to every event; the row count is unchanged."""
    attrs = agent_attributes(F.col(col))
    return log.withColumns({a: attrs[a] for a in AGENT_ATTRIBUTES})


def _version(agent: Column, pattern: str) -> Column:
    found = F.regexp_extract(agent, pattern, 1)
    return F.when(found != "", F.regexp_replace(found, "_", "."))


def parse_agent_full(log: DataFrame, col: str = "userAgent") -> DataFrame:
    """Families and versions of every distinct agent, like a full agent parser.

    Besides the families of ``agent_dimension`` it extracts the browser
    version and its major part, the OS version, the device brand and the
    layout engine. Wrapping double quotes, as some collectors write them, are
    ignored. The work runs once per distinct agent, not once per event.
    """
    distinct = log.select(F.col(col).alias("user_agent")).distinct()
    agent = F.regexp_replace(F.col("user_agent"), r'^"|"$', "")
    attrs = agent_attributes(agent)
    browser = attrs["browser"]
    browser_version = (
        F.when(browser == "Edge", _version(agent, r"Edg\w*/([\d.]+)"))
        .when(browser == "Opera", _version(agent, r"OPR/([\d.]+)"))
        .when(browser == "IE", F.coalesce(_version(agent, r"MSIE ([\d.]+)"),
                                          _version(agent, r"rv:([\d.]+)")))
        .when(browser == "Firefox", _version(agent, r"Firefox/([\d.]+)"))
        .when(browser == "Chromium", _version(agent, r"Chromium/([\d.]+)"))
        .when(browser == "Chrome", _version(agent, r"Chrome/([\d.]+)"))
        .when(browser.isin("Safari", "Mobile Safari"), _version(agent, r"Version/([\d.]+)"))
    )
    os = attrs["os"]
    os_version = (
        F.when(os == "iOS", _version(agent, r"OS (\d+(?:_\d+)*) like Mac OS X"))
        .when(os == "Android", _version(agent, r"Android ([\d.]+)"))
        .when(os == "Windows", _version(agent, r"Windows NT ([\d.]+)"))
        .when(os == "Mac OS X", _version(agent, r"Mac OS X (\d+(?:[_.]\d+)*)"))
    )
    device = attrs["device"]
    brand = F.when(device.isin("iPad", "iPhone", "Mac"), F.lit("Apple"))
    engine = (F.when(agent.contains("Trident/"), "Trident")
              .when(agent.contains("Gecko/"), "Gecko")
              .when(agent.contains("AppleWebKit/") & agent.contains("Chrome/"), "Blink")
              .when(agent.contains("AppleWebKit/"), "WebKit")
              .otherwise("Other"))
    return distinct.select(
        "user_agent",
        browser.alias("browser_family"),
        browser_version.alias("browser_version"),
        F.get(F.split(browser_version, r"\."), 0).alias("browser_major"),
        os.alias("os_family"),
        os_version.alias("os_version"),
        device.alias("device_family"),
        brand.alias("device_brand"),
        engine.alias("engine"),
        attrs["is_phone"].alias("is_phone"),
        attrs["is_tablet"].alias("is_tablet"),
        attrs["is_computer"].alias("is_computer"),
    )
