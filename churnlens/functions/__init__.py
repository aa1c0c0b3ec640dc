"""Column expressions shared by the operators.

They are built-in Spark expressions only, so they stay inside whole-stage
code generation and never cross into Python.
"""

from churnlens.functions.agents import (agent_attributes, browser_family, device_family,
                                        form_factor_flags, os_family)
from churnlens.functions.location import metropolitan_area, state
from churnlens.functions.text import latin1_utf8_pass, repair_text, transcode
from churnlens.functions.timefns import cohort_month, epoch_ms_to_timestamp, year_week

__all__ = [
    "agent_attributes", "browser_family", "device_family", "form_factor_flags",
    "os_family", "metropolitan_area", "state", "latin1_utf8_pass", "repair_text",
    "transcode", "cohort_month", "epoch_ms_to_timestamp", "year_week",
]
