"""Consumption forecasting and deal analytics for businesses with usage-based revenue."""

from quartercast.fiscal_calendar import FiscalCalendar
from quartercast.settings import (
    DEFAULT_SETTINGS,
    Links,
    Scenario,
    Scope,
    Settings,
    Thresholds,
    Viewer,
)

__all__ = [
    "DEFAULT_SETTINGS",
    "FiscalCalendar",
    "Links",
    "Scenario",
    "Scope",
    "Settings",
    "Thresholds",
    "Viewer",
]
