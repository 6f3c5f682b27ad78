"""Configuration for a report run.

Values are validated on construction, so a job with invalid parameters fails before it reads or
writes anything. Reports never read the system clock: ``today`` is a parameter, so the output is
deterministic for the same settings and sources.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, fields, replace
from datetime import date, datetime
from decimal import Decimal, InvalidOperation
from typing import Any

from quartercast.fiscal_calendar import FiscalCalendar


def _number(name: str, value: object) -> Decimal:
    try:
        number = Decimal(str(value))
    except InvalidOperation:
        raise ValueError(f"{name} must be a number, not {value!r}") from None
    if not number.is_finite():
        raise ValueError(f"{name} must be finite")
    return number


@dataclass(frozen=True)
class Scope:
    """A subtree of the territory hierarchy. A lower level set to ``None`` matches all values."""

    business_unit: str
    region_1: str
    region_2: str | None = None
    region_3: str | None = None

    def __post_init__(self) -> None:
        if not self.business_unit or not self.region_1:
            raise ValueError("a scope needs a business_unit and a region_1")


@dataclass(frozen=True)
class Viewer:
    """The user that a per-viewer report is filtered for. An empty ``email`` matches all users.

    ``region_2`` is the viewer's own region, which some reports use to narrow the scope.
    """

    email: str = ""
    region_2: str | None = None


@dataclass(frozen=True)
class Scenario:
    """Assumptions for the best- and worst-case forecasts.

    The four confidence weights give the expected share of an open deal's ramp, by deal health. The
    growth factors multiply the baseline (1.05 is 5% growth). The adjustments are fixed amounts
    added to every row. Values are stored as decimals so that forecast arithmetic is exact.
    """

    green: Decimal = Decimal("0.9")
    yellow: Decimal = Decimal("0.5")
    red: Decimal = Decimal("0.2")
    unknown: Decimal = Decimal("0.1")
    best_growth: Decimal = Decimal("1.05")
    worst_growth: Decimal = Decimal("0.95")
    best_adjustment: Decimal = Decimal(0)
    worst_adjustment: Decimal = Decimal(0)

    def __post_init__(self) -> None:
        for field in fields(self):
            object.__setattr__(
                self, field.name, _number(field.name, getattr(self, field.name))
            )
        for name in ("green", "yellow", "red", "unknown"):
            if not 0 <= getattr(self, name) <= 1:
                raise ValueError(f"the {name} confidence must be from 0 to 1")
        if min(self.best_growth, self.worst_growth) < 0:
            raise ValueError("growth is a multiplier and cannot be negative")


@dataclass(frozen=True)
class Thresholds:
    """Thresholds for the deal rules and KPIs."""

    stale_after_days: int = 30
    document_min_amount: int = 10_000
    triage_horizon_days: int = 60
    activation_amount: int = 5_000
    fast_stage_days: int = 60

    def __post_init__(self) -> None:
        for field in fields(self):
            value = getattr(self, field.name)
            if not isinstance(value, int) or value < 0:
                raise ValueError(f"{field.name} must be a whole number of at least 0")


@dataclass(frozen=True)
class Links:
    """URL templates for report links. ``{}`` is the placeholder for the record ID."""

    deal: str = "https://crm.example.com/deals/{}"
    request: str = "https://crm.example.com/requests/{}"
    idea: str = "https://ideas.example.com/{}"
    issue: str = "https://issues.example.com/{}"

    def __post_init__(self) -> None:
        for field in fields(self):
            if getattr(self, field.name).count("{}") != 1:
                raise ValueError(f"the {field.name} link must hold '{{}}' exactly once")


@dataclass(frozen=True)
class Settings:
    """All report inputs other than the source tables.

    ``period`` selects the comparison period of the deal change records. ``positive_deals_only``
    excludes open deals without a positive amount, and ``cap_ramps`` prevents a short ramp from
    exceeding its deal's full amount.
    """

    scope: Scope
    today: date
    calendar: FiscalCalendar
    period: str = "week"
    positive_deals_only: bool = False
    cap_ramps: bool = False
    viewer: Viewer = Viewer()
    scenario: Scenario = Scenario()
    thresholds: Thresholds = Thresholds()
    links: Links = Links()

    def __post_init__(self) -> None:
        if not isinstance(self.today, date) or isinstance(self.today, datetime):
            raise ValueError(f"today must be a date, not {self.today!r}")
        if not self.period:
            raise ValueError("the comparison period cannot be empty")
        if not all(
            isinstance(flag, bool)
            for flag in (self.positive_deals_only, self.cap_ramps)
        ):
            raise ValueError("positive_deals_only and cap_ramps must be true or false")

    @classmethod
    def from_mapping(cls, config: Mapping[str, Any]) -> Settings:
        """Build settings from nested mappings, such as a parsed TOML file.

        The ``calendar`` section defaults to the fiscal year of ``today`` and the previous year.
        """
        sections = {
            "scope": Scope,
            "calendar": FiscalCalendar,
            "viewer": Viewer,
            "scenario": Scenario,
            "thresholds": Thresholds,
            "links": Links,
        }
        if not isinstance(config.get("today"), date):
            raise ValueError("the settings need a date called 'today'")
        try:
            parsed = {
                name: section_cls(**config[name])
                for name, section_cls in sections.items()
                if name in config
            }
            return cls(
                **{
                    "calendar": FiscalCalendar.around(config["today"]),
                    **config,
                    **parsed,
                }
            )
        except TypeError as error:
            raise ValueError(
                f"unknown, missing or mistyped setting: {error}"
            ) from error

    @property
    def current_year(self) -> int:
        """The fiscal year that contains ``today``."""
        return self.calendar.year_of(self.today)

    @property
    def viewer_scope(self) -> Scope:
        """The scope narrowed to the viewer's own region, if they have one."""
        return replace(self.scope, region_2=self.viewer.region_2 or self.scope.region_2)


# Used when a job is given no settings. Matches the example organisation in the README.
DEFAULT_SETTINGS = Settings(
    scope=Scope("BU1", "WEST"),
    today=date(2026, 6, 24),
    calendar=FiscalCalendar(first_year=2026),
    viewer=Viewer("ena.vorlith@example.com", region_2="WEST-A"),
)
