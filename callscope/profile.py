"""Line profiles: every business rule that differs between report variants.

Operators never hard-code labels, queues or dates; they read them from a
frozen :class:`Profile`.  Four profiles ship with the library:

* ``SERVICE``  – the service line's report (high/low priority queues).
* ``SALES``    – the sales line's report (sales queue, three-level hierarchy,
  booking conversion).
* ``SERVICE_WORKBOOK`` / ``SALES_WORKBOOK`` – the spreadsheet variants of the
  count matrix and class trend, which count today in month-to-date, have no
  baseline override and keep the legacy ``(Unclassified)`` label.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace


@dataclass(frozen=True)
class QueueRule:
    """A queue belongs to the line on dates ``valid_from <= d < valid_to``."""

    queue: str
    valid_from: dt.date | None = None
    valid_to: dt.date | None = None


@dataclass(frozen=True)
class PrefixMerge:
    """Classes starting with any of ``prefixes`` become ``target`` from ``valid_from``."""

    prefixes: tuple[str, ...]
    target: str
    valid_from: dt.date | None = None


@dataclass(frozen=True)
class Profile:
    name: str
    # --- scope -------------------------------------------------------------
    call_type: str
    queues: tuple[QueueRule, ...]
    history_from: dt.date
    months_from: dt.date
    # --- labels ------------------------------------------------------------
    missed_label: str = "Missed"
    # Raw (trimmed) classes that are read as the missed label, after merges.
    missed_aliases: tuple[str, ...] = ("(Unclassified)",)
    merges: tuple[PrefixMerge, ...] = ()
    group_label: str = "Sales Queue"
    collapsed: tuple[str, ...] = ()
    excluded: tuple[str, ...] = ()
    # Under the group label the hierarchy is group -> source class -> code.
    three_levels: bool = False
    # Codes that get no third-level node.
    no_leaf_codes: tuple[str, ...] = ("Missed", "(Unclassified)")
    # Intraday relabelling: alias the legacy label in class and code.
    intraday_alias_codes: bool = True
    intraday_merge: bool = False
    # --- ordering ----------------------------------------------------------
    pinned_top: tuple[str, ...] = ()
    middle: tuple[str, ...] = ()
    pinned_bottom: tuple[str, ...] = ()
    # --- periods -----------------------------------------------------------
    today_in_mtd: bool = False
    # month -> (first, last) date of the baseline period used instead of
    # the whole previous calendar month.
    baseline_overrides: tuple[tuple[dt.date, dt.date, dt.date], ...] = ()
    # --- KPIs --------------------------------------------------------------
    missed_rule: str = "class"          # "class": blank/Missed class; "talk": no talk time
    aht_rule: str = "talk_positive"     # "talk_positive" or "answered"
    transfer_code: str = "user.transferred.to.aq"
    low_priority_queue: str | None = "low_pain_queue"
    survey_campaign: str = "customerSupportInbound"
    survey_queues: tuple[str, ...] = ()
    survey_rule: str = "text"           # "text" (service) or "numeric" (sales)
    csat_weighting: str = "mean_daily"  # "mean_daily" or "ratio"
    # KPIs of the line's KPI report, in display order.
    kpis: tuple[str, ...] = (
        "calls_per_day", "missed_pct", "avg_aht_sec", "agents", "transfer_pct",
        "csat_pct", "repeat_pct", "low_priority_share_pct",
    )
    # --- intraday ----------------------------------------------------------
    intraday_first_hour: int = 8
    intraday_last_hour: int = 22
    intraday_lookback_days: int = 8
    baseline_window: int = 7
    hourly_baseline_decimals: int | None = 1
    red_pct: float = 25.0
    orange_pct: float = 15.0
    # --- conversion --------------------------------------------------------
    leads_from: dt.date | None = None
    lead_class_patterns: tuple[str, ...] = ()
    conversion_days: int = 7
    # --- display -----------------------------------------------------------
    label_prefixes: tuple[str, ...] = ()
    trend_total_rule: str = "sum_of_rounded"   # or "rounded_total"
    workbook: bool = False

    def with_(self, **changes) -> "Profile":
        return replace(self, **changes)


_D = dt.date

# Service line: inbound calls on the two support queues.
SERVICE = Profile(
    name="service",
    call_type="inbound.call.dial",
    queues=(QueueRule("high_pain_queue"), QueueRule("low_pain_queue")),
    history_from=_D(2026, 2, 1),
    months_from=_D(2026, 3, 1),
    missed_label="Missed",
    missed_aliases=("(Unclassified)",),
    # Classes merged into the sales group on the service report.
    merges=(PrefixMerge(("Sales-", "Sales "), "Sales Queue"),),
    collapsed=(
        "Sales Queue",
        "Booking Queue",
        "Missed",
        "Plan Clarification Given",
        "user.forced.logged.off",
        "user.transferred.to.campaign",
    ),
    # Display order of classes: pinned top, listed middle, unlisted (sorted), pinned bottom.
    pinned_top=("Connectivity Issues", "Billing Issues", "Others"),
    middle=(
        "Plan Change",
        "Technician Visit",
        "Refund",
        "Relocation Request",
        "Incomplete Call",
        "campaign.system.disposition",
        "user.forced.logged.off",
        "user.transferred.to.campaign",
    ),
    pinned_bottom=("Sales Queue", "Booking Queue", "Missed"),
    today_in_mtd=False,
    baseline_overrides=((_D(2026, 7, 1), _D(2026, 6, 16), _D(2026, 6, 30)),),
    missed_rule="class",
    aht_rule="talk_positive",
    survey_queues=("high_pain_queue", "low_pain_queue"),
    survey_rule="text",
    csat_weighting="mean_daily",
    intraday_first_hour=8,
    intraday_last_hour=22,
    intraday_lookback_days=8,
    hourly_baseline_decimals=1,
    trend_total_rule="sum_of_rounded",
)

# Sales line: the sales queue, plus the booking queue until it was retired.
SALES = Profile(
    name="sales",
    call_type="inbound.call.dial",
    queues=(QueueRule("sales_queue"), QueueRule("booking_queue", valid_to=_D(2026, 4, 1))),
    history_from=_D(2026, 2, 1),
    months_from=_D(2026, 3, 1),
    missed_label="Missed Calls",
    missed_aliases=("(Unclassified)", "Missed"),
    # Sales-like classes join the group; the slash/underscore spellings only from June.
    merges=(
        PrefixMerge(("Sales-", "Sales "), "Sales Queue"),
        PrefixMerge(("Sales/", "Sale_", "Sale/"), "Sales Queue", valid_from=_D(2026, 6, 1)),
    ),
    collapsed=(
        "Missed Calls",
        "Plan Clarification Given",
        "user.forced.logged.off",
        "user.transferred.to.campaign",
    ),
    # Service-only reasons left out of the sales report.
    excluded=("Connectivity Issues", "Billing Issues"),
    three_levels=True,
    intraday_merge=True,
    pinned_top=("Sales Queue", "Booking Queue"),
    middle=(
        "Others",
        "Plan Change",
        "Technician Visit",
        "Refund",
        "Relocation Request",
        "Incomplete Call",
        "campaign.system.disposition",
        "user.forced.logged.off",
        "user.transferred.to.campaign",
    ),
    pinned_bottom=("Missed Calls",),
    today_in_mtd=True,
    missed_rule="talk",
    aht_rule="answered",
    low_priority_queue=None,
    survey_queues=("sales_queue",),
    survey_rule="numeric",
    csat_weighting="ratio",
    kpis=(
        "calls_per_day", "missed_pct", "avg_aht_sec", "agents", "avg_queue_wait_sec",
        "transfer_pct", "csat_pct", "conversion_pct",
    ),
    intraday_first_hour=8,
    intraday_last_hour=21,
    intraday_lookback_days=7,
    hourly_baseline_decimals=None,
    leads_from=_D(2026, 5, 1),
    # SQL LIKE patterns of lead classes; '_' is a one-character wildcard.
    lead_class_patterns=("Sales-%", "Sales/%", "Sale_%", "Sale/%"),
    conversion_days=7,
    # Display prefixes removed from source-class labels, first match wins.
    label_prefixes=("Sales/Status-", "Sale/Status_", "Sales-", "Sales/", "Sale_", "Sale/"),
)

# Workbook variants: today counts in MTD, no baseline override, and the legacy
# label stays its own (uncollapsed) class.
SERVICE_WORKBOOK = SERVICE.with_(
    name="service_workbook",
    missed_aliases=(),
    intraday_alias_codes=False,
    today_in_mtd=True,
    baseline_overrides=(),
    trend_total_rule="rounded_total",
    workbook=True,
)

SALES_WORKBOOK = SALES.with_(
    name="sales_workbook",
    missed_aliases=("(Unclassified)",),
    merges=(PrefixMerge(("Sales-", "Sales "), "Sales Queue"),),
    three_levels=False,
    today_in_mtd=True,
    trend_total_rule="rounded_total",
    workbook=True,
)
