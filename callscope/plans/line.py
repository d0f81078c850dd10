"""One line's report, assembled lazily from the operators.

Every property builds a lazy DataFrame; nothing runs until an action.  Only
``line_calls`` (and the intraday ``recent`` calls) touch call-level rows; the
rest derives from the daily roll-up, the calendar and the taxonomy, which are
bounded by dates x labels.
"""

from __future__ import annotations

import datetime as dt
from collections import deque
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.functions import date_lit
from callscope.operators import calls as C
from callscope.operators import conversion as CV
from callscope.operators import daily as D
from callscope.operators import drill as DR
from callscope.operators import explain as E
from callscope.operators import hierarchy as H
from callscope.operators import highlights as HL
from callscope.operators import intraday as I
from callscope.operators import kpis as K
from callscope.operators import monthly as M
from callscope.operators import periods as P
from callscope.plans import DEFAULT_AS_OF
from callscope.profile import Profile
from callscope.sources import read_table, table_path

#: Reports whose intermediate tables stay cached; older ones are released.
KEPT_REPORTS = 4
_kept: deque[LineReport] = deque()


class LineReport:
    """All report tables of one line for one ``as_of`` date."""

    def __init__(
        self,
        calls: DataFrame,
        profile: Profile,
        as_of: dt.date = DEFAULT_AS_OF,
        surveys: DataFrame | None = None,
        bookings: DataFrame | None = None,
    ):
        self.calls = calls
        self.p = profile
        self.as_of = as_of
        self.surveys = surveys
        self.bookings = bookings

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, profile: Profile, as_of: dt.date = DEFAULT_AS_OF) -> "LineReport":
        # Files may have come since the session last read the folder; tables cached from them are dropped.
        for name in ("calls", "surveys", "bookings"):
            spark.catalog.refreshByPath(table_path(data_dir, name))
        report = cls(
            read_table(spark, data_dir, "calls"),
            profile,
            as_of,
            surveys=read_table(spark, data_dir, "surveys"),
            bookings=read_table(spark, data_dir, "bookings"),
        )
        _kept.append(report)
        while len(_kept) > KEPT_REPORTS:
            _kept.popleft().release()
        return report

    @property
    def history_month(self) -> dt.date:
        return dt.date(self.p.history_from.year, self.p.history_from.month, 1)

    def release(self) -> None:
        """Drop the kept intermediate tables of this report."""
        for name in ("daily_counts", "daily_metrics", "daily_repeat_callers", "daily_conversion", "kpi_inputs", "rollup", "slot_counts"):
            if name in self.__dict__:
                self.__dict__[name].unpersist()

    # ---- call level -----------------------------------------------------
    @cached_property
    def line_calls(self) -> DataFrame:
        return C.line_calls(self.calls, self.p, self.as_of)

    @cached_property
    def daily_counts(self) -> DataFrame:
        # The only call-level aggregate behind the monthly reports.  It is
        # bounded by dates x classes x codes whatever the call volume, and
        # every monthly table reads it several times, so it is kept after its
        # first computation (recomputed from the scan if an executor is lost).
        return D.daily_counts(self.line_calls).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def daily_metrics(self) -> DataFrame:
        # One row per date, read by most KPIs.
        return D.daily_metrics(self.line_calls, self.p).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def daily_repeat_callers(self) -> DataFrame:
        return D.daily_repeat_callers(self.line_calls).persist(StorageLevel.MEMORY_AND_DISK)

    def repeated_records(self) -> DataFrame:
        return D.repeated_records(self.line_calls, self.calls.columns)

    def source_digests(self) -> DataFrame:
        """``(source, call_date, n, digest)``: changes whenever a date's calls or surveys do."""
        calls = D.date_digests(self.line_calls, "call_date", self.calls.columns).withColumn("source", F.lit("calls"))
        if self.surveys is None:
            return calls
        surveys = D.date_digests(self.line_surveys, "survey_date", self.surveys.columns)
        return calls.unionByName(surveys.withColumn("source", F.lit("surveys")))

    # ---- hierarchy ------------------------------------------------------
    @cached_property
    def labelled(self) -> DataFrame:
        return H.label_counts(self.daily_counts, self.p)

    @cached_property
    def rollup(self) -> DataFrame:
        return H.rollup_hierarchy(self.labelled, self.p).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def taxonomy(self) -> DataFrame:
        return H.discover_taxonomy(self.rollup, self.p)

    @cached_property
    def class_ranks(self) -> DataFrame:
        return H.rank_classes(self.taxonomy, self.p)

    @cached_property
    def unlisted_classes(self) -> DataFrame:
        return H.unlisted_classes(self.taxonomy, self.p)

    # ---- calendar -------------------------------------------------------
    @cached_property
    def calendar(self) -> DataFrame:
        return P.observed_calendar(self.labelled)

    @cached_property
    def periods(self) -> DataFrame:
        return P.period_table(self.calendar, self.p, self.as_of)

    def kpi_periods(self, include_as_of: bool | None = None) -> DataFrame:
        return P.kpi_periods(self.calendar, self.p, self.as_of, include_as_of)

    # ---- monthly --------------------------------------------------------
    @cached_property
    def stats_all_months(self) -> DataFrame:
        return M.monthly_node_stats(self.rollup, self.calendar, self.taxonomy, self.p, self.as_of, self.history_month)

    @cached_property
    def stats(self) -> DataFrame:
        return self.stats_all_months.filter(F.col("month") >= date_lit(self.p.months_from))

    @cached_property
    def monthly_averages(self) -> DataFrame:
        nodes = list(H.node_cols(self.p))
        return self.stats_all_months.select("month", *nodes, "mtd_avg", "full_avg")

    @cached_property
    def monthly_spikes(self) -> DataFrame:
        return M.monthly_spikes(self.stats, self.p)

    @cached_property
    def baseline_override(self) -> DataFrame:
        nodes = list(H.node_cols(self.p))
        return self.stats.select("month", *nodes, "baseline_avg", F.col("previous_full_avg").alias("prev_full_avg"))

    @cached_property
    def day_grid(self) -> DataFrame:
        return M.fill_day_grid(self.rollup, self.calendar, self.taxonomy, self.p, self.p.history_from, self.as_of)

    @cached_property
    def daily_spikes(self) -> DataFrame:
        grid = self.day_grid.filter(F.col("call_date") >= date_lit(self.p.months_from))
        return M.daily_spikes(grid, self.stats, self.p)

    def rise_reasons(self) -> DataFrame:
        return E.rise_reasons(self.day_grid, self.stats, self.p)

    @cached_property
    def class_trend(self) -> DataFrame:
        return M.monthly_class_trend(self.stats_all_months, self.p)

    @cached_property
    def rank_children(self) -> DataFrame:
        return M.rank_children(self.monthly_spikes)

    @cached_property
    def top_code_trend(self) -> DataFrame:
        return M.top_code_trend(self.rollup, self.stats_all_months)

    def filter_trend(self, cls: str) -> DataFrame:
        parents = M.code_parents(self.taxonomy, self.class_ranks)
        return M.filter_trend(self.top_code_trend, parents, cls)

    @cached_property
    def hide_idle_rows(self) -> DataFrame:
        return M.hide_idle_rows(self.day_grid, self.p, self.as_of)

    @cached_property
    def shorten_labels(self) -> DataFrame:
        return H.shorten_labels(self.rollup, self.p)

    # ---- highlights -----------------------------------------------------
    @cached_property
    def month_highlights(self) -> DataFrame:
        cur, code_base, class_base = HL.month_window_tables(self.periods, self.p)
        return HL.highlights(self.rollup, cur, code_base, class_base, self.class_ranks)

    @cached_property
    def recent_highlights(self) -> DataFrame:
        # The latest month with calls: on the first of a month, before any call, the one before.
        latest = self.calendar.agg(F.max("month")).first()[0] or dt.date(self.as_of.year, self.as_of.month, 1)
        cur = HL.recent_days_table(self.calendar, self.as_of, latest)
        _, code_base, class_base = HL.month_window_tables(self.periods, self.p)
        code_base = code_base.filter(F.col("month") == date_lit(latest))
        class_base = class_base.filter(F.col("month") == date_lit(latest))
        return HL.highlights(self.rollup, cur, code_base, class_base, self.class_ranks)

    # ---- KPIs -----------------------------------------------------------
    @cached_property
    def line_surveys(self) -> DataFrame:
        return D.scope_surveys(self.surveys, self.p)

    @cached_property
    def daily_csat(self) -> DataFrame:
        return D.daily_csat(self.line_surveys, self.p)

    @cached_property
    def observed_csat(self) -> DataFrame:
        """Daily satisfaction on observed call dates only (survey-only dates vanish)."""
        return self.daily_csat.join(self.calendar.select("call_date"), "call_date", "left_semi")

    @cached_property
    def align_daily(self) -> DataFrame:
        return D.align_daily(self.calendar, self.daily_metrics, self.daily_csat)

    def period_means(self) -> DataFrame:
        return K.period_means(self.daily_metrics, self.kpi_periods(), self.p, self.as_of)

    def missed_rate(self) -> DataFrame:
        return K.missed_rate(self.daily_metrics, self.kpi_periods(), self.p, self.as_of)

    def transfer_rate(self) -> DataFrame:
        transfers = K.daily_transfers(self.labelled, self.p)
        return K.transfer_rate(self.daily_metrics, transfers, self.kpi_periods(), self.p, self.as_of)

    def csat_rate(self) -> DataFrame:
        # Satisfaction leaves today out of month-to-date on both lines.
        return K.csat_rate(self.observed_csat, self.kpi_periods(include_as_of=False), self.p, self.as_of)

    def repeat_rate(self) -> DataFrame:
        return K.repeat_rate(self.daily_repeat_callers, self.kpi_periods(), self.p, self.as_of)

    def queue_share(self) -> DataFrame:
        return K.queue_share(self.daily_metrics, self.kpi_periods(), self.p, self.as_of)

    @cached_property
    def month_summary(self) -> DataFrame:
        return K.month_summary(self.daily_metrics, self.labelled, self.p, self.as_of)

    def today_summary(self) -> DataFrame:
        return K.today_summary(self.daily_metrics, self.as_of)

    def overall_summary(self) -> DataFrame:
        return K.overall_summary(self.month_summary, self.daily_metrics, self.taxonomy)

    # ---- conversion -----------------------------------------------------
    @cached_property
    def first_calls(self) -> DataFrame:
        return CV.first_calls(CV.select_leads(self.line_calls, self.p))

    @cached_property
    def clean_bookings(self) -> DataFrame:
        return CV.clean_bookings(self.bookings)

    @cached_property
    def converted_leads(self) -> DataFrame:
        return CV.converted_leads(self.first_calls, self.clean_bookings, self.p.conversion_days)

    def conversion_rate(self) -> DataFrame:
        return K.conversion_rate(self.daily_conversion, self.kpi_periods(), self.p, self.as_of)

    def open_leads(self) -> DataFrame:
        days = self.p.conversion_days
        leads = CV.first_calls(CV.select_leads(self.recent(days), self.p))
        return CV.open_leads(leads, self.clean_bookings, self.as_of, days)

    # ---- drill ----------------------------------------------------------
    def drill(self, cell: DR.Cell) -> DataFrame:
        return DR.drill(self.line_calls, self.p, cell)

    # ---- intraday -------------------------------------------------------
    def recent(self, days: int | None = None) -> DataFrame:
        return C.recent_calls(self.calls, self.p, self.as_of, days)

    @cached_property
    def hourly_counts(self) -> DataFrame:
        return I.hourly_counts(self.recent(8))

    @cached_property
    def hourly_agents(self) -> DataFrame:
        return I.hourly_agents(self.recent(8), self.p)

    @cached_property
    def intraday_recent(self) -> DataFrame:
        return I.intraday_labels(self.recent(), self.p)

    @cached_property
    def slot_counts(self) -> DataFrame:
        """Calls per (date, hour, class, code) of the lookback: the one call-level
        aggregate behind the intraday view, kept once computed."""
        return I.slot_counts(self.intraday_recent).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def lookback_dates(self) -> DataFrame:
        return I.lookback_dates(self.slot_counts)

    @cached_property
    def hour_grid(self) -> DataFrame:
        return I.fill_hour_grid(self.slot_counts, self.lookback_dates, self.p, self.as_of)

    @cached_property
    def hourly_baseline(self) -> DataFrame:
        return I.hourly_baseline(self.hour_grid, self.p)

    @cached_property
    def hourly_severity(self) -> DataFrame:
        return I.hourly_severity(self.hourly_baseline, self.p)

    @cached_property
    def hourly_tiered_spikes(self) -> DataFrame:
        return I.hourly_tiered_spikes(self.hourly_baseline)

    @cached_property
    def driver_baselines(self) -> DataFrame:
        return I.driver_baselines(self.slot_counts, self.lookback_dates, self.p)

    def intraday_pace(self) -> DataFrame:
        return I.intraday_pace(self.hourly_severity)

    def service_spike_drivers(self) -> DataFrame:
        return I.service_spike_drivers(self.driver_baselines, self.hourly_severity)

    def sales_spike_drivers(self) -> DataFrame:
        return I.sales_spike_drivers(self.driver_baselines, self.hourly_tiered_spikes)

    def attach_staffing(self) -> DataFrame:
        slots = self.hourly_tiered_spikes.select("call_date", "call_hour", "call_count")
        return I.attach_staffing(slots, self.hourly_agents)

    def active_labels(self) -> DataFrame:
        return I.active_labels(self.driver_baselines)

    # ---- KPI report -------------------------------------------------------
    @cached_property
    def daily_conversion(self) -> DataFrame:
        """``(call_date, leads, converted)`` per lead date."""
        marked = CV.mark_converted(self.first_calls, self.clean_bookings, self.p.conversion_days)
        daily = marked.groupBy("call_date").agg(F.count(F.lit(1)).alias("leads"), F.count_if("converted").alias("converted"))
        return daily.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def kpi_inputs(self) -> DataFrame:
        """One row per observed date with the sums and means behind all of the line's KPIs."""
        parts = [K.daily_label_inputs(self.labelled, self.p), self.daily_metrics, self.daily_csat]
        if "repeat_pct" in self.p.kpis:
            repeats = self.daily_repeat_callers
            parts.append(repeats.select("call_date", F.col("total_calls").alias("known_calls"), F.col("unique_callers").alias("known_callers")))
        if "conversion_pct" in self.p.kpis:
            parts.append(self.daily_conversion)
        return K.merged_dates(parts).persist(StorageLevel.MEMORY_AND_DISK)

    def daily_kpis(self) -> DataFrame:
        """``(call_date, kpi, value)``: each of the line's KPIs on each observed date."""
        return K.daily_kpis(self.kpi_inputs, self.p)

    def period_kpis(self) -> DataFrame:
        """``(month, period, kpi, value)``: each of the line's KPIs for the MTD and baseline periods."""
        return K.period_kpis(self.kpi_inputs, P.kpi_periods(self.kpi_inputs, self.p, self.as_of), self.p, self.as_of)
