"""Reference SQL (DuckDB dialect) for the sales line's monthly and headline views."""

from callscope.plans.reference_sql import (
    _SPIKE, HOURLY_TIERED_SPIKES_SALES, SALES_CALLS, SALES_LABELS, SALES_MONTHLY_SPIKES, SERVICE_METRICS, _with,
)

_SALES = _with(SALES_CALLS, SALES_LABELS)

# The workbook knows no slash or underscore spellings, keeps 'Missed' as a class and has two levels.
_WORKBOOK = _with(SALES_CALLS) + """
, lab AS (
  SELECT *, CASE WHEN starts_with(cls, 'Sales-') OR starts_with(cls, 'Sales ') THEN 'Sales Queue'
                 WHEN cls = '(Unclassified)' THEN 'Missed Calls' ELSE cls END AS l1 FROM sc
),
kept AS (
  SELECT *, CASE WHEN l1 NOT IN ('Missed Calls', 'Plan Clarification Given', 'user.forced.logged.off',
                                 'user.transferred.to.campaign') THEN cd END AS l2
  FROM lab WHERE l1 NOT IN ('Connectivity Issues', 'Billing Issues')
),
nodes_daily AS (
  SELECT call_date, 0 AS level, NULL::VARCHAR AS l1, NULL::VARCHAR AS l2, NULL::VARCHAR AS l3, count(*) AS call_count FROM kept GROUP BY call_date
  UNION ALL SELECT call_date, 1, l1, NULL, NULL, count(*) FROM kept GROUP BY call_date, l1
  UNION ALL SELECT call_date, 2, l1, l2, NULL, count(*) FROM kept WHERE l2 IS NOT NULL GROUP BY call_date, l1, l2
),
obs AS (SELECT DISTINCT call_date, date_trunc('month', call_date)::DATE AS month FROM kept),
tax AS (SELECT DISTINCT level, l1, l2, l3 FROM nodes_daily)"""

_AVERAGES = SALES_MONTHLY_SPIKES[len(_SALES) : SALES_MONTHLY_SPIKES.rindex("\nSELECT month, level")]
_SAME_NODE = "x.level = y.level AND x.l1 IS NOT DISTINCT FROM y.l1 AND x.l2 IS NOT DISTINCT FROM y.l2 AND x.l3 IS NOT DISTINCT FROM y.l3"

_MATRIX = _AVERAGES + f"""
, days AS (
  SELECT y.*, o.call_date, coalesce(x.call_count, 0) AS n
  FROM mt y JOIN obs o USING (month) LEFT JOIN nodes_daily x ON x.call_date = o.call_date AND {_SAME_NODE}
),
cells AS (
  SELECT month, level, l1, l2, l3, 'mtd' AS period, v, b FROM mt
  UNION ALL SELECT month, level, l1, l2, l3, 'prev', b, NULL FROM mt
  UNION ALL SELECT month, level, l1, l2, l3, strftime(call_date, '%Y-%m-%d'), n, v FROM days
),
now AS (SELECT DISTINCT level, l1, l2, l3 FROM nodes_daily WHERE call_date >= DATE '2026-07-01')
SELECT month, level, l1, l2, l3, period, CAST(v AS DOUBLE) AS call_count_avg, {_SPIKE.split(" AS is_spike")[0]} AS is_spike
FROM cells y WHERE month < DATE '2026-07-01' OR EXISTS (SELECT 1 FROM now x WHERE {_SAME_NODE})
"""

_TREND = """
, months AS (SELECT month, count(*) AS days FROM obs GROUP BY month),
cells AS (
  SELECT m.month, c.l1 AS class, coalesce((SELECT sum(n.call_count) FROM nodes_daily n
    WHERE n.level = 1 AND n.l1 = c.l1 AND date_trunc('month', n.call_date) = m.month), 0) / m.days AS avg
  FROM months m CROSS JOIN (SELECT DISTINCT l1 FROM tax WHERE level = 1) c
),
rounded AS (SELECT *, CAST(round_even(avg, 0) AS BIGINT) AS avg_int FROM cells),
total AS (
  SELECT m.month, (SELECT sum(call_count) FROM nodes_daily n WHERE n.level = 0 AND date_trunc('month', n.call_date) = m.month) / m.days AS avg
  FROM months m
)
SELECT * FROM rounded
UNION ALL
"""

_MONTHS = SERVICE_METRICS[: SERVICE_METRICS.index("FROM sc") + len("FROM sc")] + "\n)" + """,
met AS (
  SELECT call_date, count(*) AS total_calls, count(*) FILTER (user_talk_time IS NULL OR user_talk_time = '00:00:00') AS missed_calls,
    avg(coalesce(talk_s, 0) + coalesce(acw_s, 0)) FILTER (user_talk_time <> '00:00:00') AS avg_aht_sec
  FROM dur GROUP BY call_date
),
summary AS (
  SELECT m.month,
    (SELECT sum(call_count) FROM nodes_daily n WHERE n.level = 0 AND date_trunc('month', n.call_date) = m.month)::BIGINT AS total_calls,
    (SELECT count(DISTINCT (l1, l2)) FROM nodes_daily n WHERE n.level = 2 AND date_trunc('month', n.call_date) = m.month) AS reason_pairs,
    (SELECT CAST(printf('%.1f', sum(missed_calls) * 100 / sum(total_calls)) AS DOUBLE) FROM met d WHERE date_trunc('month', d.call_date) = m.month) AS missed_pct,
    (SELECT avg(avg_aht_sec) FROM met d WHERE date_trunc('month', d.call_date) = m.month) AS avg_aht_sec
  FROM (SELECT DISTINCT month FROM obs WHERE month >= DATE '2026-03-01') m
)"""

SALES_SQL = {
    "sales_month_matrix": _SALES + _MATRIX,
    "sales_workbook_month_matrix": "SELECT * EXCLUDE (l3) FROM (" + _WORKBOOK + _MATRIX + ")",
    "sales_class_trend": _SALES + _TREND + "SELECT month, '__TOTAL__', avg, (SELECT sum(avg_int) FROM rounded r WHERE r.month = t.month)::BIGINT FROM total t",
    "sales_workbook_class_trend": _WORKBOOK + _TREND + "SELECT month, '__TOTAL__', avg, CAST(round_even(avg, 0) AS BIGINT) FROM total",
    "sales_top_code_trend": _SALES + """
, top AS (
  SELECT l2 AS code, CAST(row_number() OVER (ORDER BY sum(call_count) DESC, l2 COLLATE "C") AS INTEGER) AS code_rank
  FROM nodes_daily WHERE level = 2 GROUP BY l2 QUALIFY code_rank <= 15
)
SELECT t.code, m.month, coalesce((SELECT sum(n.call_count) FROM nodes_daily n
  WHERE n.level = 2 AND n.l2 = t.code AND date_trunc('month', n.call_date) = m.month), 0) / m.days AS avg, t.code_rank
FROM top t CROSS JOIN (SELECT month, count(*) AS days FROM obs GROUP BY month) m
""",
    "sales_month_summary": _SALES + "," + _MONTHS + "\nSELECT * FROM summary",
    "sales_overall_summary": _SALES + "," + _MONTHS + """
SELECT (SELECT count(DISTINCT month) FROM obs) AS months, (SELECT count(*) FROM tax WHERE level = 1) AS classes,
  (SELECT count(*) FROM tax WHERE level = 2) AS codes, coalesce(sum(total_calls), 0)::BIGINT AS total_calls,
  CAST(printf('%.1f', coalesce(avg(missed_pct), 0)) AS DOUBLE) AS missed_pct, (SELECT avg(avg_aht_sec) FROM met) AS avg_aht_sec
FROM summary
""",
    "sales_intraday_pace": "WITH slots AS (" + HOURLY_TIERED_SPIKES_SALES + """),
totals AS (
  SELECT call_date, coalesce(sum(call_count), 0)::BIGINT AS calls, coalesce(sum(baseline) FILTER (call_count IS NOT NULL), 0.0) AS baseline_sum,
    count(*) FILTER (is_spike) AS spike_slots
  FROM slots GROUP BY call_date
)
SELECT call_date, calls, baseline_sum, spike_slots,
  CASE WHEN baseline_sum = 0 THEN 0 ELSE floor((calls - baseline_sum) / baseline_sum * 100 + 0.5)::BIGINT END AS diff_pct
FROM totals
""",
}
