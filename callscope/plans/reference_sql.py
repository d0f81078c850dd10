"""Reference SQL (DuckDB dialect) stating what the jobs of the same name return.

Each statement reads the raw ``calls``, ``surveys`` and ``bookings`` tables
(registered as views) and is written independently of the Spark code, from
the rules of each report; the test suite runs it in DuckDB and compares the
rows with the Spark job.  Shared scoping and labelling steps are constants
prepended as common table expressions.
"""

# Reporting date and history floor of the delivered exports.
AS_OF = "DATE '2026-07-14'"
HISTORY_FROM = "DATE '2026-02-01'"

SERVICE_CALLS = f"""
sc AS (
  SELECT *,
    CAST(call_time AS DATE) AS call_date,
    CAST(hour(call_time) AS INTEGER) AS call_hour,
    date_trunc('month', CAST(call_time AS DATE))::DATE AS month,
    COALESCE(NULLIF(trim(disposition_class, ' '), ''), 'Missed') AS cls,
    COALESCE(NULLIF(trim(disposition_code, ' '), ''), 'Missed') AS cd
  FROM calls
  WHERE call_type = 'inbound.call.dial'
    AND queue_name IN ('high_pain_queue', 'low_pain_queue')
    AND CAST(call_time AS DATE) BETWEEN {HISTORY_FROM} AND {AS_OF}
)"""

SALES_CALLS = f"""
sc AS (
  SELECT *,
    CAST(call_time AS DATE) AS call_date,
    CAST(hour(call_time) AS INTEGER) AS call_hour,
    date_trunc('month', CAST(call_time AS DATE))::DATE AS month,
    COALESCE(NULLIF(trim(disposition_class, ' '), ''), 'Missed') AS cls,
    COALESCE(NULLIF(trim(disposition_code, ' '), ''), 'Missed') AS cd
  FROM calls
  WHERE call_type = 'inbound.call.dial'
    AND (queue_name = 'sales_queue'
         OR (queue_name = 'booking_queue' AND CAST(call_time AS DATE) < DATE '2026-04-01'))
    AND CAST(call_time AS DATE) BETWEEN {HISTORY_FROM} AND {AS_OF}
)"""

# Service report labels: sales-like classes merge, the legacy label is missed,
# and collapsed classes have no children.
SERVICE_COLLAPSED = (
    "('Sales Queue', 'Booking Queue', 'Missed', 'Plan Clarification Given', "
    "'user.forced.logged.off', 'user.transferred.to.campaign')"
)

SERVICE_LABELS = f"""
lab AS (
  SELECT *,
    CASE WHEN starts_with(cls, 'Sales-') OR starts_with(cls, 'Sales ') THEN 'Sales Queue'
         WHEN cls = '(Unclassified)' THEN 'Missed' ELSE cls END AS l1,
    CASE WHEN cd = '(Unclassified)' THEN 'Missed' ELSE cd END AS code2
  FROM sc
),
nodes_daily AS (
  SELECT call_date, 0 AS level, NULL::VARCHAR AS l1, NULL::VARCHAR AS l2, count(*) AS call_count
  FROM lab GROUP BY call_date
  UNION ALL
  SELECT call_date, 1, l1, NULL::VARCHAR, count(*) FROM lab GROUP BY call_date, l1
  UNION ALL
  SELECT call_date, 2, l1, code2, count(*) FROM lab
  WHERE l1 NOT IN {SERVICE_COLLAPSED} GROUP BY call_date, l1, code2
),
obs AS (SELECT DISTINCT call_date, date_trunc('month', call_date)::DATE AS month FROM sc),
tax AS (SELECT DISTINCT level, l1, l2 FROM nodes_daily)"""

# Workbook labels: the legacy label stays its own (uncollapsed) class.
WORKBOOK_LABELS = f"""
lab AS (
  SELECT *,
    CASE WHEN starts_with(cls, 'Sales-') OR starts_with(cls, 'Sales ') THEN 'Sales Queue' ELSE cls END AS l1,
    cd AS code2
  FROM sc
),
nodes_daily AS (
  SELECT call_date, 0 AS level, NULL::VARCHAR AS l1, NULL::VARCHAR AS l2, count(*) AS call_count
  FROM lab GROUP BY call_date
  UNION ALL
  SELECT call_date, 1, l1, NULL::VARCHAR, count(*) FROM lab GROUP BY call_date, l1
  UNION ALL
  SELECT call_date, 2, l1, code2, count(*) FROM lab
  WHERE l1 NOT IN {SERVICE_COLLAPSED} GROUP BY call_date, l1, code2
),
obs AS (SELECT DISTINCT call_date, date_trunc('month', call_date)::DATE AS month FROM sc),
tax AS (SELECT DISTINCT level, l1, l2 FROM nodes_daily)"""

SALES_LABELS = """
lab AS (
  SELECT *,
    CASE WHEN starts_with(cls, 'Sales-') OR starts_with(cls, 'Sales ') THEN 'Sales Queue'
         WHEN call_date >= DATE '2026-06-01'
              AND (starts_with(cls, 'Sales/') OR starts_with(cls, 'Sale_') OR starts_with(cls, 'Sale/'))
           THEN 'Sales Queue'
         WHEN cls IN ('(Unclassified)', 'Missed') THEN 'Missed Calls'
         ELSE cls END AS l1
  FROM sc
),
kept AS (
  SELECT *,
    CASE WHEN l1 IN ('Missed Calls', 'Plan Clarification Given', 'user.forced.logged.off',
                     'user.transferred.to.campaign') THEN NULL
         WHEN l1 = 'Sales Queue' THEN cls ELSE cd END AS l2,
    CASE WHEN l1 = 'Sales Queue' AND cd NOT IN ('Missed', '(Unclassified)') THEN cd END AS l3
  FROM lab WHERE l1 NOT IN ('Connectivity Issues', 'Billing Issues')
),
nodes_daily AS (
  SELECT call_date, 0 AS level, NULL::VARCHAR AS l1, NULL::VARCHAR AS l2, NULL::VARCHAR AS l3, count(*) AS call_count
  FROM kept GROUP BY call_date
  UNION ALL
  SELECT call_date, 1, l1, NULL, NULL, count(*) FROM kept GROUP BY call_date, l1
  UNION ALL
  SELECT call_date, 2, l1, l2, NULL, count(*) FROM kept WHERE l2 IS NOT NULL GROUP BY call_date, l1, l2
  UNION ALL
  SELECT call_date, 3, l1, l2, l3, count(*) FROM kept WHERE l3 IS NOT NULL GROUP BY call_date, l1, l2, l3
),
obs AS (SELECT DISTINCT call_date, date_trunc('month', call_date)::DATE AS month FROM kept),
tax AS (SELECT DISTINCT level, l1, l2, l3 FROM nodes_daily)"""

# Daily service metrics; durations are valid only as H:MM:SS or HH:MM:SS under 24 hours.
SERVICE_METRICS = """
dur AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(user_talk_time, ''), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
          AND CAST(split_part(user_talk_time, ':', 1) AS INT) < 24
          AND CAST(split_part(user_talk_time, ':', 2) AS INT) < 60
          AND CAST(split_part(user_talk_time, ':', 3) AS INT) < 60
         THEN CAST(split_part(user_talk_time, ':', 1) AS BIGINT) * 3600
            + CAST(split_part(user_talk_time, ':', 2) AS BIGINT) * 60
            + CAST(split_part(user_talk_time, ':', 3) AS BIGINT) END AS talk_s,
    CASE WHEN regexp_full_match(coalesce(acw_duration, ''), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
          AND CAST(split_part(acw_duration, ':', 1) AS INT) < 24
          AND CAST(split_part(acw_duration, ':', 2) AS INT) < 60
          AND CAST(split_part(acw_duration, ':', 3) AS INT) < 60
         THEN CAST(split_part(acw_duration, ':', 1) AS BIGINT) * 3600
            + CAST(split_part(acw_duration, ':', 2) AS BIGINT) * 60
            + CAST(split_part(acw_duration, ':', 3) AS BIGINT) END AS acw_s,
    CASE WHEN regexp_full_match(coalesce(ivr_time, ''), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
          AND CAST(split_part(ivr_time, ':', 1) AS INT) < 24
          AND CAST(split_part(ivr_time, ':', 2) AS INT) < 60
          AND CAST(split_part(ivr_time, ':', 3) AS INT) < 60
         THEN CAST(split_part(ivr_time, ':', 1) AS BIGINT) * 3600
            + CAST(split_part(ivr_time, ':', 2) AS BIGINT) * 60
            + CAST(split_part(ivr_time, ':', 3) AS BIGINT) END AS ivr_s
  FROM sc
),
met AS (
  SELECT call_date,
    count(*) AS total_calls,
    CAST(sum(CASE WHEN trim(disposition_class, ' ') IS NULL OR trim(disposition_class, ' ') IN ('', 'Missed') THEN 1 ELSE 0 END) AS BIGINT) AS missed_calls,
    avg(CASE WHEN talk_s > 0 THEN talk_s + coalesce(acw_s, 0) END) AS avg_aht_sec,
    count(DISTINCT user_id) AS agents_logged,
    CAST(sum(CASE WHEN queue_name = 'low_pain_queue' THEN 1 ELSE 0 END) AS BIGINT) AS low_pain_calls
  FROM dur GROUP BY call_date
)"""

SERVICE_CSAT = f"""
sv AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(call_date_and_time, ' '), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}} [AP]M')
         THEN try_strptime(trim(call_date_and_time, ' '), '%m/%d/%y %I:%M %p') END AS st
  FROM surveys
),
csat AS (
  SELECT CAST(st AS DATE) AS call_date,
    count(*) AS total_surveyed,
    CAST(sum(CASE WHEN feedback_input IS NOT NULL AND trim(feedback_input, ' ') <> ''
                   AND feedback_input NOT IN ('No Input', 'Invalid Input') THEN 1 ELSE 0 END) AS BIGINT) AS total_responded,
    CAST(sum(CASE WHEN feedback_input IN ('4', '5') THEN 1 ELSE 0 END) AS BIGINT) AS csat_satisfied
  FROM sv
  WHERE source_campaign = 'customerSupportInbound'
    AND queue_name IN ('high_pain_queue', 'low_pain_queue')
    AND st IS NOT NULL AND CAST(st AS DATE) >= {HISTORY_FROM}
  GROUP BY 1
)"""

SERVICE_PERIODS = """
months AS (SELECT UNNEST(generate_series(DATE '2026-03-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month),
grid AS (SELECT month, period FROM months, (VALUES ('mtd'), ('baseline')) p(period)),
per AS (
  SELECT m.month, 'mtd' AS period, o.call_date FROM months m JOIN obs o
    ON o.month = m.month AND o.call_date < DATE '2026-07-14'
  UNION ALL
  SELECT m.month, 'baseline', o.call_date FROM months m JOIN obs o
    ON m.month <> DATE '2026-07-01' AND o.month = m.month - INTERVAL 1 MONTH
  UNION ALL
  SELECT DATE '2026-07-01', 'baseline', o.call_date FROM obs o
    WHERE o.call_date BETWEEN DATE '2026-06-16' AND DATE '2026-06-30'
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts) + "\n"


DAILY_COUNTS = _with(SERVICE_CALLS) + """
SELECT call_date, cls AS disposition_class, cd AS disposition_code, count(*) AS call_count
FROM sc GROUP BY ALL
"""

SALES_DAILY_COUNTS = _with(SALES_CALLS) + """
SELECT call_date, cls AS disposition_class, cd AS disposition_code, count(*) AS call_count
FROM sc GROUP BY ALL
"""

SERVICE_DAILY_METRICS = _with(SERVICE_CALLS, SERVICE_METRICS) + "SELECT * FROM met"

SALES_DAILY_METRICS = _with(SALES_CALLS, SERVICE_METRICS.replace("FROM sc", "FROM sc")) + """
SELECT call_date,
  count(*) AS total_calls,
  CAST(sum(CASE WHEN user_talk_time IS NULL OR user_talk_time = '00:00:00' THEN 1 ELSE 0 END) AS BIGINT) AS missed_calls,
  avg(CASE WHEN NOT (user_talk_time IS NULL OR user_talk_time = '00:00:00')
           THEN coalesce(talk_s, 0) + coalesce(acw_s, 0) END) AS avg_aht_sec,
  count(DISTINCT user_id) AS agents_logged,
  avg(coalesce(ivr_s, 0)) AS avg_queue_wait_sec
FROM dur GROUP BY call_date
"""

HOURLY_COUNTS = _with(SERVICE_CALLS) + """
SELECT call_date, call_hour, cls AS disposition_class, cd AS disposition_code, count(*) AS call_count
FROM sc WHERE call_date >= DATE '2026-07-06' GROUP BY ALL
"""

HOURLY_AGENTS = _with(SALES_CALLS) + """
SELECT call_date, call_hour, count(DISTINCT user_id) AS agents_on_call
FROM sc
WHERE call_date >= DATE '2026-07-06' AND user_id IS NOT NULL
  AND NOT (user_talk_time IS NULL OR user_talk_time = '00:00:00')
GROUP BY ALL
"""

SERVICE_DAILY_CSAT = _with(SERVICE_CSAT) + "SELECT * FROM csat"

SALES_DAILY_CSAT = _with(SERVICE_CSAT.split("csat AS")[0].rstrip().rstrip(",")) + f"""
, scored AS (
  SELECT CAST(st AS DATE) AS call_date,
    CASE WHEN regexp_full_match(trim(feedback_input, ' '), '[0-9]+') THEN CAST(trim(feedback_input, ' ') AS HUGEINT) END AS score
  FROM sv
  WHERE source_campaign = 'customerSupportInbound' AND queue_name = 'sales_queue'
    AND st IS NOT NULL AND CAST(st AS DATE) >= {HISTORY_FROM}
)
SELECT call_date, count(*) AS surveys_sent,
  count(score) AS numeric_responses,
  CAST(sum(CASE WHEN score IN (4, 5) THEN 1 ELSE 0 END) AS BIGINT) AS satisfied,
  CASE WHEN count(score) = 0 THEN 0.0
       ELSE CAST(round(CAST(sum(CASE WHEN score IN (4, 5) THEN 1 ELSE 0 END) AS DECIMAL(38, 10)) * 100
                       / count(score), 1) AS DOUBLE) END AS csat_pct
FROM scored GROUP BY call_date
"""

DAILY_REPEAT_CALLERS = _with(SERVICE_CALLS) + """
, pc AS (
  SELECT call_date, trim(phone, ' ') AS caller, count(*) AS n
  FROM sc WHERE phone IS NOT NULL AND trim(phone, ' ') <> '' GROUP BY ALL
)
SELECT call_date, count(*) AS unique_callers, CAST(sum(n) AS BIGINT) AS total_calls,
  CAST(sum(CASE WHEN n > 1 THEN 1 ELSE 0 END) AS BIGINT) AS repeat_callers
FROM pc GROUP BY call_date
"""

FIRST_CALLS = _with(SALES_CALLS) + """
, leads AS (
  SELECT call_date, call_time, regexp_replace(phone, '[^0-9]', '', 'g') AS digits
  FROM sc
  WHERE call_date >= DATE '2026-05-01' AND phone IS NOT NULL AND trim(phone, ' ') <> ''
    AND (trim(disposition_class, ' ') LIKE 'Sales-%' OR trim(disposition_class, ' ') LIKE 'Sales/%'
         OR trim(disposition_class, ' ') LIKE 'Sale_%' OR trim(disposition_class, ' ') LIKE 'Sale/%')
)
SELECT call_date, right(digits, 10) AS phone_key, date_trunc('second', min(call_time)) AS first_call_time
FROM leads WHERE length(digits) >= 10 GROUP BY ALL
"""

PHONE_KEYS = """
SELECT call_id, call_time, right(regexp_replace(phone, '[^0-9]', '', 'g'), 10) AS phone_key
FROM calls WHERE length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10
"""

DRILL_COLUMNS_SQL = (
    "call_id, call_time, phone, user_id, user_name, disposition_class, disposition_code, "
    "user_talk_time, acw_duration, customer_talk_time, hangup_details, call_notes"
)

DRILL_SERVICE = _with(SERVICE_CALLS, SERVICE_LABELS.split("nodes_daily AS")[0].rstrip().rstrip(",")) + f"""
SELECT {DRILL_COLUMNS_SQL} FROM lab
WHERE l1 = 'Connectivity Issues' AND code2 = 'No Internet'
  AND call_date >= DATE '2026-06-01' AND call_date < DATE '2026-07-01'
"""

DRILL_SALES = _with(SALES_CALLS) + f"""
SELECT {DRILL_COLUMNS_SQL} FROM sc
WHERE cls = 'Sale_Coverage Check' AND cd = 'Serviceable'
  AND call_date >= DATE '2026-06-01' AND call_date < DATE '2026-07-01'
"""

ROLLUP_HIERARCHY_SERVICE = _with(SERVICE_CALLS, SERVICE_LABELS) + "SELECT * FROM nodes_daily"

ROLLUP_HIERARCHY_SALES = _with(SALES_CALLS, SALES_LABELS) + "SELECT * FROM nodes_daily"

OBSERVED_CALENDAR = _with(SERVICE_CALLS) + """
, d AS (SELECT DISTINCT call_date, date_trunc('month', call_date)::DATE AS month FROM sc)
SELECT call_date, month, count(*) OVER (PARTITION BY month) AS days_in_month_observed FROM d
"""

DISCOVER_TAXONOMY = _with(SERVICE_CALLS, SERVICE_LABELS) + "SELECT * FROM tax"

FILL_DAY_GRID = _with(SERVICE_CALLS, SERVICE_LABELS) + """
SELECT o.call_date, t.level, t.l1, t.l2, coalesce(n.call_count, 0) AS call_count
FROM tax t CROSS JOIN obs o
LEFT JOIN nodes_daily n ON n.call_date = o.call_date AND n.level = t.level
  AND n.l1 IS NOT DISTINCT FROM t.l1 AND n.l2 IS NOT DISTINCT FROM t.l2
"""

_MONTH_AVG = """
, months AS (SELECT DISTINCT month FROM obs),
cells AS (
  SELECT m.month, t.level, t.l1, t.l2,
    (SELECT count(*) FROM obs o WHERE o.month = m.month AND o.call_date {mtd_op} DATE '2026-07-14') AS mtd_days,
    (SELECT coalesce(sum(n.call_count), 0) FROM nodes_daily n JOIN obs o USING (call_date)
       WHERE o.month = m.month AND o.call_date {mtd_op} DATE '2026-07-14' AND n.level = t.level
         AND n.l1 IS NOT DISTINCT FROM t.l1 AND n.l2 IS NOT DISTINCT FROM t.l2) AS mtd_calls,
    (SELECT count(*) FROM obs o WHERE o.month = m.month) AS full_days,
    (SELECT coalesce(sum(n.call_count), 0) FROM nodes_daily n JOIN obs o USING (call_date)
       WHERE o.month = m.month AND n.level = t.level
         AND n.l1 IS NOT DISTINCT FROM t.l1 AND n.l2 IS NOT DISTINCT FROM t.l2) AS full_calls,
    (SELECT count(*) FROM obs o WHERE {base_pred}) AS base_days,
    (SELECT coalesce(sum(n.call_count), 0) FROM nodes_daily n JOIN obs o USING (call_date)
       WHERE {base_pred} AND n.level = t.level
         AND n.l1 IS NOT DISTINCT FROM t.l1 AND n.l2 IS NOT DISTINCT FROM t.l2) AS base_calls,
    (SELECT count(*) FROM obs o WHERE o.month = m.month - INTERVAL 1 MONTH) AS prev_days,
    (SELECT coalesce(sum(n.call_count), 0) FROM nodes_daily n JOIN obs o USING (call_date)
       WHERE o.month = m.month - INTERVAL 1 MONTH AND n.level = t.level
         AND n.l1 IS NOT DISTINCT FROM t.l1 AND n.l2 IS NOT DISTINCT FROM t.l2) AS prev_calls
  FROM months m CROSS JOIN tax t
),
avgs AS (
  SELECT *,
    CASE WHEN mtd_days > 0 THEN mtd_calls / mtd_days ELSE 0.0 END AS mtd_avg,
    CASE WHEN full_days > 0 THEN full_calls / full_days ELSE 0.0 END AS full_avg,
    CASE WHEN base_days > 0 THEN base_calls / base_days ELSE 0.0 END AS base_avg,
    CASE WHEN prev_days > 0 THEN prev_calls / prev_days ELSE 0.0 END AS prev_full_avg
  FROM cells
)"""

_OVERRIDE_BASE = (
    "((m.month = DATE '2026-07-01' AND o.call_date BETWEEN DATE '2026-06-16' AND DATE '2026-06-30') "
    "OR (m.month <> DATE '2026-07-01' AND o.month = m.month - INTERVAL 1 MONTH))"
)
_PLAIN_BASE = "o.month = m.month - INTERVAL 1 MONTH"

# The spike rule with volume tiers, on columns v and b.
_SPIKE = """
  CASE WHEN b > 0 AND (v - b) / b > 0 AND (v - b) / b >=
       CASE WHEN abs(v) >= 100 THEN 0.15 WHEN abs(v) >= 20 THEN 0.25 ELSE 1.0 END
       THEN true ELSE false END AS is_spike,
  CASE WHEN b > 0 AND (v - b) / b > 0 THEN CAST(round_even((v - b) / b * 100, 0) AS BIGINT) ELSE 0 END AS pct"""

MONTHLY_AVERAGES = _with(SERVICE_CALLS, SERVICE_LABELS) + _MONTH_AVG.format(
    mtd_op="<", base_pred=_OVERRIDE_BASE
) + "\nSELECT month, level, l1, l2, mtd_avg, full_avg FROM avgs"

MONTHLY_SPIKES = _with(SERVICE_CALLS, SERVICE_LABELS) + _MONTH_AVG.format(
    mtd_op="<", base_pred=_OVERRIDE_BASE
) + f"""
, vb AS (SELECT month, level, l1, l2, mtd_avg AS v, base_avg AS b FROM avgs WHERE month >= DATE '2026-03-01')
SELECT month, level, l1, l2, v AS mtd_avg, b AS prev_avg, {_SPIKE} FROM vb
"""

WORKBOOK_MONTH_MATRIX = _with(SERVICE_CALLS, WORKBOOK_LABELS) + _MONTH_AVG.format(
    mtd_op="<=", base_pred=_PLAIN_BASE
) + f"""
, vb AS (SELECT month, level, l1, l2, mtd_avg AS v, base_avg AS b FROM avgs WHERE month >= DATE '2026-03-01')
SELECT month, level, l1, l2, v AS mtd_avg, b AS prev_avg, {_SPIKE} FROM vb
"""

BASELINE_OVERRIDE = _with(SERVICE_CALLS, SERVICE_LABELS) + _MONTH_AVG.format(
    mtd_op="<", base_pred=_OVERRIDE_BASE
) + """
SELECT month, level, l1, l2, base_avg AS baseline_avg, prev_full_avg FROM avgs WHERE month >= DATE '2026-03-01'
"""

_CLASS_TREND = """
, months AS (SELECT month, count(*) AS days FROM obs GROUP BY month),
classes AS (SELECT DISTINCT l1 FROM tax WHERE level = 1),
cv AS (
  SELECT m.month, c.l1 AS class,
    coalesce((SELECT sum(n.call_count) FROM nodes_daily n JOIN obs o USING (call_date)
              WHERE n.level = 1 AND n.l1 = c.l1 AND o.month = m.month), 0) / m.days AS avg
  FROM months m CROSS JOIN classes c
),
cr AS (SELECT month, class, avg, CAST(printf('%.1f', avg) AS DOUBLE) AS avg_1dp,
              CAST(round_even(avg, 0) AS BIGINT) AS avg_int FROM cv),
tot AS (
  SELECT m.month, (SELECT sum(n.call_count) FROM nodes_daily n JOIN obs o USING (call_date)
                   WHERE n.level = 0 AND o.month = m.month) / m.days AS avg
  FROM months m
)"""

MONTHLY_CLASS_TREND = _with(SERVICE_CALLS, SERVICE_LABELS) + _CLASS_TREND + """
SELECT * FROM cr
UNION ALL
SELECT t.month, '__TOTAL__', t.avg, CAST(printf('%.1f', t.avg) AS DOUBLE),
  CAST((SELECT sum(avg_int) FROM cr WHERE cr.month = t.month) AS BIGINT)
FROM tot t
"""

WORKBOOK_CLASS_TREND = _with(SERVICE_CALLS, WORKBOOK_LABELS) + _CLASS_TREND + """
SELECT * FROM cr
UNION ALL
SELECT month, '__TOTAL__', avg, CAST(printf('%.1f', avg) AS DOUBLE), CAST(round_even(avg, 0) AS BIGINT)
FROM tot
"""

_CLASS_ORDER = """
, ordered AS (
  SELECT l1 AS class,
    CASE WHEN list_position(['Connectivity Issues', 'Billing Issues', 'Others'], l1) IS NOT NULL THEN 0
         WHEN list_position(['Plan Change', 'Technician Visit', 'Refund', 'Relocation Request', 'Incomplete Call',
                             'campaign.system.disposition', 'user.forced.logged.off',
                             'user.transferred.to.campaign'], l1) IS NOT NULL THEN 1
         WHEN list_position(['Sales Queue', 'Booking Queue', 'Missed'], l1) IS NOT NULL THEN 3
         ELSE 2 END AS grp,
    coalesce(list_position(['Connectivity Issues', 'Billing Issues', 'Others'], l1),
             list_position(['Plan Change', 'Technician Visit', 'Refund', 'Relocation Request', 'Incomplete Call',
                            'campaign.system.disposition', 'user.forced.logged.off',
                            'user.transferred.to.campaign'], l1),
             list_position(['Sales Queue', 'Booking Queue', 'Missed'], l1), 0) AS pos
  FROM tax WHERE level = 1
),
ranks AS (SELECT class, CAST(row_number() OVER (ORDER BY grp, pos, class COLLATE "C") AS INTEGER) AS class_rank,
                 grp FROM ordered)"""

RANK_CLASSES = _with(SERVICE_CALLS, SERVICE_LABELS) + _CLASS_ORDER + "\nSELECT class, class_rank FROM ranks"

UNLISTED_CLASSES = _with(SERVICE_CALLS, SERVICE_LABELS) + _CLASS_ORDER + "\nSELECT class FROM ranks WHERE grp = 2"

RANK_CHILDREN = MONTHLY_SPIKES.replace(
    "SELECT month, level, l1, l2, v AS mtd_avg, b AS prev_avg,",
    ", sp AS (SELECT month, level, l1, l2, v AS mtd_avg, b AS prev_avg,",
).rstrip() + """)
SELECT month, l1, l2, mtd_avg,
  CAST(row_number() OVER (PARTITION BY month, l1 ORDER BY mtd_avg DESC, l2 COLLATE "C") AS INTEGER) AS child_rank
FROM sp WHERE level = 2
"""

TOP_CODE_TREND = _with(SERVICE_CALLS, SERVICE_LABELS) + """
, totals AS (SELECT l2 AS code, sum(call_count) AS total FROM nodes_daily WHERE level = 2 GROUP BY l2),
top AS (SELECT code, CAST(row_number() OVER (ORDER BY total DESC, code COLLATE "C") AS INTEGER) AS code_rank
        FROM totals QUALIFY code_rank <= 15),
months AS (SELECT month, count(*) AS days FROM obs GROUP BY month)
SELECT t.code, m.month,
  coalesce((SELECT sum(n.call_count) FROM nodes_daily n JOIN obs o USING (call_date)
            WHERE n.level = 2 AND n.l2 = t.code AND o.month = m.month), 0) / m.days AS avg,
  t.code_rank
FROM top t CROSS JOIN months m
"""

SHORTEN_LABELS = _with(SALES_CALLS, SALES_LABELS) + """
SELECT DISTINCT l2,
  CASE WHEN starts_with(l2, 'Sales/Status-') THEN substr(l2, 14)
       WHEN starts_with(l2, 'Sale/Status_') THEN substr(l2, 13)
       WHEN starts_with(l2, 'Sales-') THEN substr(l2, 7)
       WHEN starts_with(l2, 'Sales/') THEN substr(l2, 7)
       WHEN starts_with(l2, 'Sale_') THEN substr(l2, 6)
       WHEN starts_with(l2, 'Sale/') THEN substr(l2, 6)
       ELSE l2 END AS label
FROM nodes_daily WHERE level = 2 AND l1 = 'Sales Queue'
"""

SEARCH_LABELS = _with(SERVICE_CALLS, SERVICE_LABELS) + """
SELECT level, l1, l2 FROM tax
WHERE level = 0 OR contains(lower(coalesce(l2, l1)), 'refund')
"""

ALIGN_DAILY = _with(SERVICE_CALLS, SERVICE_METRICS, SERVICE_CSAT) + """
, o AS (SELECT DISTINCT call_date FROM sc)
SELECT o.call_date,
  coalesce(m.total_calls, 0) AS total_calls, coalesce(m.missed_calls, 0) AS missed_calls, m.avg_aht_sec,
  coalesce(c.total_responded, 0) AS total_responded, coalesce(c.csat_satisfied, 0) AS csat_satisfied,
  CASE WHEN coalesce(c.total_responded, 0) = 0 THEN NULL ELSE c.csat_satisfied / c.total_responded * 100 END AS csat_pct
FROM o LEFT JOIN met m USING (call_date) LEFT JOIN csat c USING (call_date)
"""

MISSED_RATE = _with(SERVICE_CALLS, SERVICE_METRICS) + """
, obs AS (SELECT DISTINCT call_date, date_trunc('month', call_date)::DATE AS month FROM sc),
""" + SERVICE_PERIODS.lstrip() + """
, agg AS (SELECT month, period, sum(total_calls) AS calls, sum(missed_calls) AS missed
          FROM per JOIN met USING (call_date) GROUP BY ALL)
SELECT g.month, g.period, CAST(coalesce(calls, 0) AS BIGINT) AS calls, CAST(coalesce(missed, 0) AS BIGINT) AS missed,
  CASE WHEN coalesce(calls, 0) = 0 THEN 0.0 ELSE missed / calls * 100 END AS missed_pct
FROM grid g LEFT JOIN agg USING (month, period)
"""

PERIOD_MEANS = _with(SERVICE_CALLS, SERVICE_METRICS) + """
, obs AS (SELECT DISTINCT call_date, date_trunc('month', call_date)::DATE AS month FROM sc),
""" + SERVICE_PERIODS.lstrip() + """
, agg AS (SELECT month, period, avg(total_calls) AS avg_calls, avg(avg_aht_sec) AS avg_aht_sec,
                 avg(agents_logged) AS avg_agents
          FROM per JOIN met USING (call_date) GROUP BY ALL)
SELECT g.month, g.period, avg_calls, avg_aht_sec, avg_agents FROM grid g LEFT JOIN agg USING (month, period)
"""

QUEUE_SHARE = _with(SERVICE_CALLS, SERVICE_METRICS) + """
, obs AS (SELECT DISTINCT call_date, date_trunc('month', call_date)::DATE AS month FROM sc),
""" + SERVICE_PERIODS.lstrip() + """
, agg AS (SELECT month, period, avg(low_pain_calls / total_calls * 100) AS share_pct
          FROM per JOIN met USING (call_date) GROUP BY ALL)
SELECT g.month, g.period, share_pct FROM grid g LEFT JOIN agg USING (month, period)
"""

TRANSFER_RATE = _with(SERVICE_CALLS, SERVICE_LABELS) + """
, """ + SERVICE_PERIODS.lstrip() + f"""
, tr AS (SELECT call_date, count(*) AS transfers FROM lab
         WHERE cd = 'user.transferred.to.aq' AND l1 NOT IN {SERVICE_COLLAPSED} GROUP BY call_date),
tot AS (SELECT call_date, count(*) AS calls FROM sc GROUP BY call_date),
agg AS (SELECT month, period, sum(coalesce(transfers, 0)) AS transfers, sum(calls) AS calls
        FROM per JOIN tot USING (call_date) LEFT JOIN tr USING (call_date) GROUP BY ALL)
SELECT g.month, g.period, CAST(coalesce(transfers, 0) AS BIGINT) AS transfers, CAST(coalesce(calls, 0) AS BIGINT) AS calls,
  CASE WHEN coalesce(calls, 0) = 0 THEN 0.0 ELSE transfers / calls * 100 END AS transfer_pct
FROM grid g LEFT JOIN agg USING (month, period)
"""

CSAT_RATE_SERVICE = _with(SERVICE_CALLS, SERVICE_CSAT) + """
, obs AS (SELECT DISTINCT call_date, date_trunc('month', call_date)::DATE AS month FROM sc),
""" + SERVICE_PERIODS.lstrip() + """
, agg AS (SELECT month, period,
                 avg(CASE WHEN total_responded > 0 THEN csat_satisfied / total_responded * 100 END) AS csat_pct
          FROM per JOIN csat USING (call_date) GROUP BY ALL)
SELECT g.month, g.period, csat_pct FROM grid g LEFT JOIN agg USING (month, period)
"""

REPEAT_RATE = DAILY_REPEAT_CALLERS.replace("SELECT call_date, count(*) AS unique_callers", ", rep AS (SELECT call_date, count(*) AS unique_callers").rstrip() + """)
, obs AS (SELECT DISTINCT call_date, date_trunc('month', call_date)::DATE AS month FROM sc),
""" + SERVICE_PERIODS.lstrip() + """
, agg AS (SELECT month, period, sum(total_calls) AS calls, sum(unique_callers) AS uniques
          FROM per JOIN rep USING (call_date) GROUP BY ALL)
SELECT g.month, g.period, CAST(coalesce(calls, 0) AS BIGINT) AS calls, CAST(coalesce(uniques, 0) AS BIGINT) AS uniques,
  CASE WHEN coalesce(calls, 0) = 0 THEN NULL ELSE (calls - uniques) / calls * 100 END AS repeat_pct
FROM grid g LEFT JOIN agg USING (month, period)
"""

TODAY_SUMMARY = _with(SERVICE_CALLS) + """
SELECT DATE '2026-07-14' AS call_date, count(*) AS calls,
  CASE WHEN count(*) = 0 THEN 0.0 ELSE
    sum(CASE WHEN trim(disposition_class, ' ') IS NULL OR trim(disposition_class, ' ') IN ('', 'Missed') THEN 1 ELSE 0 END)
    / count(*) * 100 END AS missed_pct
FROM sc WHERE call_date = DATE '2026-07-14'
"""

_LOOKBACK = """
, lb AS (SELECT * FROM sc WHERE call_date >= DATE '2026-07-06'),
ld AS (SELECT call_date, CAST(row_number() OVER (ORDER BY call_date) - 1 AS INTEGER) AS idx
       FROM (SELECT DISTINCT call_date FROM lb)),
hours AS (SELECT UNNEST(generate_series(8, 22)) AS call_hour),
hg AS (
  SELECT d.call_date, d.idx, CAST(h.call_hour AS INTEGER) AS call_hour,
    CASE WHEN t.n IS NOT NULL THEN t.n WHEN d.call_date < DATE '2026-07-14' THEN 0 END AS call_count
  FROM ld d CROSS JOIN hours h
  LEFT JOIN (SELECT call_date, call_hour, count(*) AS n FROM lb GROUP BY ALL) t
    ON t.call_date = d.call_date AND t.call_hour = h.call_hour
),
hb AS (
  SELECT a.call_date, a.call_hour, a.call_count,
    coalesce((SELECT avg(b.call_count) FROM hg b WHERE b.call_hour = a.call_hour
              AND b.idx BETWEEN a.idx - 7 AND a.idx - 1), 0.0) AS baseline
  FROM hg a
)"""

FILL_HOUR_GRID = _with(SERVICE_CALLS) + _LOOKBACK + "\nSELECT call_date, call_hour, call_count FROM hg"

HOURLY_BASELINE = _with(SERVICE_CALLS) + _LOOKBACK + """
SELECT call_date, call_hour, baseline, CAST(printf('%.1f', baseline) AS DOUBLE) AS baseline_1dp FROM hb
"""

HOURLY_SEVERITY_SERVICE = _with(SERVICE_CALLS) + _LOOKBACK + """
, s AS (SELECT call_date, call_hour, call_count, CAST(printf('%.1f', baseline) AS DOUBLE) AS baseline FROM hb),
p AS (SELECT *, CASE WHEN call_count IS NOT NULL AND baseline > 0
                     THEN (call_count - baseline) / baseline * 100 END AS pct FROM s)
SELECT call_date, call_hour, call_count, baseline, pct,
  CASE WHEN pct >= 25 THEN 'red' WHEN pct >= 15 THEN 'orange' ELSE 'none' END AS severity
FROM p
"""

INTRADAY_PACE = HOURLY_SEVERITY_SERVICE.replace(
    "SELECT call_date, call_hour, call_count, baseline, pct,\n  CASE",
    ", sev AS (SELECT call_date, call_hour, call_count, baseline, pct,\n  CASE",
).rstrip() + """)
, agg AS (
  SELECT call_date, CAST(coalesce(sum(call_count), 0) AS BIGINT) AS calls,
    coalesce(sum(CASE WHEN call_count IS NOT NULL THEN baseline END), 0.0) AS baseline_sum,
    count(*) FILTER (WHERE severity = 'red') AS red_slots,
    count(*) FILTER (WHERE severity = 'orange') AS orange_slots
  FROM sev GROUP BY call_date
)
SELECT call_date, calls, baseline_sum,
  CASE WHEN baseline_sum = 0 THEN 0.0 ELSE (calls - baseline_sum) / baseline_sum * 100 END AS diff_pct,
  red_slots, orange_slots
FROM agg
"""

_SALES_LOOKBACK = _LOOKBACK.replace("DATE '2026-07-06'", "DATE '2026-07-07'").replace(
    "generate_series(8, 22)", "generate_series(8, 21)"
)

HOURLY_TIERED_SPIKES_SALES = _with(SALES_CALLS) + _SALES_LOOKBACK + """
, vb AS (SELECT call_date, call_hour, call_count, baseline, CAST(call_count AS DOUBLE) AS v, baseline AS b FROM hb),
r AS (SELECT *, CASE WHEN v IS NOT NULL AND b > 0 AND (v - b) / b > 0 THEN (v - b) / b END AS rise FROM vb)
SELECT call_date, call_hour, call_count, baseline,
  coalesce(rise >= CASE WHEN abs(v) >= 100 THEN 0.15 WHEN abs(v) >= 20 THEN 0.25 ELSE 1.0 END, false) AS is_spike,
  coalesce(rise >= CASE WHEN abs(v) >= 100 THEN 0.15 WHEN abs(v) >= 20 THEN 0.25 ELSE 1.0 END, false)
    AND floor(rise * 100 + 0.5) >= 25 AS severe
FROM r
"""

ATTACH_STAFFING = HOURLY_TIERED_SPIKES_SALES.replace(
    "SELECT call_date, call_hour, call_count, baseline,\n  coalesce(",
    ", ts AS (SELECT call_date, call_hour, call_count, baseline,\n  coalesce(",
).rstrip() + """)
, ag AS (SELECT call_date, call_hour, count(DISTINCT user_id) AS agents_on_call FROM sc
         WHERE call_date >= DATE '2026-07-06' AND user_id IS NOT NULL
           AND NOT (user_talk_time IS NULL OR user_talk_time = '00:00:00') GROUP BY ALL)
SELECT ts.call_date, ts.call_hour, ts.call_count, ag.agents_on_call
FROM ts LEFT JOIN ag USING (call_date, call_hour)
"""

_DRIVERS = """
, lb AS (SELECT *,
           CASE WHEN cls = '(Unclassified)' THEN 'Missed' ELSE cls END AS dcls,
           CASE WHEN cd = '(Unclassified)' THEN 'Missed' ELSE cd END AS dcode
         FROM sc WHERE call_date >= DATE '2026-07-06'),
ld AS (SELECT call_date, CAST(row_number() OVER (ORDER BY call_date) - 1 AS INTEGER) AS idx
       FROM (SELECT DISTINCT call_date FROM lb)),
cnt AS (
  SELECT call_date, call_hour, dcls AS class, NULL::VARCHAR AS code, count(*) AS n FROM lb GROUP BY ALL
  UNION ALL
  SELECT call_date, call_hour, dcls, dcode, count(*) FROM lb GROUP BY ALL
),
labels AS (SELECT DISTINCT call_hour, class, code FROM cnt),
dense AS (
  SELECT d.call_date, d.idx, l.call_hour, l.class, l.code, coalesce(c.n, 0) AS n
  FROM ld d CROSS JOIN labels l
  LEFT JOIN cnt c ON c.call_date = d.call_date AND c.call_hour = l.call_hour AND c.class = l.class
    AND c.code IS NOT DISTINCT FROM l.code
),
drv AS (
  SELECT a.call_date, a.call_hour, a.class, a.code, a.n,
    CASE WHEN a.idx = 0 THEN 0.0 ELSE
      (SELECT sum(b.n) FROM dense b WHERE b.call_hour = a.call_hour AND b.class = a.class
         AND b.code IS NOT DISTINCT FROM a.code AND b.idx BETWEEN a.idx - 7 AND a.idx - 1)
      / least(a.idx, 7) END AS baseline
  FROM dense a
)"""

DRIVER_BASELINES = _with(SERVICE_CALLS) + _DRIVERS + """
SELECT call_date, call_hour, class, code, n, baseline FROM drv WHERE n <> 0 OR baseline <> 0
"""

ACTIVE_LABELS = _with(SERVICE_CALLS) + _DRIVERS + """
SELECT DISTINCT call_date, call_hour, class FROM drv WHERE code IS NULL AND (n <> 0 OR baseline <> 0)
"""

SERVICE_SPIKE_DRIVERS = _with(SERVICE_CALLS) + _LOOKBACK.replace("lb AS", "lbt AS").replace("FROM lb", "FROM lbt").replace(
    "ld AS", "ldt AS"
).replace("FROM ld d", "FROM ldt d") + _DRIVERS + """
, sev AS (SELECT call_date, call_hour FROM hb
          WHERE call_count IS NOT NULL AND CAST(printf('%.1f', baseline) AS DOUBLE) > 0
            AND (call_count - CAST(printf('%.1f', baseline) AS DOUBLE)) / CAST(printf('%.1f', baseline) AS DOUBLE) * 100 >= 15),
cand AS (
  SELECT d.call_date, d.call_hour, d.class, d.n, d.baseline,
    CASE WHEN d.baseline = 0 THEN 100 ELSE CAST(floor((d.n - d.baseline) / d.baseline * 100 + 0.5) AS BIGINT) END AS pct
  FROM drv d JOIN sev s USING (call_date, call_hour)
  WHERE d.code IS NULL AND (d.n >= 20 OR d.baseline >= 20)
)
SELECT call_date, call_hour, class, n, baseline, pct,
  CAST(row_number() OVER (PARTITION BY call_date, call_hour ORDER BY pct DESC, n DESC, class COLLATE "C") AS INTEGER) AS rank
FROM cand QUALIFY rank <= 8
"""

CONVERTED_LEADS = FIRST_CALLS.replace(
    "SELECT call_date, right(digits, 10) AS phone_key, date_trunc('second', min(call_time)) AS first_call_time",
    ", fc AS (SELECT call_date, right(digits, 10) AS phone_key, date_trunc('second', min(call_time)) AS first_call_time",
).rstrip() + """)
, bk AS (
  SELECT DISTINCT right(regexp_replace(mobile, '[^0-9]', '', 'g'), 10) AS phone_key,
    coalesce(try_strptime(trim(booking_confirm_time, ' '), '%Y-%m-%d %H:%M:%S'),
             try_strptime(trim(booking_confirm_time, ' '), '%Y-%m-%d %H:%M')) AS booking_time
  FROM bookings
  WHERE length(regexp_replace(mobile, '[^0-9]', '', 'g')) >= 10
)
SELECT DISTINCT f.call_date, f.phone_key
FROM fc f JOIN bk b ON b.phone_key = f.phone_key AND b.booking_time IS NOT NULL
 AND CAST(b.booking_time AS DATE) BETWEEN f.call_date AND f.call_date + 7
 AND (CAST(b.booking_time AS DATE) > f.call_date OR f.first_call_time IS NULL OR b.booking_time > f.first_call_time)
"""

_OUTCOMES = CONVERTED_LEADS.replace("SELECT DISTINCT f.call_date, f.phone_key\nFROM", ", conv AS (SELECT f.call_date, f.phone_key, min(b.booking_time) AS booking_time\nFROM")
LIVE_CONVERSIONS = _OUTCOMES.rstrip() + """
GROUP BY ALL)
SELECT f.call_date, f.phone_key, f.first_call_time, c.booking_time,
  CASE WHEN c.booking_time IS NOT NULL THEN 'converted' WHEN f.call_date >= DATE '2026-07-07' THEN 'open' ELSE 'lost' END AS status
FROM fc f LEFT JOIN conv c ON c.call_date = f.call_date AND c.phone_key = f.phone_key
"""

_NODE_EQ = "n.level = t.level AND n.l1 IS NOT DISTINCT FROM t.l1 AND n.l2 IS NOT DISTINCT FROM t.l2"

DAILY_SPIKES = _with(SERVICE_CALLS, SERVICE_LABELS) + f"""
, cells AS (
  SELECT o.call_date, o.month, t.level, t.l1, t.l2, coalesce(n.call_count, 0) AS n
  FROM obs o CROSS JOIN tax t LEFT JOIN nodes_daily n ON n.call_date = o.call_date AND {_NODE_EQ}
),
mtd AS (
  SELECT month, level, l1, l2, avg(n) AS mtd_avg FROM cells WHERE call_date < {AS_OF} GROUP BY ALL
),
vb AS (
  SELECT c.call_date, c.level, c.l1, c.l2, c.n, coalesce(m.mtd_avg, 0.0) AS mtd_avg,
         CAST(c.n AS DOUBLE) AS v, coalesce(m.mtd_avg, 0.0) AS b
  FROM cells c LEFT JOIN mtd m ON m.month = c.month AND m.level = c.level
    AND m.l1 IS NOT DISTINCT FROM c.l1 AND m.l2 IS NOT DISTINCT FROM c.l2
  WHERE c.call_date >= DATE '2026-03-01'
)
SELECT call_date, level, l1, l2, n, mtd_avg, {_SPIKE} FROM vb
"""

MONTH_HIGHLIGHTS = _with(SERVICE_CALLS, SERVICE_LABELS) + _CLASS_ORDER + f"""
, months AS (SELECT UNNEST(generate_series(DATE '2026-03-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month),
cur AS (SELECT m.month, o.call_date FROM months m JOIN obs o ON o.month = m.month AND o.call_date < {AS_OF}),
cbase AS (SELECT m.month, o.call_date FROM months m JOIN obs o ON o.month = m.month - INTERVAL 1 MONTH),
kbase AS (
  SELECT m.month, o.call_date FROM months m JOIN obs o
    ON (m.month = DATE '2026-07-01' AND o.call_date BETWEEN DATE '2026-06-16' AND DATE '2026-06-30')
    OR (m.month <> DATE '2026-07-01' AND o.month = m.month - INTERVAL 1 MONTH)
),
cls_v AS (SELECT c.month, n.l1, avg(n.call_count) AS v FROM nodes_daily n JOIN cur c USING (call_date)
          WHERE n.level = 1 GROUP BY ALL),
cls_b AS (SELECT c.month, n.l1, avg(n.call_count) AS b FROM nodes_daily n JOIN cbase c USING (call_date)
          WHERE n.level = 1 GROUP BY ALL),
cur_n AS (SELECT month, count(*) AS days FROM cur GROUP BY month),
kbase_n AS (SELECT month, count(*) AS days FROM kbase GROUP BY month),
code_v AS (SELECT s.month, s.l1, s.l2, s.calls / d.days AS v FROM
            (SELECT c.month, n.l1, n.l2, sum(n.call_count) AS calls
             FROM nodes_daily n JOIN cur c USING (call_date) WHERE n.level = 2 GROUP BY ALL) s
           JOIN cur_n d USING (month)),
code_b AS (SELECT s.month, s.l1, s.l2, s.calls / d.days AS b FROM
            (SELECT c.month, n.l1, n.l2, sum(n.call_count) AS calls
             FROM nodes_daily n JOIN kbase c USING (call_date) WHERE n.level = 2 GROUP BY ALL) s
           JOIN kbase_n d USING (month)),
pool AS (
  SELECT month, l1, NULL::VARCHAR AS l2, v, b FROM cls_v JOIN cls_b USING (month, l1)
  UNION ALL
  SELECT month, l1, l2, v, b FROM code_v JOIN code_b USING (month, l1, l2)
),
sp AS (SELECT p.*, r.class_rank, {_SPIKE} FROM pool p LEFT JOIN ranks r ON r.class = p.l1)
SELECT month, l1, l2, v, b, pct,
  CAST(row_number() OVER (PARTITION BY month ORDER BY pct DESC, class_rank, l2 NULLS FIRST, l2 COLLATE "C", l1 COLLATE "C") AS INTEGER) AS hl_rank
FROM sp WHERE is_spike QUALIFY hl_rank <= 8
"""

SALES_MONTHLY_SPIKES = _with(SALES_CALLS, SALES_LABELS) + f"""
, months AS (SELECT DISTINCT month FROM obs WHERE month >= DATE '2026-03-01'),
zero AS (SELECT m.month, t.level, t.l1, t.l2, t.l3 FROM months m CROSS JOIN tax t),
mt AS (
  SELECT z.month, z.level, z.l1, z.l2, z.l3,
    coalesce((SELECT sum(n.call_count) FROM nodes_daily n JOIN obs o USING (call_date)
              WHERE o.month = z.month AND n.level = z.level AND n.l1 IS NOT DISTINCT FROM z.l1
                AND n.l2 IS NOT DISTINCT FROM z.l2 AND n.l3 IS NOT DISTINCT FROM z.l3), 0)
      / (SELECT count(*) FROM obs o WHERE o.month = z.month) AS v,
    coalesce(coalesce((SELECT sum(n.call_count) FROM nodes_daily n JOIN obs o USING (call_date)
              WHERE o.month = z.month - INTERVAL 1 MONTH AND n.level = z.level AND n.l1 IS NOT DISTINCT FROM z.l1
                AND n.l2 IS NOT DISTINCT FROM z.l2 AND n.l3 IS NOT DISTINCT FROM z.l3), 0)
      / nullif((SELECT count(*) FROM obs o WHERE o.month = z.month - INTERVAL 1 MONTH), 0), 0.0) AS b
  FROM zero z
)
SELECT month, level, l1, l2, l3, v AS mtd_avg, b AS prev_avg, {_SPIKE} FROM mt
"""

HIDE_IDLE_ROWS = _with(SALES_CALLS, SALES_LABELS) + """
, months AS (SELECT DISTINCT month FROM obs WHERE month >= DATE '2026-03-01'),
tot AS (
  SELECT m.month, t.level, t.l1, t.l2, t.l3,
    CAST(coalesce((SELECT sum(n.call_count) FROM nodes_daily n JOIN obs o USING (call_date)
              WHERE o.month = m.month AND n.level = t.level AND n.l1 IS NOT DISTINCT FROM t.l1
                AND n.l2 IS NOT DISTINCT FROM t.l2 AND n.l3 IS NOT DISTINCT FROM t.l3), 0) AS BIGINT) AS calls
  FROM months m CROSS JOIN tax t
)
SELECT * FROM tot WHERE calls <> 0 OR month <> DATE '2026-07-01'
"""

_SALES_KPI_PERIODS = f"""
, months AS (SELECT UNNEST(generate_series(DATE '2026-03-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month),
grid AS (SELECT month, period FROM months, (VALUES ('mtd'), ('baseline')) p(period)),
per AS (
  SELECT m.month, 'mtd' AS period, o.call_date FROM months m JOIN obs o ON o.month = m.month AND o.call_date {{mtd_op}} {AS_OF}
  UNION ALL
  SELECT m.month, 'baseline', o.call_date FROM months m JOIN obs o ON o.month = m.month - INTERVAL 1 MONTH
)"""

CONVERSION_RATE = CONVERTED_LEADS.replace("SELECT DISTINCT f.call_date, f.phone_key\nFROM fc f", ", conv AS (SELECT DISTINCT f.call_date, f.phone_key\nFROM fc f").rstrip() + """)
""" + SALES_LABELS.replace("lab AS (", ", lab AS (", 1).replace("sc AS", "sc AS") + _SALES_KPI_PERIODS.format(mtd_op="<=") + """
, lp AS (SELECT call_date, count(*) AS leads FROM fc GROUP BY call_date),
cp AS (SELECT call_date, count(*) AS converted FROM conv GROUP BY call_date),
agg AS (SELECT month, period, sum(leads) AS leads, sum(coalesce(converted, 0)) AS converted
        FROM per JOIN lp USING (call_date) LEFT JOIN cp USING (call_date) GROUP BY ALL)
SELECT g.month, g.period, CAST(coalesce(leads, 0) AS BIGINT) AS leads, CAST(coalesce(converted, 0) AS BIGINT) AS converted,
  CASE WHEN coalesce(leads, 0) = 0 THEN NULL ELSE converted / leads * 100 END AS conversion_pct
FROM grid g LEFT JOIN agg USING (month, period)
"""

CSAT_RATE_SALES = SALES_DAILY_CSAT.replace("SELECT call_date, count(*) AS surveys_sent,", ", dc AS (SELECT call_date, count(*) AS surveys_sent,").rstrip() + """)
""" + ", " + SALES_CALLS.strip() + SALES_LABELS.replace("lab AS (", ", lab AS (", 1) + _SALES_KPI_PERIODS.format(mtd_op="<") + """
, agg AS (SELECT month, period, sum(satisfied) AS satisfied, sum(numeric_responses) AS numeric_responses
          FROM per JOIN dc USING (call_date) GROUP BY ALL)
SELECT g.month, g.period, CAST(coalesce(satisfied, 0) AS BIGINT) AS satisfied,
  CAST(coalesce(numeric_responses, 0) AS BIGINT) AS numeric_responses,
  CASE WHEN coalesce(numeric_responses, 0) = 0 THEN NULL ELSE satisfied / numeric_responses * 100 END AS csat_pct
FROM grid g LEFT JOIN agg USING (month, period)
"""

MONTH_SUMMARY = _with(SERVICE_CALLS, SERVICE_METRICS, SERVICE_LABELS) + f"""
, mm AS (SELECT *, date_trunc('month', call_date)::DATE AS month FROM met
         WHERE call_date >= DATE '2026-03-01'),
pairs AS (SELECT month, count(DISTINCT (l1, code2)) AS reason_pairs FROM lab
          WHERE l1 NOT IN {SERVICE_COLLAPSED} GROUP BY month),
agg AS (
  SELECT month, CAST(sum(total_calls) AS BIGINT) AS total_calls,
    bool_or(call_date < {AS_OF}) AS has_complete,
    sum(missed_calls) FILTER (WHERE call_date < {AS_OF}) AS m_c,
    sum(total_calls) FILTER (WHERE call_date < {AS_OF}) AS t_c,
    avg(avg_aht_sec) FILTER (WHERE call_date < {AS_OF}) AS aht_c,
    sum(missed_calls) AS m_a, avg(avg_aht_sec) AS aht_a
  FROM mm GROUP BY month
)
SELECT a.month, a.total_calls, CAST(coalesce(p.reason_pairs, 0) AS BIGINT) AS reason_pairs,
  CAST(printf('%.1f', CASE WHEN has_complete THEN m_c / t_c * 100 ELSE m_a / a.total_calls * 100 END) AS DOUBLE) AS missed_pct,
  CASE WHEN has_complete THEN aht_c ELSE aht_a END AS avg_aht_sec
FROM agg a LEFT JOIN pairs p USING (month)
"""

DRILL_PREVIEW = DRILL_SERVICE.replace("SELECT " + DRILL_COLUMNS_SQL + " FROM lab", ", d AS (SELECT " + DRILL_COLUMNS_SQL + " FROM lab").rstrip() + f""")
SELECT *, CAST(row_number() OVER (ORDER BY call_time DESC, call_id,
    phone NULLS FIRST, user_id NULLS FIRST, user_name NULLS FIRST, disposition_class NULLS FIRST,
    disposition_code NULLS FIRST, user_talk_time NULLS FIRST, acw_duration NULLS FIRST,
    customer_talk_time NULLS FIRST, hangup_details NULLS FIRST, call_notes NULLS FIRST) AS INTEGER) AS preview_rank,
  (SELECT count(*) FROM d) AS total_rows
FROM d QUALIFY preview_rank <= 500
"""

FILTER_TREND = TOP_CODE_TREND.replace("SELECT t.code, m.month,", ", trend AS (SELECT t.code, m.month,").rstrip() + ")" + _CLASS_ORDER + """
, parents AS (SELECT t.l2 AS code, arg_max(t.l1, r.class_rank) AS parent
              FROM tax t JOIN ranks r ON r.class = t.l1 WHERE t.level = 2 GROUP BY t.l2)
SELECT trend.* FROM trend JOIN parents USING (code) WHERE parent = 'Connectivity Issues'
"""

INGEST_BOOKINGS = """
SELECT DISTINCT right(regexp_replace(mobile, '[^0-9]', '', 'g'), 10) AS phone_key,
  coalesce(try_strptime(trim(booking_confirm_time, ' '), '%Y-%m-%d %H:%M:%S'),
           try_strptime(trim(booking_confirm_time, ' '), '%Y-%m-%d %H:%M')) AS booking_time
FROM bookings
WHERE length(regexp_replace(mobile, '[^0-9]', '', 'g')) >= 10
  AND coalesce(try_strptime(trim(booking_confirm_time, ' '), '%Y-%m-%d %H:%M:%S'),
               try_strptime(trim(booking_confirm_time, ' '), '%Y-%m-%d %H:%M')) IS NOT NULL
"""

INGEST_SURVEYS = """
WITH sv AS (
  SELECT *,
    CASE WHEN regexp_full_match(trim(call_date_and_time, ' '), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2} [0-9]{1,2}:[0-9]{2} [AP]M')
         THEN try_strptime(trim(call_date_and_time, ' '), '%m/%d/%y %I:%M %p') END AS survey_time
  FROM surveys
)
SELECT survey_id, survey_time, CAST(survey_time AS DATE) AS survey_date, source_campaign, queue_name, feedback_input
FROM sv WHERE survey_time IS NOT NULL
"""


SALES_SPIKE_DRIVERS = _with(SALES_CALLS) + _SALES_LOOKBACK + """
, sl AS (
  SELECT *,
    CASE WHEN starts_with(cls, 'Sales-') OR starts_with(cls, 'Sales ') THEN 'Sales Queue'
         WHEN call_date >= DATE '2026-06-01'
              AND (starts_with(cls, 'Sales/') OR starts_with(cls, 'Sale_') OR starts_with(cls, 'Sale/'))
           THEN 'Sales Queue'
         WHEN cls IN ('(Unclassified)', 'Missed') THEN 'Missed Calls'
         ELSE cls END AS dcls
  FROM lb
),
cnt AS (SELECT call_date, call_hour, dcls AS class, count(*) AS n FROM sl GROUP BY ALL),
labels AS (SELECT DISTINCT call_hour, class FROM cnt),
dense AS (
  SELECT d.call_date, d.idx, l.call_hour, l.class, coalesce(c.n, 0) AS n
  FROM ld d CROSS JOIN labels l
  LEFT JOIN cnt c ON c.call_date = d.call_date AND c.call_hour = l.call_hour AND c.class = l.class
),
drv AS (
  SELECT a.call_date, a.call_hour, a.class, a.n,
    CASE WHEN a.idx = 0 THEN 0.0 ELSE
      (SELECT sum(b.n) FROM dense b WHERE b.call_hour = a.call_hour AND b.class = a.class
         AND b.idx BETWEEN a.idx - 7 AND a.idx - 1) / least(a.idx, 7) END AS baseline
  FROM dense a
),
spiking AS (
  SELECT call_date, call_hour FROM hb
  WHERE call_count IS NOT NULL AND baseline > 0 AND (call_count - baseline) / baseline > 0
    AND (call_count - baseline) / baseline >=
        CASE WHEN call_count >= 100 THEN 0.15 WHEN call_count >= 20 THEN 0.25 ELSE 1.0 END
)
SELECT d.call_date, d.call_hour, d.class, d.n, d.baseline,
  CASE WHEN d.baseline = 0 THEN NULL ELSE CAST(floor((d.n - d.baseline) / d.baseline * 100 + 0.5) AS BIGINT) END AS pct,
  CAST(row_number() OVER (PARTITION BY d.call_date, d.call_hour ORDER BY d.n DESC, d.class COLLATE "C") AS INTEGER) AS rank
FROM drv d JOIN spiking s USING (call_date, call_hour)
WHERE d.n <> 0 OR d.baseline <> 0
"""

INGEST_CALLS = """
SELECT call_id, call_time, CAST(call_time AS DATE) AS call_date, CAST(hour(call_time) AS INTEGER) AS call_hour,
  call_type, queue_name, phone, user_id,
  COALESCE(NULLIF(trim(disposition_class, ' '), ''), 'Missed') AS class,
  COALESCE(NULLIF(trim(disposition_code, ' '), ''), 'Missed') AS code,
  CASE WHEN regexp_full_match(coalesce(user_talk_time, ''), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
        AND CAST(split_part(user_talk_time, ':', 1) AS INT) < 24 AND CAST(split_part(user_talk_time, ':', 2) AS INT) < 60
        AND CAST(split_part(user_talk_time, ':', 3) AS INT) < 60
       THEN CAST(split_part(user_talk_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(user_talk_time, ':', 2) AS BIGINT) * 60
          + CAST(split_part(user_talk_time, ':', 3) AS BIGINT) END AS talk_sec,
  CASE WHEN regexp_full_match(coalesce(acw_duration, ''), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
        AND CAST(split_part(acw_duration, ':', 1) AS INT) < 24 AND CAST(split_part(acw_duration, ':', 2) AS INT) < 60
        AND CAST(split_part(acw_duration, ':', 3) AS INT) < 60
       THEN CAST(split_part(acw_duration, ':', 1) AS BIGINT) * 3600 + CAST(split_part(acw_duration, ':', 2) AS BIGINT) * 60
          + CAST(split_part(acw_duration, ':', 3) AS BIGINT) END AS acw_sec,
  CASE WHEN regexp_full_match(coalesce(ivr_time, ''), '[0-9]{1,2}:[0-9]{2}:[0-9]{2}')
        AND CAST(split_part(ivr_time, ':', 1) AS INT) < 24 AND CAST(split_part(ivr_time, ':', 2) AS INT) < 60
        AND CAST(split_part(ivr_time, ':', 3) AS INT) < 60
       THEN CAST(split_part(ivr_time, ':', 1) AS BIGINT) * 3600 + CAST(split_part(ivr_time, ':', 2) AS BIGINT) * 60
          + CAST(split_part(ivr_time, ':', 3) AS BIGINT) END AS ivr_sec
FROM calls WHERE call_id IS NOT NULL AND call_time IS NOT NULL
"""

# The long monthly report: MTD and baseline averages per node and month, then
# each observed date's count with its daily flag.
MONTH_MATRIX = (
    "WITH ms AS (" + MONTHLY_SPIKES + "),\nds AS (" + DAILY_SPIKES + ")\n"
    + """
SELECT month, level, l1, l2, 'mtd' AS period, mtd_avg AS call_count_avg, is_spike FROM ms
UNION ALL
SELECT month, level, l1, l2, 'prev', prev_avg, false FROM ms
UNION ALL
SELECT date_trunc('month', call_date)::DATE, level, l1, l2, strftime(call_date, '%Y-%m-%d'),
  CAST(n AS DOUBLE), is_spike
FROM ds WHERE date_trunc('month', call_date)::DATE IN (SELECT month FROM ms)
"""
)

WRITE_MONTHLY_REPORTS = (
    "SELECT month, level, l1, l2, period, call_count_avg FROM (" + MONTH_MATRIX + ")"
)

# Hourly slot counts the service stream keeps: lookback dates only, with the
# legacy label read as missed in both class and code.
STREAM_INTRADAY_SERVICE = _with(SERVICE_CALLS) + """
SELECT call_date, call_hour,
  CASE WHEN cls = '(Unclassified)' THEN 'Missed' ELSE cls END AS class,
  CASE WHEN cd = '(Unclassified)' THEN 'Missed' ELSE cd END AS code,
  count(*) AS call_count
FROM sc WHERE call_date >= DATE '2026-07-06' GROUP BY ALL
"""

STREAM_INTRADAY_SALES = _with(SALES_CALLS) + """
SELECT call_date, call_hour, count(*) AS call_count,
  count(DISTINCT CASE WHEN NOT (user_talk_time IS NULL OR user_talk_time = '00:00:00') THEN user_id END)
    AS agents_on_call
FROM sc WHERE call_date >= DATE '2026-07-06' GROUP BY ALL
"""

STREAM_SPIKE_FLAGS = HOURLY_SEVERITY_SERVICE


def _row_counts(tables: dict[str, str]) -> str:
    """One ``(table_name, row_count)`` row per named statement."""
    parts = [
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS row_count"
        for name, sql in tables.items()
    ]
    return "\nUNION ALL\n".join(parts)


SERVICE_REFRESH = _row_counts({
    "daily_counts": DAILY_COUNTS,
    "service_daily_metrics": SERVICE_DAILY_METRICS,
    "hourly_counts": HOURLY_COUNTS,
    "service_daily_csat": SERVICE_DAILY_CSAT,
    "daily_repeat_callers": DAILY_REPEAT_CALLERS,
})

SALES_HOURLY_COUNTS = _with(SALES_CALLS) + """
SELECT call_date, call_hour, cls AS disposition_class, cd AS disposition_code, count(*) AS call_count
FROM sc WHERE call_date >= DATE '2026-07-06' GROUP BY ALL
"""

SALES_REFRESH = _row_counts({
    "sales_daily_counts": SALES_DAILY_COUNTS,
    "sales_daily_metrics": SALES_DAILY_METRICS,
    "hourly_counts": SALES_HOURLY_COUNTS,
    "hourly_agents": HOURLY_AGENTS,
    "sales_daily_csat": SALES_DAILY_CSAT,
    "first_calls": FIRST_CALLS,
    "ingest_bookings": INGEST_BOOKINGS,
})


# Sales display order: pinned top, listed middle, unlisted by code point, pinned bottom.
_SALES_CLASS_ORDER = """
, ordered AS (
  SELECT l1 AS class,
    CASE WHEN list_position(['Sales Queue', 'Booking Queue'], l1) IS NOT NULL THEN 0
         WHEN list_position(['Others', 'Plan Change', 'Technician Visit', 'Refund', 'Relocation Request',
                             'Incomplete Call', 'campaign.system.disposition', 'user.forced.logged.off',
                             'user.transferred.to.campaign'], l1) IS NOT NULL THEN 1
         WHEN l1 = 'Missed Calls' THEN 3
         ELSE 2 END AS grp,
    coalesce(list_position(['Sales Queue', 'Booking Queue'], l1),
             list_position(['Others', 'Plan Change', 'Technician Visit', 'Refund', 'Relocation Request',
                            'Incomplete Call', 'campaign.system.disposition', 'user.forced.logged.off',
                            'user.transferred.to.campaign'], l1), 0) AS pos
  FROM tax WHERE level = 1
),
ranks AS (SELECT class, CAST(row_number() OVER (ORDER BY grp, pos, class COLLATE "C") AS INTEGER) AS class_rank
          FROM ordered)"""

# Sales highlights: classes averaged over the dates they occur on, children
# zero-filled over the observed dates; the whole month (today included)
# against the whole previous month.
SALES_MONTH_HIGHLIGHTS = _with(SALES_CALLS, SALES_LABELS) + _SALES_CLASS_ORDER + f"""
, months AS (SELECT UNNEST(generate_series(DATE '2026-03-01', DATE '2026-07-01', INTERVAL 1 MONTH))::DATE AS month),
cur AS (SELECT m.month, o.call_date FROM months m JOIN obs o ON o.month = m.month AND o.call_date <= {AS_OF}),
base AS (SELECT m.month, o.call_date FROM months m JOIN obs o ON o.month = m.month - INTERVAL 1 MONTH),
cls_v AS (SELECT c.month, n.l1, avg(n.call_count) AS v FROM nodes_daily n JOIN cur c USING (call_date)
          WHERE n.level = 1 GROUP BY ALL),
cls_b AS (SELECT c.month, n.l1, avg(n.call_count) AS b FROM nodes_daily n JOIN base c USING (call_date)
          WHERE n.level = 1 GROUP BY ALL),
cur_n AS (SELECT month, count(*) AS days FROM cur GROUP BY month),
base_n AS (SELECT month, count(*) AS days FROM base GROUP BY month),
code_v AS (SELECT s.month, s.l1, s.l2, s.calls / d.days AS v FROM
            (SELECT c.month, n.l1, n.l2, sum(n.call_count) AS calls
             FROM nodes_daily n JOIN cur c USING (call_date) WHERE n.level = 2 GROUP BY ALL) s
           JOIN cur_n d USING (month)),
code_b AS (SELECT s.month, s.l1, s.l2, s.calls / d.days AS b FROM
            (SELECT c.month, n.l1, n.l2, sum(n.call_count) AS calls
             FROM nodes_daily n JOIN base c USING (call_date) WHERE n.level = 2 GROUP BY ALL) s
           JOIN base_n d USING (month)),
pool AS (
  SELECT month, l1, NULL::VARCHAR AS l2, v, b FROM cls_v JOIN cls_b USING (month, l1)
  UNION ALL
  SELECT month, l1, l2, v, b FROM code_v JOIN code_b USING (month, l1, l2)
),
sp AS (SELECT p.*, r.class_rank, {_SPIKE} FROM pool p LEFT JOIN ranks r ON r.class = p.l1)
SELECT month, l1, l2, v, b, pct,
  CAST(row_number() OVER (PARTITION BY month ORDER BY pct DESC, class_rank, l2 NULLS FIRST, l2 COLLATE "C", l1 COLLATE "C") AS INTEGER) AS hl_rank
FROM sp WHERE is_spike QUALIFY hl_rank <= 8
"""


# Sales period KPIs: month-to-date includes the reporting date; the baseline is
# the previous calendar month; observed dates are those with a kept sales call.
_SALES_MET = _with(SALES_CALLS, SALES_LABELS) + ", met AS (" + SALES_DAILY_METRICS + ")" + _SALES_KPI_PERIODS.format(mtd_op="<=")

SALES_PERIOD_MEANS = _SALES_MET + """
, agg AS (SELECT month, period, avg(total_calls) AS avg_calls, avg(avg_aht_sec) AS avg_aht_sec,
                 avg(agents_logged) AS avg_agents, avg(avg_queue_wait_sec) AS avg_queue_wait_sec
          FROM per JOIN met USING (call_date) GROUP BY ALL)
SELECT g.month, g.period, avg_calls, avg_aht_sec, avg_agents, avg_queue_wait_sec
FROM grid g LEFT JOIN agg USING (month, period)
"""

SALES_MISSED_RATE = _SALES_MET + """
, agg AS (SELECT month, period, sum(total_calls) AS calls, sum(missed_calls) AS missed
          FROM per JOIN met USING (call_date) GROUP BY ALL)
SELECT g.month, g.period, CAST(coalesce(calls, 0) AS BIGINT) AS calls, CAST(coalesce(missed, 0) AS BIGINT) AS missed,
  CASE WHEN coalesce(calls, 0) = 0 THEN 0.0 ELSE missed / calls * 100 END AS missed_pct
FROM grid g LEFT JOIN agg USING (month, period)
"""

# Transfers are looked up on the child label: the code, except under Sales
# Queue (source classes) and in collapsed classes (no children).
SALES_TRANSFER_RATE = _SALES_MET + """
, tr AS (SELECT call_date, count(*) AS transfers FROM kept WHERE l2 = 'user.transferred.to.aq' GROUP BY call_date),
agg AS (SELECT month, period, sum(coalesce(transfers, 0)) AS transfers, sum(total_calls) AS calls
        FROM per JOIN met USING (call_date) LEFT JOIN tr USING (call_date) GROUP BY ALL)
SELECT g.month, g.period, CAST(coalesce(transfers, 0) AS BIGINT) AS transfers, CAST(coalesce(calls, 0) AS BIGINT) AS calls,
  CASE WHEN coalesce(calls, 0) = 0 THEN 0.0 ELSE transfers / calls * 100 END AS transfer_pct
FROM grid g LEFT JOIN agg USING (month, period)
"""

REFERENCE_SQL: dict[str, str] = {
    "daily_counts": DAILY_COUNTS,
    "sales_daily_counts": SALES_DAILY_COUNTS,
    "service_daily_metrics": SERVICE_DAILY_METRICS,
    "sales_daily_metrics": SALES_DAILY_METRICS,
    "hourly_counts": HOURLY_COUNTS,
    "hourly_agents": HOURLY_AGENTS,
    "service_daily_csat": SERVICE_DAILY_CSAT,
    "sales_daily_csat": SALES_DAILY_CSAT,
    "daily_repeat_callers": DAILY_REPEAT_CALLERS,
    "first_calls": FIRST_CALLS,
    "phone_keys": PHONE_KEYS,
    "drill_service": DRILL_SERVICE,
    "drill_sales": DRILL_SALES,
    "export_drill_csv": DRILL_SERVICE,
    "export_drill_json": DRILL_SERVICE,
    "rollup_hierarchy_service": ROLLUP_HIERARCHY_SERVICE,
    "rollup_hierarchy_sales": ROLLUP_HIERARCHY_SALES,
    "observed_calendar": OBSERVED_CALENDAR,
    "discover_taxonomy": DISCOVER_TAXONOMY,
    "fill_day_grid": FILL_DAY_GRID,
    "monthly_averages": MONTHLY_AVERAGES,
    "monthly_spikes": MONTHLY_SPIKES,
    "workbook_month_matrix": WORKBOOK_MONTH_MATRIX,
    "baseline_override": BASELINE_OVERRIDE,
    "monthly_class_trend": MONTHLY_CLASS_TREND,
    "workbook_class_trend": WORKBOOK_CLASS_TREND,
    "rank_classes": RANK_CLASSES,
    "unlisted_classes": UNLISTED_CLASSES,
    "rank_children": RANK_CHILDREN,
    "top_code_trend": TOP_CODE_TREND,
    "shorten_labels": SHORTEN_LABELS,
    "search_labels": SEARCH_LABELS,
    "align_daily": ALIGN_DAILY,
    "missed_rate": MISSED_RATE,
    "period_means": PERIOD_MEANS,
    "queue_share": QUEUE_SHARE,
    "transfer_rate": TRANSFER_RATE,
    "csat_rate_service": CSAT_RATE_SERVICE,
    "repeat_rate": REPEAT_RATE,
    "today_summary": TODAY_SUMMARY,
    "fill_hour_grid": FILL_HOUR_GRID,
    "hourly_baseline": HOURLY_BASELINE,
    "hourly_severity_service": HOURLY_SEVERITY_SERVICE,
    "intraday_pace": INTRADAY_PACE,
    "hourly_tiered_spikes_sales": HOURLY_TIERED_SPIKES_SALES,
    "attach_staffing": ATTACH_STAFFING,
    "driver_baselines": DRIVER_BASELINES,
    "active_labels": ACTIVE_LABELS,
    "service_spike_drivers": SERVICE_SPIKE_DRIVERS,
    "converted_leads": CONVERTED_LEADS,
    "daily_spikes": DAILY_SPIKES,
    "month_highlights": MONTH_HIGHLIGHTS,
    "sales_monthly_spikes": SALES_MONTHLY_SPIKES,
    "hide_idle_rows": HIDE_IDLE_ROWS,
    "conversion_rate": CONVERSION_RATE,
    "csat_rate_sales": CSAT_RATE_SALES,
    "month_summary": MONTH_SUMMARY,
    "drill_preview": DRILL_PREVIEW,
    "filter_trend": FILTER_TREND,
    "ingest_bookings": INGEST_BOOKINGS,
    "ingest_surveys": INGEST_SURVEYS,
    "sales_spike_drivers": SALES_SPIKE_DRIVERS,
    "ingest_calls": INGEST_CALLS,
    "month_matrix": MONTH_MATRIX,
    "write_monthly_reports": WRITE_MONTHLY_REPORTS,
    "stream_intraday_service": STREAM_INTRADAY_SERVICE,
    "stream_intraday_sales": STREAM_INTRADAY_SALES,
    "stream_spike_flags": STREAM_SPIKE_FLAGS,
    "live_conversions": LIVE_CONVERSIONS,
    "service_refresh": SERVICE_REFRESH,
    "sales_refresh": SALES_REFRESH,
    "sales_hourly_counts": SALES_HOURLY_COUNTS,
    "ingest_bookings_rows": INGEST_BOOKINGS,
    "sales_month_highlights": SALES_MONTH_HIGHLIGHTS,
    "sales_period_means": SALES_PERIOD_MEANS,
    "sales_missed_rate": SALES_MISSED_RATE,
    "sales_transfer_rate": SALES_TRANSFER_RATE,
}
