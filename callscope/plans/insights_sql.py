"""Reference SQL (DuckDB dialect) for the reports of ``callscope.plans.insights``.

Written from each report's rules, in the plainest form, to compare the Spark jobs with.
"""

from callscope.plans.reference_sql import AS_OF, SALES_CALLS, SERVICE_CALLS, SERVICE_COLLAPSED, SERVICE_METRICS

KEY = "right(regexp_replace(phone, '[^0-9]', '', 'g'), 10)"
HAS_KEY = "length(regexp_replace(phone, '[^0-9]', '', 'g')) >= 10"
#: Seconds of valid duration texts, as ``talk_s``, ``acw_s`` and ``ivr_s``.
DURATIONS = SERVICE_METRICS[: SERVICE_METRICS.index("FROM sc") + len("FROM sc")] + "\n)"
LABELS = f"""
lab AS (
  SELECT *,
    CASE WHEN starts_with(cls, 'Sales-') OR starts_with(cls, 'Sales ') THEN 'Sales Queue'
         WHEN cls = '(Unclassified)' THEN 'Missed' ELSE cls END AS l1,
    CASE WHEN cd = '(Unclassified)' THEN 'Missed' ELSE cd END AS code2,
    {KEY} AS phone_key, {HAS_KEY} AS has_key
  FROM dur
)"""
OUTCOMES = f"""
parsed AS (
  SELECT DISTINCT survey_id, feedback_input, try_strptime(trim(call_date_and_time), '%m/%d/%y %I:%M %p')::DATE AS d
  FROM surveys
  WHERE source_campaign = 'customerSupportInbound' AND queue_name IN ('high_pain_queue', 'low_pain_queue')
    AND regexp_full_match(trim(call_date_and_time), '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}} [0-9]{{1,2}}:[0-9]{{2}} [AP]M')
),
outcomes AS (
  SELECT survey_id, date_trunc('month', d)::DATE AS month,
    coalesce(trim(feedback_input) <> '' AND feedback_input NOT IN ('No Input', 'Invalid Input'), false) AS answered,
    coalesce(feedback_input IN ('4', '5'), false) AS satisfied,
    (SELECT max(nullif(trim(call_id, ' '), '')) FROM survey_calls s WHERE s.survey_id = p.survey_id) AS call_id
  FROM parsed p WHERE d BETWEEN DATE '2026-02-01' AND {AS_OF}
)"""

CALLER_EPISODES = f"""
WITH {SERVICE_CALLS}, {DURATIONS}, {LABELS},
marked AS (
  SELECT *, coalesce(call_time - lag(call_time) OVER w > INTERVAL 24 HOURS, true) AS starts
  FROM lab WHERE has_key WINDOW w AS (PARTITION BY phone_key ORDER BY call_time)
),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY phone_key ORDER BY call_time) AS episode FROM marked)
SELECT phone_key, min(call_time) AS episode_start, max(call_time) AS episode_end, count(DISTINCT call_id) AS contacts,
  min(l1) FILTER (call_time = first_time) AS first_class, count(DISTINCT l1) AS classes,
  coalesce(bool_or(talk_s > 0), false) AS answered, max(call_time)::DATE = {AS_OF} AS is_open
FROM (SELECT *, min(call_time) OVER (PARTITION BY phone_key, episode) AS first_time FROM numbered)
GROUP BY phone_key, episode
"""


def _busy(line: str, calls: str) -> str:
    return f"""
SELECT '{line}' AS line, min(start) AS a, max(start + to_seconds(talk_s + coalesce(acw_s, 0))) AS b
FROM (WITH {calls}, {DURATIONS} SELECT *, call_time + to_seconds(coalesce(ivr_s, 0)) AS start FROM dur WHERE talk_s > 0)
GROUP BY call_id, call_time"""


# The most calls at one moment are always reached when a call starts, or at the full hour.
CALLS_IN_PROGRESS = f"""
WITH busy AS ({_busy("service", SERVICE_CALLS)} UNION ALL {_busy("sales", SALES_CALLS)}),
cut AS (
  SELECT line, h, greatest(a, h) AS a, least(b, h + INTERVAL 1 HOUR) AS b
  FROM (SELECT line, a, b, unnest(generate_series(date_trunc('hour', a), b - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS h FROM busy)
  WHERE h::DATE <= {AS_OF}
),
moments AS (
  SELECT x.line, x.h, x.a, count(*) AS n
  FROM (SELECT DISTINCT line, h, a FROM cut) x JOIN cut y ON x.line = y.line AND x.h = y.h AND y.a <= x.a AND y.b > x.a
  GROUP BY x.line, x.h, x.a
),
peaks AS (SELECT line, h, max(n) AS peak_calls FROM moments GROUP BY line, h)
SELECT line, h::DATE AS call_date, hour(h)::INT AS call_hour, any_value(peak_calls) AS peak_calls,
  sum(epoch_us(b) - epoch_us(a)) / 3.6e9 AS mean_calls
FROM cut JOIN peaks USING (line, h) GROUP BY line, h
"""

SATISFACTION_BY_REASON = f"""
WITH {SERVICE_CALLS}, {DURATIONS}, {LABELS}, {OUTCOMES},
reasons AS (
  SELECT DISTINCT o.*, l1, CASE WHEN l1 NOT IN {SERVICE_COLLAPSED} THEN code2 END AS l2
  FROM outcomes o LEFT JOIN (SELECT DISTINCT call_id, l1, code2 FROM lab) USING (call_id)
),
nodes AS (
  SELECT survey_id, month, answered, satisfied, 0 AS level, NULL::VARCHAR AS l1, NULL::VARCHAR AS l2 FROM outcomes
  UNION SELECT survey_id, month, answered, satisfied, 1, coalesce(l1, 'No call found'), NULL FROM reasons
  UNION SELECT survey_id, month, answered, satisfied, 2, l1, l2 FROM reasons WHERE l2 IS NOT NULL
)
SELECT month, level, l1, l2, count(*) AS offered, count(*) FILTER (answered) AS answered, count(*) FILTER (satisfied) AS satisfied,
  count(*) FILTER (satisfied) * 100.0 / nullif(count(*) FILTER (answered), 0) AS csat_pct
FROM nodes GROUP BY ALL
"""

AGENT_SCORECARD = f"""
WITH {SERVICE_CALLS}, {DURATIONS}, {LABELS}, {OUTCOMES},
rows AS (
  SELECT month, user_id, call_id, talk_s + coalesce(acw_s, 0) AS handle, cd,
    CASE WHEN has_key THEN EXISTS (
      SELECT 1 FROM lab b WHERE b.has_key AND b.phone_key = a.phone_key AND b.call_id <> a.call_id
        AND b.call_time > a.call_time AND b.call_time <= a.call_time + INTERVAL 168 HOURS) END AS again
  FROM lab a WHERE talk_s > 0 AND user_id IS NOT NULL AND month >= DATE '2026-03-01'
),
asked AS (
  SELECT DISTINCT r.month, r.user_id, survey_id, answered, satisfied
  FROM (SELECT DISTINCT month, user_id, call_id FROM rows) r JOIN outcomes o USING (call_id)
),
liked AS (
  SELECT month, user_id, count(*) FILTER (satisfied) * 100.0 / nullif(count(*) FILTER (answered), 0) AS csat_pct FROM asked GROUP BY ALL
)
SELECT r.month, r.user_id, count(*) AS answered_calls, median(handle) AS median_handle_sec,
  count(*) FILTER (cd = 'user.transferred.to.aq') * 100.0 / count(*) AS transfer_pct,
  count(*) FILTER (again) * 100.0 / nullif(count(again), 0) AS repeat_pct, any_value(csat_pct) AS csat_pct
FROM rows r LEFT JOIN liked USING (month, user_id) GROUP BY r.month, r.user_id
"""

NEW_CUSTOMER_ISSUES = f"""
WITH {SERVICE_CALLS}, {DURATIONS}, {LABELS},
booked AS (
  SELECT {KEY.replace("phone", "mobile")} AS phone_key, booking_id, plan_code,
    coalesce(try_strptime(regexp_replace(trim(booking_confirm_time), ' +', ' '), '%Y-%m-%d %H:%M:%S'),
             try_strptime(regexp_replace(trim(booking_confirm_time), ' +', ' '), '%Y-%m-%d %H:%M')) AS t
  FROM bookings WHERE {HAS_KEY.replace("phone", "mobile")}
),
customers AS (
  SELECT phone_key, t, plan_code FROM booked WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY phone_key ORDER BY t, booking_id) = 1
),
shown AS (SELECT *, date_trunc('month', t)::DATE AS booking_month FROM customers WHERE t::DATE BETWEEN DATE '2026-02-01' AND DATE '2026-06-14'),
called AS (
  SELECT DISTINCT c.phone_key, booking_month, plan_code, l1
  FROM shown c JOIN lab ON has_key AND lab.phone_key = c.phone_key AND call_time > t AND call_date <= t::DATE + 30
),
totals AS (SELECT booking_month, plan_code, count(*) AS customers FROM shown GROUP BY ALL),
counts AS (
  SELECT booking_month, plan_code, l1, count(*) AS callers FROM called GROUP BY ALL
  UNION ALL
  SELECT booking_month, plan_code, NULL, (SELECT count(DISTINCT phone_key) FROM called c
    WHERE c.booking_month = t.booking_month AND c.plan_code IS NOT DISTINCT FROM t.plan_code) FROM totals t
)
SELECT c.booking_month, c.plan_code, l1, customers, callers, callers * 100.0 / customers AS callers_pct
FROM counts c JOIN totals t ON c.booking_month = t.booking_month AND c.plan_code IS NOT DISTINCT FROM t.plan_code
"""

DISTINCT_CALLERS_BY_PERIOD = f"""
WITH {SERVICE_CALLS}, {DURATIONS}, {LABELS}
SELECT 'week' AS period, date_trunc('week', call_date)::DATE AS first_date, count(DISTINCT phone_key) AS callers FROM lab WHERE has_key GROUP BY ALL
UNION ALL SELECT 'month', month, count(DISTINCT phone_key) FROM lab WHERE has_key GROUP BY ALL
UNION ALL SELECT 'all', DATE '2026-02-01', count(DISTINCT phone_key) FROM lab WHERE has_key
"""


def _handled(line: str, calls: str, counted: str) -> str:
    return f"""
SELECT '{line}' AS line, month, count(*) AS calls, quantile_cont(handle, 0.5) AS median_sec, quantile_cont(handle, 0.95) AS p95_sec
FROM (WITH {calls}, {DURATIONS} SELECT month, coalesce(talk_s, 0) + coalesce(acw_s, 0) AS handle FROM dur WHERE {counted})
GROUP BY month"""


HANDLE_TIME_PERCENTILES = (
    _handled("service", SERVICE_CALLS, "talk_s > 0") + "\nUNION ALL" + _handled("sales", SALES_CALLS, "user_talk_time <> '00:00:00'")
)

INSIGHTS_SQL = {
    "distinct_callers_by_period": DISTINCT_CALLERS_BY_PERIOD,
    "handle_time_percentiles": HANDLE_TIME_PERCENTILES,
    "caller_episodes": CALLER_EPISODES,
    "calls_in_progress": CALLS_IN_PROGRESS,
    "satisfaction_by_reason": SATISFACTION_BY_REASON,
    "agent_scorecard": AGENT_SCORECARD,
    "new_customer_issues": NEW_CUSTOMER_ISSUES,
}
