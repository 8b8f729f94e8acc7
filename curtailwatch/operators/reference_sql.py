"""Reference SQL of every step, for checking the DataFrame operators.

Each constant is the body of one named step, written in plain SQL (DuckDB
dialect) directly from the step's definition rather than from the Spark
code: the regression, for example, computes ``1 - SSres / SStot`` from
residuals instead of a squared correlation.  ``reference_sql(name)``
assembles a step and everything it depends on into one ``WITH`` query over
tables registered under their own names.

The run day is the newest ``data_date`` of ``inverter_today`` and the run is
that day's 20:00 local schedule (12:00 UTC), as in ``RunConfig.scheduled``.
"""

from __future__ import annotations

RUN_SQL = """
SELECT d,
       d - 60 AS win_start,
       d - 1 AS win_end,
       CAST(d AS TIMESTAMP) + INTERVAL 12 HOUR AS now_utc,
       CAST(d AS TIMESTAMP) - INTERVAL 8 HOUR AS midnight_utc,
       CAST(d AS TIMESTAMP) + INTERVAL 20 HOUR AS run_stamp
FROM (SELECT max(data_date) AS d FROM inverter_today)
"""

CURTAILED_STATIONS_SQL = """
SELECT DISTINCT l.station_code
FROM station_log l, run
WHERE l.report_date >= run.win_start AND l.limit_power IS NOT NULL AND l.limit_power <> 0
"""

STATION_LOG_WINDOW_SQL = """
SELECT l.station_code, l.station_name, l.report_date,
       coalesce(l.resource_value, 0.0) AS resource_value,
       coalesce(l.limit_power, 0.0) AS limit_power,
       l.check_status,
       coalesce(l.limit_power, 0.0) <> 0 AS curtailed
FROM station_log l, run
WHERE l.check_status = 1 AND l.report_date >= run.win_start
  AND l.station_code IN (SELECT station_code FROM curtailed_stations)
"""

INVERTER_DEVICES_SQL = """
SELECT station_code, device_full_code, device_name, device_type_code, template_machine, device_capacity
FROM devices
WHERE device_type_code IN (201, 206)
  AND station_code IN (SELECT station_code FROM curtailed_stations)
"""

INVERTER_TODAY_SNAPSHOT_SQL = """
SELECT t.data_date AS report_date, t.station_code, t.device_full_code, t.station_name, t.device_name,
       t.device_capacity, t.daily_gen
FROM inverter_today t, run
WHERE t.data_date = run.d
"""

CLEAN_INVERTER_HISTORY_SQL = """
SELECT h.station_code, h.device_code AS device_full_code, h.report_date, h.device_capacity,
       h.inverter_actual_power
FROM inverter_history h, run
WHERE h.report_date BETWEEN run.win_start AND run.win_end
  AND h.inverter_actual_power > 0 AND NOT isnan(h.inverter_actual_power)
"""

HISTORY_REJECTED_ROWS_SQL = """
SELECT h.station_code, h.device_code, h.report_date, h.device_capacity, h.inverter_actual_power,
       CASE WHEN h.inverter_actual_power IS NULL OR isnan(h.inverter_actual_power) THEN 'null'
            WHEN h.inverter_actual_power = 0 THEN 'zero'
            ELSE 'negative' END AS reason
FROM inverter_history h, run
WHERE h.report_date BETWEEN run.win_start AND run.win_end
  AND (h.inverter_actual_power IS NULL OR isnan(h.inverter_actual_power) OR h.inverter_actual_power <= 0)
"""

WEATHER_SERIES_SQL = """
SELECT t."database", t.measurement, t.deviceCode, t.QX012_Max AS qx, t.ts AS time_utc
FROM (SELECT *, try_strptime("time", '%Y-%m-%dT%H:%M:%SZ') AS ts FROM telemetry) t, run
WHERE t."database" <> '_internal' AND ends_with(t.measurement, '203PT10M')
  AND t.ts > run.now_utc - INTERVAL 24 HOUR AND t.ts <= run.now_utc
"""

WEATHER_SERIES_CATALOG_SQL = """
SELECT DISTINCT "database", measurement,
       TRY_CAST(replace(replace(measurement, 'S', ''), 'M203PT10M', '') AS BIGINT) AS station_code
FROM weather_series
WHERE qx IS NOT NULL
"""

WEATHER_READINGS_SQL = """
SELECT w."database", w.measurement, c.station_code, w.deviceCode, w.time_utc,
       w.time_utc + INTERVAL 8 HOUR AS local_time,
       CAST(w.time_utc + INTERVAL 8 HOUR AS DATE) AS local_date,
       w.qx AS QX012_Max
FROM weather_series w
JOIN weather_series_catalog c ON c."database" = w."database" AND c.measurement = w.measurement, run
WHERE w.time_utc >= run.midnight_utc
"""

DAILY_IRRADIATION_SQL = """
SELECT "database", measurement, station_code, deviceCode, local_date AS "date", max(QX012_Max) AS max_qx012
FROM weather_readings
GROUP BY "database", measurement, station_code, deviceCode, local_date
"""

CURTAILED_DAY_COUNT_SQL = """
SELECT station_code, count(*) AS days FROM station_log_window WHERE curtailed GROUP BY station_code
"""

STATION_TIERS_SQL = """
SELECT station_code, days,
       CAST(CASE WHEN days > 30 THEN 30 WHEN days > 7 THEN 7 WHEN days >= 1 THEN 0 END AS INTEGER) AS tier,
       days = 60 AS capacity_method
FROM curtailed_day_count
"""

STATION_DAILY_GENERATION_SQL = """
SELECT station_code, report_date, sum(inverter_actual_power) AS inverter_actual_power
FROM clean_inverter_history GROUP BY station_code, report_date
"""

STATION_IRRADIATION_SQL = """
SELECT station_code, deviceCode, max_qx012 / 1000.0 AS kwh FROM daily_irradiation WHERE station_code IS NOT NULL
"""

STATION_IRRADIATION_MEAN_SQL = """
SELECT station_code, CAST(NULL AS VARCHAR) AS deviceCode, avg(max_qx012) / 1000.0 AS kwh
FROM daily_irradiation WHERE station_code IS NOT NULL GROUP BY station_code
"""

CANDIDATE_DAYS_SQL = """
SELECT l.station_code, l.station_name, l.report_date, l.resource_value,
       coalesce(g.inverter_actual_power, 0.0) AS inverter_actual_power,
       i.deviceCode,
       coalesce(i.kwh, 0.0) AS max_qx012,
       abs((l.resource_value - coalesce(i.kwh, 0.0)) / nullif(coalesce(i.kwh, 0.0), 0.0)) AS qx_deviation
FROM station_log_window l
LEFT JOIN station_daily_generation g ON g.station_code = l.station_code AND g.report_date = l.report_date
LEFT JOIN station_irradiation i ON i.station_code = l.station_code
WHERE NOT l.curtailed
"""

REGRESSION_POINTS_SQL = """
SELECT c.station_code, c.resource_value AS x, c.inverter_actual_power AS y
FROM candidate_days c JOIN station_tiers t ON t.station_code = c.station_code
WHERE t.tier = 30
"""

REGRESSION_LINE_SQL = """
SELECT m.station_code, m.n, m.mx, m.my, m.flat_x, m.flat_y,
       CASE WHEN m.flat_x THEN 0.0
            ELSE sum((p.x - m.mx) * (p.y - m.my)) / sum((p.x - m.mx) * (p.x - m.mx)) END AS slope
FROM (SELECT station_code, count(*) AS n, avg(x) AS mx, avg(y) AS my,
             var_pop(x) = 0 AS flat_x, var_pop(y) = 0 AS flat_y
      FROM regression_points GROUP BY station_code) m
JOIN regression_points p ON p.station_code = m.station_code
GROUP BY m.station_code, m.n, m.mx, m.my, m.flat_x, m.flat_y
"""

STATION_REGRESSION_FIT_SQL = """
SELECT l.station_code, l.n, l.slope, l.my - l.slope * l.mx AS intercept,
       CASE WHEN l.n = 1 THEN NULL
            WHEN l.flat_y THEN 1.0
            ELSE 1 - sum(power(p.y - (l.my - l.slope * l.mx + l.slope * p.x), 2))
                     / sum(power(p.y - l.my, 2)) END AS r_square
FROM regression_line l JOIN regression_points p ON p.station_code = l.station_code
GROUP BY l.station_code, l.n, l.slope, l.mx, l.my, l.flat_y
"""

SCORED_CANDIDATES_SQL = """
SELECT c.*, f.intercept + f.slope * c.resource_value AS predict_power, f.r_square,
       abs((f.intercept + f.slope * c.resource_value - c.inverter_actual_power)
           / nullif(c.inverter_actual_power, 0.0)) AS power_deviation
FROM candidate_days c JOIN station_regression_fit f ON f.station_code = c.station_code
"""

QUALIFIED_CANDIDATES_SQL = """
SELECT * FROM scored_candidates
WHERE r_square > 0.9 AND power_deviation <= 0.05 AND qx_deviation <= 0.05
"""

REFERENCE_DAYS_REGRESSION_SQL = """
SELECT station_code, report_date, CAST(30 AS INTEGER) AS type
FROM (SELECT station_code, report_date,
             row_number() OVER (PARTITION BY station_code
                                ORDER BY round(power_deviation, 9), report_date) AS rn
      FROM qualified_candidates)
WHERE rn = 1
"""

UNRESOLVED_TIER30_STATIONS_SQL = """
SELECT t.station_code FROM station_tiers t
WHERE t.tier = 30
  AND NOT EXISTS (SELECT 1 FROM reference_days_regression r WHERE r.station_code = t.station_code)
"""

REFERENCE_DAYS_NEAREST_SQL = """
SELECT station_code, report_date, CAST(7 AS INTEGER) AS type
FROM (SELECT c.station_code, c.report_date,
             row_number() OVER (PARTITION BY c.station_code
                                ORDER BY c.qx_deviation ASC NULLS LAST,
                                         CASE WHEN c.qx_deviation IS NULL AND c.resource_value = 0 THEN 1 ELSE 0 END,
                                         c.report_date DESC) AS rn
      FROM candidate_days c
      WHERE c.station_code IN (SELECT station_code FROM station_tiers WHERE tier = 7
                               UNION ALL SELECT station_code FROM unresolved_tier30_stations))
WHERE rn <= 7
"""

SIMPLE_RULE_CHOICES_SQL = """
SELECT station_code,
       CASE WHEN qx_deviation <= 0.05 THEN report_date ELSE latest END AS report_date,
       coalesce(qx_deviation <= 0.05, false) AS closest
FROM (SELECT c.station_code, c.report_date, c.qx_deviation,
             row_number() OVER (PARTITION BY c.station_code
                                ORDER BY c.qx_deviation ASC NULLS LAST, c.report_date ASC) AS rn,
             max(c.report_date) OVER (PARTITION BY c.station_code) AS latest
      FROM candidate_days c
      WHERE c.station_code IN (SELECT station_code FROM station_tiers WHERE tier = 0))
WHERE rn = 1
"""

REFERENCE_DAYS_SIMPLE_SQL = """
SELECT station_code, report_date, CAST(0 AS INTEGER) AS type FROM simple_rule_choices
"""

LATEST_UNCURTAILED_DAY_SQL = """
SELECT station_code, max(report_date) AS report_date FROM candidate_days GROUP BY station_code
"""

REFERENCE_DAYS_SQL = """
SELECT * FROM reference_days_simple
UNION ALL SELECT * FROM reference_days_nearest
UNION ALL SELECT * FROM reference_days_regression
"""

TODAY_ROWS_SQL = """
SELECT s.*, d.template_machine
FROM inverter_today_snapshot s
LEFT JOIN inverter_devices d ON d.station_code = s.station_code AND d.device_full_code = s.device_full_code
"""

REFERENCE_HISTORY_ROWS_SQL = """
SELECT h.*, d.template_machine
FROM clean_inverter_history h
JOIN reference_days r ON r.station_code = h.station_code AND r.report_date = h.report_date
LEFT JOIN inverter_devices d ON d.station_code = h.station_code AND d.device_full_code = h.device_full_code
"""

TEMPLATE_HOURS_HISTORY_SQL = """
SELECT station_code, report_date,
       sum(inverter_actual_power) / nullif(sum(device_capacity), 0.0) AS template_hours
FROM reference_history_rows WHERE template_machine = 1
GROUP BY station_code, report_date
"""

TEMPLATE_HOURS_TODAY_SQL = """
SELECT station_code, coalesce(sum(daily_gen), 0.0) / nullif(sum(device_capacity), 0.0) AS today_hours
FROM today_rows WHERE template_machine = 1
GROUP BY station_code
"""

ORDINARY_HOURS_HISTORY_SQL = """
SELECT r.station_code, r.device_full_code, r.report_date,
       r.inverter_actual_power / nullif(r.device_capacity, 0.0) AS own_hours, t.template_hours
FROM reference_history_rows r
LEFT JOIN template_hours_history t ON t.station_code = r.station_code AND t.report_date = r.report_date
WHERE r.template_machine = 0
"""

MEAN_REFERENCE_HOURS_SQL = """
SELECT station_code, device_full_code, avg(own_hours) AS mean_own_hours,
       avg(template_hours) AS mean_template_hours
FROM ordinary_hours_history GROUP BY station_code, device_full_code
"""

EXPECTED_INVERTER_GENERATION_SQL = """
SELECT m.station_code, m.device_full_code,
       d.device_capacity * (m.mean_own_hours / nullif(m.mean_template_hours, 0.0) * t.today_hours) AS expected
FROM mean_reference_hours m
JOIN inverter_devices d ON d.station_code = m.station_code AND d.device_full_code = m.device_full_code
LEFT JOIN template_hours_today t ON t.station_code = m.station_code
"""

TEMPLATE_METHOD_ROWS_SQL = """
SELECT r.*, e.expected
FROM today_rows r
LEFT JOIN expected_inverter_generation e
       ON e.station_code = r.station_code AND e.device_full_code = r.device_full_code
WHERE r.template_machine = 0
"""

TEMPLATE_METHOD_ROWS_SKIP_UNPREDICTED_SQL = TEMPLATE_METHOD_ROWS_SQL + "  AND e.expected IS NOT NULL\n"

TEMPLATE_METHOD_LOSS_SQL = """
SELECT station_code, (SELECT d FROM run) AS report_date,
       sum(coalesce(daily_gen, 0.0)) AS actual,
       sum(coalesce(expected, 0.0)) AS expected,
       sum(coalesce(expected, 0.0)) - sum(coalesce(daily_gen, 0.0)) AS limit_power
FROM template_method_rows GROUP BY station_code
"""

INVERTER_LOSS_DETAIL_SQL = """
SELECT station_code, device_full_code, count(*) AS "rows",
       sum(coalesce(daily_gen, 0.0)) AS actual,
       sum(expected) AS expected,
       coalesce(sum(expected), 0.0) - sum(coalesce(daily_gen, 0.0)) AS loss
FROM template_method_rows GROUP BY station_code, device_full_code
"""

CAPACITY_METHOD_STATIONS_SQL = """
SELECT station_code FROM station_tiers WHERE capacity_method
"""

CAPACITY_METHOD_STATIONS_FALLBACK_SQL = """
SELECT station_code FROM station_tiers t
WHERE t.capacity_method
   OR NOT EXISTS (SELECT 1 FROM reference_days r WHERE r.station_code = t.station_code)
"""

STATION_CAPACITY_TODAY_SQL = """
SELECT station_code, coalesce(sum(device_capacity), 0.0) AS total_capacity
FROM today_rows
WHERE station_code IN (SELECT station_code FROM capacity_method_stations)
GROUP BY station_code
"""

CAPACITY_METHOD_LOSS_SQL = """
SELECT station_code, (SELECT d FROM run) AS report_date, actual, expected, expected - actual AS limit_power
FROM (SELECT r.station_code,
             coalesce(sum(coalesce(r.daily_gen, 0.0)), 0.0) AS actual,
             coalesce(sum(CASE WHEN r.template_machine = 1
                               THEN c.total_capacity / nullif(r.device_capacity, 0.0) * coalesce(r.daily_gen, 0.0)
                               ELSE 0.0 END), 0.0) AS expected
      FROM today_rows r JOIN station_capacity_today c ON c.station_code = r.station_code
      GROUP BY r.station_code)
"""

CAPACITY_METHOD_LOSS_POOLED_SQL = """
SELECT station_code, (SELECT d FROM run) AS report_date, actual, expected, expected - actual AS limit_power
FROM (SELECT r.station_code,
             coalesce(sum(coalesce(r.daily_gen, 0.0)), 0.0) AS actual,
             max(c.total_capacity)
               * (sum(CASE WHEN r.template_machine = 1 THEN r.daily_gen END)
                  / nullif(sum(CASE WHEN r.template_machine = 1 THEN r.device_capacity END), 0.0)) AS expected
      FROM today_rows r JOIN station_capacity_today c ON c.station_code = r.station_code
      GROUP BY r.station_code)
"""

STATION_LOSS_BY_METHOD_SQL = """
SELECT station_code, report_date, 'template' AS method, limit_power FROM template_method_loss
WHERE limit_power > 0 AND NOT isnan(limit_power)
UNION ALL
SELECT station_code, report_date, 'capacity' AS method, limit_power FROM capacity_method_loss
WHERE limit_power > 0 AND NOT isnan(limit_power)
"""

CURTAILMENT_LOSS_SQL = """
SELECT station_code, report_date, limit_power, (SELECT run_stamp FROM run) AS updatetime
FROM station_loss_by_method
"""

METHOD_LOSS_TOTALS_SQL = """
SELECT m.method, count(b.station_code) AS stations, coalesce(sum(b.limit_power), 0.0) AS total_loss
FROM (VALUES ('template'), ('capacity')) AS m(method)
LEFT JOIN station_loss_by_method b ON b.method = m.method
GROUP BY m.method
"""

DUPLICATE_STATION_DAYS_SQL = """
SELECT station_code, report_date, count(*) AS "rows",
       count(*) FILTER (WHERE limit_power IS NOT NULL AND limit_power <> 0) AS curtailed_rows,
       count(*) FILTER (WHERE check_status = 1) AS checked_rows
FROM station_log GROUP BY station_code, report_date HAVING count(*) >= 2
"""

UNREGISTERED_INVERTERS_SQL = """
SELECT s.station_code, s.device_full_code, count(*) AS "rows", sum(s.daily_gen) AS daily_gen
FROM inverter_today_snapshot s
WHERE NOT EXISTS (SELECT 1 FROM devices d
                  WHERE d.device_type_code IN (201, 206)
                    AND d.station_code = s.station_code AND d.device_full_code = s.device_full_code)
GROUP BY s.station_code, s.device_full_code
"""

STATIONS_WITHOUT_TEMPLATE_SQL = """
SELECT c.station_code,
       (SELECT count(DISTINCT d.device_full_code) FROM inverter_devices d
        WHERE d.station_code = c.station_code) AS inverters
FROM curtailed_stations c
WHERE NOT EXISTS (SELECT 1 FROM inverter_devices d
                  WHERE d.station_code = c.station_code AND d.template_machine = 1)
"""

CAPACITY_MISMATCHES_SQL = """
SELECT DISTINCT s.station_code, s.device_full_code, d.device_capacity AS master_capacity,
       s.device_capacity AS today_capacity
FROM inverter_today_snapshot s
JOIN devices d ON d.station_code = s.station_code AND d.device_full_code = s.device_full_code
              AND d.device_type_code IN (201, 206)
WHERE d.device_capacity IS DISTINCT FROM s.device_capacity
"""

MULTI_SENSOR_STATIONS_SQL = """
SELECT station_code, count(DISTINCT deviceCode) AS sensors
FROM daily_irradiation WHERE station_code IS NOT NULL
GROUP BY station_code HAVING count(DISTINCT deviceCode) >= 2
"""

TIER_RESOLUTION_SUMMARY_SQL = """
SELECT p.path, count(DISTINCT m.station_code) AS stations
FROM (VALUES ('tier0_closest'), ('tier0_latest'), ('tier7_direct'), ('tier7_fallback'),
             ('tier30_regression'), ('capacity'), ('no_reference')) AS p(path)
LEFT JOIN (
  SELECT 'tier0_closest' AS path, station_code FROM simple_rule_choices WHERE closest
  UNION ALL SELECT 'tier0_latest', station_code FROM simple_rule_choices WHERE NOT closest
  UNION ALL SELECT 'tier7_direct', n.station_code FROM reference_days_nearest n
            JOIN station_tiers t ON t.station_code = n.station_code WHERE t.tier = 7
  UNION ALL SELECT 'tier7_fallback', n.station_code FROM reference_days_nearest n
            WHERE n.station_code IN (SELECT station_code FROM unresolved_tier30_stations)
  UNION ALL SELECT 'tier30_regression', station_code FROM reference_days_regression
  UNION ALL SELECT 'capacity', station_code FROM station_tiers WHERE capacity_method
  UNION ALL SELECT 'no_reference', t.station_code FROM station_tiers t
            WHERE NOT EXISTS (SELECT 1 FROM reference_days r WHERE r.station_code = t.station_code)
) m ON m.path = p.path
GROUP BY p.path
"""

TEMPLATE_HOURS_ALL_DAYS_SQL = """
SELECT h.station_code, h.report_date,
       sum(h.inverter_actual_power) / nullif(sum(h.device_capacity), 0.0) AS template_hours
FROM clean_inverter_history h
JOIN devices d ON d.station_code = h.station_code AND d.device_full_code = h.device_full_code
              AND d.device_type_code IN (201, 206)
WHERE d.template_machine = 1
GROUP BY h.station_code, h.report_date
"""

EXPIRE_HISTORY_STORE_SQL = """
SELECT st.station_code, st.device_code, st.report_date, st.device_capacity, st.inverter_actual_power
FROM inverter_store st, run
WHERE st.report_date >= run.win_start
"""

WINDOW_DAYS_SQL = """
SELECT CAST(unnest(generate_series(CAST(win_start AS TIMESTAMP), CAST(win_end AS TIMESTAMP),
                                   INTERVAL 1 DAY)) AS DATE) AS report_date
FROM run
"""

MISSING_HISTORY_DATES_SQL = """
SELECT w.report_date FROM window_days w
WHERE NOT EXISTS (SELECT 1 FROM inverter_store st WHERE st.report_date = w.report_date)
"""

BACKFILL_HISTORY_STORE_SQL = """
SELECT * FROM expire_history_store
UNION ALL
SELECT h.station_code, h.device_code, h.report_date, h.device_capacity, h.inverter_actual_power
FROM inverter_history h
WHERE h.report_date IN (SELECT report_date FROM missing_history_dates)
"""

BACKFILL_REFRESH_DAYS_SQL = """
SELECT h.station_code, h.device_code, h.report_date, h.device_capacity, h.inverter_actual_power
FROM inverter_history h, run
WHERE h.report_date BETWEEN run.win_start AND run.win_end
"""

CLEAN_STORE_HISTORY_SQL = """
SELECT h.station_code, h.device_code AS device_full_code, h.report_date, h.device_capacity,
       h.inverter_actual_power
FROM backfill_history_store h, run
WHERE h.report_date BETWEEN run.win_start AND run.win_end
  AND h.inverter_actual_power > 0 AND NOT isnan(h.inverter_actual_power)
"""

PUBLISH_DAILY_LOSS_SQL = """
SELECT l.station_code, l.report_date, l.limit_power, l.updatetime
FROM limit_loss l, run
WHERE l.report_date <> run.d
UNION ALL
SELECT * FROM curtailment_loss
"""

HISTORY_SOURCE_SQL = """
SELECT station_code, device_code, report_date, device_capacity, inverter_actual_power FROM inverter_history
"""

STREAMING_DAILY_IRRADIATION_SQL = """
SELECT "database", measurement,
       TRY_CAST(replace(replace(measurement, 'S', ''), 'M203PT10M', '') AS BIGINT) AS station_code,
       deviceCode, CAST(ts + INTERVAL 8 HOUR AS DATE) AS local_date, max(QX012_Max) AS max_qx012
FROM (SELECT *, try_strptime("time", '%Y-%m-%dT%H:%M:%SZ') AS ts FROM telemetry)
WHERE "database" <> '_internal' AND ends_with(measurement, '203PT10M')
  AND QX012_Max IS NOT NULL AND ts IS NOT NULL
GROUP BY "database", measurement, deviceCode, CAST(ts + INTERVAL 8 HOUR AS DATE)
"""

PUBLISHED_LOSS_BY_STATION_SQL = """
SELECT station_code, count(*) AS days, sum(n) AS "rows",
       count(*) FILTER (WHERE n > 1) AS repeated_days,
       sum(loss) AS total_loss, max(report_date) AS last_day,
       sum(loss) / count(*) AS mean_daily_loss
FROM (SELECT station_code, report_date, count(*) AS n, sum(limit_power) AS loss
      FROM limit_loss GROUP BY station_code, report_date)
GROUP BY station_code
"""

TEMPLATE_OFFLINE_DAYS_SQL = """
SELECT station_code, report_date, ordinary_producing
FROM (SELECT h.station_code, h.report_date,
             count(DISTINCT CASE WHEN d.template_machine = 1 THEN h.device_full_code END) AS templates_producing,
             count(DISTINCT CASE WHEN d.template_machine = 0 THEN h.device_full_code END) AS ordinary_producing
      FROM clean_inverter_history h
      JOIN devices d ON d.station_code = h.station_code AND d.device_full_code = h.device_full_code
                    AND d.device_type_code IN (201, 206)
      GROUP BY h.station_code, h.report_date) p
WHERE templates_producing = 0 AND ordinary_producing > 0
  AND EXISTS (SELECT 1 FROM devices t WHERE t.station_code = p.station_code
              AND t.device_type_code IN (201, 206) AND t.template_machine = 1)
"""

LOSS_RERUN_CHANGES_SQL = """
SELECT coalesce(p.station_code, e.station_code) AS station_code,
       coalesce(p.n, 0) AS published_rows, coalesce(p.total, 0.0) AS published,
       coalesce(e.n, 0) AS estimated_rows, coalesce(e.total, 0.0) AS estimated,
       coalesce(e.total, 0.0) - coalesce(p.total, 0.0) AS change
FROM (SELECT station_code, count(*) AS n, sum(limit_power) AS total
      FROM limit_loss WHERE report_date = (SELECT d FROM run) GROUP BY station_code) p
FULL JOIN (SELECT station_code, count(*) AS n, sum(limit_power) AS total
           FROM curtailment_loss GROUP BY station_code) e ON e.station_code = p.station_code
"""

# Each held-out day as a station of its own: the steps of the daily estimate then apply unchanged.
HELD_OUT_SQL = """
SELECT {'station': l.station_code, 'day': l.report_date} AS station_code,
       l.station_code AS station, l.report_date AS day, max(l.resource_value) AS kwh,
       (SELECT count(*) FROM whole_log c WHERE c.curtailed AND c.station_code = l.station_code) AS days
FROM whole_log l, run
WHERE l.report_date < run.d
GROUP BY l.station_code, l.report_date
HAVING NOT bool_or(l.curtailed) AND days > 0
"""

HELD_OUT_LOG_SQL = """
SELECT h.station_code, l.* EXCLUDE (station_code)
FROM held_out h JOIN whole_log l ON l.station_code = h.station AND l.report_date <> h.day, run
WHERE l.report_date < run.d AND NOT l.curtailed
"""

HELD_OUT_TODAY_SQL = """
SELECT h.station_code, i.device_code AS device_full_code, i.device_capacity, i.inverter_actual_power AS daily_gen
FROM held_out h JOIN inverter_history i ON i.station_code = h.station AND i.report_date = h.day
"""

TEMPLATE_METHOD_BACKTEST_SQL = """
SELECT l.station_code.station AS station_code, l.station_code.day AS report_date, r.type, l.actual, l.expected,
       l.limit_power AS error, l.limit_power / nullif(l.actual, 0.0) AS relative_error
FROM template_method_loss l
LEFT JOIN (SELECT station_code, max(type) AS type FROM reference_days GROUP BY station_code) r
       ON r.station_code = l.station_code
"""


def _per_held_out_day(sql: str) -> str:
    """The rows of ``sql`` repeated for each held-out day of their station."""
    return f"SELECT h.station_code, x.* EXCLUDE (station_code) FROM held_out h JOIN ({sql}) x ON x.station_code = h.station"


# Each step: its SQL body and the steps it reads.
STEPS: dict[str, tuple[str, tuple[str, ...]]] = {
    "run": (RUN_SQL, ()),
    "curtailed_stations": (CURTAILED_STATIONS_SQL, ("run",)),
    "station_log_window": (STATION_LOG_WINDOW_SQL, ("run", "curtailed_stations")),
    "inverter_devices": (INVERTER_DEVICES_SQL, ("curtailed_stations",)),
    "inverter_today_snapshot": (INVERTER_TODAY_SNAPSHOT_SQL, ("run",)),
    "clean_inverter_history": (CLEAN_INVERTER_HISTORY_SQL, ("run",)),
    "history_rejected_rows": (HISTORY_REJECTED_ROWS_SQL, ("run",)),
    "weather_series": (WEATHER_SERIES_SQL, ("run",)),
    "weather_series_catalog": (WEATHER_SERIES_CATALOG_SQL, ("weather_series",)),
    "weather_readings": (WEATHER_READINGS_SQL, ("run", "weather_series", "weather_series_catalog")),
    "daily_irradiation": (DAILY_IRRADIATION_SQL, ("weather_readings",)),
    "curtailed_day_count": (CURTAILED_DAY_COUNT_SQL, ("station_log_window",)),
    "station_tiers": (STATION_TIERS_SQL, ("curtailed_day_count",)),
    "station_daily_generation": (STATION_DAILY_GENERATION_SQL, ("clean_inverter_history",)),
    "station_irradiation": (STATION_IRRADIATION_SQL, ("daily_irradiation",)),
    "candidate_days": (CANDIDATE_DAYS_SQL, ("station_log_window", "station_daily_generation",
                                            "station_irradiation")),
    "regression_points": (REGRESSION_POINTS_SQL, ("candidate_days", "station_tiers")),
    "regression_line": (REGRESSION_LINE_SQL, ("regression_points",)),
    "station_regression_fit": (STATION_REGRESSION_FIT_SQL, ("regression_line", "regression_points")),
    "scored_candidates": (SCORED_CANDIDATES_SQL, ("candidate_days", "station_regression_fit")),
    "qualified_candidates": (QUALIFIED_CANDIDATES_SQL, ("scored_candidates",)),
    "reference_days_regression": (REFERENCE_DAYS_REGRESSION_SQL, ("qualified_candidates",)),
    "unresolved_tier30_stations": (UNRESOLVED_TIER30_STATIONS_SQL, ("station_tiers",
                                                                    "reference_days_regression")),
    "reference_days_nearest": (REFERENCE_DAYS_NEAREST_SQL, ("candidate_days", "station_tiers",
                                                            "unresolved_tier30_stations")),
    "simple_rule_choices": (SIMPLE_RULE_CHOICES_SQL, ("candidate_days", "station_tiers")),
    "reference_days_simple": (REFERENCE_DAYS_SIMPLE_SQL, ("simple_rule_choices",)),
    "latest_uncurtailed_day": (LATEST_UNCURTAILED_DAY_SQL, ("candidate_days",)),
    "reference_days": (REFERENCE_DAYS_SQL, ("reference_days_simple", "reference_days_nearest",
                                            "reference_days_regression")),
    "today_rows": (TODAY_ROWS_SQL, ("inverter_today_snapshot", "inverter_devices")),
    "reference_history_rows": (REFERENCE_HISTORY_ROWS_SQL, ("clean_inverter_history", "reference_days",
                                                            "inverter_devices")),
    "template_hours_history": (TEMPLATE_HOURS_HISTORY_SQL, ("reference_history_rows",)),
    "template_hours_today": (TEMPLATE_HOURS_TODAY_SQL, ("today_rows",)),
    "ordinary_hours_history": (ORDINARY_HOURS_HISTORY_SQL, ("reference_history_rows",
                                                            "template_hours_history")),
    "mean_reference_hours": (MEAN_REFERENCE_HOURS_SQL, ("ordinary_hours_history",)),
    "expected_inverter_generation": (EXPECTED_INVERTER_GENERATION_SQL, ("mean_reference_hours",
                                                                        "inverter_devices",
                                                                        "template_hours_today")),
    "template_method_rows": (TEMPLATE_METHOD_ROWS_SQL, ("today_rows", "expected_inverter_generation")),
    "template_method_loss": (TEMPLATE_METHOD_LOSS_SQL, ("run", "template_method_rows")),
    "inverter_loss_detail": (INVERTER_LOSS_DETAIL_SQL, ("template_method_rows",)),
    "capacity_method_stations": (CAPACITY_METHOD_STATIONS_SQL, ("station_tiers",)),
    "station_capacity_today": (STATION_CAPACITY_TODAY_SQL, ("today_rows", "capacity_method_stations")),
    "capacity_method_loss": (CAPACITY_METHOD_LOSS_SQL, ("run", "today_rows", "station_capacity_today")),
    "station_loss_by_method": (STATION_LOSS_BY_METHOD_SQL, ("template_method_loss", "capacity_method_loss")),
    "curtailment_loss": (CURTAILMENT_LOSS_SQL, ("run", "station_loss_by_method")),
    "method_loss_totals": (METHOD_LOSS_TOTALS_SQL, ("station_loss_by_method",)),
    "duplicate_station_days": (DUPLICATE_STATION_DAYS_SQL, ()),
    "unregistered_inverters": (UNREGISTERED_INVERTERS_SQL, ("inverter_today_snapshot",)),
    "stations_without_template": (STATIONS_WITHOUT_TEMPLATE_SQL, ("curtailed_stations", "inverter_devices")),
    "capacity_mismatches": (CAPACITY_MISMATCHES_SQL, ("inverter_today_snapshot",)),
    "multi_sensor_stations": (MULTI_SENSOR_STATIONS_SQL, ("daily_irradiation",)),
    "tier_resolution_summary": (TIER_RESOLUTION_SUMMARY_SQL, ("simple_rule_choices", "reference_days_nearest",
                                                              "station_tiers", "unresolved_tier30_stations",
                                                              "reference_days_regression", "reference_days")),
    "template_hours_all_days": (TEMPLATE_HOURS_ALL_DAYS_SQL, ("clean_inverter_history",)),
    "expire_history_store": (EXPIRE_HISTORY_STORE_SQL, ("run",)),
    "window_days": (WINDOW_DAYS_SQL, ("run",)),
    "missing_history_dates": (MISSING_HISTORY_DATES_SQL, ("window_days",)),
    "backfill_history_store": (BACKFILL_HISTORY_STORE_SQL, ("expire_history_store", "missing_history_dates")),
    "backfill_refresh_days": (BACKFILL_REFRESH_DAYS_SQL, ("run",)),
    "refresh_inputs": ("SELECT * FROM backfill_history_store", ("backfill_history_store",)),
    "publish_daily_loss": (PUBLISH_DAILY_LOSS_SQL, ("run", "curtailment_loss")),
    "csv_snapshot_round_trip": ("SELECT * FROM inverter_today_snapshot", ("inverter_today_snapshot",)),
    "dated_file_history_scan": (HISTORY_SOURCE_SQL, ()),
    "streaming_daily_irradiation": (STREAMING_DAILY_IRRADIATION_SQL, ()),
    "published_loss_by_station": (PUBLISHED_LOSS_BY_STATION_SQL, ()),
    "template_offline_days": (TEMPLATE_OFFLINE_DAYS_SQL, ("clean_inverter_history",)),
    "loss_rerun_changes": (LOSS_RERUN_CHANGES_SQL, ("run", "curtailment_loss")),
    "streaming_history_ingest": ("SELECT * FROM backfill_history_store", ("backfill_history_store",)),
    "streaming_loss_updates": ("SELECT * FROM publish_daily_loss", ("publish_daily_loss",)),
}

# Step bodies replaced by each correction.
OPTION_STEPS: dict[str, dict[str, tuple[str, tuple[str, ...]]]] = {
    "pool_templates": {
        "capacity_method_loss": (CAPACITY_METHOD_LOSS_POOLED_SQL,
                                 ("run", "today_rows", "station_capacity_today")),
    },
    "sensor_agg": {
        "station_irradiation": (STATION_IRRADIATION_MEAN_SQL, ("daily_irradiation",)),
    },
    "skip_unpredicted": {
        "template_method_rows": (TEMPLATE_METHOD_ROWS_SKIP_UNPREDICTED_SQL,
                                 ("today_rows", "expected_inverter_generation")),
    },
    "history_from_store": {
        "clean_inverter_history": (CLEAN_STORE_HISTORY_SQL, ("run", "backfill_history_store")),
    },
    "held_out_days": {
        "whole_log": (STATION_LOG_WINDOW_SQL, ("run", "curtailed_stations")),
        "held_out": (HELD_OUT_SQL, ("run", "whole_log")),
        "station_log_window": (HELD_OUT_LOG_SQL, ("run", "held_out", "whole_log")),
        "curtailed_day_count": ("SELECT station_code, days FROM held_out", ("held_out",)),
        "station_irradiation": ("SELECT station_code, NULL AS deviceCode, kwh FROM held_out", ("held_out",)),
        "inverter_devices": (_per_held_out_day(INVERTER_DEVICES_SQL), ("held_out", "curtailed_stations")),
        "inverter_today_snapshot": (HELD_OUT_TODAY_SQL, ("held_out",)),
        "clean_inverter_history": (_per_held_out_day(CLEAN_INVERTER_HISTORY_SQL), ("run", "held_out")),
        "template_method_backtest": (TEMPLATE_METHOD_BACKTEST_SQL, ("template_method_loss", "reference_days")),
    },
    "capacity_fallback": {
        "capacity_method_stations": (CAPACITY_METHOD_STATIONS_FALLBACK_SQL,
                                     ("station_tiers", "reference_days")),
    },
}


def reference_sql(step: str, *options: str) -> str:
    """One ``WITH`` query computing ``step`` from the input tables."""
    steps = dict(STEPS)
    for option in options:
        steps.update(OPTION_STEPS[option])
    ordered: list[str] = []

    def visit(name: str) -> None:
        if name in ordered:
            return
        for dep in steps[name][1]:
            visit(dep)
        ordered.append(name)

    visit(step)
    ctes = ",\n".join(f"{name} AS ({steps[name][0].strip()})" for name in ordered)
    return f"WITH {ctes}\nSELECT * FROM {step}"
