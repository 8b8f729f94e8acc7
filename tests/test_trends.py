"""Trend reports against plain Python over the same tables."""

import re
from collections import defaultdict
from datetime import date, timedelta
from statistics import fmean, median

import pytest

from curtailwatch import jobs
from curtailwatch.config import RunConfig
from curtailwatch.operators import scope
from curtailwatch.sources.tables import TABLE_SCHEMAS, read_table

D = date(2026, 5, 20)
RUN = RunConfig.scheduled(D)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    import os

    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no folder {request.param}")
    return path


@pytest.fixture(scope="module")
def log(spark, folder):
    days = defaultdict(list)
    for r in read_table(spark, folder, "station_log").where("check_status = 1").collect():
        days[r.station_code, r.report_date].append(r.limit_power or 0.0)
    return days


def close(a, b):
    return (a is None) == (b is None) and (a is None or a == pytest.approx(b, rel=1e-9, abs=1e-9))


def test_station_loss_trend(spark, folder, log):
    published = defaultdict(set)
    for r in read_table(spark, folder, "limit_loss").collect():
        if D - timedelta(days=29) <= r.report_date <= D:
            published[r.station_code, r.report_date].add(tuple(r))
    found = {(r.station_code, r.report_date): r for r in jobs.station_loss_trend(spark, folder, RUN).collect()}
    assert len(found) == 30 * len({s for s, _ in published})
    for station in {s for s, _ in published}:
        before = None
        for k in range(30):
            day = D - timedelta(days=29 - k)
            rows = published.get((station, day), ())
            days = sum(p != 0 for j in range(61) for p in log.get((station, day - timedelta(days=j)), ()))
            rule = (30 if days > 30 else 7 if days > 7 else 0 if days else None, days == 60)
            loss = sum(x[2] for x in rows) if rows else None
            got = found[station, day]
            assert (got.estimates, got.days, got.tier, got.capacity_method) == (len(rows), days, *rule)
            known = before if rows else None
            assert close(got.loss, loss) and close(got.loss_change, known and loss - known[0])
            assert got.rule_changed == (known and rule != known[1])
            before = (loss, rule) if rows else before


def test_logged_loss_comparison(spark, folder, log):
    estimates = defaultdict(list)
    for r in read_table(spark, folder, "limit_loss").collect():
        estimates[r.station_code, r.report_date].append(r.limit_power)
    dates = {d for _, d in estimates}
    want = {}
    for key in {*estimates, *(k for k, v in log.items() if k[1] in dates and any(v))}:
        logged, own = set(log.get(key, ())), estimates.get(key)
        one = next(iter(logged)) if len(logged) == 1 else None
        status = ("unlogged" if not logged else "conflict" if len(logged) > 1 else
                  "logged_only" if not own else "both" if one else "estimated_only")
        want[key] = (one, min(own) if own else None, max(own) if own else None, status)
    assert {(r[0], r[1]): tuple(r[2:]) for r in jobs.logged_loss_comparison(spark, folder).collect()} == want


@pytest.fixture(scope="module")
def fleet(spark, folder):
    """Template flags of each inverter, and its (energy, capacity) rows by day of the window."""
    flags, rows = defaultdict(set), defaultdict(list)
    for r in read_table(spark, folder, "devices").collect():
        if r.device_type_code in (201, 206):
            flags[r.station_code, r.device_full_code].add(r.template_machine)
    for r in read_table(spark, folder, "inverter_history").collect():
        if D - timedelta(days=60) <= r.report_date < D:
            rows[r.station_code, r.device_code, r.report_date].append((r.inverter_actual_power, r.device_capacity))
    return flags, rows


def usable(rows):
    return [(e, c) for e, c in rows if e and c and e > 0 and c > 0]


def template_hours(fleet, log):
    flags, rows = fleet
    sums = defaultdict(list)
    for (s, i, d), x in rows.items():
        if 1 in flags[s, i]:
            sums[s, d] += usable(x)
    return {k: sum(e for e, _ in x) / sum(c for _, c in x) for k, x in sums.items() if x and k in log and not any(log[k])}


def test_inverter_health(spark, folder, log, fleet):
    (flags, rows), hours = fleet, template_hours(fleet, log)
    want = defaultdict(lambda: ([], [], [0]))
    for (s, i, d), x in rows.items():
        if 0 in flags[s, i] and 1 not in flags[s, i] and (s, d) in hours:
            want[s, i][d >= D - timedelta(days=30)].extend((e / c, hours[s, d]) for e, c in usable(x))
            energy = [e for e, _ in x if e is not None]
            want[s, i][2][0] += bool(energy) and max(energy) == 0
    found = {(r[0], r[1]): r for r in jobs.inverter_health(spark, folder, RUN).collect()}
    assert found.keys() == want.keys()
    for key, (early, late, offline) in want.items():
        ratios = [fmean(h for h, _ in x) / fmean(t for _, t in x) if x else None for x in (early, late)]
        got = found[key]
        assert close(got.early_ratio, ratios[0]) and close(got.late_ratio, ratios[1]) and got.offline_days == offline[0]
        assert close(got.change, ratios[1] / ratios[0] - 1 if all(ratios) else None)


def test_inverter_decline_onset(spark, folder, log, fleet):
    (flags, rows), hours = fleet, template_hours(fleet, log)
    series = defaultdict(dict)
    for (s, i, d), x in rows.items():
        if 0 in flags[s, i] and 1 not in flags[s, i] and (s, d) in hours and usable(x):
            series[s, i][d] = fmean(e / c for e, c in usable(x)) / hours[s, d]
    spread = lambda x: sum((v - fmean(x)) ** 2 for v in x)
    want = {}
    for key, values in series.items():
        days, x = sorted(values), [values[d] for d in sorted(values)]
        splits = [(round(spread(x[:k]) + spread(x[k:]), 9), days[k], fmean(x[:k]), fmean(x[k:])) for k in range(7, len(x) - 6)]
        if falling := [s for s in splits if s[3] < s[2]]:
            rest, *found = min(falling)
            want[key] = (*found, 1 - rest / spread(x))
    assert want
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.inverter_decline_onset(spark, folder, RUN).collect()}
    assert found.keys() == want.keys()
    for key, (onset, *rest) in want.items():
        assert found[key][0] == onset and found[key][1:] == pytest.approx(rest, abs=1e-6)


def test_template_candidates(spark, folder, log, fleet):
    flags, rows = fleet
    hours = defaultdict(lambda: defaultdict(dict))
    for (s, i, d), x in rows.items():
        if flags.get((s, i)) and usable(x) and (s, d) in log and not any(log[s, d]):
            hours[s][d][i] = fmean(e / c for e, c in usable(x))
    want = {}
    for s, days in hours.items():
        deviation = {i: fmean(abs(x[i] / median(x.values()) - 1) if i in x else 1.0 for x in days.values()) for i in {i for x in days.values() for i in x}}
        for k, i in enumerate(sorted(deviation, key=lambda i: (round(deviation[i], 9), i)), 1):
            want[s, i] = (1 in flags[s, i], deviation[i], k)
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.template_candidates(spark, folder, RUN).collect()}
    assert want and found.keys() == want.keys()
    assert all(found[k] == (t, pytest.approx(v, abs=1e-9), n) for k, (t, v, n) in want.items())


def test_fleet_hours_ranks(spark, folder, log, fleet):
    sunlight, own = defaultdict(list), defaultdict(list)
    for r in read_table(spark, folder, "station_log").where("check_status = 1 and resource_value is not null").collect():
        sunlight[r.station_code, r.report_date].append(r.resource_value)
    for (s, i, d), x in fleet[1].items():
        if (s, d) in sunlight and fmean(sunlight[s, d]) > 0 and not any(log[s, d]):
            own[s, i] += [(d, e, c * fmean(sunlight[s, d])) for e, c in usable(x)]
    want = {k: (len({d for d, _, _ in x}), sum(e for _, e, _ in x) / sum(c for _, _, c in x)) for k, x in own.items() if x}
    values = [round(p, 6) for _, p in want.values()]
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.fleet_hours_ranks(spark, folder, RUN).collect()}
    assert found.keys() == want.keys() and min(r[2] for r in found.values()) == 0
    for key, (days, performance) in want.items():
        share = sum(v < round(performance, 6) for v in values) / len(values)
        assert found[key] == (days, pytest.approx(performance, rel=1e-9), pytest.approx(share, abs=1e-9))


def test_curtailment_rates(spark, folder, fleet):
    sums, losses = defaultdict(lambda: [0.0, 0, 0.0, 0.0]), defaultdict(list)
    within = lambda d: D - timedelta(days=30) <= d < D
    for (s, _, d), x in fleet[1].items():
        if within(d) and (energy := [e for e, _ in x if e and e > 0]):
            for station in (s, None):
                sums[station, d.replace(day=1)][0] += sum(energy)
    for r in read_table(spark, folder, "limit_loss").collect():
        if within(r.report_date):
            losses[r.station_code, r.report_date].append(r.limit_power)
    for (s, d), x in losses.items():
        for station in (s, None):
            own = sums[station, d.replace(day=1)]
            own[1:] = own[1] + 1, own[2] + min(x), own[3] + max(x)
    found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.curtailment_rate_report(spark, folder, RUN).collect()}
    assert found.keys() == sums.keys()
    for key, (energy, days, low, high) in sums.items():
        rates = [x / (energy + x) if energy + x else None for x in (low, high)]
        assert found[key][:4] == pytest.approx((energy, days, low, high)) and all(map(close, found[key][4:], rates))


def test_irradiation_cross_check(spark, folder, monkeypatch):
    logged, sensors = defaultdict(lambda: defaultdict(list)), defaultdict(lambda: defaultdict(list))
    for r in read_table(spark, folder, "station_log").where("check_status = 1 and resource_value is not null").collect():
        if D - timedelta(days=60) <= r.report_date < D:
            logged[r.station_code][r.report_date].append(r.resource_value)
    logged = {s: {d: fmean(x) for d, x in days.items()} for s, days in logged.items()}
    for r in jobs.daily_irradiation(spark, folder, RUN).collect():
        sensors[r.station_code][r.deviceCode].append(r.max_qx012)
    measured = {s: {i: max((v for v in x if v is not None), default=None) for i, x in own.items()} for s, own in sensors.items()}
    today = {s: fmean(v / 1000 for v in own.values() if v is not None) for s, own in measured.items() if any(v is not None for v in own.values())}

    def estimated(station):
        near = []
        for other in today:
            days = logged.get(station, {}).keys() & logged.get(other, {}).keys()
            if other != station and today[other] > 0 and len(days) >= 30:
                near.append((fmean(abs(logged[station][d] - logged[other][d]) for d in days), other))
        return median(today[s] for _, s in sorted(near)[:5]) if near else None

    want = {(r[0], i): (v and v / 1000, estimated(r[0])) for r in jobs.curtailed_stations(spark, folder, RUN).collect()
            for i, v in (measured.get(r[0]) or {None: None}).items()}
    for block in (1000, 7):
        monkeypatch.setattr("curtailwatch.operators.like_weather.BLOCK", block)
        found = {(r[0], r[1]): tuple(r[2:]) for r in jobs.irradiation_cross_check(spark, folder, RUN).collect()}
        assert found.keys() == want.keys() and any(w[1] for w in want.values())
        assert all(close(a, b) for k in want for a, b in zip(found[k], want[k]))


@pytest.mark.parametrize("report", ["template_candidates", "inverter_decline_onset", "template_offline_days", "inverter_health"])
def test_tasks_grow_in_number_with_the_inverter_rows(spark, tmp_path, monkeypatch, report):
    monkeypatch.setattr(scope, "ROWS_A_TASK", 50, raising=False)
    days = [D - timedelta(days=k + 1) for k in range(50)]
    tables = {
        "inverter_history": [(1, f"i{k}", day, 10.0, 5.0) for k in range(20) for day in days],
        "devices": [(1, f"i{k}", None, 201, int(k == 0), 10.0) for k in range(20)],
        "station_log": [(1, None, day, 4.0, 0.0, 1) for day in days],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, TABLE_SCHEMAS[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    query = getattr(jobs, report)(spark, str(tmp_path), RUN)._jdf.queryExecution()
    plan = query.sparkPlan().toString()
    assert re.search(r"hashpartitioning\(station_code#\d+L, device_\w+#\d+, 20\), REPARTITION_BY_NUM", plan)
    if report == "inverter_health":  # no step is left to tasks sized by compressed bytes
        assert "ENSURE_REQUIREMENTS" not in query.executedPlan().toString()
