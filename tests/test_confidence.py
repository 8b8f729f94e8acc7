"""The range of each loss against all possible draws of its reference days."""

import os
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations_with_replacement
from math import factorial, prod
from statistics import fmean

import pytest

from curtailwatch import jobs
from curtailwatch.config import RunConfig
from curtailwatch.sources.tables import read_table

D = date(2026, 5, 20)
RUN = RunConfig.scheduled(D)


def estimate(days, master, history, today):
    """The template method for one station in plain Python; repeated master rows repeat what they join."""
    def hours(rows):
        capacity = sum(c or 0 for _, c in rows)
        return sum(e or 0 for e, _ in rows) / capacity if capacity else None

    flagged = lambda rows, flag: [(i, x) for i, own in rows.items() for x in own for t, _ in master[i] if t == flag]
    template = {d: hours([x for _, x in flagged(history[d], 1)]) for d in set(days)}
    now = hours([x for _, x in flagged(today, 1)])
    means = defaultdict(lambda: ([], []))
    for d in days:
        for i, (energy, capacity) in flagged(history[d], 0):
            means[i][0].append(energy / capacity if capacity else None)
            means[i][1].append(template[d])
    loss = 0.0
    for i, (made, _) in flagged(today, 0):
        own, other = ([x for x in m if x is not None] for m in means[i]) if i in means else ((), ())
        ratio = fmean(own) / fmean(other) if own and other and fmean(other) else None
        for _, capacity in master[i] if i in means else [(0, None)]:
            loss += (capacity * ratio * now if None not in (capacity, ratio, now) else 0) - (made or 0)
    return loss


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_ranges_hold_ninety_percent_of_all_draws(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no folder {name}")
    found = {r.station_code: r for r in jobs.loss_confidence(spark, folder, RUN).collect()}
    losses = {r.station_code: r.limit_power for r in jobs.station_loss_by_method(spark, folder, RUN).where("method = 'template'").collect()}
    assert losses and found.keys() == losses.keys()
    days, master = defaultdict(list), defaultdict(lambda: defaultdict(list))
    history, today = defaultdict(lambda: defaultdict(lambda: defaultdict(list))), defaultdict(lambda: defaultdict(list))
    for r in jobs.reference_days(spark, folder, RUN).collect():
        days[r.station_code].append(r.report_date)
    for r in read_table(spark, folder, "devices").collect():
        if r.device_type_code in (201, 206):
            master[r.station_code][r.device_full_code].append((r.template_machine, r.device_capacity))
    for r in read_table(spark, folder, "inverter_history").where("inverter_actual_power > 0").collect():
        if D - timedelta(days=60) <= r.report_date < D:
            history[r.station_code][r.report_date][r.device_code].append((r.inverter_actual_power, r.device_capacity))
    for r in read_table(spark, folder, "inverter_today").collect():
        if r.data_date == D:
            today[r.station_code][r.device_full_code].append((r.daily_gen, r.device_capacity))
    checked = 0
    for station, row in found.items():
        own = days[station]
        args = master[station], history[station], today[station]
        assert row.loss == pytest.approx(losses[station]) == pytest.approx(estimate(own, *args))
        assert row.reference_rows == len(own) and (row.low is None) == (row.high is None) == (len(own) < 2)
        if len(own) < 2 or checked == 6:
            continue
        checked += 1
        draws = [(estimate([own[k] for k in draw], *args), factorial(len(own)) / prod(map(factorial, Counter(draw).values())))
                 for draw in combinations_with_replacement(range(len(own)), len(own))]
        share = lambda value, slack: sum(n for x, n in draws if x <= value + slack) / len(own) ** len(own)
        slack = 1e-9 * abs(row.loss) + 1e-9
        assert share(row.low, -slack) <= 0.075 and share(row.low, slack) >= 0.025
        assert share(row.high, -slack) <= 0.975 and share(row.high, slack) >= 0.925
    assert checked
