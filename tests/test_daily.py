import math
import os
from collections import defaultdict
from datetime import date, timedelta

from ridewait.jobs.archive import backfill_samples
from ridewait.jobs.common import archive
from ridewait.jobs.service import rolling_typical_day_job
from ridewait.plans.daily import read_days, rolling_typical_day, store_days
from ridewait.plans.typical import archive_pickups
from tests.helpers import archive_frame


def check(rows, samples, first, last):
    """Compare merged summaries with the samples of the three dates before each day."""
    wanted = defaultdict(list)
    for day, *cell, eta in samples:
        for after in (1, 2, 3):
            if first <= day + timedelta(after) <= last:
                wanted[(day + timedelta(after), *cell)].append(eta)
    assert len(rows) == len(wanted)
    for row in rows:
        etas = sorted(wanted[row.day, row.time_bucket, row.zone])
        n = len(etas)
        assert row.n == n and math.isclose(row.avg_eta, sum(etas) / n)
        assert etas[max(1, math.floor(0.89 * n)) - 1] <= row.p90_eta <= etas[min(n, math.ceil(0.91 * n)) - 1]


def test_rolling_days_equal_their_samples(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    days = {r.seq: r.ts.date() for r in archive_pickups(archive(spark, folder)).select("seq", "ts").collect()}
    samples = [(days[r.seq], r.time_bucket, r.zone, r.eta_s) for r in backfill_samples(spark, folder).collect()]
    check(rolling_typical_day_job(spark, folder).collect(), samples, date(2025, 3, 4), date(2025, 3, 10))


def test_large_cells_and_renewed_days(spark, tmp_path):
    root = str(tmp_path / "days")
    first, last = date(2013, 1, 7), date(2013, 1, 12)

    def pickups(day, waits):
        return [(i, i, f"2013-01-{day:02} 12:00:30", -73.98, 40.75, float(wait), "PKP") for i, wait in enumerate(waits)]

    store_days(archive_frame(spark, pickups(7, [600] * 50) + pickups(8, range(0, 60_000, 7))), root)
    store_days(archive_frame(spark, pickups(7, range(100, 9_000, 3))), root)
    samples = [(date(2013, 1, day), 720 - d, 267, 60.0 * d)
               for day, waits in ((7, range(100, 9_000, 3)), (8, range(0, 60_000, 7)))
               for wait in waits for d in range(1, min(wait // 60, 720) + 1)]
    rows = rolling_typical_day(read_days(spark, root), first, last).where("time_bucket < 720").collect()
    late = {(r.day, r.time_bucket) for r in rows} - {(s[0] + timedelta(k), s[1]) for s in samples for k in (1, 2, 3)}
    assert not late
    check(rows, samples, first, last)
