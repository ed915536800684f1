from datetime import datetime

from ridewait.jobs.live import start_from_archive
from ridewait.sources.tables import ARCHIVE_SCHEMA
from ridewait.streaming import live
from tests.test_live_stream import BATCHES, land



def test_known_rides_count_and_a_restart_goes_on(spark, tmp_path):
    folder = str(tmp_path / "landing")
    # Archive rows made up for the test: ride 3 was picked up after its late ETA, ride 8 waits and sends nothing more.
    past = spark.createDataFrame(
        [(1, 3, datetime(2013, 1, 7, 23, 58, 31), -73.95, 40.78, 30.0, "PKP"),
         (2, 8, datetime(2013, 1, 7, 23, 50), -73.98, 40.75, 60.0, "REQ"),
         (3, 8, datetime(2013, 1, 7, 23, 51), None, None, 40.0, "ETA"),
         (4, 9, None, -73.98, 40.75, 60.0, "REQ")], ARCHIVE_SCHEMA)
    for i in range(2):
        land(spark, folder, i)

    def run(root, start):
        start_from_archive(spark, past, f"{folder}/*/*.parquet", start, str(tmp_path / root), max_files_per_trigger=1)
        return {r.zone: (r.n, r.avg_eta) for r in live.live_stats(spark, str(tmp_path / root)).collect()}

    starts = {"all": datetime(2013, 1, 8), "middle": datetime(2013, 1, 8, 1, 0, 3), "none": datetime(2013, 1, 9)}
    before = {name: run(name, start) for name, start in starts.items()}
    assert all(found == {267: (4, 37.5)} for found in before.values())
    land(spark, folder, 2)
    after = {name: run(name, start) for name, start in list(starts.items())[:2]}
    assert len(BATCHES) == 3 and all(found == {267: (2, 30.0)} for found in after.values())
