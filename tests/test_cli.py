import subprocess
import sys

from ridewait.cli import available_jobs


def test_every_job_module_function_is_runnable_by_name():
    jobs = available_jobs()
    assert {"typical_day_job", "live_view_job", "replay_log_job", "parse_feed_lines",
            "hourly_archive_job"} <= set(jobs)
    assert "run_live_view" not in jobs and "land_hourly" not in jobs


def test_create_session_settings():
    code = ("from ridewait.session import create_session\n"
            "s = create_session('settings', master='local[1]')\n"
            "print(s.conf.get('spark.sql.session.timeZone'), s.conf.get('spark.sql.adaptive.enabled'), "
            "s.conf.get('spark.sql.streaming.stateStore.providerClass').rsplit('.', 1)[-1])\n"
            "s.stop()\n")
    out = subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, timeout=300)
    assert out.stdout.strip().splitlines()[-1] == "UTC true RocksDBStateStoreProvider"
