"""Entry points: each takes a session and a data folder and returns a DataFrame.

The folder holds the service's tables as Parquet: ``ride_log`` (landed
message archive), ``feed_records`` (records of the live topic) and
``taxi_trips`` (raw trips for building replay logs).  Next to each job's
module, ``sql/`` holds a plain SQL statement of what the job returns, over
views named like the tables, used to test the job.
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL statement ``sql/<name>.sql`` that states a job's result."""
    return resources.files("ridewait.jobs").joinpath("sql", f"{name}.sql").read_text()
