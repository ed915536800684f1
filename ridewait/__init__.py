"""ridewait: ride wait-time analytics on Spark.

The library answers one question for a ride-hailing service: how long are
riders waiting in each part of the city, and is that normal for this time of
day?  It is organised as plain DataFrame -> DataFrame and Column -> Column
functions shared by batch and streaming jobs:

* ``functions``  column expressions (grid zones, time buckets, waits, encodings)
* ``sources``    readers for the trip table, the message archive and the topic
* ``sinks``      writers for tables, serving hashes and the hourly archive
* ``operators``  reusable table operators (parsing, validation, back-fill,
                 ride state, statistics, numbering, profiles)
* ``plans``      end-to-end compositions (typical day, replay log, comparisons)
* ``streaming``  Structured Streaming jobs (live view, clock, landing)
* ``jobs``       entry points that take a data folder and return a DataFrame
"""

from ridewait.config import GridSpec, SERVICE_GRID, MINUTE, MESSAGE_TYPES

__all__ = ["GridSpec", "SERVICE_GRID", "MINUTE", "MESSAGE_TYPES"]
