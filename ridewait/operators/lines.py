"""Parse raw message lines: seven comma-separated fields, no quoting.

``seq,ride_id,yyyy-MM-dd HH:mm:ss,longitude,latitude,value,TYPE`` plus a line
end.  One trailing ``\\n`` or ``\\r\\n`` is removed first.  A line whose field 1
is ``ride_id`` is a header and skipped.  Every other line is either accepted
or rejected with the first failed check, in this order:

``too_few_fields`` (under seven fields), ``bad_ride_id`` (field 1 not an
integer), ``bad_time`` (field 2 not a valid time), ``bad_number`` (field 3, 4
or 5 empty or not a number; NaN is a number), ``bad_type`` (field 6 not
exactly REQ, ETA or PKP).  Extra fields are ignored.

Everything is a native expression, so parsing runs inside whole-stage code
generation in both batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ridewait.config import MESSAGE_TYPES
from ridewait.functions.timebuckets import parse_ts

# Reasons a line is rejected, in the order they are checked.
REJECT_REASONS = ("too_few_fields", "bad_ride_id", "bad_time", "bad_number", "bad_type")

MESSAGE_COLUMNS = ("seq", "ride_id", "ts", "longitude", "latitude", "value_s", "msg_type")

_INTEGER = r"^[+-]?[0-9]+$"
# The cast to double also takes type suffixes (12d) and hexadecimal floats, which are no numbers in a log.
_NUMBER = r"(?i)^\s*[+-]?([0-9]+\.?[0-9]*(e[+-]?[0-9]+)?|\.[0-9]+(e[+-]?[0-9]+)?|nan|inf|infinity)\s*$"


def strip_line_end(line: Column) -> Column:
    """Remove one trailing ``\\n`` or ``\\r\\n``."""
    return F.regexp_replace(line, r"\r?\n\z", "")


def _integer(text: Column) -> Column:
    return F.when(text.rlike(_INTEGER), text.try_cast("bigint"))


def _double(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def classify_lines(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the typed fields, ``is_header`` and the reject ``reason`` to every row.

    ``reason`` is null for accepted lines and for headers.
    """
    text = strip_line_end(F.col(line))
    # A generator keeps the optimiser from repeating the split in every check below.
    fields = F.explode(F.array(F.split(text, ",", -1)))

    def field(i: int) -> Column:
        return F.get(F.col("_fields"), i)

    typed = F.struct(
        _integer(field(0)).alias("seq"), _integer(field(1)).alias("ride_id"), parse_ts(field(2)).alias("ts"),
        _double(field(3)).alias("longitude"), _double(field(4)).alias("latitude"), _double(field(5)).alias("value_s"),
        field(6).alias("msg_type"))

    def value(name: str) -> Column:
        return F.col("_typed").getField(name)

    # Likewise for the typed fields, which the checks and the result both need.
    out = df.withColumn("_text", text).withColumn("_fields", fields).withColumn("_typed", F.explode(F.array(typed)))
    reason = (
        F.when(F.size("_fields") < 7, F.lit("too_few_fields"))
        .when(value("ride_id").isNull(), F.lit("bad_ride_id"))
        .when(value("ts").isNull(), F.lit("bad_time"))
        .when(value("longitude").isNull() | value("latitude").isNull() | value("value_s").isNull(), F.lit("bad_number"))
        .when(~value("msg_type").isin(*MESSAGE_TYPES), F.lit("bad_type"))
    )
    is_header = F.coalesce(field(1) == "ride_id", F.lit(False))
    out = out.withColumn("is_header", is_header).withColumn("reason", F.when(~F.col("is_header"), reason))
    return out.withColumns({name: value(name) for name in MESSAGE_COLUMNS}).drop("_typed")


def accepted_messages(classified: DataFrame, keep: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Typed messages of accepted lines, with the ``keep`` columns in front.

    In strict mode the first broken line fails the job instead of being
    quarantined.
    """
    rows = classified.where(~F.col("is_header"))
    if strict:
        rows = rows.withColumn(
            "_check",
            F.when(F.col("reason").isNotNull(),
                   F.raise_error(F.concat(F.lit("rejected message line ("), F.col("reason"),
                                          F.lit("): "), F.col("_text")))))
        rows = rows.where(F.col("_check").isNull())
    return rows.where(F.col("reason").isNull()).select(*keep, *MESSAGE_COLUMNS)


def rejected_lines(classified: DataFrame, keep: tuple[str, ...] = (), line: str = "line") -> DataFrame:
    """The quarantine: rejected lines as stored, with the first failed check."""
    return classified.where(F.col("reason").isNotNull()).select(*keep, line, "reason")


def accepted_texts(classified: DataFrame) -> DataFrame:
    """Accepted lines with their text after the line end is removed.

    Re-sent copies of a message share this text, so it is the key for
    de-duplicating a topic that may deliver a record twice.
    """
    return classified.where(~F.col("is_header") & F.col("reason").isNull())
