import glob
import gzip

from pyspark.sql import functions as F

from ridewait.jobs.files import write_hourly_json
from ridewait.operators.numbering import number_in_order
from ridewait.sinks.text import write_ordered_text
from ridewait.sources.tables import read_archive_json
from tests.helpers import archive_frame, rows_of


def test_numbered_rows_come_in_order(spark, tmp_path):
    df = spark.range(500).select(((F.col("id") * 37) % 101).alias("v"), "id").repartition(5)
    numbered = number_in_order(df, "pos", F.floor(F.col("v") / 7), [F.col("v"), F.col("id")])
    rows = numbered.collect()
    assert [row.pos for row in rows] == list(range(500))
    assert [(row.v, row.id) for row in rows] == sorted((row.v, row.id) for row in rows)
    write_ordered_text(numbered.select(F.col("pos").cast("string").alias("line")), "number", str(tmp_path / "log"))
    text = "".join(gzip.open(path, "rt").read() for path in sorted(glob.glob(f"{tmp_path}/log/part-*.gz")))
    assert text.splitlines() == ["number", *map(str, range(500))]


def test_hourly_json_is_compressed_and_complete(spark, tmp_path):
    rows = [(seq, 1, f"2025-03-05 0{seq % 3}:00:{seq:02d}", -73.98, float("nan"), 0.1 * seq, "ETA") for seq in range(30)]
    messages = archive_frame(spark, rows)
    write_hourly_json(messages, str(tmp_path / "json"))
    files = glob.glob(f"{tmp_path}/json/year=2025/month=3/day=5/hour=*/*.json.gz")
    assert {path.split("hour=")[1][0] for path in files} == {"0", "1", "2"}
    back = read_archive_json(spark, str(tmp_path / "json")).select(*messages.columns)
    assert list(map(str, rows_of(back, ["seq"]))) == list(map(str, rows_of(messages, ["seq"])))
