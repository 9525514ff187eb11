"""Text that looks like a number or duration but is none, made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from wipeframe.functions import values as V
from wipeframe.plans.analytics import serial_clusters


def test_unreadable_numbers_and_durations_are_null(spark):
    numbers = {"17": 17, "9" * 19: None, "9" * 30: None, "5\n": None, "-1": None, "": None, None: None, "9223372036854775807": 2**63 - 1}
    durations = {"01:02:03": 3723, "100:00:00": 360000, "01:02:03\n": None, "9" * 25 + ":00:00": None, "9223372036854775807:00:00": None, "1:2:3": None}
    for cases, read in ((numbers, V.whole_number), (durations, V.duration_seconds)):
        rows = spark.createDataFrame([(k,) for k in cases], "raw string").select("raw", read(F.col("raw")).alias("n")).collect()
        assert {r.raw: r.n for r in rows} == cases


def test_long_chain_of_serials_is_one_device(spark):
    """Each made-up serial shares an identifier with the next one only."""
    rows = [(f"{1000 + i * 7 % 401}", str(5000 + i), str(5000 + i + 1)) for i in range(401)] + [("77", "000", None)]
    got = serial_clusters(spark.createDataFrame(rows, "serial string, imei string, battery string").select("serial", F.col("imei"), F.lit(None).cast("string").alias("battery")).unionByName(
        spark.createDataFrame([(s, b, None) for s, _, b in rows], "serial string, imei string, battery string"))).collect()
    assert {r.serial: (r.cluster_id, r.cluster_size) for r in got} == {s: (("77", 1) if s == "77" else ("1000", 401)) for s, _, _ in rows}
