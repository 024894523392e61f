"""Landing tables hold each row once, and a day's count is written once, also after a stop in the middle."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from brasa.sources.detections import read_partner_raw
from brasa.sources.schemas import PARTNER_SCHEMA, RAW_DETECTION_SCHEMA
from brasa.streaming.ingest import ingest, partner_ingest

NOON = dt.datetime(2024, 9, 1, 12)


def forget_last_commit(checkpoint):
    """As after a stop between writing a batch and recording it."""
    last = max((checkpoint / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last.unlink()
    last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


def deliver(spark, folder, rows):
    """Land made-up detections: (fire_id, acquisition date, days from the first noon to the arrival)."""
    full = [{"fire_id": i, "acq_date": d, "version": "6.1NRT", "file_name": "f",
             "ingested_at": None if days is None else NOON + dt.timedelta(days=days)} for i, d, days in rows]
    spark.createDataFrame([tuple(r.get(c) for c in RAW_DETECTION_SCHEMA.names) for r in full], RAW_DETECTION_SCHEMA) \
        .coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_partner_exports_land_once(spark, data_root, tmp_path, name):
    raw = spark.read.parquet(f"{data_root}/{name}/partner_detections.parquet")
    exports, table, checkpoint = (tmp_path / x for x in ("exports", "table", "checkpoint"))
    land = lambda: sorted(map(str, partner_ingest(spark, str(exports), str(table), str(checkpoint)).collect()))
    half = F.pmod(F.xxhash64("record_ref", "latitude"), F.lit(2))
    for export in (raw.where(half == 1), raw.where(half == 0), raw):  # the last one brings every row again
        export.write.mode("append").parquet(str(exports))
        got = land()
    want = sorted(map(str, read_partner_raw(spark, str(exports)).distinct().collect()))
    assert got == want
    forget_last_commit(checkpoint)
    assert land() == want


def test_rows_that_differ_in_a_null_are_kept(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / x) for x in ("landing", "table", "checkpoint"))
    for rows in ([(1, None, 0), (1, "x", 0), (None, "x", None)], [(1, None, 0), (1, None, 1), (None, "x", None), (None, "x", None)]):
        deliver(spark, landing, rows)
        got = ingest(spark, landing, table, checkpoint)
    assert sorted((r.fire_id or 0, r.acq_date or "", r.ingested_at is None) for r in got.collect()) == [
        (0, "x", True), (1, "", False), (1, "", False), (1, "x", False)]
    assert {r.ingest_file for r in got.collect()} == {"f"}
