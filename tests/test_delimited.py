"""CSV deliveries come back unchanged, and absent columns stay absent."""

import datetime as dt

from brasa.plans.preparation import prepare_csv_deliveries, prepare_detections
from brasa.sources.delimited import read_csv_deliveries
from brasa.sources.schemas import RAW_COLUMNS, RAW_DETECTION_SCHEMA

STAMP = dt.datetime(2024, 9, 11, 3, 4, 5, 123456, tzinfo=dt.timezone.utc)


def test_values_come_back_whatever_the_column_order(spark, tmp_path):
    """Made-up values with commas, quotes, backslashes, white space and accents; tokens are missing values."""
    (tmp_path / "a.csv").write_text(
        'fire_id,latitude,longitude,brightness,file_name,satellite,ingested_at,acq_time,extra\n'
        '9007199254740993,-10.1234,-50.5,310.123456789012,"a,""b"" \\ ","NA",2024-09-11T00:04:05.123456-03:00,139,x\n'
        '2,1.5,2.5,NaN, é\\n ,Terra,2024-09-11 03:04:05.123456,,y\n', encoding="utf-8")
    (tmp_path / "b.csv").write_text('﻿"satellite","fire_id","acq_time","ingested_at"\n"","3","1530.0","2024-09-11T03:04:05.123456Z"\n', encoding="utf-8")
    (tmp_path / "empty.csv").write_text("fire_id,frp\n")
    earlier = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        rows = {r.fire_id: r for r in read_csv_deliveries(spark, str(tmp_path)).selectExpr("*", "unix_micros(ingested_at) as at").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", earlier)
    assert len(rows) == 3 and {r["at"] for r in rows.values()} == {int(STAMP.timestamp()) * 10**6 + 123456}
    first = rows[9007199254740993]
    assert (first.latitude, first.brightness, first.file_name, first.satellite, first.acq_time) == (-10.1234, 310.123456789012, 'a,"b" \\ ', None, 139)
    assert (rows[2].brightness, rows[2].file_name, rows[2].satellite, rows[2].acq_time) == (None, " é\\n ", "Terra", None)
    assert (rows[3].satellite, rows[3].acq_time, rows[3].latitude) == (None, 1530, None)


def detections(spark):
    rows = [(i, -10.0 - i, -50.0, 300.0 + 10 * i if i % 5 else None, 1.0, 1.0, "2024-09-%02d" % (i + 1), 100 * i, "Terra" if i % 3 else None, "MODIS", 50 + i, "6.1NRT",
             290.0, float(i * i % 17), "D", 0, "f", STAMP) for i in range(20)]
    return spark.createDataFrame([*rows, rows[0]], RAW_DETECTION_SCHEMA)


def test_csv_prepares_like_the_typed_table(spark, tmp_path):
    rows = detections(spark)
    rows.write.parquet(f"{tmp_path}/in/modis_detections.parquet")
    rows.select(*sorted(RAW_COLUMNS)).write.option("header", True).option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").csv(f"{tmp_path}/csv")
    typed, read = prepare_detections(spark, f"{tmp_path}/in"), prepare_csv_deliveries(spark, f"{tmp_path}/csv")
    assert read.columns == typed.columns and read.exceptAll(typed).isEmpty() and typed.exceptAll(read).isEmpty()


def test_absent_columns_stay_absent(spark, tmp_path):
    rows = detections(spark)
    rows.write.parquet(f"{tmp_path}/modis_detections.parquet")
    whole = prepare_detections(spark, str(tmp_path))
    part = prepare_detections(spark, str(tmp_path), rows.drop("brightness", "bright_t31", "acq_time"), prefix="part_")
    gone = {"brightness", "bright_t31", "acq_time", "hora", "periodo_dia", "periodo_dia_enc", "brightness_norm", "bright_t31_norm"}
    assert part.columns == [c for c in whole.columns if c not in gone]
    same = [c for c in part.columns if not c.startswith("nivel_risco")]
    assert part.select(same).exceptAll(whole.select(same)).isEmpty()
    power = sorted(i * i % 17 for i in range(20))
    cut = lambda q: power[int(q * 19)] + (q * 19 % 1) * (power[int(q * 19) + 1] - power[int(q * 19)])
    for r in part.collect():
        assert r.nivel_risco == ("Alto" if r.frp >= cut(0.66) else "Médio" if r.frp >= cut(0.33) else "Baixo")
    dateless = prepare_detections(spark, str(tmp_path), rows.drop("acq_date", "frp", "brightness", "version"), prefix="dateless_")
    assert not {"mes", "estacao", "nivel_risco", "frp_norm"} & set(dateless.columns) and dateless.count() == 20
