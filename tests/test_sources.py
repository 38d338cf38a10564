import os

import pytest
from pyspark.sql import functions as F

from gridloss.operators import balance as bal
from gridloss.sources import files
from gridloss.sources.tables import MissingInputError, Tables, read_table


def test_csv_round_trip_by_column_name(spark, sf001, workdir):
    t = Tables(spark, sf001)
    readings = t.meter_readings.join(t.meters.select("meter_id", "transformer_id"), "meter_id")
    # columns written in a different order than declared, with an extra column
    out = os.path.join(workdir, "meter_readings_csv")
    readings.select("energy_purchased_kwh", "timestamp", "meter_id", "transformer_id",
                    "energy_consumed_kwh").write.option("header", True).csv(out)
    back = files.read_csv(spark, out, files.CSV_SCHEMAS["meter_readings"])
    assert back.columns == ["transformer_id", "timestamp", "energy_consumed_kwh", "energy_purchased_kwh"]
    want = readings.select(*back.columns)
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_csv_bad_values_become_null(spark, workdir):
    path = os.path.join(workdir, "bad.csv")
    with open(path, "w") as fh:
        # made-up rows for the test, one with values that do not parse
        fh.write("timestamp,transformer_id,energy_supplied_kwh,loss_ratio\n")
        fh.write("2025-03-01 10:00:00,TRF-1,100.5,0.1\n")
        fh.write("not a time,TRF-2,n/a,0.2\n")
    df = files.read_csv(spark, path, files.CSV_SCHEMAS["transformer_readings"]).orderBy("transformer_id")
    rows = df.collect()
    assert rows[0]["energy_supplied_kwh"] == 100.5 and rows[0]["timestamp"] is not None
    assert rows[1]["energy_supplied_kwh"] is None and rows[1]["timestamp"] is None


def test_missing_inputs_fail_clearly(spark, workdir):
    with pytest.raises(MissingInputError):
        read_table(spark, workdir, "meters")
    with pytest.raises(MissingInputError):
        files.read_csv(spark, os.path.join(workdir, "absent.csv"), files.CSV_SCHEMAS["meters"])
    with pytest.raises(MissingInputError):
        files.load_csv_inputs(spark, {"meters": "x"})


def test_nan_becomes_null_on_read(spark, sf01):
    tr = Tables(spark, sf01).transformer_readings
    assert tr.where(F.isnan("output_current_a")).count() == 0
    raw = Tables(spark, sf01, nan_as_null=False).transformer_readings
    assert raw.where(F.isnan("output_current_a")).count() > 0


def test_rollup_does_not_depend_on_partitioning(spark, sf01):
    t = Tables(spark, sf01)
    a = bal.meter_rollup(t.meter_readings, t.meters)
    b = bal.meter_rollup(t.meter_readings.repartition(7).orderBy(F.rand(3)), t.meters.repartition(3))
    ra = a.select("transformer_id", "timestamp", F.round("energy_consumed_kwh", 9), "reading_count")
    rb = b.select("transformer_id", "timestamp", F.round("energy_consumed_kwh", 9), "reading_count")
    assert ra.exceptAll(rb).count() == 0 and rb.exceptAll(ra).count() == 0


def test_append_by_date_partitions_and_accumulates(spark, workdir):
    from datetime import datetime, timezone

    from gridloss.sources import sinks

    # made-up scored rows for the test, on two dates
    rows = [("T1", datetime(2025, 3, 1, 23, tzinfo=timezone.utc), 0.5),
            ("T1", datetime(2025, 3, 2, 0, tzinfo=timezone.utc), 0.7)]
    df = spark.createDataFrame(rows, "transformer_id string, timestamp timestamp, theft_probability double")
    path = os.path.join(workdir, "predictions")
    sinks.append_by_date(df, path)
    sinks.append_by_date(df, path)
    assert sorted(d for d in os.listdir(path) if d.startswith("date=")) == ["date=2025-03-01", "date=2025-03-02"]
    back = sinks.read_appended(spark, path)
    assert back.columns == df.columns and back.count() == 4
    one_day = spark.read.parquet(path).where(F.col("date") == "2025-03-02")
    assert one_day.count() == 2


def test_snapshot_never_overwrites(spark, workdir):
    from gridloss.sources import sinks

    df = spark.range(3)
    path = os.path.join(workdir, "snap")
    sinks.write_snapshot(df, path)
    with pytest.raises(FileExistsError):
        sinks.write_snapshot(df, path)
    assert spark.read.parquet(path).count() == 3
