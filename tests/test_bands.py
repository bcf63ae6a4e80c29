import datetime as dt

from feedlens.operators.bands import iqr_bands, outside_band

SERIES = [10, 12, 11, 13, 12, 14, 13, 40, 12]


def _series(spark):
    t0 = dt.datetime(2026, 4, 25)
    rows = [("m", t0 + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate(SERIES)]
    return spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")


def test_centred_bands_worked_example(spark):
    got = iqr_bands(_series(spark)).orderBy("ts").collect()
    assert [r.q25 for r in got[:4]] == [None] * 4
    r = got[7]
    assert (r.q25, r.q75) == (12.75, 13.25)
    assert abs(r.low - -0.5625) < 1e-9 and abs(r.up - 27.625) < 1e-9
    assert abs(got[3].low - 3.25) < 1e-9 and abs(got[3].up - 19.75) < 1e-9


def test_causal_bands_flag_only_the_spike(spark):
    got = (iqr_bands(_series(spark), causal=True).withColumn("flag", outside_band())
           .orderBy("ts").collect())
    assert [r.flag for r in got] == [False] * 7 + [True, False]
    assert abs(got[7].low - 7.916667) < 1e-6 and abs(got[7].up - 17.083333) < 1e-6
    assert got[3].low is None


def test_flat_history_alerts_on_any_change(spark):
    t0 = dt.datetime(2026, 4, 25)
    rows = [("m", t0 + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate([5, 5, 5, 5, 5, 5, 6])]
    df = spark.createDataFrame(rows, "metric string, ts timestamp_ntz, value double")
    got = iqr_bands(df, causal=True).withColumn("flag", outside_band()).orderBy("ts").collect()
    assert got[-1].flag and not any(r.flag for r in got[:-1])
