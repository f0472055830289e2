import datetime as dt
import os

from cropscope.operators import cleaning, summaries
from cropscope.schema import RAW_REPORT_SCHEMA
from cropscope.streaming import clean_reports_stream, yearly_trend_stream
from tests.conftest import UNIT_REPORTS, ordered


def _land(spark, rows, folder, name, mtime):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, RAW_REPORT_SCHEMA).coalesce(1).write.parquet(path)
    for f in os.listdir(path):
        os.utime(os.path.join(path, f), (mtime, mtime))
    return path


def _with_landing(rows, hour):
    stamp = dt.datetime(2022, 1, 1, hour)
    return [(*r, f"file-{hour}.csv", stamp) for r in rows]


def test_clean_stream_survives_restart(spark, scratch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    first, second = UNIT_REPORTS[:8], UNIT_REPORTS[8:] + UNIT_REPORTS[:3]
    # Each batch lands as its own sub-folder of Parquet files.
    _land(spark, _with_landing(first, 1), landing, "a", 1_000)
    clean_reports_stream(spark, landing + "/*", out, ckpt, available_now=True).awaitTermination()
    _land(spark, _with_landing(second, 2), landing, "b", 2_000)
    clean_reports_stream(spark, landing + "/*", out, ckpt, available_now=True).awaitTermination()
    streamed = ordered(spark.read.parquet(out).collect())
    batch_input = spark.createDataFrame(_with_landing(first, 1) + _with_landing(second, 2), RAW_REPORT_SCHEMA)
    assert streamed == ordered(cleaning.clean_observations(batch_input).collect())

    trend_out, trend_ckpt = os.path.join(scratch, "trend"), os.path.join(scratch, "trend_ckpt")
    yearly_trend_stream(spark, landing + "/*", trend_out, trend_ckpt, available_now=True).awaitTermination()
    trend = ordered(spark.read.parquet(trend_out).collect())
    assert trend == ordered(summaries.yearly_trend(cleaning.clean_observations(batch_input)).collect())


def test_spells_survive_restarts_and_count_late_requests(spark, scratch):
    from cropscope.schema import REQUEST_SCHEMA
    from cropscope.streaming import late_requests, read_spells, request_spells_stream

    start = dt.datetime(2023, 1, 1)
    at = lambda hours: start + dt.timedelta(hours=hours)
    # Made-up requests: copies across waves, a gap of exactly a day, one that is slightly out of order, one far too late.
    waves = [
        [(1, at(0), "North", 7, 10.0), (2, at(20), "North", 7, None), (3, at(1), "South", 7, None), (4, at(5), None, 7, 1.0)],
        [(2, at(20), "North", 7, None), (5, at(44), "North", 7, 5.0), (6, at(67.9), "North", 7, 1.0), (7, at(67.5), "North", 7, 1.0)],
        [(8, at(2), "South", 7, 1.0), (9, at(200), "South", 7, None), (10, at(200), " South", 7, 2.0)],
    ]
    landing, out, checkpoint = (os.path.join(scratch, name) for name in ("requests", "spells", "checkpoint"))
    os.makedirs(landing)
    late = 0
    for k, rows in enumerate(waves):
        path = os.path.join(landing, str(k))
        spark.createDataFrame(rows, REQUEST_SCHEMA).coalesce(1).write.parquet(path)
        query = request_spells_stream(spark, landing + "/*", out, checkpoint, available_now=True)
        query.awaitTermination()
        late += late_requests(query)
    utc = lambda hours: at(hours)
    found = {(r.state, r.first_at, r.last_at, r.n_requests, r.total_area) for r in read_spells(spark, out).collect()}
    assert found == {
        ("North", utc(0), utc(20), 2, 10.0), ("North", utc(44), utc(67.9), 3, 7.0),
        ("South", utc(1), utc(1), 1, None), ("South", utc(200), utc(200), 1, None), (" South", utc(200), utc(200), 1, 2.0),
    }
    assert late == 1
