"""Streaming upkeep over files the test writes: any order, replays and a restart."""

import datetime as dt
import os

from cliniflow.sources.tables import SCHEMAS
from cliniflow.streaming import jobs


def _visit_file(spark, folder, name, rows):
    # Writes made-up visit records (invented for these tests) as one arriving file.
    full = [(vid, pid, vname, vdate, dt.datetime(2021, 1, 1)) for vid, pid, vname, vdate in rows]
    spark.createDataFrame(full, SCHEMAS["patient_visits"]).coalesce(1) \
        .write.parquet(os.path.join(folder, name))


def test_visit_upkeep_survives_restart_and_late_rows(spark, scratch):
    src = os.path.join(scratch, "src")
    state = os.path.join(scratch, "state")
    glob = f"{src}/*/*.parquet"
    _visit_file(spark, src, "a1", [(1, 10, "Screening", dt.date(2021, 1, 5)),
                                   (2, 11, "Week 4", None)])
    jobs.visit_stream_latest(spark, glob, state)
    first = {r["patient_rec_id"]: r["visit_id"] for r in jobs.current_visits(spark, state).collect()}
    assert first == {10: 1, 11: 2}
    # Late-keyed rows: an older visit for 10, a dated visit for 11, a replay of the first file.
    _visit_file(spark, src, "a2", [(3, 10, "Week 0", dt.date(2021, 1, 1)),
                                   (4, 11, "Week 8", dt.date(2020, 6, 1)),
                                   (5, 12, None, None)])
    _visit_file(spark, src, "a3", [(1, 10, "Screening", dt.date(2021, 1, 5)),
                                   (2, 11, "Week 4", None)])
    jobs.visit_stream_latest(spark, glob, state)
    final = {r["patient_rec_id"]: (r["visit_id"], r["visit_name"])
             for r in jobs.current_visits(spark, state).collect()}
    assert final == {10: (1, "Screening"), 11: (4, "Week 8"), 12: (5, None)}


def test_change_log_compaction_keeps_the_table(spark, scratch):
    from cliniflow.streaming.changelog import ChangeLog
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    log = ChangeLog(spark, os.path.join(scratch, "log"), schema, ["k"])
    log.append(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.append(spark.createDataFrame([("a", 2)], schema), 1)
    assert log.compact() == 1
    log.append(spark.createDataFrame([("b", 3), ("c", 3)], schema), 2)
    log.append(log.tombstones(spark.createDataFrame([("c",)], "k string")), 3)
    got = sorted(tuple(r) for r in log.current().collect())
    assert got == [("a", 2), ("b", 3)]
    assert log.compact() == 3
    assert sorted(tuple(r) for r in log.current().collect()) == [("a", 2), ("b", 3)]
