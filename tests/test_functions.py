"""Column builders on hand-made edge cases (NULLs, float tails, odd dates, short paths)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cliniflow import functions as cf
from cliniflow.functions.codes import normalized_status
from cliniflow.plans.lake import csv_header_fields


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strip_float_tail(spark):
    got = one_col(spark, ["1001.0", "1001.00", "10.05", "007", None, "1.0.0"], cf.strip_float_tail)
    assert got == ["1001", "1001", "10.05", "007", None, "1.0"]


def test_zero_pad_single(spark):
    assert one_col(spark, ["3", "12", "123", None, ""], cf.zero_pad_single) == \
        ["03", "12", "123", None, ""]


def test_specimen_id_null_part(spark):
    df = spark.createDataFrame([("300.0", "3"), ("300", None), (None, "4")], "a string, c string")
    got = [r[0] for r in df.select(cf.specimen_id("a", "c")).collect()]
    assert got == ["30003", None, None]


def test_serial_or_timestamp(spark):
    got = one_col(spark, ["43846", "2020-01-16 09:30:00", "n/a", "", None, "1/5/2020",
                          "1234567890"], cf.serial_or_timestamp)
    assert got == [dt.datetime(2020, 1, 16), dt.datetime(2020, 1, 16, 9, 30), None, None, None,
                   None, None]


def test_file_token_date(spark):
    names = ["RX40917_CLAB_LABLINK_20221230.csv", "feed_20221301.csv", "nodate.csv",
             "a_b_20200101", "x_2020.01.01.csv"]
    assert one_col(spark, names, cf.file_token_date) == \
        [dt.date(2022, 12, 30), None, None, dt.date(2020, 1, 1), None]


def test_date_at_offset(spark):
    got = one_col(spark, ["MDH_TDQ_RX40917_SUBJSTS_20210203_000000.csv", "short", None],
                  lambda c: cf.date_at(c, 25))
    assert got == [dt.date(2021, 2, 3), None, None]


def test_study_tag(spark):
    assert one_col(spark, ["S1-(a)", "S1", None, "R2021-0457-(Tox) x-(y)"], cf.study_tag) == \
        ["[S1]", "[]", "[]", "[R2021-0457]"]


def test_slide_extension(spark):
    assert one_col(spark, ["a.svs", "a.ndpi", "a.tiff", "abc", None], cf.slide_extension) == \
        [".svs", ".ndpi", "tiff", None, None]


def test_viewer_url(spark):
    got = one_col(spark, ["r/a/b/c/d.svs", "r/a/b", "r/a/b/"], cf.viewer_url)
    base = "https://viewer.example.org/view?path="
    assert got == [base + "b%2Fc/d.svs", None, base + "b%2F"]


def test_specimen_codes(spark):
    codes = ["SM02", "SM10", "SM08", "sm03", "SM01", None]
    assert one_col(spark, codes, cf.specimen_type) == \
        ["Serum", "Plasma", None, None, "Serum", None]
    assert one_col(spark, codes, cf.timepoint) == ["PREDOSE", "", None, None, "", None]


def test_visit_status(spark):
    names = ["Screening", "Screening ", "Randomization Visit", "randomization visit",
             "Re-Screened", "Screen Failure", "Week 4", None]
    assert one_col(spark, names, cf.visit_status) == \
        ["Screening", "OTHER", "Randomized", "OTHER", "Re-Screened", "Screen Failure", "OTHER",
         "OTHER"]


def test_strip_qualifiers(spark):
    assert one_col(spark, ["Samples.Type", "Sample ID", "Study.Assays.X", None],
                   cf.strip_qualifiers) == ["Type", "Sample ID", "X", None]


def test_normalized_status(spark):
    assert one_col(spark, [" Randomized ", "RANDOMIZED", "\tScreening\n"], normalized_status) == \
        ["randomized", "randomized", "screening"]


@pytest.mark.parametrize("line,fields", [
    ('a,"b,c",a', ["a", "b,c", "a"]),
    ("a,,b,", ["a", "", "b", ""]),
    ('"q""x",y', ['q"x', "y"]),
    ("single", ["single"]),
])
def test_csv_header_fields(spark, line, fields):
    assert one_col(spark, [line], csv_header_fields)[0] == fields


def test_csv_header_null(spark):
    assert one_col(spark, [None], csv_header_fields) == [None]


def test_path_parts(spark):
    paths = ["/lake/_data_/DS/feed_20201202.csv", "noslash", "/x/archive.tar.GZ"]
    assert one_col(spark, paths, cf.parent_folder) == ["/lake/_data_/DS", "", "/x"]
    assert one_col(spark, paths, cf.base_name) == ["feed_20201202.csv", "noslash", "archive.tar.GZ"]
    assert one_col(spark, ["a.tar.GZ", "README"], cf.extension_lower) == ["gz", ""]
    assert one_col(spark, ["a.b.svs", "README"], cf.extension_dotted) == [".svs", ""]
    assert one_col(spark, ["TX01_002.ome.tif"], cf.stem_first_dot) == ["TX01_002"]


def test_utc_date_is_zone_independent(spark):
    # 2023-01-02 23:30 UTC; before 1970 checks the floor of negative day counts.
    df = spark.createDataFrame([(dt.datetime(2023, 1, 2, 23, 30, tzinfo=dt.timezone.utc),),
                                (dt.datetime(1969, 12, 31, 23, 0, tzinfo=dt.timezone.utc),)],
                               "t timestamp")
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        tz_la = [r[0] for r in df.select(cf.utc_date("t")).collect()]
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        tz_utc = [r[0] for r in df.select(cf.utc_date("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert tz_la == tz_utc == [dt.date(2023, 1, 2), dt.date(1969, 12, 31)]


def test_number_text(spark):
    from cliniflow.functions.ids import number_text
    got = one_col(spark, [6512345678.0, 1001.0, 10.05, None], number_text, "double")
    assert got == ["6512345678", "1001", "10.05", None]


def test_format_epoch(spark):
    from cliniflow.functions.dates import format_epoch
    assert one_col(spark, [1672704000], lambda c: format_epoch(c, "yyyyMMdd"), "long") == \
        ["20230103"]


def test_text_timestamps_ignore_the_session_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = one_col(spark, ["2021-03-14 02:30:00", "bad", "44259"], cf.serial_or_timestamp)
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert got == [dt.datetime(2021, 3, 14, 2, 30), None, dt.datetime(2021, 3, 4)]
