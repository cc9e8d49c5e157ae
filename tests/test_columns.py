import datetime as dt

from pyspark.sql import functions as F

from waitlens.functions.columns import hex16, high32, low32, ratio_half_up
from waitlens.functions.times import clock, day_mon_yy_hh_mi, day_mon_yyyy_time, trunc_hour
from waitlens.operators.buffers import block_type


def one(spark, col):
    return spark.range(1).select(col.alias("v")).first()["v"]


def test_hex16_pads_and_keeps_sign_bits(spark):
    assert one(spark, hex16(F.lit(20804830000))) == "00000004D8108330"
    assert one(spark, hex16(F.lit(-1))) == "FFFFFFFFFFFFFFFF"
    assert one(spark, hex16(F.lit(-(2**63)))) == "8000000000000000"


def test_packed_words_split_into_halves(spark):
    # blocker sessions packed in the upper half of p2
    for p2, sid in [(1060856922112, 247), (1155346202624, 269), (64424509440, 15), (313532612608, 73)]:
        assert one(spark, high32(F.lit(p2))) == sid
    assert one(spark, high32(F.lit(21474836480))) == 5
    assert one(spark, low32(F.lit(21474836480))) == 0
    assert one(spark, low32(F.lit(13 * 2**32 + 7))) == 7
    assert one(spark, high32(F.lit(-1))) == 2**32 - 1


def test_rounding_is_exact_half_up(spark):
    assert one(spark, ratio_half_up(F.lit(1005), 1000, 2)) == 1.01
    assert one(spark, ratio_half_up(F.lit(1004), 1000, 2)) == 1.0
    assert one(spark, ratio_half_up(F.lit(-1005), 1000, 2)) == -1.01
    assert one(spark, ratio_half_up(F.lit(3372 * 16384), 2**20, 2)) == 52.69


def test_block_type_names_undo_segments(spark):
    assert one(spark, block_type(F.lit(1))) == "data block"
    assert one(spark, block_type(F.lit(18))) == "undo block"
    assert one(spark, block_type(F.lit(19))) == "usn 1 header"
    assert one(spark, block_type(F.lit(20))) == "usn 1 block"
    assert one(spark, block_type(F.lit(21))) == "usn 2 header"
    assert one(spark, block_type(F.lit(0))) is None


def test_time_helpers_ignore_session_time_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ts = F.lit("2024-03-10 02:30:45").cast("timestamp_ntz")
        assert one(spark, trunc_hour(ts)) == dt.datetime(2024, 3, 10, 2, 0)
        assert one(spark, clock(ts)) == "02:30:45"
        assert one(spark, day_mon_yy_hh_mi(ts)) == "10-MAR-24, 02:30"
        assert one(spark, day_mon_yyyy_time(ts)) == "10-Mar-2024 02:30:45"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
