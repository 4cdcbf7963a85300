import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainlake.functions.amounts import sum_in_units
from chainlake.functions.calendar import date_spine
from chainlake.functions.timestamps import consensus_date, consensus_ns, consensus_text, xrp_close_date
from chainlake.functions.tokens import (ledger_of_token, ledger_token, order_of, partition_start,
                                        stellar_partition, token_of)


def test_consensus_nanos_exact_and_padded(spark):
    df = spark.createDataFrame([("1717200000.000000001",), ("1717200000.5",), ("1717200000",), ("x.y",), (None,)],
                               "t string")
    got = [r[0] for r in df.select(consensus_ns("t")).collect()]
    assert got == [1717200000000000001, 1717200000500000000, 1717200000000000000, None, None]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.integers(min_value=0, max_value=4_000_000_000 * 10**9), min_size=1, max_size=20))
def test_nanos_text_round_trip(spark, values):
    values = values + [1717199999999999999, 10**9 - 1, 10**9]
    df = spark.createDataFrame([(v,) for v in values], "n long")
    back = df.select(consensus_ns(consensus_text("n")).alias("m"), "n").collect()
    assert all(r.m == r.n for r in back)


def test_consensus_date_is_utc(spark):
    df = spark.createDataFrame([("1717199999.999999999",), ("1717200000.000000000",)], "t string")
    assert [r[0] for r in df.select(consensus_date("t")).collect()] == [dt.date(2024, 5, 31), dt.date(2024, 6, 1)]


def test_tokens_above_2_53_stay_exact(spark):
    seq = 47_133_362
    df = spark.createDataFrame([(seq, f"{seq << 32 | 4097}-10")], "s int, p string")
    r = df.select(ledger_token("s").alias("lt"), token_of("p").alias("t"), order_of("p").alias("o"),
                  ledger_of_token(token_of("p")).alias("l")).first()
    assert r.lt == seq << 32 and r.t == (seq << 32 | 4097) and r.o == 10 and r.l == seq


def test_partition_starts(spark):
    df = spark.createDataFrame([(0,), (3599,), (3600,), (2,), (721,), (722,)], "h long")
    got = df.select(partition_start("h", 3600, 0).alias("a"), stellar_partition("h").alias("b")).collect()
    assert [r.a for r in got] == [0, 0, 3600, 0, 0, 0]
    assert [r.b for r in got][3:] == [2, 2, 722]


def test_xrp_close_date_parses_english_months(spark):
    df = spark.createDataFrame([("2023-Jan-05 23:59:51.000000000 UTC",), ("2024-Sep-30 00:00:00.000000000 UTC",),
                                ("garbage",)], "c string")
    assert [r[0] for r in df.select(xrp_close_date("c")).collect()] == [dt.date(2023, 1, 5), dt.date(2024, 9, 30), None]


def test_spine_reversed_bounds_is_empty(spark):
    assert date_spine(spark, "2024-01-03", "2024-01-01").count() == 0
    assert date_spine(spark, "2024-01-01", "2024-01-03").count() == 3


def test_sum_in_units_keeps_all_fraction_digits(spark):
    df = spark.createDataFrame([(12345678901,), (1,)], "v long")
    assert df.agg(sum_in_units(F.col("v"), 8)).first()[0] == Decimal("123.45678902")
