"""Scalar rules: minutes text, game dates, Gaussian tails, scores and labels."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hoopcast.functions import (confidence_score, gaussian_nll, normal_upper_tail,
                                parse_game_date, parse_minutes, risk_label,
                                sigma_from_log_var, threshold_probability)
from hoopcast.functions.gaussian import clamp_sigma

MINUTES_CASES = [
    ("34:30", 34.5), ("12:75", 13.25), ("-5:30", -4.5), ("0:00", 0.0), ("28", 28.0),
    (" \t28.5\t ", 28.5), ("28.5\n", 28.5), (None, None), ("", None), ("nan", None),
    ("NaN", None), ("DNP", None), ("12:", None), (":30", None), ("1:02:03", None),
    ("PT34M12.00S", None), ("12d", None), ("inf", None), ("--", None), (".5", 0.5),
    ("5.", 5.0), ("+3", 3.0), ("1_0", None), ("0x1p3", None), ("   ", None),
]


def test_parse_minutes_cases(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(MINUTES_CASES)],
                               "i int, raw string")
    got = {r.i: r.m for r in df.select("i", parse_minutes("raw").alias("m")).collect()}
    for i, (raw, want) in enumerate(MINUTES_CASES):
        if want is None:
            assert got[i] is None, raw
        else:
            assert got[i] == pytest.approx(want), raw


DATE_CASES = [("2025-11-03T00:00:00", "2025-11-03"), ("2025-11-03", "2025-11-03"),
              ("11/03/2025", None), (None, None), ("2025-02-30T00:00:00", None),
              ("2025-13-01", None), ("2024-02-29junk", "2024-02-29"), ("2025-1-03", None)]


def test_parse_game_date_cases(spark):
    df = spark.createDataFrame([(i, raw) for i, (raw, _) in enumerate(DATE_CASES)],
                               "i int, raw string")
    got = {r.i: r.d for r in df.select("i", parse_game_date("raw").alias("d")).collect()}
    for i, (raw, want) in enumerate(DATE_CASES):
        assert (None if got[i] is None else got[i].isoformat()) == want, raw


def test_normal_tail_matches_erfc(spark):
    zs = [x / 8.0 for x in range(-320, 321)] + [-38.0, 38.0, 7.07, 7.08, 36.9]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    for r in df.select("z", normal_upper_tail(F.col("z")).alias("t")).collect():
        assert r.t == pytest.approx(0.5 * math.erfc(r.z / math.sqrt(2)), abs=1e-14)


# mu, raw sigma, then p15, p20, p25, p30, conf20, conf25, conf30 (worked by hand)
SCORE_CASES = [
    (19.5, 6.7, 0.772247, 0.5, 0.227753, 0.067779, 50.0, 22.7753, 6.7779),
    (25.0, 5.0, 0.982136, 0.864334, 0.539828, 0.184060, 115.8207, 72.3369, 24.6641),
    (30.0, 0.5, 1.0, 1.0, 1.0, 0.691462, 670.0, 670.0, 463.2798),
    (10.0, 40.0, 0.428576, 0.351973, 0.280957, 0.217695, 9.4329, 7.5297, 5.8342),
]


def test_threshold_probabilities_and_confidence(spark):
    rows = [(c[0], c[1]) for c in SCORE_CASES] + [(20.0, None)]
    df = spark.createDataFrame(rows, "mu double, raw double").withColumn(
        "sigma", clamp_sigma(F.col("raw")))
    for k in (15, 20, 25, 30):
        df = df.withColumn(f"p{k}", threshold_probability(F.col("mu"), F.col("sigma"), k))
    for k in (20, 25, 30):
        df = df.withColumn(f"c{k}", confidence_score(F.col(f"p{k}"), F.col("sigma")))
    got = df.collect()
    for r, case in zip(got, SCORE_CASES):
        vals = [r.p15, r.p20, r.p25, r.p30, r.c20, r.c25, r.c30]
        for v, want in zip(vals, case[2:]):
            assert v == pytest.approx(want, abs=5e-5)
    assert got[-1].sigma is None and got[-1].p20 is None and got[-1].c20 is None


def test_probabilities_are_ordered(spark):
    df = spark.range(0, 400).select((F.col("id") / 10.0).alias("mu"),
                                    (1 + (F.col("id") % 24)).cast("double").alias("s"))
    for k in (15, 20, 25, 30):
        df = df.withColumn(f"p{k}", threshold_probability(F.col("mu"), F.col("s"), k))
    bad = df.filter((F.col("p15") < F.col("p20")) | (F.col("p20") < F.col("p25"))
                    | (F.col("p25") < F.col("p30"))).count()
    assert bad == 0


def test_sigma_clamp_keeps_missing_values_missing(spark):
    df = spark.createDataFrame([(0.0,), (10.0,), (None,), (float("nan"),), (2.0,)],
                               "lv double")
    got = [r.s for r in df.select(sigma_from_log_var(F.col("lv")).alias("s")).collect()]
    assert got[0] == 1.0 and got[1] == 25.0 and got[2] is None and got[3] is None
    assert got[4] == pytest.approx(math.exp(1.0))


def test_gaussian_nll_cases(spark):
    df = spark.createDataFrame([(20.0, 20.0, 0.0), (22.0, 20.0, 0.0),
                                (30.0, 20.0, math.log(25.0))], "y double, mu double, lv double")
    got = [r.l for r in df.select(gaussian_nll(F.col("y"), F.col("mu"), F.col("lv"))
                                  .alias("l")).collect()]
    assert got == pytest.approx([0.0, 1.999998, 3.609438], abs=1e-6)


def test_risk_labels(spark):
    df = spark.createDataFrame([(0.4, 5.0), (0.6, 5.0), (0.6, 6.7), (0.6, 8.0), (None, 5.0),
                                (0.6, None)], "p double, s double")
    got = [r.l for r in df.select(risk_label(F.col("p"), F.col("s")).alias("l")).collect()]
    assert got == ["avoid", "lock", "lock", "warning", None, None]


def test_lookback_dates_and_date_range(spark):
    from hoopcast.functions import date_range, lookback_dates
    got = [r.request_date.isoformat() for r in lookback_dates(spark, "2024-01-31").collect()]
    assert got == [f"2024-01-{d}" for d in range(24, 31)]
    assert date_range(spark, "2024-02-02", "2024-02-01").count() == 0
    assert date_range(spark, "2024-02-28", "2024-03-01").count() == 3


def test_minutes_with_an_inner_newline_are_not_numbers(spark):
    df = spark.createDataFrame([("12\n:30",), ("12:30\n",)], "m string")
    assert [r.v for r in df.select(parse_minutes("m").alias("v")).collect()] == [None, 12.5]
