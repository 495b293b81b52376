from datetime import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rampwise.functions import parsing
from rampwise.functions.arithmetic import pearson, ratio_or_zero
from rampwise.functions.calendar import (
    as_instant,
    hour_start,
    minutes_between,
    year_month,
)
from rampwise.functions.scores import difficulty_score, score_bucket
from tests import plain_python
from tests.support import table

REFERENCE_PARSERS = {
    parsing.as_text: plain_python.text,
    parsing.as_number: plain_python.number,
    parsing.as_flag: plain_python.flag,
    parsing.as_date: plain_python.day,
    parsing.as_time: plain_python.time,
}
# Synthetic test data: valid values, plus intentionally malformed ones that lenient casts would accept.
RAW_VALUES = [
    *(
        None,
        "",
        " ",
        "\t\xa0",
        "NA",
        " N/A ",
        "na",
        "#N/A N/A",
        "NAN",
        "007",
        " a b\u2003",
        "é",
        "a\nb\n",
        "\x1cx",
    ),
    *(
        "0",
        "1",
        "1.0",
        "+1",
        "01",
        "1e0",
        "10e-1",
        "-0",
        ".5",
        "5.",
        "1e308",
        "1e999",
        "9" * 400,
        "\xa012\u3000",
    ),
    *(
        "inf",
        "Infinity",
        "1d",
        "1f",
        "0x1p3",
        "1,5",
        "12 min",
        "1_0",
        "\u0661",
        "\x011",
        ".",
        "-",
        "1e",
        "2",
    ),
    *("y", "Y", " TRUE ", "yes", "t", "N", "False"),
    *(
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024-02",
        "0000-01-01",
        "0001-01-01",
        " 9999-12-31\n",
        "45512",
    ),
    *(
        "2024-03-10 02:30",
        "2024-03-10T02:30Z",
        "2024-11-03T01:30:59Z",
        " 2024-03-01 23:59:59\xa0",
    ),
    *(
        "2024-02-30 10:00",
        "2024-03-01 24:00",
        "2024-03-01 10:60",
        "2024-03-01 10:00:60",
        "2024-03-01  10:00",
    ),
    *(
        "2024-03-01 10:00:00.5",
        "2024-03-01T10:00:00+01:00",
        "2024-03-01t10:00",
        "2024-03-01 10:00ZZ",
        "TBD",
    ),
]


def assert_parsers_match_reference(spark, values):
    raw = table(spark, "raw string", [(value,) for value in values])
    parsed = raw.select(
        "raw", *(parser("raw").alias(parser.__name__) for parser in REFERENCE_PARSERS)
    ).toArrow()
    for row in parsed.to_pylist():
        assert row == {"raw": row["raw"]} | {
            parser.__name__: reference(row["raw"])
            for parser, reference in REFERENCE_PARSERS.items()
        }


def test_parsers_match_reference(spark):
    assert_parsers_match_reference(spark, RAW_VALUES)


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(RAW_VALUES[1:]),
            st.integers(0, 20),
            st.text("019+-.eE:TZ \t\xa0dN", max_size=2),
        ),
        min_size=200,
        max_size=200,
    )
)
def test_parsers_match_reference_on_fuzzed_input(spark, edits):
    assert_parsers_match_reference(
        spark,
        [value[:i] + replacement + value[i + 1 :] for value, i, replacement in edits],
    )


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    scheduled = datetime(2024, 3, 10, 1, 45, 30)
    actual = datetime(2024, 3, 10, 2, 30)
    result = table(
        spark, "due timestamp_ntz, left timestamp_ntz", [(scheduled, actual)]
    ).select(
        minutes_between(F.col("due"), F.col("left")),
        hour_start("left"),
        year_month("left"),
        F.unix_seconds(as_instant("left")),
    )
    assert result.first() == (
        44.5,
        datetime(2024, 3, 10, 2),
        "2024-03",
        (actual - datetime(1970, 1, 1)).total_seconds(),
    )


def test_scores_are_clipped_and_bucket_upper_bounds_are_inclusive(spark):
    df = table(
        spark,
        "x double",
        [(x,) for x in (-0.1, 0.25, 33.33, 33.34, 66.66, 66.67, None)],
    )
    scores, buckets = zip(
        *df.select(difficulty_score(F.col("x")), score_bucket(F.col("x"))).collect()
    )
    assert scores == (0, 25, 100, 100, 100, 100, None)
    assert buckets == ("Low", "Low", "Low", "Medium", "Medium", "High", None)


def test_ratio_is_zero_for_zero_denominator_or_null_input(spark):
    df = table(spark, "a double, b double", [(1, 4), (1, 0), (None, 2), (1, None)])
    assert [ratio for (ratio,) in df.select(ratio_or_zero("a", "b")).collect()] == [
        0.25,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("pairs", "expected"),
    [
        ([(1, 0), (2, 0), (3, 1), (None, 1), (9, None)], pytest.approx(3**0.5 / 2)),
        ([(0.1, label % 2) for label in range(21)] + [(5, None)], None),
        ([(1, 1)], None),
        ([], None),
    ],
)
def test_pearson_uses_complete_pairs_and_is_null_for_zero_variance(
    spark, pairs, expected
):
    df = table(spark, "x double, y double", pairs).repartition(3)
    assert df.agg(pearson(F.col("x"), F.col("y"))).first()[0] == expected
