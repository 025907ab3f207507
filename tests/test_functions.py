"""Test column expressions against plain Python arithmetic."""

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from ordermart.functions.geo import EARTH_RADIUS_KM, great_circle_km
from ordermart.functions.money import percent, ratio
from ordermart.session import create_small_dataframe
from tests.support import collect_rows


def round_half_away_from_zero(value: Fraction, places: int) -> Decimal:
    units = math.floor(abs(value) * 10**places + Fraction(1, 2))
    return Decimal(units if value >= 0 else -units).scaleb(-places)


@pytest.mark.parametrize("places", [1, 2])
def test_percent_rounds_correctly_at_and_near_ties(spark, places):
    rng = random.Random(places)
    cents = []
    for _ in range(300):
        unit = rng.choice([-1, 1]) * rng.randrange(1, 10**14)
        tie = rng.randrange(-99, 99, 2) * unit
        cents += [
            (tie + offset, unit * 2 * 10 ** (places + 2)) for offset in (-1, 0, 1)
        ]
    amounts = [(Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a, b in cents]
    df = create_small_dataframe(spark, amounts, "a decimal(20,2), b decimal(20,2)")
    assert collect_rows(df.select(percent(col("a"), col("b"), places))) == [
        (round_half_away_from_zero(Fraction(100 * a, b), places),) for a, b in cents
    ]


def test_undefined_ratios_are_null(spark):
    df = create_small_dataframe(
        spark, [(1, 0), (None, 2), (1, None)], "a bigint, b bigint"
    )
    assert collect_rows(df.select(ratio(col("a"), col("b"), 2))) == [(None,)] * 3


def test_great_circle_distances(spark):
    points = [(5.0, 5.0, 5.0, 5.0), (0.0, 0.0, 90.0, 0.0), (8.0, 0.0, -8.0, 180.0)]
    points.append((None, 0.0, 1.0, 1.0))
    df = create_small_dataframe(spark, points, "a double, b double, c double, d double")
    *distances, null_distance = (
        row[0] for row in df.select(great_circle_km(*"abcd")).collect()
    )
    assert distances == pytest.approx(
        [0, math.pi / 2 * EARTH_RADIUS_KM, math.pi * EARTH_RADIUS_KM]
    )
    assert null_distance is None
