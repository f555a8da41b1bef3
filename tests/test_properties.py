"""Property checks of the Column building blocks against plain-Python references."""

from __future__ import annotations

import statistics
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sightline.functions import text
from sightline.functions.geo import cell_index
from sightline.functions.numeric import exact_median, pct_half_up
from tests.compare import rows_of

FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(st.lists(st.integers(min_value=1, max_value=60), min_size=1, max_size=40))
def test_median_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "c bigint")
    n, m = rows_of(exact_median(df, "c"))[0]
    assert n == len(values)
    assert round(m) == round(statistics.median(values))


@FAST
@given(st.lists(st.tuples(st.integers(min_value=0, max_value=10 ** 6), st.integers(min_value=0, max_value=10 ** 6)),
                min_size=1, max_size=30))
def test_percent_half_up_matches_decimal(spark, pairs):
    df = spark.createDataFrame(pairs, "n bigint, d bigint")
    got = [r[0] for r in rows_of(df.select(pct_half_up(F.col("n"), F.col("d"), 2, 20)))]
    want = [None if d == 0 else (Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            for n, d in pairs]
    assert got == want


@FAST
@given(st.lists(st.floats(min_value=-180, max_value=180, allow_nan=False), min_size=1, max_size=40),
       st.sampled_from([0.1, 0.5, 1.0, 2.0, 5.0]))
def test_cell_index_is_half_even(spark, coords, r):
    df = spark.createDataFrame([(c,) for c in coords], "v double")
    got = [row[0] for row in rows_of(df.select(cell_index(F.col("v"), r)))]
    assert got == [int(round(c / r)) for c in coords]


WORDS = st.text(alphabet="aAbBzZ19 -.éÖ×'", min_size=0, max_size=14)


@FAST
@given(st.lists(WORDS, min_size=1, max_size=20), WORDS)
def test_trigram_similarity_matches_python(spark, names, query):
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = rows_of(df.select(text.similarity(text.trigrams(F.col("name")), text.trigrams_of(query))))
    q = set(text.trigrams_of(query))
    for (sim,), name in zip(got, names):
        g = set(text.trigrams_of(name))
        want = len(g & q) / len(g | q) if g and q else 0.0
        assert abs(sim - want) < 1e-6
