"""Property checks: exact percent change and line validation against plain Python."""

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelflow.functions.change import percent_change
from panelflow.functions.fields import line_problem, split_fields
from tests.test_ingest import _bad


def _expected_pct(cur, prev):
    if cur == prev:
        return 0.0
    if prev == 0:
        return 999999.99
    q = Fraction(cur - prev) * 100 / prev
    hundredths = (abs(q) * 100 + Fraction(1, 2)).__floor__()   # halves away from zero
    return float((1 if q > 0 else -1) * hundredths) / 100


PAIRS = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**12, 10**12)), min_size=1, max_size=60)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(pairs=PAIRS)
def test_percent_change_is_exact(spark, pairs):
    # Near-half cases: the previous total divides 100 * difference almost exactly.
    pairs = pairs + [(p + p // 200 + 1, p) for _, p in pairs if p > 200]
    df = spark.createDataFrame(pairs, "cur bigint, prev bigint")
    got = [r["p"] for r in df.select(percent_change(F.col("cur"), F.col("prev")).alias("p")).collect()]
    assert got == [_expected_pct(c, p) for c, p in pairs]


SCHEMA = [("udate", "date"), ("countrycode", "varchar(5)"), ("uniquevisitors", "int"), ("path", "varchar(8)")]
FIELD = st.one_of(
    st.sampled_from(["", "2024-02-29", "2023-02-29", "2024-1-05", "20240105", "1", "-7", "+7", " 7", "7\r",
                     "2147483647", "2147483648", "-2147483648", "-2147483649", "US", "USAUSA", "ÜSÜS", "ü", "a|b"]),
    st.text(alphabet="0123456789-:aü \r", max_size=12),
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(lines=st.lists(st.lists(FIELD, min_size=3, max_size=5), min_size=1, max_size=40))
def test_line_validation_matches_rules(spark, lines):
    texts = ["|".join(fields) for fields in lines]
    names = F.array(*[F.lit(n) for n, _ in SCHEMA])
    kinds = F.array(F.lit("date"), F.lit("varchar"), F.lit("int"), F.lit("varchar"))
    lens = F.array(F.lit(None).cast("int"), F.lit(5), F.lit(None).cast("int"), F.lit(8))
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    out = df.select(line_problem(split_fields(F.col("line")), names, kinds, lens, 4).alias("p")).collect()
    got = [None if r["p"] is None else (r["p"]["reason"], r["p"]["column_name"]) for r in out]
    assert got == [_bad(t.split("|"), SCHEMA) for t in texts]
