"""Score and date parsing against the plain-Python rules on generated text."""

from hypothesis import given, settings
from hypothesis import strategies as st

from songbook.functions.text import star_value, strict_date
from tests.sequential_model import star
from tests.sequential_model import strict_date as py_date

# Made-up score texts: signs, padding, leading zeros, decimals, words, non-ASCII digits.
SCORES = st.one_of(
    st.none(),
    st.from_regex(r"\A[ ]{0,2}[+-]?0{0,3}[0-9]{1,3}[ ]{0,2}\Z"),
    st.sampled_from(["5.0", "4.5", "five", "", " ", "٣", "３", "\t3", "3\n", "+", "-", "0_4"]),
    st.text(max_size=6),
)
# Made-up date texts around the yyyy-MM-dd shape, including impossible days.
DATES = st.one_of(
    st.none(),
    st.from_regex(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\Z"),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1, 9999), st.integers(0, 13),
              st.integers(0, 32)),
    st.sampled_from(["2026", "2026/03/08", "", " 2020-01-01", "2020-1-01", "2020-02-29", "2021-02-29"]),
)


@settings(max_examples=200, deadline=None)
@given(st.lists(SCORES, min_size=1, max_size=40))
def test_scores(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, stars string")
    got = {r["i"]: r["v"] for r in df.select("i", star_value("stars").alias("v")).collect()}
    assert got == {i: star(v) for i, v in enumerate(values)}


@settings(max_examples=200, deadline=None)
@given(st.lists(DATES, min_size=1, max_size=40))
def test_dates(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, d string")
    got = {r["i"]: r["v"] for r in df.select("i", strict_date("d").alias("v")).collect()}
    assert got == {i: py_date(v) for i, v in enumerate(values)}
