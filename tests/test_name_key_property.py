"""Property: the Spark name key equals Python's strip().lower() on random names."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stagegate.functions.names import name_key

# Every character Python's str.strip() treats as white space, plus ordinary letters,
# digits, punctuation and a few non-space look-alikes (zero-width space, left-to-right mark).
WHITE = "\x09\x0a\x0b\x0c\x0d\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
OTHER = "abcXYZ019\x20.-_\xc9\xe9\xfc\xdf\u03a3\u200b\u200e"
names = st.text(alphabet=WHITE + OTHER, max_size=12)


def test_white_space_set_is_pythons():
    assert all(c.isspace() for c in WHITE)
    assert not any(c.isspace() for c in OTHER.replace(" ", ""))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(names, min_size=1, max_size=200))
def test_name_key_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(name_key(F.col("x"))).collect()]
    assert got == [v.strip().lower() for v in values]
