"""Property tests: operators against brute-force versions on random small inputs."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vitrine.operators import add_surrogate_key, competition_rank, flag_duplicates

values = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "a ", "é", ""]))
rows = st.lists(st.tuples(values, st.one_of(st.none(), st.integers(-3, 3))), min_size=0, max_size=40)
FAST = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@FAST
@given(data=rows)
def test_keys_are_dense_and_ordered(spark, data):
    df = spark.createDataFrame(data, "s string, n int")
    got = sorted((r.k, r.s, r.n) for r in add_surrogate_key(df, "k", ["s", "n"], partitions=3).collect())
    assert [k for k, _, _ in got] == list(range(1, len(data) + 1))
    nulls_first = lambda v: (v is not None, v if v is not None else 0)
    order = sorted(data, key=lambda r: (nulls_first(r[0]) if r[0] is None else (True, r[0].encode()), nulls_first(r[1])))
    assert [(s, n) for _, s, n in got] == order


@FAST
@given(data=rows)
def test_flags_leave_one_unflagged_row_per_group(spark, data):
    df = spark.createDataFrame(data, "s string, n int")
    flagged = flag_duplicates(df).collect()
    counts = Counter(data)
    assert Counter((r.s, r.n) for r in flagged) == counts
    assert Counter((r.s, r.n) for r in flagged if not r.is_duplicate) == Counter(set(data))


@FAST
@given(data=st.lists(st.one_of(st.none(), st.integers(0, 5)), min_size=1, max_size=30))
def test_rank_counts_strictly_better_values(spark, data):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(data)], "id int, v int")
    got = {r.id: r.r for r in competition_rank(df, "v", "r").collect()}
    for i, v in enumerate(data):
        better = sum(1 for w in data if w is not None and (v is None or w > v))
        assert got[i] == 1 + better
