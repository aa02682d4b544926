"""Operators checked against brute-force versions on small invented rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.operators import add_surrogate_key, competition_rank, date_series, flag_duplicates, latest_per_key
from vitrine.operators import rows as rows_module


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_surrogate_keys_match_global_row_number(spark, partitions):
    df = spark.range(0, 5000).select(
        (F.col("id") % 97).cast("string").alias("k"), (F.col("id") % 13).alias("v"), "id"
    ).union(spark.createDataFrame([(None, None, 99999)], "k string, v bigint, id bigint"))
    keyed = add_surrogate_key(df, "key", ["k", "v", "id"], partitions=partitions)
    expected = df.select(F.row_number().over(Window.orderBy("k", "v", "id")).alias("key"), "k", "v", "id")
    assert keyed.columns == ["key", "k", "v", "id"]
    assert sorted(map(tuple, keyed.collect()), key=lambda r: r[0]) == sorted(
        map(tuple, expected.collect()), key=lambda r: r[0]
    )


def test_surrogate_keys_on_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert add_surrogate_key(df, "key", ["k"]).count() == 0


def test_flag_duplicates_counts_each_group(spark, monkeypatch):
    monkeypatch.setattr(rows_module, "EXPAND_CHUNK", 7)
    data = [("a", None)] * 30 + [("b", "x")] * 2 + [("c", "y")] + [(None, None)] * 3
    df = spark.createDataFrame(data, "p string, q string")
    flagged = flag_duplicates(df).collect()
    assert len(flagged) == len(data)
    by_group = {}
    for r in flagged:
        by_group.setdefault((r.p, r.q), []).append(r.is_duplicate)
    assert {k: (len(v), sum(v)) for k, v in by_group.items()} == {
        ("a", None): (30, 29),
        ("b", "x"): (2, 1),
        ("c", "y"): (1, 0),
        (None, None): (3, 2),
    }


def test_competition_rank_matches_rank(spark):
    data = [("a", 5), ("b", 7), ("c", 5), ("d", None), ("e", 1), ("f", 7)]
    df = spark.createDataFrame(data, "g string, v int")
    got = {r.g: r.r for r in competition_rank(df, "v", "r").collect()}
    assert got == {"b": 1, "f": 1, "a": 3, "c": 3, "e": 5, "d": 6}


def test_latest_per_key_prefers_times_then_text(spark):
    data = [("u", None, "o9", "x"), ("u", "2017-01-01", "o1", "y"), ("u", "2017-01-01", "o2", "z"), ("v", None, "o3", "w")]
    df = spark.createDataFrame(data, "k string, ts string, o string, city string")
    out = {
        r.k: r.city
        for r in latest_per_key(df, ["k"], [F.col("ts").isNotNull(), F.col("ts"), F.col("o")], ["city"]).collect()
    }
    assert out == {"u": "z", "v": "w"}


def test_date_series_inclusive_and_rejects_reverse(spark):
    assert date_series(spark, "2016-02-28", "2016-03-01").count() == 3
    with pytest.raises(ValueError):
        date_series(spark, "2016-03-02", "2016-03-01")


@pytest.mark.parametrize("adaptive", ["true", "false"])
def test_surrogate_keys_with_default_partitioning(spark, adaptive):
    before = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.adaptive.enabled"))
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    try:
        df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("v"))
        keyed = add_surrogate_key(df, "key", ["v"]).collect()
        assert sorted((r.key, r.v) for r in keyed) == list(
            enumerate(sorted(r.v for r in df.collect()), start=1)
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before[0])
        spark.conf.set("spark.sql.adaptive.enabled", before[1])


def test_shared_folder_comes_from_the_session(spark):
    from vitrine.session import scratch_path, shared_dir

    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(shared_dir(spark) + "/x-")


def test_command_line_lists_jobs():
    from vitrine.__main__ import available_jobs

    names = available_jobs()
    assert {"build_warehouse", "sales_by_category", "data_quality_report", "profile_types"} <= set(names)
    assert "warehouse" not in names


def test_identical_rows_spread_over_ranges(spark):
    df = spark.range(0, 4000, numPartitions=4).select(F.lit("same").alias("k"))
    keyed = add_surrogate_key(df, "key", ["k"], partitions=4)
    assert sorted(r.key for r in keyed.collect()) == list(range(1, 4001))
    # Each range partition writes one file: the identical rows are shared out, not in one file.
    per_file = [r["count"] for r in keyed.groupBy(F.input_file_name()).count().collect()]
    assert len(per_file) >= 2 and max(per_file) < 4000
