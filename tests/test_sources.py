"""Reading, appending and publishing on small invented files."""

import contextlib
import io
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.golden import staging_from_rows
from vitrine.plans.profiling import profile_folder
from vitrine.plans.warehouse import Calendar, build_warehouse
from vitrine.schemas import STAGING_TABLES
from vitrine.sources.files import LayoutError, discover_csv, read_csv_inferred, read_csv_raw
from vitrine.sources.staging import append_staging, create_staging_tables, stage_raw_exports
from vitrine.sources.warehouse_store import publish_warehouse

SELLERS = STAGING_TABLES["sellers"]


def write(folder, name, text, bom=False):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as f:
        f.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="vitrine-src-")


def test_tokens_become_null_and_text_is_kept(spark, folder):
    # Made-up seller rows: quoted line break, doubled quotes, leading zeros and padded text.
    text = (
        "seller_city,seller_id,seller_zip_code_prefix\n"
        '"são\r\npaulo",s1,01001\n'
        'NA,s2," NA"\n'
        '"he said ""hi""",s3,\n'
        'null,s4, z \n'
        '"",s5,N/A\n'
    )
    path = write(folder, "sellers.csv", text, bom=True)
    rows = {r.seller_id: r for r in read_csv_raw(spark, path, SELLERS, multi_line=True).collect()}
    assert rows["s1"].seller_city == "são\r\npaulo" and rows["s1"].seller_zip_code_prefix == "01001"
    assert rows["s2"].seller_city is None and rows["s2"].seller_zip_code_prefix == " NA"
    assert rows["s3"].seller_city == 'he said "hi"' and rows["s3"].seller_zip_code_prefix is None
    assert rows["s4"].seller_city is None and rows["s4"].seller_zip_code_prefix == " z "
    assert rows["s5"].seller_city is None and rows["s5"].seller_zip_code_prefix is None
    assert all(r.seller_state is None for r in rows.values())
    assert read_csv_raw(spark, path, SELLERS, multi_line=True).columns == SELLERS.column_names


def test_crlf_records(spark, folder):
    path = write(folder, "crlf.csv", 'seller_id,seller_city\r\ns1,"a\r\nb"\r\ns2,c\r\n')
    rows = {r.seller_id: r.seller_city for r in read_csv_raw(spark, path, SELLERS, multi_line=True).collect()}
    assert rows["s2"] == "c" and rows["s1"].replace("\r", "") == "a\nb"


def test_single_line_tables_split_into_parallel_reads(spark, folder):
    big = "seller_id,seller_city\n" + "".join(f"s{i},city {i}\n" for i in range(20000))
    path = write(folder, "many.csv", big)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        df = read_csv_raw(spark, path, SELLERS)
        assert df.rdd.getNumPartitions() > 1
        assert df.count() == 20000
        assert read_csv_raw(spark, path, STAGING_TABLES["order_reviews"].__class__("x", (("seller_id", 50), ("seller_city", 50)), True)).rdd.getNumPartitions() > 1
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.mark.parametrize("part", ["300", "4000"])
def test_quoted_line_breaks_split_into_parallel_reads(spark, folder, part):
    # Made-up cities of quotes, commas and line breaks, many of which cross from one part into the next.
    bits = ["x", ",", '"', "\n", "\r\n", " ", "é", '"\n', "\n\n", '",']
    cities = {f"s{i}": "".join(bits[(i * k + i // 7) % len(bits)] for k in range(1, 2 + i % 90)) for i in range(400)}
    quoted = "".join('{},"{}"\n'.format(i, c.replace('"', '""')) for i, c in cities.items())
    path = write(folder, "parts.csv", f'seller_id,seller_city\n{quoted}\nt1,5" pipe\nt2,"a\nb"')
    settings = {"spark.sql.files.maxPartitionBytes": part, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        df = read_csv_raw(spark, path, SELLERS)
        assert df.rdd.getNumPartitions() > 2
        got = [(r.seller_id, r.seller_city) for r in df.collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sorted(got) == sorted([*cities.items(), ("t1", '5" pipe'), ("t2", "a\nb")])


def test_unknown_column_and_long_row_fail(spark, folder):
    bad_header = write(folder, "a.csv", "seller_id,colour\ns1,red\n")
    with pytest.raises(LayoutError):
        read_csv_raw(spark, bad_header, SELLERS)
    long_row = write(folder, "b.csv", "seller_id,seller_city\ns1,x,extra\n")
    with pytest.raises(Exception):
        read_csv_raw(spark, long_row, SELLERS).collect()
    assert read_csv_raw(spark, long_row, SELLERS, strict=False).count() == 1
    short_row = write(folder, "c.csv", "seller_id,seller_city\ns1\n")
    assert read_csv_raw(spark, short_row, SELLERS).first().seller_city is None


def test_surplus_fields_fail_wherever_they_stand(spark, folder):
    # Made-up rows whose surplus fields are empty, last, or follow a quoted separator.
    for name, row in {"d.csv": "s1,x,", "e.csv": "s2,y,,lost", "f.csv": 's3,"a,b",'}.items():
        path = write(folder, name, f"seller_id,seller_city\n{row}\n")
        with pytest.raises(Exception, match="more fields"):
            read_csv_raw(spark, path, SELLERS).collect()
    fits = write(folder, "g.csv", 'seller_id,seller_city,seller_state\ns1,"a,b,c,d"\n')
    assert read_csv_raw(spark, fits, SELLERS).first().seller_city == "a,b,c,d"


def test_surplus_fields_fail_whatever_is_read(spark, folder):
    path = write(folder, "s.csv", "seller_id,seller_city\ns1,a\ns2,b,lost\n")
    rows = read_csv_raw(spark, path, SELLERS)
    with pytest.raises(Exception, match="more fields"):
        rows.select("seller_city").collect()
    with pytest.raises(Exception, match="more fields"):
        rows.count()


def test_mixed_record_endings_fail(spark, folder):
    path = write(folder, "m.csv", "seller_id,seller_state\ns1,SP\ns2,RJ\r\n")
    with pytest.raises(Exception, match="CR LF"):
        read_csv_raw(spark, path, SELLERS).select("seller_state").collect()


def test_profile_of_a_folder_with_odd_files(spark, folder):
    write(folder, "a.csv", "n,t,x\nNA,2017-01-01 00:00:00,\n5,null,\n5,2017-01-01 00:00:00,\n")
    write(folder, "_u.csv", "v\n1.5\n")
    write(folder, "empty.csv", "")
    got = {(r.file_name, r.column_name): tuple(r)[1:3] + tuple(r)[4:] for r in profile_folder(spark, folder).collect()}
    assert got == {
        ("a.csv", "n"): (3, 3, "int", 1, 1, 0),
        ("a.csv", "t"): (3, 3, "timestamp", 1, 1, 0),
        ("a.csv", "x"): (3, 3, "string", 3, 0, 0),
        ("_u.csv", "v"): (1, 1, "double", 0, 1, 0),
    }


def test_quoted_line_breaks_are_kept_in_any_table(spark, folder):
    path = write(folder, "h.csv", 'seller_id,seller_city\ns1,"two\nlines"\ns2,one\n')
    assert {tuple(r) for r in read_csv_raw(spark, path, SELLERS).select("seller_id", "seller_city").collect()} == {
        ("s1", "two\nlines"),
        ("s2", "one"),
    }


def test_each_file_of_a_list_is_bound_by_its_own_header(spark, folder):
    paths = [write(folder, "i.csv", "seller_id,seller_city\ns1,x\n"), write(folder, "j.csv", "seller_city,seller_id\r\ny,s2\r\n")]
    assert {tuple(r) for r in read_csv_raw(spark, paths, SELLERS).select("seller_id", "seller_city").collect()} == {("s1", "x"), ("s2", "y")}


def test_files_dated_1970_are_ingested(spark, folder):
    from vitrine.streaming.ingest import read_ingested, start_ingest

    landing = os.path.join(folder, "landing")
    os.mkdir(landing)
    for i in range(3):
        path = write(landing, f"{i}.csv", f"seller_id\ns{i}\n")
        if i:
            os.utime(path, (i, i))
    start_ingest(spark, landing, "sellers", os.path.join(folder, "progress"), os.path.join(folder, "out"), max_files_per_trigger=2).awaitTermination()
    assert read_ingested(spark, os.path.join(folder, "out"), "sellers").count() == 3


def test_discovery_is_exact_and_flat(spark, folder):
    for name in ["a.csv", "b.CSV", "c.csv.gz", "d.txt", "_e.csv"]:
        write(folder, name, "x\n1\n")
    write(folder, "empty.csv", "")
    os.mkdir(os.path.join(folder, "sub"))
    write(os.path.join(folder, "sub"), "f.csv", "x\n")
    names = sorted(r.file_name for r in discover_csv(spark, folder).collect())
    assert names == ["_e.csv", "a.csv", "empty.csv"]


def test_inferred_types(spark, folder):
    path = write(folder, "p.csv", "order_id,payment_sequential,payment_value\no1,1,10.5\no2,,3\n")
    df = read_csv_inferred(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string", "int", "double"]
    assert df.where(F.col("order_id") == "o2").first().payment_sequential is None


def test_append_binds_by_name_and_appends(spark, folder):
    create_staging_tables(spark, folder, "stg_append_test", "wh_append_test")
    frame = spark.createDataFrame([("RJ", "s1")], "seller_state string, seller_id string")
    for _ in range(2):
        append_staging(frame, "stg_append_test.sellers")
    rows = spark.table("stg_append_test.sellers").collect()
    assert [(r.seller_id, r.seller_state, r.seller_city) for r in rows] == [("s1", "RJ", None)] * 2
    with pytest.raises(ValueError):
        append_staging(spark.createDataFrame([("x",)], "colour string"), "stg_append_test.sellers")
    too_long = spark.createDataFrame([("s" * 101,)], "seller_id string")
    with pytest.raises(Exception):
        append_staging(too_long, "stg_append_test.sellers")
    listing = create_staging_tables(spark, folder, "stg_append_test", "wh_append_test").collect()
    assert len(listing) == sum(len(t.columns) for t in STAGING_TABLES.values())
    assert spark.table("stg_append_test.sellers").count() == 2


def test_stage_folder_appends(spark, folder):
    write(folder, "sellers.csv", "seller_id,seller_city,seller_state,seller_zip_code_prefix\ns1,x,SP,01001\ns2,,RJ,02002\n")
    root = tempfile.mkdtemp(prefix="vitrine-root-")
    for _ in range(2):
        out = stage_raw_exports(spark, folder, root, {"sellers.csv": "sellers"}, namespace="stg_stage_test")
        assert [tuple(r) for r in out.collect()] == [("sellers", 2)]
    assert spark.table("stg_stage_test.sellers").count() == 4


def test_publish_round_trip_and_refusal(spark):
    stg = staging_from_rows(spark)
    w = build_warehouse(spark, stg, Calendar.of())
    root = tempfile.mkdtemp(prefix="vitrine-pub-")
    counts = {r.table_name: r.row_count for r in publish_warehouse(w, root, "wh_publish_test").collect()}
    assert counts == {"dim_date": 1096, "dim_customer": 4, "dim_product": 3, "dim_seller": 3, "fact_sales": 5, "fact_payments": 5}
    again = {r.table_name: r.row_count for r in publish_warehouse(w, root, "wh_publish_test").collect()}
    assert again == counts
    elsewhere = tempfile.mkdtemp(prefix="vitrine-pub-moved-")
    publish_warehouse(w, elsewhere, "wh_publish_test")
    assert elsewhere in spark.table("wh_publish_test.fact_sales").inputFiles()[0]
    assert spark.table("wh_publish_test.fact_sales").exceptAll(w.fact_sales).count() == 0
    # A seller city over 50 characters stops the build before anything is published.
    long_city = stg.sellers.withColumn("seller_city", F.lit("x" * 51))
    target = tempfile.mkdtemp(prefix="vitrine-pub-bad-")
    with pytest.raises(Exception):
        bad = build_warehouse(spark, stg.__class__(**{**stg.tables(), "sellers": long_city}), Calendar.of())
        publish_warehouse(bad, target, "wh_publish_bad")
    assert os.listdir(target) == []


def test_date_partitioned_facts_prune_by_calendar(spark):
    from vitrine.plans import reports
    from vitrine.plans.warehouse import read_warehouse

    stg = staging_from_rows(spark)
    w = build_warehouse(spark, stg, Calendar.of("2016-01-01", "2019-12-31"))
    root = tempfile.mkdtemp(prefix="vitrine-pub-part-")
    publish_warehouse(w, root, "wh_partitioned_test", partition_facts_by_date=True)
    assert spark.table("wh_partitioned_test.fact_sales").count() == w.fact_sales.count()
    back = read_warehouse(spark, root)
    assert back.calendar == Calendar.of("2016-01-01", "2019-12-31")
    assert back.fact_sales.columns == w.fact_sales.columns
    assert back.fact_payments.columns == w.fact_payments.columns
    assert back.fact_sales.exceptAll(w.fact_sales).count() == 0
    sliced = reports.slice_measures(back, ["total_sales"], ["month"], F.col("year") == 2018, ["year"])
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        sliced.explain()
    assert "dynamicpruning" in out.getvalue().lower()
    assert {r.month: r.total_sales for r in sliced.collect()} == {1: Decimal("230.00")}
