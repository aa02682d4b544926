"""Reading raw CSV exports.

A raw export is a headered CSV file, possibly with quoted multi-line text and doubled quotes.
Staging keeps every value as text; profiling reads the same files with inferred types.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import is_iso_timestamp_text, missing_to_null, number
from vitrine.functions.scalars import INT_PATTERN
from vitrine.schemas import TextTable
from vitrine.session import scratch_path, stored

_MALFORMED = "__malformed_record"
_RECORD_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _MALFORMED,
    "multiLine": "true",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# A quoted value up to its closing quote, any field with the comma after it, and a value still open at the end.
_INSIDE = r'(?:[^"]++|"")*+'
QUOTED = f'"{_INSIDE}"'
_FIELD = rf'(?:{QUOTED}[^,]*+|[^",][^,]*+|),'
_OPENS = rf'(?:{_FIELD})*+"{_INSIDE}\z'


class LayoutError(ValueError):
    """A file's header does not fit the declared table layout."""


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, str, int]]:
    """(path, name, size) of the plain files directly inside ``folder``, through the Hadoop
    file system of the path (local, HDFS or object store). Only metadata is listed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(conf)
    out = []
    for status in fs.listStatus(path):
        if status.isFile():
            p = status.getPath()
            out.append((p.toString(), p.getName(), int(status.getLen())))
    return sorted(out)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly inside ``folder`` (metadata only)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def create_empty_file(spark: SparkSession, path: str) -> None:
    """Create ``path`` as an empty file; an error if it exists already."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(p, False).close()


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Stream one file to ``target`` through the file systems of both paths."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    a, b = hadoop.Path(source), hadoop.Path(target)
    hadoop.FileUtil.copy(a.getFileSystem(conf), a, b.getFileSystem(conf), b, False, conf)


def discover_csv(spark: SparkSession, folder: str) -> DataFrame:
    """The files directly in ``folder`` whose name ends in ``.csv`` (case-sensitive), empty ones
    included, as (path, file_name, size_bytes)."""
    rows = [r for r in list_files(spark, folder) if r[1].endswith(".csv")]
    return spark.createDataFrame(rows, "path string, file_name string, size_bytes bigint")


def records_end_with_lf(spark: SparkSession, path: str) -> bool:
    """True when the header line ends in a bare LF (not CR LF).

    Such files are parsed with LF as the only record separator, so that a CR LF inside a quoted
    value is kept byte for byte instead of being normalised.
    """
    first = spark.read.option("lineSep", "\n").text(path).limit(1).collect()
    return bool(first) and not first[0][0].endswith("\r")


def _reader(spark: SparkSession, multi_line: bool, lf_records: bool = False):
    reader = spark.read.option("lineSep", "\n") if lf_records else spark.read
    return (
        reader.option("header", True)
        .option("multiLine", multi_line)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether a quoted value may run over several lines: some line holds an odd number of quotes."""
    lines = spark.read.text(path)
    return not lines.where(F.regexp_count("value", F.lit('"')) % 2 == 1).isEmpty()


def _lines(spark: SparkSession, path: str, lf_records: bool) -> DataFrame:
    """The file's lines, stored with their place: ``block`` is the part of the file they were read in, in which
    ``line`` rises. ``from_out`` and ``from_in`` tell whether a quoted value is open where the line ends, had it
    begun outside or inside one."""
    text = spark.read.option("lineSep", "\n").text(path)
    value = F.col("value") if lf_records else F.regexp_replace("value", r"\r\z", "")
    lines = text.select(value.alias("value"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"))
    quotes = F.contains("value", F.lit('"'))
    return stored(
        lines.withColumn("from_out", quotes & F.col("value").rlike(rf"\A{_OPENS}")).withColumn(
            "from_in", ~quotes | F.col("value").rlike(rf'\A{_INSIDE}(?:\z|"[^,]*+,{_OPENS})')
        ),
        "raw-lines",
    )


def _records(spark: SparkSession, path: str, lf_records: bool) -> DataFrame:
    """The data records of a CSV file as text, whose quoted values may hold line breaks.

    The file is read in parts. Each part first tells how it ends for both ways in which it may begin, inside a
    quoted value or outside. Followed through the file, these few rows, one a part, tell how each really begins.
    """
    lines = _lines(spark, path, lf_records)
    by_line = Window.partitionBy("block").orderBy("line")
    up_to = by_line.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A line that ends alike either way settles the state; others keep it or, with an odd quote, turn it.
    turns = F.count_if(F.col("from_out") & ~F.col("from_in")).over(up_to)
    settling = F.when(F.col("from_out") == F.col("from_in"), F.struct(F.col("from_out").alias("open"), "turns"))
    states = lines.withColumn("turns", turns).withColumn("last", F.last(settling, ignorenulls=True).over(up_to))
    turned = (F.col("turns") - F.coalesce("last.turns", F.lit(0))) % 2 == 1
    states = states.select("*", F.col("last.open").alias("settled"), turned.alias("turned")).drop("turns", "last")
    states = states.withColumn("previous", F.lag(F.struct("settled", "turned")).over(by_line))

    def open_before(at_start: Column) -> Column:
        return F.coalesce("previous.settled", at_start) != F.coalesce("previous.turned", F.lit(False))

    ends = [F.min(F.when(F.col("value") != "", F.col("line"))).alias("first_filled")]
    for begun in (False, True):
        ends.append(F.max_by(F.coalesce("settled", F.lit(begun)) != F.col("turned"), "line").alias(f"open_{begun}"))
        ends.append(F.max(F.when(~open_before(F.lit(begun)), F.col("line"))).alias(f"record_{begun}"))
    begins, is_open, record = [], False, None
    parts = states.groupBy("block").agg(*ends).orderBy("block").collect()
    for part in parts:
        begins.append((part.block, is_open, record))
        last_record, is_open = part[f"record_{is_open}"], part[f"open_{is_open}"]
        record = record if last_record is None else last_record
    header = next((part.first_filled for part in parts if part.first_filled is not None), None)

    known = F.broadcast(spark.createDataFrame(begins, "block bigint, begins_open boolean, begun_record bigint"))
    placed = states.join(known, "block").withColumn("inside", open_before(F.col("begins_open")))
    start = F.last(F.when(~F.col("inside"), F.col("line")), ignorenulls=True).over(up_to)
    placed = placed.withColumn("start", F.coalesce(start, "begun_record")).where(F.col("start") != F.lit(header))
    whole = ~F.col("inside") & ~F.col("from_out")
    pieces = placed.where(~whole).groupBy("start").agg(F.sort_array(F.collect_list(F.struct("line", "value"))).alias("lines"))
    joined = pieces.select(F.array_join("lines.value", "\n").alias("record"))
    return placed.where(whole & (F.col("value") != "")).select(F.col("value").alias("record")).unionByName(joined)


def header_of(spark: SparkSession, path: str, multi_line: bool = True) -> list[str]:
    """Column names of the file's header line (a leading byte-order mark is dropped)."""
    return [c.lstrip("﻿") for c in _reader(spark, multi_line).csv(path).columns]


def read_csv_raw(
    spark: SparkSession,
    path: str | list[str],
    layout: TextTable | None = None,
    strict: bool = True,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a raw export as text bound by header name to ``layout``, or with its own columns without one.

    Columns come out in declared order. A declared column missing from the header is NULL; a
    header column that is not declared is an error. Missing-value tokens become NULL. Short rows
    are padded with NULL; a row with more fields than the header stops the job (``strict``), even
    if the surplus ones are empty, or loses its extra fields. So does a record that ends in CR LF where
    the header ends in LF, unless the reader is lenient and drops the CR. Each file of a list is bound by
    its own header. A file is parsed as ``multi_line`` if a quoted value in it holds a line break, unless the
    caller decides. Several tasks read a large file either way.
    """
    if not isinstance(path, str):
        frames = [read_csv_raw(spark, p, layout, strict, multi_line) for p in path]
        return reduce(DataFrame.unionByName, frames)
    if multi_line is None:
        multi_line = has_quoted_line_breaks(spark, path)
    header = header_of(spark, path, multi_line)
    lf_records = records_end_with_lf(spark, path)
    names = layout.column_names if layout else header
    unknown = [c for c in header if c not in names]
    if unknown:
        raise LayoutError(f"{path}: columns not in {layout.name}: {unknown}")
    schema = ", ".join(f"`{c}` string" for c in [*header, _MALFORMED])
    reader = _reader(spark, multi_line, lf_records).option("mode", "PERMISSIVE").option("enforceSchema", True)
    # A parser that skips unneeded columns would not notice surplus fields.
    reader = reader.option("columnPruning", False)
    if multi_line:
        # Inlined, so that a record is parsed once however many of its columns are used.
        parsed = F.from_csv("record", F.lit(schema), _RECORD_OPTIONS)
        raw = _records(spark, path, lf_records).select(F.inline(F.array(parsed)))
    else:
        raw = reader.option("columnNameOfCorruptRecord", _MALFORMED).schema(schema).csv(path)
    # Records are malformed when they have too few fields or too many; separators tell which.
    separators = F.regexp_count(F.regexp_replace(_MALFORMED, QUOTED, ""), F.lit(","))
    surplus = F.col(_MALFORMED).isNotNull() & (separators >= len(header))
    # Naming the row also makes every query read a column of values, which Spark requires here.
    start = F.coalesce(F.col(f"`{header[0]}`"), F.lit(""))
    fail = lambda what: F.raise_error(F.concat(F.lit(f"{what} in {path}, starting with "), start)).cast("boolean")
    valid = F.when(surplus, fail("row with more fields than the header"))
    last = F.col(f"`{header[-1]}`")
    if lf_records:
        valid = valid.when(last.endswith("\r"), fail("row that ends in CR LF, unlike the header,"))
    if not strict:
        raw = raw.withColumn(header[-1], F.regexp_replace(last, r"\r\z", "")) if lf_records else raw
    cols = []
    for c in names:
        value = missing_to_null(F.col(f"`{c}`")) if c in header else F.lit(None).cast("string")
        cols.append(value.alias(c))
    if strict:
        # Keep the guard in the plan so that the check runs on every row that is read.
        return raw.where(valid.otherwise(True)).select(*cols)
    return raw.select(*cols)


def _narrowest_type(c: Column) -> Column:
    """The first type in order that all values of a text column fit; string if there are none."""
    whole, lower = c.rlike(INT_PATTERN), F.lower(c)
    fits = {
        "int": whole & c.try_cast("int").isNotNull(),
        "bigint": whole & c.try_cast("bigint").isNotNull(),
        "double": number(c).isNotNull(),
        "date": c.rlike(r"^\d{4}-\d{2}-\d{2}\z") & c.try_cast("date").isNotNull(),
        "timestamp": is_iso_timestamp_text(c),
        "boolean": lower.isin("true", "false"),
    }
    found = F.when(F.count(c) == 0, "string")
    for name, test in fits.items():
        found = found.when(F.bool_and(F.when(c.isNotNull(), test)), name)
    return found.otherwise("string")


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool | None = None) -> DataFrame:
    """Read a raw export with the narrowest column types that its values fit, for profiling.

    Empty fields and missing-value tokens are NULL before types are judged, so ``NA`` among numbers
    changes nothing. The file is parsed once and stored. Files whose name hides them from Spark (a
    leading ``_`` or ``.``) are first copied under another name; an empty file has no columns.
    """
    name = path.rsplit("/", 1)[-1]
    if name[0] in "_.":
        copy = f"{scratch_path(spark, 'unhidden')}/{name.lstrip('_.')}"
        copy_file(spark, path, copy)
        path = copy
    header = header_of(spark, path, True)
    if not header:
        return spark.range(0).select()
    text = stored(read_csv_raw(spark, path, strict=False, multi_line=multi_line), "raw-text")
    types = text.agg(*[_narrowest_type(F.col(f"`{c}`")).alias(f"t{i}") for i, c in enumerate(header)]).first()
    return text.select(*[F.col(f"`{c}`").cast(t).alias(c) for c, t in zip(header, types)])
