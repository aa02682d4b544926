"""Remove lines that an earlier document already holds.

Line hashes live in sorted runs, as in a log-structured merge tree. Documents are taken in batches
of rising ids; each batch is joined with the runs to find lines that earlier batches hold, and only
its new lines are written, as one more run. Once a level has gathered ``fanout`` runs they are
merged into one run of the next level, so a batch never meets more than a few runs, and a later
batch can be added without reading earlier documents again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.llm.text import WHITE, lower_ascii
from vitrine.session import stored

LAST_ID = (1 << 63) - 1
MIN_CHARS = 10


def split_lines(text: Column) -> Column:
    """The lines between line feeds; NULL and empty text are one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What two lines must share to count as one: white space at the ends and A-Z case aside."""
    return lower_ascii(F.btrim(line, F.lit(WHITE)))


def _owner(doc_id: Column) -> Column:
    """Rows without an id count as one document after all others."""
    return F.coalesce(doc_id.cast("bigint"), F.lit(LAST_ID))


def long_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per line whose key has at least :data:`MIN_CHARS` characters.

    ``h1`` and ``h2`` are two independent 64-bit hashes of the key, ``same`` a hash of the text:
    together with the id it tells rows apart that share an id.
    """
    rows = docs.select(
        _owner(F.col(doc_id)).alias("owner"), F.xxhash64(text).alias("same"), F.posexplode(split_lines(F.col(text))).alias("at", "line")
    )
    keyed = rows.withColumn("key", line_key(F.col("line"))).where(F.char_length("key") >= MIN_CHARS)
    return keyed.select("owner", "same", "at", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("second"), "key").alias("h2"))


class LineRuns:
    """Sorted runs of (line hash, first document that holds it), compacted level by level."""

    def __init__(self, fanout: int = 4):
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def _sorted_run(self, rows: DataFrame) -> DataFrame:
        return stored(rows.repartition("h1", "h2").sortWithinPartitions("h1", "h2"), "line-run")

    def known(self) -> DataFrame | None:
        """Every line hash seen so far with its first holder; no hash stands in two runs."""
        runs = [run for level in self.levels for run in level]
        if not runs:
            return None
        found = runs[0]
        for run in runs[1:]:
            found = found.unionByName(run)
        return found

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in a batch whose ids all follow those of earlier batches.

        Returns the batch's lines that a document with a smaller id holds.
        """
        first = lines.groupBy("h1", "h2").agg(F.min("owner").alias("holder"))
        known = self.known()
        new = first if known is None else first.join(known, ["h1", "h2"], "left_anti")
        self._push(self._sorted_run(new), 0)
        held = self.known()
        return lines.join(held, ["h1", "h2"]).where(F.col("owner") > F.col("holder")).select("owner", "same", "at")

    def _push(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = self.levels[level][0]
            for other in self.levels[level][1:]:
                merged = merged.unionByName(other)
            self.levels[level] = []
            self._push(self._sorted_run(merged), level + 1)


def _batch_bounds(lines: DataFrame, batches: int) -> list[int]:
    """Upper ids of all batches but the last, so that batches hold about as many lines each."""
    cuts = lines.select(F.percentile_approx("owner", [i / batches for i in range(1, batches)]).alias("cuts")).first()["cuts"]
    return sorted(set(cuts or []))


def drop_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", batches: int = 6) -> DataFrame:
    """Rows (``row``, ``n_lines``, ``n_dropped``, ``text``): each document without lines that a
    document with a smaller id holds; ``row`` has the input's own columns.

    Lines with fewer than ten characters always stay, and so do repeats within the first holder.
    Rows without an id count as one document after all others, rows that share an id as one
    document. NULL text reads as one empty line.
    """
    lines = stored(long_lines(docs, doc_id, text), "lines")
    runs, dropped, low = LineRuns(), None, None
    for high in [*_batch_bounds(lines, batches), None]:
        batch = lines
        if low is not None:
            batch = batch.where(F.col("owner") > low)
        if high is not None:
            batch = batch.where(F.col("owner") <= high)
        found = runs.add(batch)
        dropped = found if dropped is None else dropped.unionByName(found)
        low = high
    per_text = dropped.groupBy("owner", "same").agg(F.collect_set("at").alias("gone"))
    split = docs.select(
        F.struct(*[docs[c] for c in docs.columns]).alias("row"),
        _owner(docs[doc_id]).alias("owner"),
        F.xxhash64(docs[text]).alias("same"),
        docs[text].alias("text"),
    )
    joined = split.join(per_text, ["owner", "same"], "left").select(
        "row", "gone", F.coalesce("text", F.lit("")).alias("text"), split_lines(F.col("text")).alias("lines")
    )
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone"))
    rest = F.array_join(F.transform(stay, lambda i: F.get(F.col("lines"), i)), "\n")
    return joined.select(
        "row",
        F.size("lines").cast("bigint").alias("n_lines"),
        F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("bigint").alias("n_dropped"),
        F.when(F.col("gone").isNull(), F.col("text")).otherwise(rest).alias("text"),
    )
