"""Pack token ids into as few sequences of fixed length as possible, over the whole corpus.

Each sequence starts with the longest piece left and is then filled with the fullest combination of the
lengths still available (minimum bin slack), found by a subset-sum search in which bit s of a number
says that some combination is s tokens long. How pieces fill sequences depends on their lengths alone,
and there are no more lengths than tokens in a sequence. So the search runs over how many pieces have
each length, however many documents there are, and repeats a combination while its lengths last.
Every piece then looks up its place by its length and its number among the pieces of that length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrine.llm.bpe import ROWS_AT_ONCE, BpeTokenizer, shared_encoder
from vitrine.session import stored

SEQUENCE_TOKENS = 4096
END_ID = 1


def fullest(counts: dict[int, int], lengths: list[int], space: int) -> list[int]:
    """The combination of available lengths with the greatest sum up to ``space``.

    ``lengths`` are the keys of ``counts`` in ascending order. Long ones are tried first, so that short
    ones remain for sequences that need them.
    """
    sums, full, steps = 1, 1 << space, []
    for i in range(bisect_left(lengths, space + 1) - 1, -1, -1):
        length, copies, batch = lengths[i], min(counts[lengths[i]], space // lengths[i]), 1
        while copies and not sums & full:
            taken = min(batch, copies)
            steps.append((length, taken, sums))
            sums |= (sums << length * taken) & (2 * full - 1)
            copies, batch = copies - taken, 2 * batch
        if sums & full:
            break
    left, chosen = sums.bit_length() - 1, []
    for length, taken, before in reversed(steps):
        if not before >> left & 1:
            chosen += [length] * taken
            left -= length * taken
    return chosen


def fill_sequences(counts: dict[int, int], size: int) -> list[tuple[list[int], int]]:
    """All sequences for ``counts`` pieces per length, as (lengths in a sequence, how many such sequences)."""
    counts, lengths, plan = dict(counts), sorted(counts), []
    while lengths:
        longest = lengths[-1]
        counts[longest] -= 1
        chosen = [longest, *fullest(counts, lengths, size - longest)]
        counts[longest] += 1
        uses = {length: chosen.count(length) for length in chosen}
        repeats = min(counts[length] // n for length, n in uses.items())
        plan.append((chosen, repeats))
        for length, n in uses.items():
            counts[length] -= n * repeats
            if not counts[length]:
                del counts[length], lengths[bisect_left(lengths, length)]
    return plan


def _pieces(docs: DataFrame, tokenizer: BpeTokenizer, text: str, size: int) -> DataFrame:
    """``row`` (the input's columns) and its pieces: number, first id, ids and the piece's number among
    those of the same length in this task."""
    shared = tokenizer.shared

    @F.arrow_udf("array<struct<piece int, start bigint, ids binary, nth bigint>>")
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = shared_encoder(shared.value)
        seen = [0] * (size + 1)
        end = np.array([END_ID], "<u4").tobytes()
        # Small portions: ids take more memory than texts.
        for texts in (batch[low : low + ROWS_AT_ONCE] for batch in batches for low in range(0, len(batch), ROWS_AT_ONCE)):
            pieces, ends = [], [0]
            for t in texts.cast(pa.large_binary()):
                ids = encoder.encode_words((t.as_py() or b"").split()) + end
                for piece, start in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[start : start + 4 * size]
                    pieces.append((piece, start // 4, part, seen[len(part) // 4]))
                    seen[len(part) // 4] += 1
                ends.append(len(pieces))
            columns = list(zip(*pieces)) or [[]] * 4
            arrays = [pa.array(c, t) for c, t in zip(columns, [pa.int32(), pa.int64(), pa.binary(), pa.int64()])]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(arrays, ["piece", "start", "ids", "nth"]))

    row = F.struct(*[docs[c] for c in docs.columns]).alias("row")
    cut_rows = docs.select(row, F.spark_partition_id().alias("task"), cut(docs[text]).alias("pieces"))
    pieces = cut_rows.select("row", "task", F.inline("pieces"))
    return pieces.withColumn("length", (F.octet_length("ids") / 4).cast("int"))


def pack_into_sequences(docs: DataFrame, tokenizer: BpeTokenizer, text: str = "text", size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place in a sequence of at most ``size`` tokens.

    Returns ``row`` (the input's columns, whatever their names), ``piece`` from 0, ``start`` (the document's
    ids before it), ``length``, ``ids`` (32-bit, little-endian), ``sequence_id`` and ``offset``. A document's
    ids end with an id that marks its end, so NULL and empty texts are pieces of one id. Only longer
    documents are cut, into whole sequences and a rest. Repeated rows are packed each, pieces of equal
    length are interchangeable, and an empty table gives no rows.
    """
    pieces = stored(_pieces(docs, tokenizer, text, size), "pieces")
    per_task = stored(pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("n")), "lengths")
    counts = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # at most ``size`` rows
    keys, firsts, uses, sequences, offsets, starts = [], [], [], [], [], []
    given, sequence = dict.fromkeys(counts, 0), 0
    for lengths, repeats in fill_sequences(counts, size):
        at = dict.fromkeys(lengths)
        places = np.cumsum([0, *lengths]).tolist()
        for length in at:
            own = [p for p, other in zip(places, lengths) if other == length]
            keys.append(length << 40 | given[length])
            firsts.append(given[length])
            uses.append(len(own))
            sequences.append(sequence)
            starts.append(len(offsets))
            offsets += own
            given[length] += len(own) * repeats
        sequence += repeats
    order = np.argsort(np.array(keys, np.int64))
    plan = [np.array(c, np.int64)[order] for c in (keys, firsts, uses, sequences, starts)]
    shared = docs.sparkSession.sparkContext.broadcast((*plan, np.array(offsets, np.int64)))

    @F.arrow_udf("sequence_id bigint, offset bigint")
    def placed(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        keys, firsts, uses, sequences, starts, offsets = shared.value
        length, number = lengths.to_numpy(zero_copy_only=False).astype(np.int64), numbers.to_numpy(zero_copy_only=False)
        at = np.searchsorted(keys, length << 40 | number, "right") - 1
        turn, which = np.divmod(number - firsts[at], uses[at])
        found = [sequences[at] + turn, offsets[starts[at] + which]]
        return pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in found], ["sequence_id", "offset"])

    # One row per task in each window.
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    before = per_task.select("length", "task", F.coalesce(before, F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"])
    place = placed("length", F.col("before") + F.col("nth")).alias("place")
    return numbered.select("row", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids", place).select(
        "row", "piece", "start", "length", "ids", "place.*"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, all its ``ids`` in order and the ``offsets`` where pieces begin."""
    whole = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    hexes = F.array_join(F.transform("parts.ids", F.hex), "")
    return whole.select("sequence_id", F.unhex(hexes).alias("ids"), F.col("parts.offset").alias("offsets"))
