"""Packing documents into training sequences of a fixed number of tokens.

Minimum bin slack: each sequence takes the longest piece that is left and, of all
combinations of the other lengths, one that fills it best, found by a subset-sum
search over bits.  Which pieces are in it doesn't matter, only their lengths.  As a
combination stays the best while its lengths last, it is taken as often as they do, so the
plan is a short list of combinations whatever the number of documents.

Spark counts the lengths and numbers the pieces of each length; a piece's
number tells its sequence and its place there.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.llm.arrow import map_batches, read_table, slices, without
from tallystar.llm.tokens import byte_encoder, encode_texts, vocabulary_file
from tallystar.session import new_run_root

SIZE = 1024
END = 2
VOCABULARY = "byte_bpe_50k.json"

_PIECES = T.StructType([T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                        T.StructField("length", T.LongType()), T.StructField("ids", T.BinaryType())])


def token_pieces(docs: DataFrame, vocabulary: bytes, size: int = SIZE, end: int = END) -> DataFrame:
    """The documents' tokens in pieces of at most `size`, ready to be packed.

    The text's ids are followed by the id `end`.  Only documents longer than `size` are
    cut; all their pieces but the first are full.  Adds `piece` (from 0), `start`
    (the document's ids before it), `length` and `ids` (unsigned 32-bit integers,
    the lowest byte first), in place of `text`.  Null and empty texts are the id
    `end` alone; repeated rows are documents of their own.
    """
    docs = without(docs, _PIECES.fieldNames())
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(sent.value)
        for batch in batches:
            for part in slices(batch, "text"):
                found = encode_texts(part.column("text"), encode)
                offsets = found.offsets.to_numpy()
                ids = np.insert(found.values.to_numpy(), offsets[1:], end).astype("<u4")
                lengths = np.diff(offsets).astype(np.int64) + 1
                pieces = -(-lengths // size)
                doc = np.repeat(np.arange(len(lengths)), pieces)
                number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                first = (lengths - (pieces - 1) * size)[doc]
                start = np.where(number == 0, 0, first + (number - 1) * size)
                length = np.where(number == 0, first, size)
                edges = np.append(0, np.cumsum(length)).astype(np.int32) * 4
                packed = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(edges), pa.py_buffer(ids)])
                rows = part.take(pa.array(doc))
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(f.name) for f in kept), pa.array(number, pa.int32()), pa.array(start),
                     pa.array(length), packed], names=[*(f.name for f in kept), *_PIECES.fieldNames()])

    return map_batches(docs, run, T.StructType([*kept, *_PIECES.fields]))


def fullest(available: dict[int, int], room: int) -> Counter:
    """The lengths, as often as they are available, that fill `room` best; longer ones first among equals."""
    fitting = sorted(length for length, count in available.items() if count and length <= room)
    # Bit n of `sums` says that some of the lengths so far add up to n.
    sums, before, mask = 1, [], (2 << room) - 1
    for length in fitting:
        before.append(sums)
        left, step = min(available[length], room // length), 1
        while left:
            step = min(step, left)
            sums |= sums << step * length & mask
            left, step = left - step, 2 * step
    total, chosen = sums.bit_length() - 1, Counter()
    for length, reachable in zip(reversed(fitting), reversed(before), strict=True):
        count = min(available[length], total // length)
        while not reachable >> total - count * length & 1:
            count -= 1
        if count:
            chosen[length] = count
            total -= count * length
    return chosen


def combinations(counts: dict[int, int], size: int) -> Iterator[tuple[Counter, int]]:
    """Combinations of lengths that use up all pieces, and how many sequences take each."""
    left = Counter(counts)
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest(left, size - longest)
        left[longest] += 1
        chosen[longest] += 1
        times = min(left[length] // count for length, count in chosen.items())
        for length, count in chosen.items():
            left[length] -= times * count
            if not left[length]:
                del left[length]
        yield chosen, times


def _slots(counts: dict[int, int], size: int) -> np.ndarray:
    """Where the pieces of each length go, in order of length and number.

    Columns: length, first number, pieces in a sequence, first sequence, offset of the first piece.
    """
    rows, used, sequence = [], Counter(), 0
    for chosen, times in combinations(counts, size):
        offset = 0
        for length, count in chosen.items():
            rows.append((length, used[length], count, sequence, offset))
            used[length] += times * count
            offset += length * count
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _numbered(pieces: DataFrame) -> DataFrame:
    """Pieces with the task that wrote them, `_part`, and their number there among those of their length, `_nth`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(1, np.int64)
        for batch in batches:
            length = batch.column("length").to_numpy()
            order = np.argsort(length, kind="stable")
            edges = np.flatnonzero(np.diff(length[order], prepend=-1))
            sizes = np.diff(edges, append=len(order))
            seen = np.pad(seen, (0, max(0, int(length.max(initial=0)) + 1 - len(seen))))
            nth = np.empty_like(order)
            nth[order] = np.arange(len(order)) - np.repeat(edges, sizes) + seen[length[order]]
            seen[length[order][edges]] += sizes
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.full(len(nth), part)), pa.array(nth)],
                                             names=[*batch.schema.names, "_part", "_nth"])

    return map_batches(pieces, run, T.StructType([*pieces.schema.fields, T.StructField("_part", T.LongType()),
                                                T.StructField("_nth", T.LongType())]))


def pack(pieces: DataFrame, size: int = SIZE) -> DataFrame:
    """Pieces of text with their `sequence_id` and their `offset` there.

    `pieces` has a `length` from 1 to `size`; its other columns stay.  Sequences
    are filled without gaps.  Equal rows are pieces of their own.
    """
    spark = pieces.sparkSession
    pieces = without(pieces, ["sequence_id", "offset", "_part", "_nth"])
    path = new_run_root(spark, "pieces")
    _numbered(pieces).write.parquet(path)
    numbered = spark.read.parquet(path)
    by_task = numbered.groupBy("_part", "length").agg(F.count("*").alias("count"))
    # At most `size` rows.
    counts = {row.length: row.n for row in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    slots = _slots(counts, size)
    # A row for each task and length, so no group has more rows than there were tasks.
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("_part", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    placed = numbered.join(before, ["_part", "length"]).withColumn("_nth", F.col("_nth") + F.col("_before"))
    placed = placed.select(*pieces.columns, "_nth")
    kept = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = int(slots[:, 1].max(initial=0)) + 1
        firsts = slots[:, 0] * most + slots[:, 1]
        for batch in batches:
            length, nth = batch.column("length").to_numpy(), batch.column("_nth").to_numpy()
            at = np.searchsorted(firsts, length * most + np.minimum(nth, most - 1), "right") - 1
            _, first, count, sequence, offset = slots[at].T
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(sequence + (nth - first) // count),
                 pa.array(offset + (nth - first) % count * length)], names=[*kept, "sequence_id", "offset"])

    return map_batches(placed, run, T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()),
                                                T.StructField("offset", T.LongType())]))


def pack_documents(docs: DataFrame, vocabulary: bytes, size: int = SIZE, end: int = END) -> DataFrame:
    """Documents as pieces of tokens in as few sequences of `size` tokens as can be found.

    See `token_pieces` and `pack`.  To write the sequences, sort by `sequence_id` and `offset`.
    """
    return pack(token_pieces(docs, vocabulary, size, end), size)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document is packed, with a checksum of its tokens."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    pieces = token_pieces(docs, vocabulary_file(VOCABULARY)).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
