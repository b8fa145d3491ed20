"""Removing text that occurs elsewhere in the corpus, to the exact byte.

A byte goes if it lies in a string of `length` bytes that also starts anywhere
else.  Comparing all suffixes of a corpus is out of reach, so each string is
tied to an anchor: of the half-length substrings within it, the one with the
smallest hash.  Equal strings have equal anchors at equal places, and
neighbouring strings mostly share theirs, so a text has few anchors.

1. Each text yields its anchors, each with the run of string starts tied to it
   and hashes of the anchor and of all text that these strings span.  Anchors
   that occur once in the corpus need no more work.
2. Where an anchor recurs and all the text around it does too, all its strings
   are repeated.
3. The rest are compared as suffixes: every task sorts the suffixes at its
   anchors into front-coded runs, the runs are exchanged by anchor, and a loser
   tree merges them.  The shared prefix lengths that the merge yields tell which
   strings can recur at all; those are then compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.llm.arrow import as_bytes, column, map_batches, read_table, slices, without
from tallystar.llm.suffix_merge import front_code, merge_runs
from tallystar.session import new_run_root

LENGTH = 400
# Suffixes of one anchor that are compared in one task at most; larger groups are split.
GROUP = 50_000
RUN_BYTES = 16 << 20
PIECE = 1 << 20

_PLACE_BITS = 22
_BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _power_tables(base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2^64."""
    if base not in _powers:
        size = PIECE + (1 << 16)
        tables = []
        for factor in (base, pow(base, -1, 1 << 64)):
            table = np.full(size, factor, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers[base] = tuple(tables)
    return _powers[base]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of rolling hashes, whose low bits say little."""
    values = (values ^ values >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ values >> np.uint64(32)


class _Rolling:
    """Hashes of any substrings of a text."""

    def __init__(self, data: np.ndarray, base: int):
        powers, self.inverse = _power_tables(base)
        terms = (data.astype(np.uint64) + np.uint64(1)) * powers[:len(data)]
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[ends] - self.sums[starts]) * self.inverse[starts])

    def windows(self, size: int) -> np.ndarray:
        sums = self.sums
        return _mixed((sums[size:] - sums[:-size]) * self.inverse[:len(sums) - size])


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each `width` consecutive values."""
    count = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:count], ahead[width - 1:width - 1 + count])


def anchors(text: bytes, length: int = LENGTH) -> list[np.ndarray]:
    """Anchors of a text: hash, hash of the spanned text, first start, number of starts, anchor's place after it."""
    found = []
    half = length // 2
    for offset in range(0, max(len(text) - length + 1, 0), PIECE):
        data = np.frombuffer(text, np.uint8, min(PIECE + length - 1, len(text) - offset), offset)
        rolling = _Rolling(data, _BASES[0])
        hashes = rolling.windows(half)
        low = np.uint64((1 << _PLACE_BITS) - 1)
        # The place in the low bits settles ties in favour of the first.
        least = _sliding_min(hashes & ~low | np.arange(len(hashes), dtype=np.uint64), length - half + 1)
        place = (least & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1])))
        count = np.diff(np.concatenate((first, [len(place)])))
        after = place[first] - first
        around = _Rolling(data, _BASES[1])(first, first + count + length - 1)
        around = _mixed(around + (count << 32 | after).astype(np.uint64) * np.uint64(_BASES[0]))
        found.append((hashes[place[first]].view(np.int64), around.view(np.int64), first + offset, count, after))
    return [np.concatenate(part) for part in zip(*found, strict=True)] if found else []


_ANCHORS = "anchor bigint, around bigint, row bigint, size int, first int, count int, after int"


def _anchor_table(docs: DataFrame, length: int) -> DataFrame:
    """Anchors of all texts, written once; `docs` has `row`, `size` and `data`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["anchor", "around", "row", "size", "first", "count", "after"]
        for batch in batches:
            for part in slices(batch, "data"):
                found, rows = [], []
                for number, text in enumerate(part.column("data").to_pylist()):
                    if own := anchors(text, length):
                        found.append(own)
                        rows.append(np.full(len(own[0]), number))
                if found:
                    anchor, around, first, count, after = (np.concatenate(x) for x in zip(*found, strict=True))
                    rows = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor), pa.array(around), part.column("row").take(rows), part.column("size").take(rows),
                         *(pa.array(x.astype(np.int32)) for x in (first, count, after))], names=names)

    path = new_run_root(docs.sparkSession, "anchors")
    map_batches(docs.where(F.col("size") >= length).select("row", "size", "data"), run, _ANCHORS).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


_RUNS = "bucket bigint, shared array<int>, tails array<binary>, lefts array<binary>, refs array<array<bigint>>"


def _suffix_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Sorted, front-coded runs of the suffixes at anchors, one for each bucket."""
    buckets: dict[int, list] = {}
    held = 0

    def flush() -> Iterator[pa.RecordBatch]:
        for bucket, entries in buckets.items():
            entries.sort(key=lambda entry: entry[0])
            shared, tails = front_code(entry[0] for entry in entries)
            yield pa.RecordBatch.from_arrays([
                pa.array([bucket], pa.int64()), pa.array([shared], pa.list_(pa.int32())),
                pa.array([tails], pa.list_(pa.binary())), pa.array([[e[1] for e in entries]], pa.list_(pa.binary())),
                pa.array([[e[2] for e in entries]], pa.list_(pa.list_(pa.int64())))],
                names=["bucket", "shared", "tails", "lefts", "refs"])
        buckets.clear()

    for batch in batches:
        for text, wanted in zip(batch.column("data"), batch.column("wanted"), strict=True):
            text = text.as_py()
            for ref in wanted.as_py():
                first, count, after = ref["first"], ref["count"], ref["after"]
                at = first + after
                # Strings end at most `length` bytes past the last start.
                right, left = text[at:first + count - 1 + length], text[first:at]
                buckets.setdefault(ref["bucket"], []).append(
                    (right, left, [ref["anchor"], ref["around"], count, ref["copies"]]))
                held += len(right) + len(left) + 200
            if held > RUN_BYTES:
                yield from flush()
                held = 0
    yield from flush()


def _repeated_starts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Merge all runs of a partition; yield which string starts of each anchor's text are repeated."""
    runs = []
    for batch in batches:
        for row in range(batch.num_rows):
            shared, tails, lefts, refs = (batch.column(name)[row].values for name in ("shared", "tails", "lefts", "refs"))
            runs.append(_run(shared, tails, lefts, refs))
    out: list[tuple[int, int, int, int]] = []
    group: list[list] = []
    for shared, right, (left, ref) in merge_runs(runs):
        if shared < length // 2:
            out += _compare(group, length)
            group = []
            if len(out) > 50_000:
                yield _starts(out)
                out = []
        elif group:
            group[-1][3] = max(group[-1][3], shared)
        group.append([right, left, ref, shared if group else 0])
    out += _compare(group, length)
    yield _starts(out)


def _run(shared: pa.Array, tails: pa.Array, lefts: pa.Array, refs: pa.Array) -> Iterator[tuple[int, bytes, object]]:
    for k in range(len(shared)):
        yield shared[k].as_py(), tails[k].as_py(), (lefts[k].as_py(), refs[k].as_py())


def _starts(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
        columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)],
        names=["anchor", "around", "begin", "end"])


def _compare(group: list[list], length: int) -> list[tuple[int, int, int, int]]:
    """Runs of repeated string starts among texts around one anchor."""
    if len(group) < 2:
        return []
    # Parts of a split group can meet in one merge; a text that they share counts once.
    group = list({(ref[0], ref[1]): (right, left, ref, shared) for right, left, ref, shared in group}.values())
    seen: dict[bytes, int] = {}
    strings = []
    for right, left, (anchor, around, count, copies), shared in group:
        # A string from `before` bytes ahead of the anchor needs length - before
        # bytes after it; more than any neighbour shares cannot recur.
        whole = left + right
        most = min(count, len(left) - (length - shared) + 1)
        own = [xxhash.xxh3_128_digest(whole[start:start + length]) for start in range(most)]
        for digest in own:
            seen[digest] = seen.get(digest, 0) + copies
        if copies == 1:
            strings.append((anchor, around, own))
    found = []
    for anchor, around, own in strings:
        begin = None
        for start, digest in enumerate([*own, None]):
            if digest is not None and seen[digest] > 1:
                begin = start if begin is None else begin
            elif begin is not None:
                found.append((anchor, around, begin, start))
                begin = None
    return found


def _rows(docs: DataFrame) -> DataFrame:
    """Documents with their bytes as `data` and a key: equal rows share it, and so do their results."""
    docs = without(docs, ["row", "size", "data"])
    named = [column("doc_id")] if "doc_id" in docs.columns else []
    return docs.withColumn("data", F.coalesce(F.col("text").cast("binary"), F.lit(b""))) \
        .withColumns({"row": F.xxhash64(*named, "data"), "size": F.octet_length("data")})


def repeated_spans(docs: DataFrame, length: int = LENGTH, group: int = GROUP) -> DataFrame:
    """For each text with repeated strings (`row`, `size`): `spans` of string starts, first and past the last."""
    spark = docs.sparkSession
    found = _anchor_table(docs, length)
    # Spark splits a hot key only in a join of plain tables, so the recurring anchors
    # are one.  As a computed value the anchor is dealt anew for the aggregation,
    # after copies have been counted within each task.
    path = new_run_root(spark, "recurring-anchors")
    found.groupBy("anchor").count().where("count > 1").select("anchor").write.parquet(path)
    recurring = spark.read.parquet(path)
    again = found.join(recurring, "anchor", "left_semi").withColumn("anchor", F.col("anchor").bitwiseXOR(F.lit(0)))
    around = again.groupBy("anchor", "around").agg(
        F.count("*").alias("copies"), F.min(F.struct("row", "size", "first", "count", "after")).alias("ref"))
    path = new_run_root(spark, "anchor-texts")
    around.write.parquet(path)
    around = spark.read.parquet(path)

    groups = around.groupBy("anchor").agg(F.count("*").alias("texts"), F.min("copies").alias("fewest")) \
        .where("texts > 1 and fewest = 1")
    parts = F.ceil(F.when(F.col("texts") > group, 2 * F.col("texts") / group).otherwise(1)).cast("int")
    own = F.pmod(F.xxhash64("around"), F.col("parts")).cast("int")
    dealt = around.join(groups.select("anchor", parts.alias("parts")), "anchor") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.xxhash64("anchor", F.least(own, "other"), F.greatest(own, "other")), F.lit(n))
    wanted = dealt.select("ref.row", "ref.size", F.struct(
        "anchor", "around", "copies", bucket.alias("bucket"), "ref.first", "ref.count", "ref.after").alias("want")) \
        .groupBy("row", "size").agg(F.collect_list("want").alias("wanted"))
    texts = docs.select("row", "size", "data").join(wanted, ["row", "size"]).select("data", "wanted")
    runs = map_batches(texts, lambda batches: _suffix_runs(batches, length), _RUNS)
    partly = map_batches(runs.repartition(n, "bucket"), lambda batches: _repeated_starts(batches, length),
                         "anchor bigint, around bigint, begin int, end int")
    wholly = around.where("copies > 1").select("anchor", "around", F.lit(0).alias("begin"), F.col("ref.count").alias("end"))
    return found.join(wholly.unionAll(partly), ["anchor", "around"]).groupBy("row", "size").agg(F.collect_list(
        F.struct((F.col("first") + F.col("begin")).alias("begin"), (F.col("first") + F.col("end")).alias("end")))
        .alias("spans"))


def removed_ranges(spans: list[dict] | None, length: int) -> list[tuple[int, int]]:
    """The maximal byte ranges that strings with these starts cover."""
    ranges: list[tuple[int, int]] = []
    for begin, end in sorted((s["begin"], s["end"] - 1 + length) for s in spans or ()):
        if ranges and begin <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(end, ranges[-1][1]))
        else:
            ranges.append((begin, end))
    return ranges


_REMOVED = T.StructType([T.StructField("text", T.StringType()), T.StructField("n_bytes", T.LongType()),
                         T.StructField("n_removed", T.LongType()), T.StructField("n_spans", T.LongType()),
                         T.StructField("kept_sha256", T.StringType())])


def remove_repeats(docs: DataFrame, length: int = LENGTH, with_text: bool = True) -> DataFrame:
    """Documents without the bytes that lie in strings of `length` bytes found elsewhere.

    `text` is what remains, without characters that a cut has split; it is null
    unless `with_text`.  Adds `n_bytes`, `n_removed`, `n_spans` and `kept_sha256`,
    the hash of all remaining bytes.  Matches never cross documents,
    overlapping occurrences count, and strings are judged on the input.  Null
    texts become empty; repeated rows are copies of each other.
    """
    keyed = _rows(without(docs, _REMOVED.fieldNames()[1:]))
    joined = keyed.drop("text").join(repeated_spans(keyed, length), ["row", "size"], "left").drop("row", "size")
    stay = [f for f in joined.schema.fields if f.name not in ("data", "spans")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "data"):
                rows = []
                for text, spans in zip(as_bytes(part.column("data")), part.column("spans").to_pylist(), strict=True):
                    ranges = removed_ranges(spans, length)
                    edges = [0, *(edge for span in ranges for edge in span), len(text)]
                    kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                    rows.append((kept.decode("utf-8", "ignore") if with_text else None, len(text), len(text) - len(kept), len(ranges),
                                 hashlib.sha256(kept).hexdigest()))
                types = (pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in stay),
                     *(pa.array(v, t) for v, t in zip(zip(*rows, strict=True), types, strict=True))],
                    names=[*(f.name for f in stay), *_REMOVED.fieldNames()])

    return map_batches(joined, run, T.StructType([*stay, *_REMOVED.fields]))


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings that the corpus repeats."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"), with_text=False)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
