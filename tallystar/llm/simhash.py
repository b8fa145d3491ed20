"""Near duplicates by SimHash fingerprints, with pigeonring filtering.

The 64 bits of a fingerprint form a ring of five segments.  If two fingerprints
differ in at most four bits, some segment begins a chain around the ring along
which the differences never exceed the chain's share of those four bits: none
in the first segment, at most one in the first two, and so on.  So such a pair
agrees in one whole segment and in a half of the next, which is the key by
which candidates meet.  Candidates whose chain breaks its budget are dropped
before all bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.llm.arrow import map_batches, read_table, with_columns, written
from tallystar.llm.components import connected_components
from tallystar.session import new_run_root

SHINGLE = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = (13, 13, 13, 13, 12)
# Fingerprints compared in one group at most; larger groups are split.
GROUP = 200_000
_SMALL = 16

_hash = partial(xxhash.xxh64_intdigest, seed=SEED)


def fingerprint(text: bytes | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = [end - 1 for end in accumulate(len(word) + 1 for word in words)]
    starts = [0, *(end + 1 for end in ends[:-1])]
    spans = zip(starts, ends[shingle - 1:], strict=False) if len(words) > shingle else [(0, len(joined))]
    hashes = np.fromiter((_hash(joined[a:b]) for a, b in spans), np.uint64)
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = np.unpackbits(hashes[start:start + (1 << 16)].view(np.uint8), bitorder="little")
        bits += part.reshape(-1, 64).sum(0, dtype=np.int32)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, name: str = "fingerprint") -> DataFrame:
    """Documents with the SimHash of their text; null and empty texts have fingerprint 0."""
    return with_columns(docs, T.StructType([T.StructField(name, T.LongType())]), "text",
                        lambda texts: [[fingerprint(text, shingle) for text in texts]])


def _ring() -> tuple[list[int], list[list[np.uint64]]]:
    """The segments' first bits, and for each segment the masks of the growing chains from it."""
    starts = [0, *accumulate(SEGMENTS[:-1])]
    masks = [((1 << size) - 1) << start for size, start in zip(SEGMENTS, starts, strict=True)]
    chains = [[np.uint64(m) for m in accumulate((masks[(first + k) % 5] for k in range(5)), int.__or__)]
              for first in range(5)]
    return starts, chains


_STARTS, _CHAINS = _ring()


def ring_keys(prints: np.ndarray) -> np.ndarray:
    """Ten keys for each fingerprint: a segment and either half of the next one."""
    keys = []
    for number, size in enumerate(SEGMENTS):
        following = (number + 1) % 5
        half = SEGMENTS[following] // 2
        own = prints >> np.uint64(_STARTS[number]) & np.uint64((1 << size) - 1)
        after = prints >> np.uint64(_STARTS[following]) & np.uint64((1 << SEGMENTS[following]) - 1)
        for side, part in enumerate((after & np.uint64((1 << half) - 1), after >> np.uint64(half))):
            keys.append((np.uint64(2 * number + side) << np.uint64(32)) | own << np.uint64(16) | part)
    return np.stack(keys, 1)


def _linked(a: np.ndarray, b: np.ndarray, segment: int, max_bits: int) -> np.ndarray:
    """Pairs whose chain from this segment keeps its budget at every length; the last length is the whole ring."""
    differing = a ^ b
    kept = np.arange(len(differing))
    for length, mask in enumerate(_CHAINS[segment], 1):
        kept = kept[np.bitwise_count(differing[kept] & mask) <= length * max_bits // 5]
    return kept


def _group_links(prints: np.ndarray, segment: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever is linked within a group: one for each fingerprint that is reached."""
    rest = prints
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            centre = reached.pop()
            near = _linked(np.broadcast_to(centre, rest.shape), rest, segment, max_bits)
            if len(near):
                found = rest[near]
                rest = np.delete(rest, near)
                reached.extend(found)
                yield np.full(len(found), centre), found


def _links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal keys; the keys are sorted."""
    edges = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
    sizes = np.diff(edges)
    for start, size in zip(edges[:-1][sizes > _SMALL].tolist(), sizes[sizes > _SMALL].tolist(), strict=True):
        yield from _group_links(prints[start:start + size], int(keys[start] >> 33) % 5, max_bits)
    small = np.repeat(sizes <= _SMALL, sizes)
    keys, prints = keys[small], prints[small]
    segments = (keys >> 33) % 5
    for apart in range(1, _SMALL):
        same = np.flatnonzero(keys[apart:] == keys[:-apart])
        if not len(same):
            break
        for segment in range(5):
            at = same[segments[same] == segment]
            at = at[_linked(prints[at], prints[at + apart], segment, max_bits)]
            if len(at):
                yield prints[at], prints[at + apart]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, group: int = GROUP) -> DataFrame:
    """Links `a`, `b` that connect all fingerprints at most `max_bits` apart, directly or in steps.

    `prints` has distinct fingerprints in its one column; `max_bits` is 4 or
    less.  Groups of equal keys over `group` rows are split into parts, and
    every two parts meet in a group of their own.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("the ring of five segments serves distances of up to 4 bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(ring_keys(own).ravel().view(np.int64)),
                                              pa.array(np.repeat(own, 10).view(np.int64))], names=["key", "print"])

    keyed = map_batches(prints, spread, "key bigint, print bigint")
    large = keyed.groupBy("key").count().where(F.col("count") > group) \
        .select("key", F.ceil(2 * F.col("count") / group).cast("int").alias("parts"))
    path = new_run_root(prints.sparkSession, "large-groups")
    large.write.parquet(path)
    parts = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("print"), parts).cast("int")
    dealt = keyed.join(prints.sparkSession.read.parquet(path), "key", "left") \
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))) \
        .select("key", F.least(own, "other").alias("one"), F.greatest(own, "other").alias("two"), "print")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = np.stack([batch.column(k).to_numpy().astype(np.int64) for k in range(4)])
            rest = table if rest is None else np.concatenate([rest, table], 1)
            # The last group may go on in the next batch.
            last = int(np.argmax((rest[:3] == rest[:3, -1:]).all(0)))
            if last:
                yield from emit(rest[:, :last])
                rest = rest[:, last:]
        if rest is not None:
            yield from emit(rest)

    def emit(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
        # Number the groups, keeping the segment's number in the upper bits.
        changed = np.concatenate(([False], (rows[:3, 1:] != rows[:3, :-1]).any(0)))
        keys = (rows[0] >> 33) << 33 | np.cumsum(changed)
        for a, b in _links(keys, rows[3].view(np.uint64), max_bits):
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    return map_batches(dealt.repartition("key", "one", "two").sortWithinPartitions("key", "one", "two"), link,
                       "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """`doc_id` and `fingerprint` of each document, with its component's smallest id and first document.

    Documents link if their fingerprints differ in at most `max_bits` bits;
    `component_id` is the smallest `doc_id` reached over links.  `keeper` is the
    (doc_id, fingerprint) of the document that stands for the component; a
    null id comes last.  Texts without words have fingerprint 0 and link like
    others.
    """
    own = written(fingerprints(docs.select("doc_id", "text"), shingle).drop("text"), "fingerprints")
    stand_in = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "fingerprint")
    distinct = own.groupBy("fingerprint").agg(F.min(stand_in).alias("keeper"))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_bits))
    groups = distinct.join(roots, F.col("fingerprint") == F.col("node"), "left") \
        .select("fingerprint", "keeper", F.coalesce("root", "fingerprint").alias("root"))
    # As stored tables, both sides of the join can be split where one component holds many fingerprints.
    groups = written(groups, "fingerprint-groups")
    keepers = written(groups.groupBy("root").agg(F.min("keeper").alias("keeper")), "keepers")
    component = groups.select("fingerprint", "root").join(keepers, "root").drop("root")
    return own.join(component, "fingerprint").select("doc_id", "fingerprint",
                                                     F.col("keeper.doc_id").alias("component_id"), "keeper")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, max_bits: int = MAX_BITS) -> DataFrame:
    """One document of each component of near duplicates, in the columns it came with."""
    keepers = near_duplicates(docs, shingle, max_bits).select("keeper.*").distinct() \
        .select(F.col("doc_id").alias("_id"), F.col("fingerprint").alias("_kept"))
    marked = fingerprints(docs, shingle, "_print")
    return marked.join(keepers, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_print") == F.col("_kept")),
                       "left_semi").dropDuplicates(["doc_id", "_print"]).drop("_print")


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and component of near duplicates."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
