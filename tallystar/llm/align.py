"""Aligning the tokens of two tokenizers over a corpus.

Both token sequences of a text spell the same bytes.  Where tokens of both end at the same
byte, the text falls into groups: the shortest stretches that both
tokenizers split on their own.  Tokens of a group are linked, and the number of
documents that link two ids tells how well one stands for the other, as for
carrying embeddings or predictions over to another vocabulary.

All of it runs on whole columns: lists of ids are flattened, running sums give the
ends of tokens, and hash joins find the common ends and the links.  Counts of
linked ids are made for each block of documents and added up by Spark; each
block then gets back the totals of its own ids only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallystar.llm.arrow import map_batches, read_table, slices, without
from tallystar.llm.tokens import byte_encoder, byte_tokens, encode_texts, piece_model, vocabulary_file
from tallystar.session import new_run_root

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
BLOCK_BYTES = 2 << 20

_LONG = T.LongType()
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")
_ALIGNED = T.StructType([
    *(T.StructField(name, _LONG) for name in _COUNTS), T.StructField("groups", T.StringType()),
    # What the corpus-wide counts need: the block of documents, the document's links as
    # places in the block's list of linked ids, how often each occurs, and on one row of the block that list.
    T.StructField("block", _LONG), T.StructField("links", T.ArrayType(T.IntegerType())),
    T.StructField("times", T.ArrayType(_LONG)), T.StructField("linked_ids", T.ArrayType(_LONG)),
    T.StructField("linked_docs", T.ArrayType(_LONG))])
_INTERNAL = ("block", "links", "times", "linked_ids", "linked_docs")

_byte_tokens = lru_cache(maxsize=2)(byte_tokens)


def _per_row(rows: np.ndarray, values: np.ndarray | int, count: int) -> np.ndarray:
    """Sums of values by row number."""
    sums = np.zeros(count, np.int64)
    np.add.at(sums, rows, values)
    return sums


def _lists(rows: np.ndarray, values: pa.Array, count: int) -> pa.ListArray:
    """Values as one list for each row; the row numbers are sorted."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(count + 1)), pa.int32()), values)


def _spelled(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, tokens.take(ids.values)), pa.scalar(b"", pa.binary()))


def align_texts(texts: pa.Array, byte_vocabulary: bytes, piece_vocabulary: bytes) -> tuple[list[pa.Array], pa.Table]:
    """For some texts the columns `n_a` to `groups`, and their links.

    The table of links has, in order of `row`, the linked ids as `pair` and how many `times` they are linked there.
    """
    pieces_of, piece_bytes = piece_model(piece_vocabulary)
    a_lists = encode_texts(texts, byte_encoder(byte_vocabulary, True), " ")
    b_lists = encode_texts(texts, pieces_of, " ")
    own = pc.binary_join_element_wise(pa.scalar(b"", pa.binary()), texts.cast(pa.binary()).fill_null(b""),
                                      pa.scalar(b" ", pa.binary()))
    alike = [pc.equal(_spelled(ids, tokens), own) for ids, tokens in (
        (a_lists, _byte_tokens(byte_vocabulary)), (b_lists, piece_bytes))]
    fits = pc.and_(pc.and_(*alike), pc.greater(pc.binary_length(own), 1))
    rows = np.flatnonzero(fits.to_numpy(False))

    sides = []
    for ids, tokens in ((a_lists, _byte_tokens(byte_vocabulary)), (b_lists, piece_bytes)):
        ids = ids.filter(fits)
        flat = pc.list_flatten(ids)
        # Both sides spell the same texts, so one running sum over all of them tells text and place at once.
        end = pc.cumulative_sum(pc.binary_length(tokens).take(flat).cast(pa.int64()))
        sides.append((flat, rows[pc.list_parent_indices(ids).to_numpy()], end))
    (a, row_a, end_a), (b, row_b, end_b) = sides
    common = pa.table({"end": end_a}).join(pa.table({"end": end_b}), "end", join_type="inner", use_threads=False)
    ends = np.sort(common.column("end").to_numpy())
    group_a, group_b = (np.searchsorted(ends, end.to_numpy()) for end in (end_a, end_b))
    row_of = np.zeros(len(ends), np.int64)
    row_of[group_a] = row_a

    # An id that a group repeats is joined once.
    in_group = [pa.table({"group": group, name: ids}).group_by(["group", name], use_threads=False)
                .aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"])
                for group, name, ids in ((group_a, "a", a), (group_b, "b", b))]
    joined = in_group[0].join(in_group[1], "group", join_type="inner", use_threads=False)
    times = pc.multiply(joined["n_a"], joined["n_b"])
    pair = pc.bit_wise_or(pc.shift_left(joined["a"].cast(pa.int64()), 32), joined["b"].cast(pa.int64()))
    links = pa.table({"row": row_of[joined["group"].to_numpy()], "pair": pair, "times": times}) \
        .group_by(["row", "pair"], use_threads=False).aggregate([("times", "sum")]) \
        .rename_columns(["row", "pair", "times"]).sort_by("row")

    count = len(texts)
    texts_of = [pc.binary_join(_lists(group, ids.cast(pa.string()), len(ends)), ",")
                for group, ids in ((group_a, a), (group_b, b))]
    groups = pc.binary_join(_lists(row_of, pc.binary_join_element_wise(*texts_of, "|"), count), ";")
    sums = [_per_row(row_a, 1, count), _per_row(row_b, 1, count), _per_row(row_of, 1, count),
            _per_row(links["row"].to_numpy(), links["times"].to_numpy(), count)]
    return [*map(pa.array, sums), groups], links


def align_tokens(docs: DataFrame, byte_vocabulary: bytes, piece_vocabulary: bytes) -> DataFrame:
    """Documents with both tokenizers' tokens in groups, in place of their `text`.

    Tokens A are those of the byte-level vocabulary for the text with a space before it, tokens B those of
    the piece model.  Adds the numbers of tokens, groups and links (`n_a`, `n_b`,
    `n_groups`, `n_links`) and the `groups`, as ids: "a1,a2|b1;a3|b2,b3".  A text that is null or
    empty, or that either tokenizer changes, has no tokens.  Repeated rows are
    documents of their own.  The other columns added serve `count_links`.
    """
    docs = without(docs, _ALIGNED.fieldNames())
    sent = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_vocabulary))
    kept = [f for f in docs.schema.fields if f.name != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", BLOCK_BYTES):
                columns, links = align_texts(part.column("text"), *sent.value)
                known = links["pair"].combine_chunks().dictionary_encode()
                documents = np.bincount(known.indices.to_numpy(), minlength=len(known.dictionary))
                row, count = links["row"].to_numpy(), part.num_rows
                once = [pa.array([values.tolist(), *[None] * (count - 1)], pa.list_(pa.int64()))
                        for values in (known.dictionary.to_numpy(), documents)]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in kept), *columns, pa.array(np.full(count, block)),
                     _lists(row, known.indices, count), _lists(row, links["times"].combine_chunks(), count), *once],
                    names=[*(f.name for f in kept), *_ALIGNED.fieldNames()])
                block += 1

    return map_batches(docs, run, T.StructType([*kept, *_ALIGNED.fields]))


def linked_ids(aligned: DataFrame) -> DataFrame:
    """How many documents of the corpus link each two ids `a` and `b`, and whether that is the most for `a`."""
    both = aligned.select(F.explode(F.arrays_zip("linked_ids", "linked_docs")).alias("of"))
    counted = both.groupBy(F.col("of.linked_ids").alias("pair")).agg(F.sum("of.linked_docs").alias("docs"))
    a = F.shiftright("pair", 32)
    # At most one row for each id of the other vocabulary.
    most = F.max("docs").over(Window.partitionBy(a))
    return counted.select("pair", a.cast("int").alias("a"), F.col("pair").bitwiseAND(0xFFFFFFFF).cast("int").alias("b"),
                          "docs", (F.col("docs") == most).alias("best"))


def count_links(aligned: DataFrame) -> DataFrame:
    """Aligned documents with how common their links are in the corpus.

    Adds `n_best`, the links to the id B that most documents link with their id A,
    ties included, and `count_sum`, the number of documents for each link, added up.
    """
    spark = aligned.sparkSession
    path = new_run_root(spark, "aligned-documents")
    without(aligned, ["n_best", "count_sum"]).write.parquet(path)
    aligned = spark.read.parquet(path)
    own = aligned.where("linked_ids is not null").select(F.col("block").alias("of"), F.posexplode("linked_ids").alias("place", "pair"))
    totals = own.join(linked_ids(aligned), "pair").select("of", "place", "docs", "best")
    kept = [f for f in aligned.schema.fields if f.name not in _INTERNAL]

    def run(docs: pa.Table, found: pa.Table) -> pa.Table:
        found = found.sort_by("place")
        links = docs["links"].combine_chunks()
        at, times = links.flatten().to_numpy(), docs["times"].combine_chunks().flatten().to_numpy()
        rows = pc.list_parent_indices(links).to_numpy()
        columns = [docs[f.name] for f in kept]
        for values in (found["best"].to_numpy().astype(np.int64), found["docs"].to_numpy()):
            columns.append(pa.chunked_array([pa.array(_per_row(rows, values[at] * times, len(links)))]))
        return pa.table(columns, names=[*(f.name for f in kept), "n_best", "count_sum"])

    return aligned.groupBy("block").cogroup(totals.groupBy("of")).applyInArrow(
        run, T.StructType([*kept, T.StructField("n_best", _LONG), T.StructField("count_sum", _LONG)]))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    aligned = align_tokens(docs, vocabulary_file(BYTE_VOCABULARY), vocabulary_file(PIECE_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return count_links(aligned.withColumn("groups_sha256", digest).drop("groups")) \
        .select("doc_id", *_COUNTS, "n_best", "count_sum", "groups_sha256")
