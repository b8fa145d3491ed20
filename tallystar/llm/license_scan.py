"""License notices in documents, found by an exact set-similarity join.

A text block matches a license template if it contains at least a threshold
share of the template's distinct words.  A block is a line or, as notices are often
wrapped, a run of a few lines that is not much longer than the template.  All template words are put
in one global order, rarest in the corpus first.  Then a block can only match if

- it has one of the template's first few words in that order (prefix filter),
- it has at least as many words as the match needs (length filter), and
- enough of its template words follow that first shared word (positional filter).

The rarest words are hardly ever in ordinary text, so few blocks are compared
in full.  The templates are few and are part of the expressions; all else is
built-in functions within one pass over each row, so nothing is shuffled.
"""

from __future__ import annotations

import math
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallystar.llm.arrow import read_table

# Notices by label, in the words that publishers commonly use.
TEMPLATES = {
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "apache-2": ["Licensed under the Apache License, Version 2.0"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0"],
    "gpl-3": ["This work is licensed under the GNU General Public License, version 3"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"],
}
# Phrases that name a license by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
THRESHOLD = 0.9
RUN_LINES = 4
RUN_WORDS = 1.5  # distinct words of several lines, for each word of the template

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _fold(text: F.Column) -> F.Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _flat(folded: F.Column) -> F.Column:
    """Words with one space between them."""
    return F.trim(F.regexp_replace(folded, _SEPARATORS, " "))


def _strings(words: list[str]) -> F.Column:
    return F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")


def template_words(notice: str) -> list[str]:
    """The distinct words of a notice."""
    flat = "".join(c if c.isdigit() or c in ascii_lowercase or ord(c) > 127 else " " for c in notice.lower())
    return sorted(set(flat.split()))


def word_order(docs: DataFrame, words: list[str]) -> list[str]:
    """The words by the number of documents that have them, rarest first; ties in alphabetical order."""
    own = F.array_intersect(F.split(_flat(_fold(F.col("text"))), " "), _strings(words))
    counts = docs.select(F.explode(own).alias("word")).groupBy("word").count().collect()
    known = {row.word: row["count"] for row in counts}
    return sorted(words, key=lambda word: (known.get(word, 0), word))


def find_notices(docs: DataFrame, templates: dict[str, list[str]] | None = None,
                 threshold: float = THRESHOLD) -> DataFrame:
    """Documents with `notices`: each block that matches a template, as (label, block, lines, containment).

    `block` is the number of the block's first line, from 0, and `lines` its length;
    blocks around a smaller match don't count.  `containment` is the share of the
    template's words that the block has, at least `threshold`.  Null and empty
    texts have no notices; so has every text if there are no templates.
    """
    notices = [(label, template_words(text)) for label, texts in (templates or TEMPLATES).items() for text in texts]
    order = word_order(docs, sorted({word for _, words in notices for word in words}))
    place = {word: number for number, word in enumerate(order)}
    found, first_words = [], set()
    for label, words in notices:
        words = sorted(words, key=place.__getitem__)
        need = max(1, math.ceil(threshold * len(words) - 1e-9))
        prefix = words[:len(words) - need + 1]
        first_words.update(prefix)
        found.append(_matches(label, words, need, prefix))
    lines = F.transform(F.split("_folded", "\n"), lambda line: F.array_distinct(F.split(_flat(line), " ")))
    runs = [_runs(length) for length in range(1, RUN_LINES + 1)]
    # In the global order, as the order of the first array is kept.
    ordered = F.transform(F.filter("_blocks", lambda b: F.arrays_overlap(b["words"], _strings(sorted(first_words)))),
                          lambda b: F.struct(b["block"].alias("block"), b["lines"].alias("lines"), F.size(b["words"]).alias("size"),
                                             F.array_intersect(_strings(order), b["words"]).alias("words")))
    empty = F.array().cast("array<struct<label:string,block:int,lines:int,containment:double>>")
    candidate = F.arrays_overlap(F.split(_flat(F.col("_folded")), " "), _strings(sorted(first_words)))
    return docs.withColumn("_folded", _fold(F.coalesce(F.col("text"), F.lit("")))) \
        .withColumn("_lines", F.when(candidate, lines)) \
        .withColumn("_blocks", F.when(F.col("_lines").isNotNull(), F.concat(*runs))) \
        .withColumn("_blocks", F.when(F.col("_blocks").isNotNull(), ordered)) \
        .withColumn("notices", F.when(F.size(F.coalesce("_blocks", F.array().cast(
            "array<struct<block:int,lines:int,size:int,words:array<string>>>"))) > 0, F.concat(*found)).otherwise(empty)) \
        .drop("_folded", "_lines", "_blocks")


def _runs(length: int) -> F.Column:
    """From each line on, a block of so many lines; fewer at the end of the text."""
    return F.transform("_lines", lambda _, at: F.struct(
        at.alias("block"), F.lit(length).alias("lines"),
        F.array_distinct(F.flatten(F.slice("_lines", at + 1, length))).alias("words")))


def _matches(label: str, words: list[str], need: int, prefix: list[str]) -> F.Column:
    """The blocks that match one template."""
    def near(block: F.Column) -> F.Column:
        places = F.filter(F.transform(_strings(prefix), lambda w: F.array_position(block["words"], w)), lambda p: p > 0)
        return (block["size"] >= need) & (F.size(block["words"]) - F.array_min(places) + 1 >= need)

    def shared(block: F.Column) -> F.Column:
        return F.size(F.array_intersect(block["words"], _strings(words)))

    def fits(block: F.Column) -> F.Column:
        return (block["lines"] == 1) | (block["size"] <= RUN_WORDS * len(words))

    matching = F.transform(
        F.filter("_blocks", lambda b: F.coalesce(near(b), F.lit(False)) & fits(b) & (shared(b) >= need)),
        lambda b: F.struct(F.lit(label).alias("label"), b["block"].alias("block"), b["lines"].alias("lines"),
                           (shared(b) / len(words)).alias("containment")))
    return F.filter(matching, lambda b: ~F.exists(matching, lambda inner: (
        (inner["lines"] < b["lines"]) & (inner["block"] >= b["block"])
        & (inner["block"] + inner["lines"] <= b["block"] + b["lines"]))))


def _places(phrase: list[str]) -> F.Column:
    """Positions in `words` at which a phrase begins."""
    def begins(at: F.Column) -> F.Column:
        return reduce(lambda a, b: a & b, (F.coalesce(F.get("words", at + offset) == word, F.lit(False))
                                           for offset, word in enumerate(phrase)))

    return F.filter(F.transform("words", lambda _, at: at), begins)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license labels, from phrases and from whole notices."""
    docs = find_notices(read_table(spark, folder, "documents").select("doc_id", "text"))
    flat = docs.select("doc_id", "notices", _flat(_fold(F.coalesce(F.col("text"), F.lit("")))).alias("flat"))
    padded = F.concat(F.lit(" "), F.col("flat"), F.lit(" "))
    has = {phrase: F.contains(padded, F.lit(f" {phrase} ")) for phrase in PHRASES}
    words = F.split("flat", " ")
    starts = [_places(phrase.split()) for phrase in PHRASES]
    none = F.array().cast("array<int>")
    marked = flat.select(
        "doc_id", "notices",
        F.when(F.col("flat") == "", 0).otherwise(F.length("flat") - F.length(F.replace("flat", F.lit(" "), F.lit("")))
                                                 + 1).cast("long").alias("n_words"),
        F.filter(F.array(*(F.when(has[p], F.lit(label)) for p, label in PHRASES.items())),
                 lambda label: label.isNotNull()).alias("base"),
        F.when(reduce(lambda a, b: a | b, has.values()), words).alias("words"))
    placed = marked.withColumn("starts", F.when(F.col("words").isNotNull(), F.concat(*starts)).otherwise(none))
    return placed.select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct("base")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.col("notices.label"))), ",").alias("labels"),
        F.when(F.size("base") > 0, F.lit(1.0))
        .otherwise(F.coalesce(F.array_max("notices.containment"), F.lit(0.0))).alias("score"))
