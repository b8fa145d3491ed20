"""Token ids of texts by the vocabulary files of public tokenizers.

A text may be cut before any space that follows a character other than white
space, as no token reaches over such a place.  So each distinct word of a batch is
encoded once, which takes a fraction of the time of encoding whole texts.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ENCODED_SPACE = "▁"


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content, by default from the folder in TOKENIZER_DIR.

    It is read where the job is planned and sent along, as executors may not have the file.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, each with the space before it, and the first word's number for each text."""
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, ends[-1])
    padded = np.concatenate((np.zeros(3, np.uint8), data))
    spaces = np.flatnonzero(data == 32)
    third, second, last = (padded[spaces + k] for k in range(3))
    # White space beyond ASCII begins with these bytes; other characters that do just aren't followed by a cut.
    wide = (second == 0xC2) | np.isin(third.astype(np.int32) << 8 | second, (0xE19A, 0xE280, 0xE281, 0xE380))
    cuts = spaces[np.where(last < 128, last > 32, ~wide)]
    begins = np.zeros(ends[-1] + 1, bool)
    begins[cuts] = begins[ends] = True
    begins[-1] = False
    starts = np.flatnonzero(begins)
    edges = pa.py_buffer(np.append(starts, ends[-1]).astype(np.int32))
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, edges, texts.buffers()[2]]), \
        np.searchsorted(starts, ends)


def encode_texts(texts: pa.Array, encode: Callable[[list[str]], Iterable[list[int]]], prefix: str = "") -> pa.ListArray:
    """The ids of each text with `prefix` before it; null counts as empty.

    `encode` returns the ids of each of some words.
    """
    texts = pc.binary_join_element_wise(pa.scalar(prefix.encode(), pa.binary()), texts.cast(pa.binary()).fill_null(b""),
                                        pa.scalar(b"", pa.binary()))
    words, first = _words(texts)
    coded = words.dictionary_encode()
    distinct = [word.decode("utf-8", "replace") for word in coded.dictionary.to_pylist()]
    ids = pa.array(encode(distinct) if distinct else [], pa.list_(pa.int32())).take(coded.indices)
    return pa.ListArray.from_arrays(ids.offsets.take(pa.array(first)), ids.values)


# The byte-level vocabulary's split of a text into parts: contractions, letters, digits, other characters, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
COMMON = "\0-\u052f"  # Latin, Greek, Cyrillic: letters that every version of Unicode knows
LONG = 500


@lru_cache(maxsize=2)
def byte_encoder(vocabulary: bytes, plain: bool = False) -> Callable[[list[str]], list[list[int]]]:
    """Encodes words by a byte-level vocabulary; `plain` takes the names of special tokens in texts as text.

    Most words go through tiktoken, which is several times as fast and merges by
    the order of ids.  Special tokens, very long words, and scripts that the two libraries
    may split differently are left to tokenizers, and so are all words if ids
    are not in the order of merges.
    """
    from tiktoken import Encoding
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark has a task on each core already
    tokenizer = Tokenizer.from_str(vocabulary.decode("utf-8"))
    tokenizer.encode_special_tokens = plain
    special = {token.content: number for number, token in tokenizer.get_added_tokens_decoder().items()}
    tokens = byte_tokens(vocabulary).to_pylist()
    merges = [tokenizer.token_to_id("".join(pair)) for pair in _merges(vocabulary)]
    ranks = {token: number for number, token in enumerate(tokens) if token is not None and number not in special.values()}
    fast = Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if merges == sorted(merges) else None
    names = [] if plain else [re.escape(name) for name in special]
    odd = re.compile("|".join([f"[^{COMMON}]", *names, f".{{{LONG}}}"]), re.DOTALL)

    def encode(words: list[str]) -> list[list[int]]:
        if fast is None:
            return [found.ids for found in tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        ids = [None if odd.search(word) else fast.encode_ordinary(word) for word in words]
        rest = [number for number, found in enumerate(ids) if found is None]
        found = tokenizer.encode_batch_fast([words[number] for number in rest], add_special_tokens=False)
        for number, own in zip(rest, found, strict=True):
            ids[number] = own.ids
        return ids

    return encode


def _merges(vocabulary: bytes) -> list[tuple[str, str]]:
    merges = json.loads(vocabulary)["model"]["merges"]
    return [tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in merges]


def byte_tokens(vocabulary: bytes) -> pa.Array:
    """The bytes of each token of a byte-level vocabulary, whose entries show each byte as a visible character."""
    from tokenizers import Tokenizer

    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    byte_of = {chr(byte): byte for byte in visible} | {chr(256 + n): byte for n, byte in enumerate(hidden)}
    entries = Tokenizer.from_str(vocabulary.decode("utf-8")).get_vocab()
    tokens: list[bytes | None] = [None] * (max(entries.values()) + 1)
    for entry, number in entries.items():
        tokens[number] = bytes(byte_of[c] for c in entry) if all(c in byte_of for c in entry) else entry.encode()
    return pa.array(tokens, pa.binary())


@lru_cache(maxsize=2)
def piece_model(model: bytes) -> tuple[Callable[[list[str]], Iterable[list[int]]], pa.Array]:
    """Encodes words by a piece model, and the bytes of each of its pieces.

    The model itself puts a space before a text, so each word comes with one and loses it.
    """
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(number) for number in range(pieces.get_piece_size())]
    if any(ENCODED_SPACE in name.lstrip(ENCODED_SPACE) for name in names):
        raise ValueError("the model has pieces that reach over a space")
    tokens = [bytes([int(name[3:5], 16)]) if pieces.is_byte(number) else name.replace(ENCODED_SPACE, " ").encode()
              for number, name in enumerate(names)]
    space = [pieces.piece_to_id(ENCODED_SPACE)]

    def encode(words: list[str]) -> list[list[int]]:
        return [ids or space for ids in pieces.encode([word[1:] for word in words], num_threads=1)]

    return encode, pa.array(tokens, pa.binary())
