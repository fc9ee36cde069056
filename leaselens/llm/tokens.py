"""Byte-level BPE encoding and decoding as a tree reduction over pieces of a text.

A text is halved until the pieces are short.  Each piece is encoded by itself, and two neighbours are joined
by encoding again only a window around their seam.  The window grows outwards on either side until it meets a
place where a word ends and white space begins.  No match of the split pattern spans such a place, and no match
that ends there looks further ahead, so the tokens outside the window are those of the whole text.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import os
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField

from leaselens.llm.rows import annotate

#: Split pattern of the public byte-level vocabularies.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 4096
_WORD_END = re.compile(r"\S(?=[ \n])")
#: White space as the split pattern sees it, in runs that are long enough to be cut out before the pattern is applied.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{4096,}")


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; the folder defaults to the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@functools.lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file (a base64 token and its rank per line), once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@functools.lru_cache(maxsize=4)
def _single_piece(encoding: tiktoken.Encoding) -> tiktoken.Encoding:
    """The same vocabulary with a pattern that takes a whole text as one match."""
    ranks = {token: encoding.encode_single_token(token) for token in encoding.token_byte_values()}
    return tiktoken.Encoding(f"{encoding.name}-whole", pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})


def encode_flat(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of ``text`` in one go.

    Matching the split pattern overflows the stack on very long white space.  Such a run is a single match, but for its
    last character if something follows, so it is encoded apart from the text around it.
    """
    ids: list[int] = []
    at = 0
    for run in _LONG_SPACE.finditer(text):
        stop = run.end() - (run.end() < len(text))
        ids += encoding.encode_ordinary(text[at:run.start()])
        ids += _single_piece(encoding).encode_ordinary(text[run.start():stop])
        at = stop
    return ids + encoding.encode_ordinary(text[at:])


def _last_word_end(text: str) -> int:
    """Offset after the last word that white space follows; 0 if there is none."""
    window = 64
    while True:
        start = max(0, len(text) - window)
        found = [m.end() for m in _WORD_END.finditer(text, start)]
        if found or not start:
            return found[-1] if found else 0
        window *= 4


def _first_word_end(text: str) -> int:
    """Offset after the first word that white space follows; the length if there is none."""
    found = _WORD_END.search(text)
    return found.end() if found else len(text)


def _drop_bytes(encoding: tiktoken.Encoding, ids: list[int], count: int, from_end: bool) -> list[int]:
    """``ids`` without the tokens that spell the last (or first) ``count`` bytes."""
    at = len(ids) if from_end else 0
    while count > 0:
        at -= from_end
        count -= len(encoding.decode_single_token_bytes(ids[at]))
        at += not from_end
    return ids[:at] if from_end else ids[at:]


def join(encoding: tiktoken.Encoding, left: tuple[str, list[int]], right: tuple[str, list[int]]) -> tuple[str, list[int]]:
    """The encoding of two neighbouring pieces from the encodings of each; associative, with ("", []) as neutral piece."""
    (left_text, left_ids), (right_text, right_ids) = left, right
    if not left_text or not right_text:
        return (left_text + right_text, left_ids + right_ids)
    start, stop = _last_word_end(left_text), _first_word_end(right_text)
    tail, head = left_text[start:], right_text[:stop]
    return (left_text + right_text,
            _drop_bytes(encoding, left_ids, len(tail.encode()), True)
            + encode_flat(encoding, tail + head)
            + _drop_bytes(encoding, right_ids, len(head.encode()), False))


def encode(encoding: tiktoken.Encoding, text: str, leaf_chars: int = LEAF_CHARS) -> list[int]:
    """Token ids of ``text``, without special tokens."""

    def reduce(start: int, stop: int) -> tuple[str, list[int]]:
        if stop - start <= leaf_chars:
            piece = text[start:stop]
            return piece, encode_flat(encoding, piece)
        middle = (start + stop) // 2
        return join(encoding, reduce(start, middle), reduce(middle, stop))

    return reduce(0, len(text))[1]


def decode(encoding: tiktoken.Encoding, ids: list[int], leaf_ids: int = 1 << 14) -> bytes:
    """Bytes that ``ids`` spell, concatenated up the same kind of tree."""
    if len(ids) <= leaf_ids:
        return encoding.decode_bytes(ids)
    middle = len(ids) // 2
    return decode(encoding, ids[:middle], leaf_ids) + decode(encoding, ids[middle:], leaf_ids)


def encoded_digests(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Append the token count of each text and digests of its ids and of the bytes they decode to.

    ``n_tokens`` long; ``ids_sha256`` over the ids as little-endian unsigned 32-bit integers; ``decoded_sha256``
    over the decoded bytes.  A NULL text counts as an empty one: no tokens, and the digests of no bytes.
    """

    def make():
        encoding = load_encoding(ranks)

        def compute(texts):
            out = [], [], []
            for value in texts:
                ids = encode(encoding, value or "")
                out[0].append(len(ids))
                out[1].append(hashlib.sha256(np.array(ids, dtype="<u4").tobytes()).hexdigest())
                out[2].append(hashlib.sha256(decode(encoding, ids)).hexdigest())
            return out

        return compute

    return annotate(docs, text, make, [StructField("n_tokens", LongType()), StructField("ids_sha256", StringType()),
                                       StructField("decoded_sha256", StringType())])
