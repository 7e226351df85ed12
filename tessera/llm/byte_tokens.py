"""Encode whole texts with a byte-level BPE rank file, and decode the ids to the bytes they stand for."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column
from pyspark.sql import functions as F

# How the vocabulary's texts are split before their bytes are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of the split pattern goes on from a character to white space, nor
# from a letter or digit to punctuation. For the latter, only characters that
# every version of Unicode classes alike are listed.
_SAFE_BOUNDARY = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})"
    r"|(?<=[0-9A-Za-zぁ-ゖ一-龥가-힣])(?=[!-/:-@\[-`{-~、。，])"
)
PIECE_CHARACTERS = 1 << 16


def default_ranks() -> str:
    """The byte-level rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def read_ranks(path: str) -> bytes:
    """The rank file's content, which tasks get with their code; its size doesn't depend on the data."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def byte_encoding(ranks: bytes) -> tiktoken.Encoding:
    """The process-wide encoding of a rank file, without special tokens."""
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def safe_pieces(text: str, characters: int = PIECE_CHARACTERS) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``characters``; the pieces' ids in turn are those of the text."""
    start = 0
    while len(text) - start > characters:
        found = _SAFE_BOUNDARY.search(text, start + characters)
        if not found:
            break
        yield text[start : found.start()]
        start = found.start()
    yield text[start:]


def encode_text(encoding: tiktoken.Encoding, text: str) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers."""
    return b"".join(encoding.encode_to_numpy(piece, disallowed_special=()).astype("<u4").tobytes() for piece in safe_pieces(text))


def token_ids(text: Column, ranks_path: str) -> Column:
    """The ids of every whole text, as bytes that hold little-endian unsigned 32-bit integers.

    A null or empty text has no ids and gives empty bytes. Texts of any length
    are encoded whole, piece by piece. Bytes that are no valid UTF-8 count as
    U+FFFD. The other columns of the table aren't touched.
    """
    ranks = read_ranks(ranks_path)

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = byte_encoding(ranks)
        for batch in batches:
            yield pa.array((encode_text(encoding, t.as_py().decode("utf-8", "replace")) if t.is_valid else b"" for t in batch), pa.binary())

    return encode(text.cast("binary"))


def decoded_bytes(ids: Column, ranks_path: str) -> Column:
    """The raw bytes that ids from :func:`token_ids` stand for; null ids give null.

    Ids may be cut anywhere, also inside a character, since bytes are not
    turned into text here. An id that the rank file lacks is an error.
    """
    ranks = read_ranks(ranks_path)

    @F.arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = byte_encoding(ranks)
        for batch in batches:
            yield pa.array((encoding.decode_bytes(np.frombuffer(i.as_py(), "<u4").tolist()) if i.is_valid else None for i in batch), pa.binary())

    return decode(ids)
