"""Byte-level BPE encoding and decoding with a sentencepiece model made from the vocabulary.

A rank file lists byte strings by merge rank. Each byte is mapped to one printable
character, so every byte string becomes a piece of text; a piece's score is its
negative rank, so sentencepiece merges the pair of lowest rank first, as byte-level
BPE does. The model is serialised directly from the vocabulary, nothing is trained.
"""

from __future__ import annotations

import base64
import functools
import os
import re
import struct
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How texts are cut into pre-tokens, each of which is encoded on its own. Runs are
#: possessive, which matches the same and saves the engine its way back.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++"""
                 r"""|\s+(?!\S)|\s+""")

#: Pre-tokens whose ids a process remembers before it starts afresh; bounds its memory.
REMEMBERED = 500_000
#: New pre-tokens encoded at a time, as sentencepiece slows down on long input.
TOGETHER = 256


def vocabulary(path: str | None = None) -> list[bytes]:
    """The byte strings of a rank file in rank order (default: 50k file in $TOKENIZER_DIR)."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    pieces = [b""] * len(ranked)
    for piece, rank in ranked:
        pieces[int(rank)] = base64.b64decode(piece)
    return pieces


def byte_characters() -> str:
    """One character per byte value: printable bytes stand for themselves, others lie above them."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    return "".join(chr(b if b in printable else 0x100 + b) for b in range(256))


def _field(number: int, value: int | float | bytes) -> bytes:
    """One protocol-buffer field: varint, 32-bit float or length-delimited bytes."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 0x7F:
            out.append(n & 0x7F | 0x80)
            n >>= 7
        return bytes(out) + bytes([n])

    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, bytes):
        return varint(number << 3 | 2) + varint(len(value)) + value
    return varint(number << 3) + varint(value)


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """Serialise a sentencepiece BPE model: piece i has id i, and one unknown piece follows."""
    characters = byte_characters()
    normal, unknown, bpe = 1, 2, 2
    out = bytearray()
    for rank, piece in enumerate(pieces):
        text = "".join(characters[b] for b in piece).encode()
        out += _field(1, _field(1, text) + _field(2, float(-rank)) + _field(3, normal))
    out += _field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown))
    out += _field(2, _field(3, bpe) + _field(4, len(pieces) + 1) + _field(40, len(pieces)))
    # Identity normalisation: no added prefix, no removed or replaced spaces.
    out += _field(3, _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0))
    return bytes(out)


@functools.cache
def text_splitter() -> Callable[[str], list[str]]:
    """A function from a text to its pre-tokens by SPLIT_PATTERN.

    Python's own engine is over twice as fast, but has no Unicode properties. Up to U+FFFF
    they are spelt out as ranges for it; texts with characters above go to the other engine.
    """
    import regex
    # No range spans the surrogates, as neither of their neighbours is a letter, number or space.
    characters = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x10000)]))
    letters, numbers, spaces = ("".join(f"\\u{ord(run[0]):04x}-\\u{ord(run[-1]):04x}" for run in regex.findall(kind, characters))
                                for kind in (r"\p{L}+", r"\p{N}+", r"\s+"))
    # Most pre-tokens are words, so these are tried first.
    low = re.compile(rf" ?[{letters}]++| ?[{numbers}]++|'(?:[stmd]|re|ve|ll)| ?[^{spaces}{letters}{numbers}]++"
                     rf"|[{spaces}]+(?![^{spaces}])|[{spaces}]+").findall
    high, any_split = re.compile("[\U00010000-\U0010ffff]").search, regex.compile(SPLIT_PATTERN).findall
    return lambda text: low(text) if text.isascii() or not high(text) else any_split(text)


@functools.lru_cache(maxsize=1)
def text_encoder(pieces: tuple[bytes, ...]) -> Callable[[str], bytes]:
    """A function from a text to its ids, packed as little-endian unsigned 32-bit integers.

    Later tasks of a process get the same function, with the pre-tokens it remembers.
    Those not met before are encoded together, set apart by a character that no piece
    holds: nothing merges across it, and it comes back as the unknown id.
    """
    import sentencepiece
    split = text_splitter()
    processor = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(pieces))
    characters = dict(enumerate(byte_characters())) | {0x2400: 0x2400}
    apart, unknown = chr(0x2400), len(pieces)
    known: dict[str, bytes] = {}

    def learn(tokens: list[str]) -> None:
        mapped = apart.join([t.encode().decode("latin-1") for t in tokens]).translate(characters)
        ids = np.array(processor.encode(mapped), "<u4")
        ends = np.flatnonzero(ids == unknown) * 4
        packed = ids.tobytes()
        known.update(zip(tokens, [packed[s:e] for s, e in zip([0, *(ends + 4).tolist()],
                                                              [*ends.tolist(), len(packed)])]))

    def encode(text: str) -> bytes:
        tokens = split(text)
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set(tokens).difference(known))
        for first in range(0, len(new), TOGETHER):
            learn(new[first:first + TOGETHER])
        return b"".join(map(known.__getitem__, tokens))

    return encode


def encode_bpe(docs: DataFrame, text: str = "text", path: str | None = None) -> DataFrame:
    """Add ``token_ids`` (binary, little-endian unsigned 32-bit ids) and ``n_tokens`` (long).

    NULL and empty texts have no tokens. Columns of these names are replaced; all
    others are kept.
    """
    pieces = tuple(vocabulary(path))

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encode = text_encoder(pieces)
        return pa.array((encode(t.as_py() or "") for t in texts), pa.binary())

    return (docs.withColumn("token_ids", ids(F.col(text)))
                .withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")))


def decode_bpe(docs: DataFrame, ids: str = "token_ids", path: str | None = None) -> DataFrame:
    """Add ``decoded`` (binary): the bytes that the packed ids in column ``ids`` stand for.

    NULL and empty ids give no bytes. An id outside the vocabulary is an error. A column
    of this name is replaced.
    """
    pieces = vocabulary(path)

    @F.arrow_udf("binary")
    def joined(packed: pa.Array) -> pa.Array:
        return pa.array((b"".join(map(pieces.__getitem__, np.frombuffer(p.as_py() or b"", "<u4").tolist()))
                         for p in packed), pa.binary())

    return docs.withColumn("decoded", joined(F.col(ids)))
