"""Byte-level BPE encoding and decoding of whole texts, in Arrow batches inside the tasks.

A byte-level BPE works on characters that stand for bytes: every byte of the UTF-8 text is
mapped to one printable character (`byte_characters`), merges run over those characters, and
decoding maps the characters of the tokens back to bytes.  A token may hold only part of a
character (the bytes of an accented letter can be split between two tokens), so tokens are
joined as bytes and only the whole is text.

The vocabulary comes from a rank file (one base64 token and its rank on each line).  It is
read once on the driver and broadcast; its size is that of the file and doesn't depend on
the data.

Null and empty texts have no tokens (an empty list) and decode to no bytes.  The added
column takes the name given and replaces a column of that name; all others pass through.
"""

from __future__ import annotations

import base64
import json
import os
from functools import lru_cache
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# The pattern that splits a text before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH_CHARS = 400_000
PIECES_KEPT = 500_000


def rank_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    shifted = accumulate((b not in printable for b in range(256)), initial=0)
    return [chr(b) if b in printable else chr(0x100 + n) for b, n in zip(range(256), shifted)]


def tokenizer_json(ranks: dict[bytes, int]) -> str:
    """A definition for the tokenizers library with the same merges as the ranks.

    Any two neighbouring tokens whose joined bytes are a token may merge, lowest rank first;
    so each token contributes every split of it into two tokens.
    """
    char = byte_characters()
    text = {token: "".join(char[b] for b in token) for token in ranks}
    merges = [
        [text[token[:i]], text[token[i:]]]
        for token in sorted(ranks, key=ranks.get)
        for i in range(1, len(token))
        if token[:i] in ranks and token[i:] in ranks
    ]
    return json.dumps({
        "version": "1.0", "truncation": None, "padding": None, "added_tokens": [], "normalizer": None,
        "pre_tokenizer": {"type": "Sequence", "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": SPLIT_PATTERN}, "behavior": "Isolated", "invert": False},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False}]},
        "post_processor": None,
        "decoder": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": False, "use_regex": False},
        "model": {"type": "BPE", "dropout": None, "unk_token": None, "continuing_subword_prefix": None,
                  "end_of_word_suffix": None, "fuse_unk": False, "byte_fallback": False, "ignore_merges": False,
                  "vocab": {text[token]: rank for token, rank in ranks.items()}, "merges": merges}})


@lru_cache(maxsize=2)
def _tokenizer(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs as many tasks as there are cores
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class PieceEncoder:
    """Token ids of texts by way of their pieces, each different piece merged once.

    The split pattern cuts a text into pieces that are encoded separately.  The ids of pieces
    met before are kept in one flat array; when `PIECES_KEPT` is passed it starts anew.
    """

    def __init__(self, definition: str):
        own = json.loads(definition)
        own["pre_tokenizer"] = own["pre_tokenizer"]["pretokenizers"][1]  # the pieces are split already
        self._tokenizer = _tokenizer(json.dumps(own))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._ids, self._starts = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str]) -> pa.Array:
        if len(self._index) > PIECES_KEPT:
            self._forget()
        pieces = [self._split(x) for x in texts]
        new = list({*chain.from_iterable(pieces)}.difference(self._index))
        if new:
            found = self._tokenizer.encode(new, is_pretokenized=True, add_special_tokens=False)
            counts = np.bincount(np.array(found.word_ids, np.int64), minlength=len(new))
            self._starts = np.concatenate([self._starts, self._starts[-1] + np.cumsum(counts)])
            self._ids = np.concatenate([self._ids, np.array(found.ids, np.int32)])
            self._index.update(zip(new, range(len(self._index), len(self._index) + len(new))))
        at = np.fromiter(map(self._index.__getitem__, chain.from_iterable(pieces)), np.int64)
        counts = self._starts[at + 1] - self._starts[at]
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self._ids[np.arange(ends[-1]) + np.repeat(self._starts[at] - ends[:-1], counts)]
        rows = ends[np.concatenate([[0], np.cumsum([len(x) for x in pieces])]).astype(np.int64)]
        return pa.ListArray.from_arrays(pa.array(rows, pa.int32()), pa.array(ids, pa.int32()))


@lru_cache(maxsize=2)
def _encoder(definition: str) -> PieceEncoder:
    return PieceEncoder(definition)


def _slices(lengths: list[int]):
    """Index ranges of about BATCH_CHARS characters, at least one text each."""
    start = total = 0
    for i, n in enumerate(lengths):
        if total and total + n > BATCH_CHARS:
            yield start, i
            start, total = i, 0
        total += n
    if lengths:
        yield start, len(lengths)


class ByteBPE:
    """Encodes and decodes columns by one vocabulary."""

    def __init__(self, spark: SparkSession, path: str | None = None):
        ranks = read_ranks(path or rank_file())
        self._definition = spark.sparkContext.broadcast(tokenizer_json(ranks))

    def ids(self, text: Column) -> Column:
        """The token ids of each text: `array<int>`."""
        definition = self._definition

        @F.arrow_udf("array<int>")
        def encode(texts: pa.Array) -> pa.Array:
            return _encode(definition.value, texts)

        return encode(text)

    def round_trip(self, text: Column) -> Column:
        """The token ids of each text and the bytes that they stand for: `struct<token_ids, decoded>`.

        Columns made of both `ids` and `bytes` would encode each text twice.
        """
        definition = self._definition

        @F.arrow_udf("struct<token_ids:array<int>,decoded:binary>")
        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = _encode(definition.value, texts)
            return pa.StructArray.from_arrays([ids, _decode(definition.value, ids)], ["token_ids", "decoded"])

        return encode_and_decode(text)

    def offsets(self, text: Column) -> Column:
        """For each token, the characters of the text that it touches: `array<struct<start, end>>`.

        Tokens that share a character split between them all name that character.
        """
        definition = self._definition

        @F.arrow_udf("array<struct<start:int,end:int>>")
        def locate(texts: pa.Array) -> pa.Array:
            tokenizer = _tokenizer(definition.value)
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            rows = (tokenizer.encode(x or "", add_special_tokens=False).offsets for x in texts.to_pylist())
            return pa.array([[{"start": a, "end": b} for a, b in row] for row in rows], kind)

        return locate(text)

    def bytes(self, ids: Column) -> Column:
        """The bytes that each list of token ids stands for: `binary`."""
        definition = self._definition

        @F.arrow_udf("binary")
        def decode(lists: pa.Array) -> pa.Array:
            return _decode(definition.value, lists)

        return decode(ids)


def _encode(definition: str, texts: pa.Array) -> pa.Array:
    encoder, texts = _encoder(definition), texts.fill_null("")
    parts = [encoder.encode(texts[a:b].to_pylist()) for a, b in _slices(pc.utf8_length(texts).to_pylist())]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))


def _decode(definition: str, lists: pa.Array) -> pa.Array:
    token = _token_bytes(definition)
    return pa.array([b"".join([token[i] for i in row or ()]) for row in _rows(lists)], pa.binary())


def _rows(lists: pa.Array):
    """The lists one by one, so that only one of them is Python objects at a time."""
    for i in range(len(lists)):
        yield lists[i].values.to_numpy().tolist() if lists[i].is_valid else None


@lru_cache(maxsize=2)
def _token_bytes(definition: str) -> list[bytes]:
    """Each id's bytes, by the reversed byte table."""
    byte = {c: b for b, c in enumerate(byte_characters())}
    vocab = _tokenizer(definition).get_vocab(with_added_tokens=False)
    token = [b""] * (max(vocab.values(), default=-1) + 1)
    for text, i in vocab.items():
        token[i] = bytes(byte[c] for c in text)
    return token


def encode(docs: DataFrame, bpe: ByteBPE, text: str = "text", to: str = "token_ids") -> DataFrame:
    return docs.withColumn(to, bpe.ids(F.col(text)))


def decode(encoded: DataFrame, bpe: ByteBPE, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    return encoded.withColumn(to, bpe.bytes(F.col(ids)))
