"""Byte-level BPE: whole texts to token ids with character offsets, and back.

The vocabulary is a rank file: one base64 token and its rank a line. Bytes are
mapped to printable characters, as byte-level BPE vocabularies do, and the
tokenizers library merges them. Each match of the split pattern is encoded by
itself, so a task encodes every distinct piece once and looks up the rest. Ids can
be decoded in the same step, which spares a second Python worker for each task.

A long text is encoded whole, like any other, and an empty table gives an empty one.
Null and empty texts have no tokens. Repeated rows are encoded alike. Ids that
the vocabulary lacks are an error. Columns other than the key are not read.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models

from ridelens.llm.tables import slices, spans_of, text_bytes

#: Pieces of text that are encoded separately: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: Distinct words that a task remembers before it starts anew.
WORDS_KEPT = 250_000


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where printable, else one from 256 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def read_ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class _Codes(dict):
    """Numbers keys in the order in which they first appear."""

    def __missing__(self, key: str | tuple[str]) -> int:
        code = self[key] = len(self)
        return code


class Decoder:
    """The bytes of each token id."""

    def __init__(self, ranks: dict[bytes, int]):
        tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = np.array([len(tokens.get(i, b"")) for i in range(max(tokens, default=-1) + 1)], np.int64)
        self._starts = np.cumsum(self.lengths) - self.lengths
        self._data = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
        """The bytes of many texts, whose ids stand in a row and number ``counts``; characters cut between tokens are whole again."""
        if len(ids) and (ids.min() < 0 or ids.max() >= len(self.lengths) or not self.lengths[ids].all()):
            raise ValueError("an id is not in the vocabulary")
        lengths = self.lengths[ids]
        data = self._data[spans_of(self._starts[ids], lengths)]
        ends = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(counts))].astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(ends), pa.py_buffer(data)])


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_lines: bytes):
        ranks = read_ranks(rank_lines)
        self.decoder = Decoder(ranks)
        characters = byte_characters()
        self._shown = dict(enumerate(characters))
        shown = {token: "".join([characters[b] for b in token]) for token in ranks}
        merges = []
        for token in sorted(ranks, key=ranks.__getitem__):
            halves = [(token[:i], token[i:]) for i in range(1, len(token))]
            known = [(ranks[a], ranks[b], a, b) for a, b in halves if a in ranks and b in ranks]
            merges += [(shown[a], shown[b]) for _, _, a, b in sorted(known)]
        self._tokenizer = Tokenizer(models.BPE(
            vocab={shown[token]: rank for token, rank in ranks.items()}, merges=merges, ignore_merges=True))
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._forget()

    def _forget(self) -> None:
        self._codes = _Codes()
        self._ids, self._loose = np.zeros(0, np.int32), np.zeros(0, bool)
        self._first, self._count = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _numbered(self, keys: list) -> np.ndarray:
        return np.fromiter(map(self._codes.__getitem__, keys), np.int64, len(keys))

    def _learn(self) -> None:
        """Encodes the words that were numbered since the last call."""
        new = [key[0] if isinstance(key, tuple) else " " + key
               for key in islice(self._codes, len(self._first), None)]
        if not new:
            return
        pieces = [p.encode().decode("latin-1").translate(self._shown) for word in new for p in self._split(word)]
        ids = np.array(self._tokenizer.encode(pieces, is_pretokenized=True).ids, np.int32)
        ends = np.searchsorted(np.cumsum(self.decoder.lengths[ids]), np.cumsum([len(word.encode()) for word in new]), "right")
        starts = np.append(0, ends[:-1])
        self._first = np.append(self._first, len(self._ids) + starts)
        self._count = np.append(self._count, ends - starts)
        self._ids = np.append(self._ids, ids)
        self._loose = np.append(self._loose, [word[-1:].isspace() or word[:1] == " " and word[1:2].isspace()
                                              for word in new])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in a row, and how many each text has.

        No piece of text reaches over a single space between two words, so
        words are looked up with the space before them. Where white space
        meets white space, the split pattern has to cut the text itself.
        """
        if len(self._codes) > WORDS_KEPT:
            self._forget()
        codes = []
        for text in texts:
            first, *words = (text or "").split(" ")
            codes.append(self._numbered([(first,), *words]))
        self._learn()
        for i, text in enumerate(texts):
            if self._loose[codes[i]].any():
                codes[i] = self._numbered([(piece,) for piece in self._split(text)])
        self._learn()
        counts = np.array([self._count[x].sum() for x in codes], np.int64)
        words = np.concatenate(codes) if codes else np.zeros(0, np.int64)
        return self._ids[spans_of(self._first[words], self._count[words])], counts

    def offsets(self, data: np.ndarray, text_starts: np.ndarray, ids: np.ndarray,
                counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last (exclusive) character of each token in its text.

        ``data`` holds the UTF-8 bytes of the texts in a row. A token that has
        part of a character spans that whole character.
        """
        characters = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int32))
        ends = np.cumsum(self.decoder.lengths[ids])
        begun = np.repeat(characters[text_starts], counts)
        starts = characters[ends - self.decoder.lengths[ids] + 1] - 1
        return starts - begun, characters[ends] - begun


@lru_cache(maxsize=1)
def codec(rank_lines: bytes) -> ByteBpe:
    """One encoder per Python worker."""
    return ByteBpe(rank_lines)


@lru_cache(maxsize=1)
def decoder(rank_lines: bytes) -> Decoder:
    return Decoder(read_ranks(rank_lines))


def lists(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values.astype(np.int32)))


def encode_texts(docs: DataFrame, rank_file: str, key: str = "doc_id", text: str = "text",
                 carried: tuple[str, ...] | list[str] = (), decoded: bool = False) -> DataFrame:
    """Per row its key, the columns ``carried`` along, token ids, and each token's first and last (exclusive) character.

    With ``decoded``, a last column has the bytes that the ids give back.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_file(rank_file))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = codec(ranks.value)
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                ids, counts = bpe.encode(part.column("text").to_pylist())
                data, text_offsets = text_bytes(part.column("text"))
                starts, ends = bpe.offsets(data, text_offsets[:-1], ids, counts)
                back = [bpe.decoder.decode(ids, counts)] if decoded else []
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[1:], *(lists(x, counts) for x in (ids, starts, ends)), *back],
                    [*part.schema.names[1:], "ids", "starts", "ends", "decoded"][:part.num_columns + 2 + len(back)])

    kept = [key, *carried]
    rows = docs.select(docs[text].cast("string").alias("text"), *[docs[c].alias(f"kept{i}") for i, c in enumerate(kept)])
    kinds = ", ".join(f"kept{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(kept))
    kinds += ", ids array<int>, starts array<int>, ends array<int>" + ", decoded binary" * decoded
    return rows.mapInArrow(encode, kinds).withColumnsRenamed({f"kept{i}": c for i, c in enumerate(kept)})


def decode_ids(tokens: DataFrame, rank_file: str, ids: str = "ids") -> DataFrame:
    """The rows with a column ``decoded``: the bytes of their ids, null ids being empty."""
    ranks = tokens.sparkSession.sparkContext.broadcast(read_file(rank_file))
    kept = [f for f in tokens.schema.fields if f.name != "decoded"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                counts = pc.fill_null(pc.list_value_length(part.column(ids)), 0).to_numpy(zero_copy_only=False)
                found = decoder(ranks.value).decode(part.column(ids).flatten().to_numpy(zero_copy_only=False), counts)
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, "decoded"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return tokens.select([f.name for f in kept]).mapInArrow(decode, f"{schema}, decoded binary")


def read_file(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()
