"""Encode texts with a SentencePiece model, keeping each piece's place in the original bytes.

A text is normalised first: at each position the longest entry of the model's compiled
character map is replaced, and for every normalised byte the original byte it came from
is recorded.  The pieces follow one another in the normalised text, so their widths lead
back to original byte spans.  Where no piece of a model reaches over the start of a word,
the pieces of a word do not depend on its neighbours, and each distinct word of many texts
is encoded once.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

SPACE = "▁"
#: Bytes of text whose distinct words are encoded together; a longer text is taken whole.
BYTES_AT_ONCE = 8 << 20
#: Rows returned together.
ROWS_AT_ONCE = 256


def proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a serialised protocol buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte, at = message[at], at + 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if tag & 7 == 2 else {1: 8, 5: 4}[tag & 7]
        yield tag >> 3, message[at:at + size]
        at += size


class Normalizer:
    """The text normalisation that a SentencePiece model was trained with."""

    def __init__(self, model: bytes):
        spec = dict(proto_fields(dict(proto_fields(model)).get(3, b"")))
        self.dummy_prefix, self.trim, self.escape = (bool(spec.get(k, 1)) for k in (3, 4, 5))
        char_map = spec.get(2, b"")
        size = int.from_bytes(char_map[:4], "little")
        self.units = np.frombuffer(char_map[4:4 + size], "<u4").tolist()
        self.replacements = char_map[4 + size:]

    def _longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest map entry that starts here."""
        found, unit = None, self.units[0]
        node = (unit >> 10) << ((unit & 512) >> 6)
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(self.units) or (unit := self.units[node]) & 0x800000FF != text[i]:
                break
            node ^= (unit >> 10) << ((unit & 512) >> 6)
            if unit & 256:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.replacements[start:self.replacements.index(b"\0", start)]
        return found

    def _mapped(self, text: bytes) -> tuple[bytes, np.ndarray]:
        if not self.units:
            return text, np.arange(len(text) + 1, dtype="i4")
        out, source, at = bytearray(), array("i"), 0
        while at < len(text):
            lead = text[at]
            width, new = self._longest(text, at) or ((w := 1 + (lead >= 0xC0) + (lead >= 0xE0) + (lead >= 0xF0)), text[at:at + w])
            out += new
            source.extend([at] * len(new))
            at += width
        source.append(len(text))
        return bytes(out), np.frombuffer(source, "i4")

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the original byte offset."""
        new, source = self._mapped(text.encode())
        raw = np.frombuffer(new, "u1")
        if self.trim:
            blank = raw == 32
            keep = ~(blank & np.r_[True, blank[:-1]])
            if len(raw) and blank[-1]:
                keep[np.flatnonzero(~blank)[-1] + 1 if not blank.all() else 0:] = False
            raw, source = raw[keep], np.r_[source[:-1][keep], source[-1]]
        if not len(raw):
            return "", source[-1:]
        width = np.where(raw == 32, len(SPACE.encode()), 1) if self.escape else np.ones(len(raw), int)
        mark = SPACE if self.escape else " "
        shown = raw.tobytes().decode().replace(" ", mark)
        source = np.r_[np.repeat(source[:-1], width), source[-1]]
        if self.dummy_prefix:
            shown, source = mark + shown, np.r_[np.repeat(source[:1], len(mark.encode())), source]
        return shown, source


class PieceEncoder:
    """A SentencePiece model with the original byte span of every piece."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.normalize = Normalizer(model)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.vocab_size())]
        self.widths = np.array([1 if self.library.is_byte(i) else len(p.encode()) for i, p in enumerate(pieces)])
        prefix, escape = self.normalize.dummy_prefix, self.normalize.escape
        self.by_word = prefix and escape and not any(SPACE in p.lstrip(SPACE) for p in pieces)
        self.unknown = self.library.unk_id()

    def _ids_by_word(self, shown: list[str], sizes: list[int]) -> list[np.ndarray]:
        """Ids of normalised texts of these sizes in bytes, each distinct word encoded once."""
        joined = b"".join(map(str.encode, shown))
        raw, text_ends = np.frombuffer(joined, "u1"), np.cumsum(sizes)
        first, second, third = SPACE.encode()
        begins = (raw[:-2] == first) & (raw[1:-1] == second) & (raw[2:] == third)
        begins[3:] &= ~begins[:-3]  # spaces in a row belong to one word
        begins[(text_ends - sizes)[np.array(sizes) > 0]] = True
        bounds = np.r_[np.flatnonzero(begins), len(raw)]
        words = pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), pa.py_buffer(joined)).dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False)
        found = self.library.encode([w[1:] for w in distinct], num_threads=1)  # it puts the first space back
        # The library gives nothing for an empty text, so a lone space is looked up.
        lone = [self.library.piece_to_id(SPACE)]
        ids = pa.array([i or lone for i in found], pa.list_(pa.int32())).take(words.indices)
        return np.split(ids.flatten().to_numpy(), ids.offsets.to_numpy()[np.searchsorted(bounds, text_ends[:-1])])

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Each text's ids with the first and the end byte of each piece in the original UTF-8 text."""
        shown, sources = zip(*map(self.normalize, texts))
        if self.by_word:
            found = self._ids_by_word(shown, [len(source) - 1 for source in sources])
        else:
            found = (self.library.encode(text, return_type="numpy") for text in texts)
        for text, ids, source in zip(texts, found, sources):
            widths = self.widths[ids]
            if (ids == self.unknown).any():  # an unknown piece is as wide as what it stands for
                widths = np.array([len(p.piece.encode()) for p in self.library.encode(text, return_type="proto").pieces])
            ends = np.cumsum(widths, dtype="i8")
            yield ids, source[ends - widths], source[ends]


_encoders: dict[str, PieceEncoder] = {}


def _encoder(model_path: str, model: bytes) -> PieceEncoder:
    """The worker's encoder, set up once per process."""
    if model_path not in _encoders:
        _encoders[model_path] = PieceEncoder(model)
    return _encoders[model_path]


def _lists(rows: list[np.ndarray]) -> pa.Array:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, rows)], dtype="i4"), np.concatenate(rows, dtype="i4"))


def encode_pieces(docs: DataFrame, model_path: str, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """Add ``ids``, ``starts`` and ``ends`` to every row: its tokens and their original byte spans.

    The ids are those that the sentencepiece library gives without begin or end ids.
    ``decoded`` adds a column of that name with the text that the library makes of the
    ids.  The whole text is encoded; NULL and the empty text have no ids and decode to
    an empty text.  A column of ``docs`` with one of the new names is replaced.
    """
    with open(model_path, "rb") as f:
        model = f.read()
    new = {"ids": "array<int>", "starts": "array<int>", "ends": "array<int>"} | ({"decoded": "string"} if decoded else {})
    kept = docs.select(*(docs[c] for c in docs.columns if c.lower() not in new))
    schema = StructType(kept.schema.fields + StructType.fromDDL(", ".join(f"{k} {v}" for k, v in new.items())).fields)
    place = kept.columns.index(text_col)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_path, model)
        for batch in batches:
            sizes = pc.binary_length(batch.column(place)).fill_null(0).to_numpy()
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype="i8") // BYTES_AT_ONCE)) + 1
            for start, end in pairwise([0, *cuts.tolist(), batch.num_rows]):
                rest = encoder.encode([t or "" for t in batch.column(place).slice(start, end - start).to_pylist()])
                # Tokens take more room than text, so few rows are returned at a time.
                for at in range(start, end, ROWS_AT_ONCE):
                    part = batch.slice(at, min(ROWS_AT_ONCE, end - at))
                    found = list(islice(rest, part.num_rows))
                    columns = [*part.columns, *map(_lists, map(list, zip(*found)))]
                    if decoded:
                        columns.append(pa.array([encoder.library.decode(ids) if len(ids) else "" for ids, _, _ in found], "string"))
                    yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(encode, schema)
