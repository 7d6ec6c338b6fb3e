"""SentencePiece encoding that keeps each piece's place in the source text, and decoding.

The model's compiled character map is a double-array trie of character
sequences with their replacements. Normalisation takes the longest sequence
that matches at each place and records which source byte every normalised byte
came from. Pieces follow one another in the normalised text, so their lengths
give their limits there, and the record gives their limits in the source.
"""

from __future__ import annotations

import re
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

SPACE = "▁".encode()


class CharacterMap:
    """Longest-prefix replacement by a compiled character map."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.texts = compiled[4 + size:]

    def longest(self, source: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest sequence of the map that starts at `at`."""
        if not self.units:
            return None
        found, node = None, self._below(0)
        for i in range(at, len(source)):
            node ^= source[i]
            if node >= len(self.units) or self.units[node] & 0x800000FF != source[i]:
                break
            ends_here = self.units[node] & 0x100
            node = self._below(node)
            if ends_here:
                start = self.units[node] & 0x7FFFFFFF
                found = i + 1 - at, self.texts[start:self.texts.index(b"\0", start)]
        return found

    def _below(self, node: int) -> int:
        unit = self.units[node]
        return node ^ (unit >> 10 << ((unit & 0x200) >> 6))

    @cached_property
    def unchanged(self) -> re.Pattern:
        """Runs of ASCII characters that no rule touches, as long as an ASCII character or the end follows."""
        ascii_chars = [bytes([c]) for c in range(0x21, 0x7F)]
        plain = [c for c in ascii_chars if self.longest(c, 0) is None and not any(self.longest(c + d, 0) for d in ascii_chars)]
        return re.compile(b"[" + b"".join(map(re.escape, plain)) + b"]+(?=[ -~]|$)") if plain else re.compile(b"(?!)")


class Codec:
    """A model with its normalisation rules."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        self.rules = proto.normalizer_spec
        self.suffix = proto.trainer_spec.treat_whitespace_as_suffix
        self.map = CharacterMap(self.rules.precompiled_charsmap or bytes(4))
        unknown, control, single_byte = 2, 3, 6
        self.lengths = np.array([{control: 0, single_byte: 1, unknown: 0}.get(p.type, len(p.piece.encode())) for p in proto.pieces])

    def align(self, source: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and the source byte of each of its bytes and of its end."""
        if not self.map.units and not self.rules.remove_extra_whitespaces and not self.suffix and self.rules.escape_whitespaces:
            data = np.frombuffer(source, np.uint8)
            origin = np.repeat(np.arange(len(data)), np.where(data == 0x20, len(SPACE), 1))
            prefix = SPACE if self.rules.add_dummy_prefix and source else b""
            return prefix + source.replace(b" ", SPACE), np.concatenate([np.zeros(len(prefix), np.int64), origin, [len(data)]])
        return self._align_by_rules(source)

    def _replaced(self, source: bytes):
        """(source start, source end, replacement) of each step of normalisation."""
        at = 0
        while at < len(source):
            if run := self.map.unchanged.match(source, at):
                yield from ((i, i + 1, source[i:i + 1]) for i in range(at, run.end()))
                at = run.end()
                continue
            if found := self.map.longest(source, at):
                size, text = found
            else:
                size = 1
                while at + size < len(source) and source[at + size] & 0xC0 == 0x80:
                    size += 1
                text = source[at:at + size]
            yield at, at + size, text
            at += size

    def _align_by_rules(self, source: bytes) -> tuple[bytes, np.ndarray]:
        squeeze, space = self.rules.remove_extra_whitespaces, SPACE if self.rules.escape_whitespaces else b" "
        out, origin, after_space, end = bytearray(), [], squeeze, 0
        for start, stop, text in self._replaced(source):
            for i in range(len(text)):
                blank = text[i:i + 1] == b" "
                if not (blank and after_space):
                    part = space if blank else text[i:i + 1]
                    out += part
                    origin += [start] * len(part)
                after_space = blank and squeeze
            end = stop
        while squeeze and out.endswith(space):
            end = origin[-1]
            del out[-len(space):], origin[-len(space):]
        if out and self.rules.add_dummy_prefix:
            if self.suffix:
                out, origin = out + space, origin + [end] * len(space)
            else:
                out, origin = space + out, [origin[0]] * len(space) + origin
        return bytes(out), np.array([*origin, end], np.int64)

    def encode(self, text: str, ends: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and the source byte at which each piece ends; each piece starts where the one before it ended."""
        ids = np.array(self.processor.encode(text, add_bos=ends, add_eos=ends), np.int64)
        lengths = self.lengths[ids]
        if (ids == self.processor.unk_id()).any():
            pieces = [p.encode() for p in self.processor.encode(text, out_type=str)]
            lengths[int(ends):len(ids) - int(ends)] = [len(p) for p in pieces]
        _, origin = self.align(text.encode())
        return ids, origin[np.minimum(np.cumsum(lengths), len(origin) - 1)]


@lru_cache(maxsize=2)
def _codec(model: bytes) -> Codec:
    return Codec(model)


def _packed(values: np.ndarray) -> bytes:
    return values.astype("<u4").tobytes()


def encode_texts(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every whole text, with begin and end ids.

    Returns, per row of `docs`: the id, ids and ends, both packed as
    little-endian unsigned 32-bit integers. Piece i covers the UTF-8 bytes from
    ends[i - 1] (0 for the first) to ends[i] of the source text. A null text is
    encoded as an empty one. The model file is read once, by the driver.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(Path(model_path).read_bytes())

    def run(batches):
        codec = _codec(shared.value)
        for batch in batches:
            texts = batch.column(1)
            for start in range(0, batch.num_rows, 500):
                found = [codec.encode(t.as_py() or "") for t in texts.slice(start, 500)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, 500), pa.array([_packed(i) for i, _ in found], pa.binary()),
                     pa.array([_packed(e) for _, e in found], pa.binary())], ["id", "ids", "ends"])

    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {kind}, ids binary, ends binary").withColumnRenamed("id", id_column)


def decode_ids(encoded: DataFrame, model_path: str, ids_column: str = "ids") -> DataFrame:
    """Add decoded, the text of each row's packed ids; null ids give null. An existing column of that name is replaced."""
    spark = encoded.sparkSession
    shared = spark.sparkContext.broadcast(Path(model_path).read_bytes())
    source = encoded.drop("decoded")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)

    def run(batches):
        processor = _codec(shared.value).processor
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                ids = part.column(ids_column)
                texts = [None if x.as_py() is None else processor.decode(np.frombuffer(x.as_py(), "<u4").tolist()) for x in ids]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    return source.mapInArrow(run, f"{schema}, decoded string")
