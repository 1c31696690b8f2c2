"""SentencePiece encoding with the source span of every piece, and decoding.

A text is normalised as the model's compiled character map says: at each
position the longest matching prefix is replaced, and the source position of
every normalised byte is recorded.  The model's pieces tile the normalised
text, so their cumulated lengths, looked up in that record, give each piece's
byte span in the original text.  Words that the texts at hand repeat are encoded
once.

The ids are those of the installed sentencepiece library, without begin or
end ids and without sampling.  A missing text counts as an empty one, which
has no ids and decodes to an empty text.  Texts are handled a few megabytes at a
time, so the memory used follows the longest text and not the size of a batch.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporium.llm.tokens import text_slices

_SPACE = "▁".encode()
_BPE = 2

#: Bytes of text encoded at once; a longer single text is encoded alone.
SLICE_BYTES = 1 << 23


class CharacterMap:
    """The longest-prefix replacement rules stored in a model's compiled character map.

    The map is a four-byte length, a double-array trie of that many bytes and
    the replacements, each closed by a zero byte.  Trie units hold, in order of
    bits: label (0-7), leaf flag (8), offset scale (9) and offset (10-30); a
    leaf's unit holds the replacement's position.
    """

    def __init__(self, compiled: bytes):
        size = struct.unpack("<I", compiled[:4])[0] if compiled else 0
        self.units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self.replacements = compiled[4 + size:]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """The length of the longest rule that matches at ``at``, and its replacement."""
        best, units = None, self.units
        node = _child_base(units[0], 0)
        for i in range(at, len(text)):
            node ^= text[i]
            if node >= len(units) or units[node] & 0x800000FF != text[i]:
                break
            leaf = bool(units[node] >> 8 & 1)
            node = _child_base(units[node], node)
            if leaf:
                value = units[node] & 0x7FFFFFFF
                best = i + 1 - at, self.replacements[value:self.replacements.index(0, value)]
        return best

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text with every rule applied, and the source position of each of its bytes."""
        if not self.units:
            return text, np.arange(len(text))
        out, source, at = bytearray(), [], 0
        while at < len(text):
            length, new = self.longest(text, at) or (_character(text[at]), None)
            new = text[at:at + length] if new is None else new
            out += new
            source += [at] * len(new)
            at += length
        return bytes(out), np.array(source, dtype=np.int64)


def _child_base(unit: int, node: int) -> int:
    return node ^ ((unit >> 10) << ((unit & 0x200) >> 6))


def _character(lead: int) -> int:
    """Bytes of the UTF-8 character that begins with ``lead``."""
    return 1 if lead < 0xC0 else 2 if lead < 0xE0 else 3 if lead < 0xF0 else 4


class SpanEncoder:
    """A loaded model with what is needed to place its pieces in the source text."""

    def __init__(self, model: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = _fields(_fields(model).get(3, [b""])[-1])
        self.map = CharacterMap(spec.get(2, [b""])[-1])
        self.dummy_prefix = bool(spec.get(3, [1])[-1])
        self.trim = bool(spec.get(4, [1])[-1])
        self.escape = bool(spec.get(5, [1])[-1])
        trainer = _fields(_fields(model).get(2, [b""])[-1])
        self.suffix = bool(trainer.get(24, [0])[-1])
        n = self.processor.vocab_size()
        self.decimals = [str(i) for i in range(n)]
        self.by_word = (trainer.get(3, [1])[-1] == _BPE and self.dummy_prefix and self.escape and not self.suffix
                        and not self.trim and not self.map.units
                        and not any("▁" in self.processor.id_to_piece(i).lstrip("▁") for i in range(n)))
        self.lengths = np.array([1 if self.processor.is_byte(i) else len(self.processor.id_to_piece(i).encode())
                                 for i in range(n)], dtype=np.int64)

    def ids(self, texts: pa.Array) -> list[np.ndarray]:
        """The library's ids of every text.

        Where no piece continues past a space, merges never cross one either:
        each distinct word is then encoded once and its ids are put in its places.
        """
        if not self.by_word:
            return [np.array(self.processor.encode(text), dtype=np.int32) for text in texts.to_pylist()]
        # The library treats spaces that don't stand between two words, and their escape, in ways of its own.
        odd = pc.match_substring_regex(texts, "^$|^ |  | $|▁")
        whole = iter([np.array(self.processor.encode(text), dtype=np.int32) for text in texts.filter(odd).to_pylist()])
        by_word = iter(self._ids_by_word(texts.filter(pc.invert(odd))))
        return [next(whole if alone else by_word) for alone in odd.to_pylist()]

    def _ids_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        if not len(texts):
            return []
        lists = pc.split_pattern(texts, " ")
        words = lists.flatten().dictionary_encode()
        found = self.processor.encode(words.dictionary.to_pylist(), num_threads=1)
        sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
        ids = np.fromiter(chain.from_iterable(found), dtype=np.int32, count=int(sizes.sum()))
        word = words.indices.to_numpy()
        ends = np.cumsum(sizes[word])
        # Each word's ids are copied from where the distinct word has them.
        ahead = (np.cumsum(sizes) - sizes)[word] - (ends - sizes[word])
        ids = ids[np.arange(ends[-1]) + np.repeat(ahead, sizes[word])]
        return np.split(ids, ends[np.cumsum(lists.value_lengths().to_numpy())[:-1] - 1])

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text and, for each of its bytes and its end, the source position."""
        out, source = self.map.apply(text)
        if self.trim:
            keep = np.frombuffer(out, dtype=np.uint8) != 32
            before = np.concatenate([[False], keep[:-1]]) if len(keep) else keep
            keep = keep | before
            while len(keep) and keep.any() and out[int(np.flatnonzero(keep)[-1])] == 32:
                keep[np.flatnonzero(keep)[-1]] = False
            out, source = np.frombuffer(out, dtype=np.uint8)[keep].tobytes(), source[keep]
        if not out:
            return b"", np.array([len(text)])
        end = [len(text)]
        if self.dummy_prefix:
            out, source = (out + b" ", np.append(source, end)) if self.suffix else (b" " + out, np.append(source[:1], source))
        if not self.escape:
            return out, np.append(source, end)
        width = np.where(np.frombuffer(out, dtype=np.uint8) == 32, len(_SPACE), 1)
        return out.replace(b" ", _SPACE), np.append(np.repeat(source, width), end)

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """The byte positions where each piece of a text begins and the last one ends."""
        if not len(ids):
            return np.zeros(1, dtype=np.int64)
        normalised, source = self.normalise(text.encode())
        lengths = self.lengths[ids]
        if self.processor.unk_id() in ids:
            pieces = self.processor.encode(text, out_type=str)
            lengths = np.array([1 if self.processor.is_byte(i) else len(p.encode()) for i, p in zip(ids, pieces)])
        ends = np.cumsum(lengths)
        if ends[-1] != len(normalised):
            raise ValueError("the pieces do not tile the normalised text")
        return source[np.concatenate([[0], ends])]


def _fields(message: bytes) -> dict[int, list]:
    """The fields of a protocol-buffer message by number: integers, or bytes."""
    found, at = {}, 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 0x7F) << shift
            shift += 7
            if byte < 0x80:
                return value

    while at < len(message):
        key = varint()
        if key & 7 == 0:
            value = varint()
        else:
            size = varint() if key & 7 == 2 else 8 if key & 7 == 1 else 4
            value, at = message[at:at + size], at + size
        found.setdefault(key >> 3, []).append(value)
    return found


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    files, name = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
    with files.open_input_file(name) as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> SpanEncoder:
    return SpanEncoder(model)


def _per_text(df: DataFrame, text: str, model, fields: list[T.StructField], one) -> DataFrame:
    """``df`` with columns computed by ``one(encoder, ids, starts)`` for each text, in small Arrow batches."""
    at, width = df.columns.index(text), len(df.columns)
    schema = T.StructType([*df.schema.fields, *fields])
    kinds = [pa.large_string() if f.dataType == T.StringType() else pa.int64() if f.dataType == T.LongType()
             else pa.list_(pa.int64() if f.dataType.elementType == T.LongType() else pa.int32()) for f in fields]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for first, texts in text_slices(batch.column(at), SLICE_BYTES):
                part = batch.slice(first, len(texts))
                rows = [one(encoder, ids, encoder.starts(t.as_py(), ids)) for t, ids in zip(texts, encoder.ids(texts))]
                new = [pa.array([r[i] for r in rows], kind).cast(pa.string() if kind == pa.large_string() else kind)
                       for i, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], [f"c{i}" for i in range(width + len(new))])

    return df.mapInArrow(compute, schema)


def encode(df: DataFrame, text: str = "text", model_path: str | None = None, ids_as: str = "ids",
           starts_as: str = "starts") -> DataFrame:
    """``df`` with each text's ids and the byte positions at which its pieces begin (one more for the end)."""
    model = df.sparkSession.sparkContext.broadcast(read_model(model_path))
    fields = [T.StructField(ids_as, T.ArrayType(T.IntegerType())), T.StructField(starts_as, T.ArrayType(T.LongType()))]
    return _per_text(df, text, model, fields, lambda encoder, ids, starts: (ids, starts))


def decode(df: DataFrame, ids: str = "ids", model_path: str | None = None, text_as: str = "decoded") -> DataFrame:
    """``df`` with the text that each row's ids stand for."""
    model = df.sparkSession.sparkContext.broadcast(read_model(model_path))
    at = df.columns.index(ids)

    def restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = _encoder(model.value).processor
        for batch in batches:
            texts = [processor.decode(row.as_py() or []) for row in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [f"c{i}" for i in range(batch.num_columns + 1)])

    return df.mapInArrow(restore, T.StructType([*df.schema.fields, T.StructField(text_as, T.StringType())]))


def _summary(encoder: SpanEncoder, ids: np.ndarray, starts: np.ndarray) -> tuple[int, str, str, int]:
    ids = ids.tolist()
    return (len(ids), hashlib.sha256(",".join(map(encoder.decimals.__getitem__, ids)).encode()).hexdigest(),
            hashlib.sha256(encoder.processor.decode(ids).encode()).hexdigest(),
            int(np.count_nonzero(np.diff(starts))))


def round_trip(df: DataFrame, doc_id: str = "doc_id", text: str = "text", model_path: str | None = None) -> DataFrame:
    """Per document: tokens, digests of its ids and of the decoded text, and the pieces that cover source bytes."""
    model = df.sparkSession.sparkContext.broadcast(read_model(model_path))
    rows = df.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text"))
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType()), T.StructField("n_placed", T.LongType())]
    return _per_text(rows, "text", model, fields, _summary).drop("text")
