"""Encode texts as ids of a public SentencePiece vocabulary, and decode them exactly."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from commerce_spark.llm.pieces import SPACE, Pieces, Remembered, by_length, default_model

#: Spaces go with the word they precede; no piece crosses a line end.
WORDS = re.compile(r" *[^ \n]+|\n| +")
#: Stands for a space mark that the text itself holds, so that it becomes bytes and decodes as such.
_LITERAL_MARK = 0x110001
#: Texts encoded at once.
_ROWS = 512


def _encoder(pieces: Pieces) -> Remembered:
    def encode(words: list[str]) -> list[bytes]:  # small, and quickly joined
        ids: list = [None] * len(words)
        for places, block in by_length(words):
            codes = pieces.codes(block)
            codes = np.where(codes == SPACE, _LITERAL_MARK, np.where(codes == 32, SPACE, codes)).astype(np.uint32)
            for at, word, found in zip(places, block, pieces.best(codes)):
                if (found < 0).any():
                    found = _with_bytes(pieces, word, found)
                ids[at] = found.astype(np.int32).tobytes()
        return ids

    return Remembered(encode, limit=200_000)


def _with_bytes(pieces: Pieces, word: str, found: np.ndarray) -> np.ndarray:
    ids, at = [], 0
    for i in found.tolist():
        if i < 0:
            ids.extend(pieces.byte_ids[b] for b in word[at].encode())
            at += 1
        else:
            ids.append(i)
            at += len(pieces.texts[i])
    return np.array(ids)


def _encode(encoder: Remembered, texts: list[str | None]) -> list[np.ndarray]:
    found = encoder.look_up([WORDS.findall(" " + t) if t else [] for t in texts])
    return [np.frombuffer(b"".join([encoder.values[w] for w in words]), np.int32) for words in found]


def _lists(ids: list[np.ndarray], texts: list[str | None]) -> pa.Array:
    """Ids as an Arrow list column, null where the text is."""
    ends = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, mask=np.array([t is None for t in texts] + [False])), np.concatenate(ids))


def _piece_bytes(pieces: Pieces) -> list[bytes]:
    """What each id decodes to."""
    values = [t.replace(chr(SPACE), " ").encode() for t in pieces.texts]
    for value, i in enumerate(pieces.byte_ids):
        values[i] = bytes([value])
    return values


def _decode(values: list[bytes], ids: np.ndarray) -> str:
    return b"".join([values[i] for i in ids.tolist()]).decode(errors="replace")[1:]


def encode_texts(docs: DataFrame, model_file: str | None = None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns named in ``keep`` and ids, the most probable segmentation of the whole text.

    As in SentencePiece, a space is put before the text. Null texts have null ids and empty texts
    none. Characters outside the vocabulary become the ids of their UTF-8 bytes.
    """
    pieces = Pieces(model_file or default_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(pieces)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                texts = part.column("encoded_text").to_pylist()
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], _lists(_encode(encoder, texts), texts)], [*part.schema.names[:-1], "ids"])

    rows = docs.select(*[F.col(c) for c in keep], F.col("text").cast("string").alias("encoded_text"))
    schema = rows.drop("encoded_text").schema.add("ids", ArrayType(IntegerType()))
    return rows.mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, model_file: str | None = None) -> DataFrame:
    """``tokens`` with its ids turned back into text, in place of the column ids. Null stays null."""
    values = _piece_bytes(Pieces(model_file or default_model()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("ids")
            columns = [*batch.columns]
            columns[at] = pa.array([_decode(values, x.values.to_numpy()) if x.is_valid else None for x in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:at], "text", *batch.schema.names[at + 1:]])

    schema = ", ".join(f"`{'text' if f.name == 'ids' else f.name}` {'string' if f.name == 'ids' else f.dataType.simpleString()}"
                       for f in tokens.schema)
    return tokens.mapInArrow(run, schema)


def encode_checked(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, ids, n_tokens, and exact, whether the ids decode to the very same text.

    Null texts have null ids and empty ones none; both have 0 tokens and are exact. Repeated rows each get
    a row, and other columns are ignored. Decoding right behind encoding spares a second set of workers."""
    pieces = Pieces(model_file or default_model())
    values = _piece_bytes(pieces)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(pieces)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                texts = part.column(1).to_pylist()
                ids = _encode(encoder, texts)
                yield pa.RecordBatch.from_arrays([
                    part.column(0), _lists(ids, texts), pa.array([len(x) for x in ids], pa.int32()),
                    pa.array([_decode(values, x) == (t or "") for x, t in zip(ids, texts)])], ["doc_id", "ids", "n_tokens", "exact"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {kind}, ids array<int>, n_tokens int, exact boolean")
