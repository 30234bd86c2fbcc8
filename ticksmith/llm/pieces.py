"""SentencePiece encoding and decoding with an Aho-Corasick automaton.

One automaton over all pieces reads a text once. At every position its output
links list the pieces that end there, and each relaxes the best score of the
texts up to that position (Viterbi). Characters without a piece of their own are
spelt in byte pieces. No piece holds a space after another character or a line
break, so texts are cut there and each distinct part is encoded once per task.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby
from math import inf, log

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, functions as F

from ticksmith.llm.staging import read_table
from ticksmith.llm.textbytes import lists

PARTS = re.compile(r"\n| +[^ \n]*|[^ \n]+")
#: Encoded parts that a task remembers before it starts afresh, and the longest part worth remembering.
MEMORY, LONGEST = 300_000, 40


class Memory(dict):
    """Piece ids of the parts seen so far, as packed 32-bit integers."""

    def __init__(self, pieces: Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, part: str) -> bytes:
        ids = self.pieces.part(part).tobytes()
        if len(part) <= LONGEST:
            self[part] = ids
        return ids


class Pieces:
    """Encoder and decoder for the pieces and scores of one SentencePiece model.

    Scores of merge models are whole numbers, the places in the merge order;
    they become log probabilities by Zipf's law. Others are log probabilities.
    """

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.bytes = [b""] * source.get_piece_size()
        self.byte_ids = [source.unk_id()] * 256
        self.words: list[tuple[str, tuple[int, float, int]]] = []
        scores = [source.get_score(k) for k in range(source.get_piece_size())]
        if all(score == int(score) for score in scores):
            scores = [-log(2.0 - score) for score in scores]
        self.letters = {piece for piece in map(source.id_to_piece, range(len(scores))) if len(piece) == 1}
        self.letters = {" " if letter == "▁" else letter for letter in self.letters}
        for k in range(source.get_piece_size()):
            piece = source.id_to_piece(k)
            if source.is_byte(k):
                value = int(piece[3:-1], 16)
                self.bytes[k], self.byte_ids[value] = bytes([value]), k
            elif not (source.is_control(k) or source.is_unknown(k) or source.is_unused(k)):
                text = piece.replace("▁", " ")
                if re.search(r"[^ ] |.\n|\n.", text):
                    raise ValueError(f"piece {piece!r} crosses a boundary between parts")
                self.bytes[k] = text.encode()
                if self.letters.issuperset(text):
                    self.words.append((text, (len(text), scores[k], k)))
        if len(set(self.byte_ids)) < 256:
            raise ValueError("the model has no byte pieces, so it cannot spell every text")
        self.memory = Memory(self)

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """All pieces that encoding may use; decoding needs none."""
        automaton = ahocorasick.Automaton()
        for text, match in self.words:
            automaton.add_word(text, match)
        automaton.make_automaton()
        return automaton

    def part(self, text: str) -> array:
        """Best pieces of one part: highest sum of scores, on ties the longest last piece."""
        if self.letters.issuperset(text):
            return self._path(text)
        ids = array("i")
        for known, letters in groupby(text, self.letters.__contains__):
            letters = "".join(letters)
            ids += self._path(letters) if known else array("i", [self.byte_ids[b] for b in letters.encode()])
        return ids

    def _path(self, text: str) -> array:
        score, last = [0.0] + [-inf] * len(text), [None] * (len(text) + 1)
        for end, match in self.automaton.iter(text):
            total = score[end + 1 - match[0]] + match[1]
            if total > score[end + 1]:
                score[end + 1], last[end + 1] = total, match
        ids, end = array("i"), len(text)
        while end:
            length, _, piece = last[end]
            ids.append(piece)
            end -= length
        ids.reverse()
        return ids

    def encode(self, text: str | None) -> np.ndarray:
        """Piece ids of a text with the model's leading space; none for null and the empty text."""
        if not text:
            return np.zeros(0, np.int32)
        if len(self.memory) >= MEMORY:
            self.memory.clear()
        return np.frombuffer(b"".join(map(self.memory.__getitem__, PARTS.findall(" " + text))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of piece ids; bytes that form no character become U+FFFD."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _model(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _carried(table: DataFrame, keep: tuple[str, ...]) -> str:
    return "".join(f", `{name}` {table.schema[name].dataType.simpleString()}" for name in keep)


def encode_texts(documents: DataFrame, model_path: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, token_ids`` and the columns named in ``keep`` for every document.

    ``model_path`` names a SentencePiece model with byte pieces, read once
    where the job starts; by default the one in the folder TOKENIZER_DIR. The
    pieces are those with the highest sum of model scores. For models of the
    merge kind these are valid pieces that decode to the same text, but may
    differ from the merge order's choice. Null and empty texts give no ids.
    """
    model = _model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                ids = [pieces.encode(text) for text in rows.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), lists(ids, pa.int32()), *rows.columns[2:]], ["doc_id", "token_ids", *keep])

    return documents.select(F.col("doc_id").cast("long"), "text", *keep).mapInArrow(
        run, "doc_id long, token_ids array<int>" + _carried(documents, keep))


def decode_tokens(encoded: DataFrame, model_path: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, token_ids, n_tokens, text`` and the columns in ``keep``; exact for ids of ``encode_texts``."""
    model = _model(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model)
        for batch in batches:
            for start in range(0, len(batch), 500):
                rows = batch.slice(start, 500)
                ids = rows.column(1).fill_null([])
                offsets, values = ids.offsets.to_numpy(), ids.values.to_numpy()
                texts = [pieces.decode(values[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), ids, pa.array(np.diff(offsets), pa.int32()), pa.array(texts, pa.string()), *rows.columns[2:]],
                    ["doc_id", "token_ids", "n_tokens", "text", *keep])

    return encoded.select(F.col("doc_id").cast("long"), "token_ids", *keep).mapInArrow(
        run, "doc_id long, token_ids array<int>, n_tokens int, text string" + _carried(encoded, keep))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents as piece ids, with the text decoded from them."""
    return decode_tokens(encode_texts(read_table(spark, root, "documents")))
