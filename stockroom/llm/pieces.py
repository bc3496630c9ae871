"""Encoding of texts into the pieces of a SentencePiece vocabulary, and back."""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import in_chunks, read

SPACE = "▁"


@cache
def piece_texts(model_file: str) -> list[bytes]:
    """The UTF-8 bytes that each piece id stands for; all that decoding needs."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)

    def text(i: int) -> bytes:
        if model.is_byte(i):
            return bytes([int(model.id_to_piece(i)[3:-1], 16)])
        silent = model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        return b"" if silent else model.id_to_piece(i).replace(SPACE, " ").encode("utf-8")

    return [text(i) for i in range(model.get_piece_size())]


def decode_ids(ids: np.ndarray | None, texts: list[bytes]) -> str:
    """The text of the ids, without the space put before its first word."""
    return "" if ids is None else b"".join(map(texts.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


class PieceCoder:
    """Finds the segmentation with the highest total score by one pass over the text.

    An Aho-Corasick automaton over all pieces reports, at every position, each piece that ends there: its longest
    match and, along the output links, the shorter ones. Each relaxes the best score of a segmentation that ends at
    that position. Characters that no piece covers are spelled in bytes, at a lower score than any piece.

    Vocabularies with log probabilities are used as they are. Those that only rank pieces by merge order get
    probabilities that fall with the rank, by Zipf's law.
    """

    def __init__(self, model_file: str, limit: int = 150_000):
        from ahocorasick import Automaton
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        scores = {i: model.get_score(i) for i in plain}
        if all(score == int(score) for score in scores.values()):
            total = math.log(sum(1 / (2 - score) for score in scores.values()))
            scores = {i: -math.log(2 - score) - total for i, score in scores.items()}
        self.unknown = model.unk_id()
        self.bytes = {model.id_to_piece(i): i for i in ids if model.is_byte(i)}
        spelled = min(scores.values(), default=0.0) * 2 - 1
        pieces = {model.id_to_piece(i): i for i in plain}
        characters = set(chain.from_iterable(pieces))
        self.automaton = Automaton()
        for character in characters - set(pieces):
            self.automaton.add_word(character, (-1, 1, spelled))
        for piece, i in pieces.items():
            self.automaton.add_word(piece, (i, len(piece), scores[i]))
        self.automaton.make_automaton()
        # No piece reaches over a character that none holds, so such characters cut a text into parts of their own.
        self.strange = re.compile(f"([^{re.escape(''.join(sorted(characters)))}])")
        # Unless a piece goes on past a word's end, the best segmentation of a text is that of its words in turn.
        spans_words = any(re.search(f"[^{SPACE}]{SPACE}", model.id_to_piece(i)) for i in plain)
        self.parts = re.compile("(?s).+" if spans_words else " +[^ ]*")
        self.known: dict[str, bytes] = {}
        self.limit = limit

    def _spell(self, character: str) -> list[int]:
        if not self.bytes:
            return [self.unknown]
        return [self.bytes[f"<0x{byte:02X}>"] for byte in character.encode("utf-8", "replace")]

    def _best(self, text: str) -> list[int]:
        """The best segmentation of a text whose every character has a piece."""
        best, step = [0.0] + [-math.inf] * len(text), [(-1, 1)] * (len(text) + 1)
        for end, match in self.automaton.iter(text):
            score = best[end + 1 - match[1]] + match[2]
            if score > best[end + 1]:
                best[end + 1], step[end + 1] = score, match
        ids: list[int] = []
        at = len(text)
        while at:
            piece, length = step[at][:2]
            ids += [piece] if piece >= 0 else reversed(self._spell(text[at - 1]))
            at -= length
        return ids[::-1]

    def segment(self, text: str) -> list[int]:
        """The ids of the best segmentation of a text."""
        ids: list[int] = []
        # The mark for a space, where a text holds it, is spelled, or it would come back as a space.
        marked = text.replace(SPACE, "\0").replace(" ", SPACE) if SPACE in text else text.replace(" ", SPACE)
        for at, part in enumerate(self.strange.split(marked)):
            if part:
                ids += self._spell(SPACE if part == "\0" and SPACE in text else part) if at % 2 else self._best(part)
        return ids

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of whole texts, with a space put before the first word; a null or empty text has none."""
        split = [self.parts.findall(f" {text}") if text else [] for text in texts]
        if len(self.known) > self.limit:
            for part in list(islice(self.known, self.limit // 2, None)):
                del self.known[part]
        for part in set(chain.from_iterable(split)):
            if part not in self.known:
                self.known[part] = array("i", self.segment(part)).tobytes()
        return [np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32) for parts in split]


@cache
def coder(model_file: str) -> PieceCoder:
    """One coder per worker process, which serves all of its tasks."""
    return PieceCoder(model_file)


def encode_pieces(text: Column, model_file: str) -> Column:
    """Piece ids of each text; null and empty texts have none."""

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([ids for chunk in in_chunks(batch) for ids in coder(model_file).encode(chunk)], dtype=object)

    return F.pandas_udf(encode, "array<int>")(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of each list of piece ids; exactly what was encoded if the vocabulary has byte pieces."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([decode_ids(row, piece_texts(model_file)) for row in batch], dtype=object)

    return F.pandas_udf(decode, "string")(ids)


def encode_documents(docs: DataFrame, model_file: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's id, its ``piece_ids`` and whether they decode to exactly its text (``exact``).

    Results leave the worker in small groups, so it never holds the ids of a whole batch. Null and empty texts have no
    pieces; repeated rows and null ids are kept, and other columns are not returned.
    """

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts = piece_texts(model_file)
        for batch in batches:
            at = 0
            for chunk in in_chunks(batch["text"]):
                ids = coder(model_file).encode(chunk)
                exact = [decode_ids(row, texts) == (text or "") for row, text in zip(ids, chunk)]
                own = batch["id"].iloc[at : at + len(chunk)].reset_index(drop=True)
                yield pd.DataFrame({"id": own, "piece_ids": pd.Series(ids, dtype=object), "exact": exact})
                at += len(chunk)

    id_type = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    coded = rows.mapInPandas(encode, f"id {id_type}, piece_ids array<int>, exact boolean")
    return coded.withColumnRenamed("id", doc_id)


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether they decode to exactly its text."""
    model_file = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(read(spark, tables_dir, "documents"), model_file)
    return encoded.select("doc_id", "piece_ids", F.size("piece_ids").alias("n_pieces"), "exact")
