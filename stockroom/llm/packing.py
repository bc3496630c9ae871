"""Packing of tokenised documents into training sequences of several context sizes, without padding."""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, islice
from unicodedata import normalize

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm.common import ascii_words, in_chunks, read

TIERS = (512, 1024, 2048, 4096)
END_OF_DOCUMENT = 2
ID_BYTES = 4


class TokenBytes(dict):
    """Token ids of single words as little-endian unsigned 32-bit integers, kept for up to ``limit`` words.

    White space always ends a token, and so does the change from letters to closing punctuation, so a text's ids
    are those of its parts in turn. Case does not matter to this tokenizer. Words met first stay, as they are the
    frequent ones.
    """

    CLOSING = b".,;:!?#$%&*|"

    def __init__(self, tokenizer_file: str, limit: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core already
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.limit = limit

    def _stem(self, word: bytes) -> bytes:
        """The word without closing punctuation, if that follows a letter or digit: other marks would join it.

        What counts is the last character after the tokenizer's own normalisation: a capital dotted I, for one, ends in a mark.
        """
        stem = word.rstrip(self.CLOSING)
        if stem == word or stem[-1:].isalnum() or normalize("NFC", stem.decode("utf-8")).lower()[-1:].isalpha():
            return stem
        return word

    def _encode_new(self, parts: set[bytes]) -> None:
        model = self.tokenizer.model
        for part in parts:
            if part not in self:
                # The tokenizer's own last step suffices for plain words and takes half the time.
                if part.isalpha():
                    ids = [token.id for token in model.tokenize(part.decode("ascii"))]
                else:
                    ids = self.tokenizer.encode(part.decode("utf-8"), add_special_tokens=False).ids
                self[part] = array("I", ids).tobytes()

    def learn(self, words: set[bytes]) -> None:
        """Encode the lower-case ``words`` that are not known yet."""
        if len(self) > self.limit:
            for word in list(islice(self, self.limit // 2, None)):
                del self[word]
        new = [word for word in words if word not in self]
        stems = [self._stem(word) for word in new]
        closings = [word[len(stem) :] for word, stem in zip(new, stems)]
        self._encode_new({*stems, *closings})
        for word, stem, closing in zip(new, stems, closings):
            if closing:
                self[word] = self[stem] + self[closing]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [ascii_words(text) for text in texts]
        self.learn(set(chain.from_iterable(split)))
        return [b"".join(map(self.__getitem__, words)) for words in split]


@cache
def token_bytes(tokenizer_file: str) -> TokenBytes:
    """One table of known words per worker process, which serves all of its tasks."""
    return TokenBytes(tokenizer_file)


class Packer:
    """Packs a stream of documents; every window it gives out is full.

    A document is first cut into whole windows of the longest tier; the rest goes to the smallest tier that
    holds it. Once ``buffer`` documents wait, each waiting document of a tier opens a window, longest
    first, and the gap behind it is filled with the longest waiting pieces of shorter tiers that fit; the last gap is
    closed by cutting one. ``finish`` splits the few tokens left over into windows whose sizes are powers of two.
    """

    def __init__(self, tiers: tuple[int, ...] = TIERS, buffer: int = 4096):
        self.tiers = sorted(tiers)
        self.buffer = buffer
        self.waiting: list[tuple[int, int, int]] = []  # (tokens, document, start), ascending

    def add(self, document: int, tokens: int) -> Iterator[list[tuple[int, int, int]]]:
        """Windows as lists of (document, start, tokens)."""
        longest, start = self.tiers[-1], 0
        while tokens - start >= longest:
            yield [(document, start, longest)]
            start += longest
        if tokens > start:
            insort(self.waiting, (tokens - start, document, start))
        if len(self.waiting) >= self.buffer:
            yield from self.pack()

    def _take(self, room: int) -> tuple[int, int, int]:
        """The longest waiting piece of at most ``room`` tokens, or else that many tokens cut off the shortest."""
        at = bisect_right(self.waiting, (room, float("inf"), 0)) - 1
        if at >= 0:
            tokens, document, start = self.waiting.pop(at)
            return document, start, tokens
        tokens, document, start = self.waiting.pop(0)
        insort(self.waiting, (tokens - room, document, start + room))
        return document, start, room

    def pack(self) -> Iterator[list[tuple[int, int, int]]]:
        """Fill windows, from the longest tier down, for as long as the waiting tokens fill one of that tier."""
        total = sum(tokens for tokens, _, _ in self.waiting)
        while self.waiting and total >= self.tiers[0]:
            tokens = self.waiting[-1][0]
            home = next(tier for tier in self.tiers if tokens <= tier)
            size = home if home <= total else max(tier for tier in self.tiers if tier <= total)
            window, room = [], size
            while room:
                window.append(self._take(room))
                room -= window[-1][2]
            total -= size
            yield window

    def finish(self) -> Iterator[list[tuple[int, int, int]]]:
        yield from self.pack()
        total = sum(tokens for tokens, _, _ in self.waiting)
        while total:
            size = 1 << (total.bit_length() - 1)
            window, room = [], size
            while room:
                window.append(self._take(room))
                room -= window[-1][2]
            total -= size
            yield window


class Steps:
    """Deals windows to training steps so that every step of a tier has equally many tokens and like attention cost.

    ``width`` steps of one tier are filled at a time; each window goes to the open step whose documents' squared
    lengths, the cost of attention within documents, sum to the least.
    """

    def __init__(self, step_tokens: int, width: int = 4):
        self.step_tokens, self.width = step_tokens, width
        self.open: dict[int, list[list[int]]] = {}
        self.count = 0

    def place(self, size: int, window: list[tuple[int, int, int]]) -> int:
        steps = self.open.setdefault(size, [])
        if not steps:
            steps += [[0, self.count + i, 0] for i in range(self.width)]
            self.count += self.width
        step = min(steps)
        step[0] += sum(tokens * tokens for _, _, tokens in window)
        step[2] += size
        if step[2] + size > self.step_tokens:
            steps.remove(step)
        return step[1]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    tiers: tuple[int, ...] = TIERS,
    step_tokens: int = 262_144,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenise documents and pack them into full sequences of the sizes ``tiers``.

    Each task packs the documents that it reads, so nothing is shuffled and no task needs another's rows.
    A task leaves less than one shortest window, which it cuts at powers of two; so no sequence needs padding.

    Returns a row per piece: the document's id, ``start`` (ids of the document before the piece), ``length``, ``ids``
    (unsigned 32-bit little-endian token ids), ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence,
    ``sequence_tokens`` (its size) and ``step_id``, the training step. Every document ends with the id 2, so a null or
    empty text is that one id. Repeated rows are packed each on their own and null ids stay null. An empty table gives
    no pieces; other columns are not returned.
    """

    def pack(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = token_bytes(tokenizer_file)
        packer, steps = Packer(tiers), Steps(step_tokens)
        # By document: key, ids not placed yet, how many were placed before these, and how many there are in all.
        waiting: dict[int, list] = {}
        first = (TaskContext.get().partitionId() if TaskContext.get() else 0) << 33
        end = END_OF_DOCUMENT.to_bytes(ID_BYTES, "little")
        rows: list[tuple] = []
        n_docs = n_sequences = held = 0

        def write(windows: Iterable[list[tuple[int, int, int]]]) -> None:
            nonlocal n_sequences, held
            for window in windows:
                size, offset = sum(tokens for _, _, tokens in window), 0
                step = first + steps.place(size, window)
                for document, start, tokens in window:
                    key, encoded, placed, all_tokens = waiting[document]
                    piece = encoded[(start - placed) * ID_BYTES : (start - placed + tokens) * ID_BYTES]
                    rows.append((key, start, tokens, piece, all_tokens, first + n_sequences, offset, size, step))
                    if start + tokens == all_tokens:
                        del waiting[document]
                    offset += tokens
                    held += len(piece)
                n_sequences += 1

        def flush() -> pd.DataFrame:
            nonlocal held
            out = pd.DataFrame(rows, columns=columns)
            out[doc_id] = pd.Series([row[0] for row in rows], dtype=object)
            rows.clear()
            held = 0
            return out

        for batch in batches:
            at = 0
            for chunk in in_chunks(batch["text"]):
                for encoded in words.encode(chunk):
                    encoded += end
                    tokens = len(encoded) // ID_BYTES
                    key = batch["id"].iloc[at]
                    waiting[n_docs] = [None if pd.isna(key) else key, encoded, 0, tokens]
                    write(packer.add(n_docs, tokens))
                    whole = tokens - tokens % packer.tiers[-1]
                    if whole and n_docs in waiting:
                        # Only the tail of a long document waits for others.
                        waiting[n_docs][1:3] = encoded[whole * ID_BYTES :], whole
                    n_docs += 1
                    at += 1
                if held > 8_000_000:
                    yield flush()
        write(packer.finish())
        yield flush()

    id_type = docs.schema[doc_id].dataType.simpleString()
    columns = [doc_id, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "sequence_tokens", "step_id"]
    types = [id_type, "long", "long", "binary", "long", "long", "long", "int", "long"]
    schema = ", ".join(f"`{c}` {t}" for c, t in zip(columns, types))
    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).mapInPandas(pack, schema)


def sequence_pieces(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(docs, tokenizer_file).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def packed_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    return sequence_pieces(read(spark, tables_dir, "documents"))
