"""Packing of tokenised documents into training sequences by the sum-of-squares rule.

Each task reads its share of the documents once, tokenises them and places them as they come. The
state is a level array: how many open windows are filled up to each level. A document goes to the
level that keeps the sum of the squared counts least, so no fill level piles up and complements
keep turning up for later documents. No shuffle is needed, and a lost task is simply run again.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.llm.words import slices

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the vocabulary's texts are cut before merging: contractions, letters, digits, signs, white space.
_PIECES = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_DOCUMENT = 1
# Texts tokenised together: the more, the fewer words come again in another slice.
SLICE_BYTES = 8_000_000

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "tokens binary")


class TokenBytes:
    """Texts to their token ids as little-endian 32-bit integers, tokenising each distinct word once.

    The vocabulary never joins characters across a white-space run, so a text can be cut before any
    single space and the pieces' ids concatenated. Only a space between two other white-space
    characters is different; such texts are tokenised whole.
    """

    _inner_space = re.compile(r"\s \s")

    def __init__(self, path: str):
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding("vocabulary", pat_str=_PIECES, mergeable_ranks=ranks,
                                         special_tokens={}).encode_ordinary

        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = [len(token) for token in ranks]

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self._encode(text), "<u4")

    def _word_ids(self, words: np.ndarray) -> tuple[pa.LargeListArray, np.ndarray]:
        """Lists of the ids of distinct words with a space before each, and each word's place there.

        The words are tokenised as one text, which is cut at their ends by the tokens' sizes. Words
        that begin with white space could join the word before them, so they are tokenised alone.
        """
        alone = np.array([not word[:1].strip() for word in words], bool)
        order = np.argsort(alone, kind="stable")
        joined = [" " + word for word in words[~alone]]
        ids = self._ids("".join(joined))
        ends = np.cumsum([len(word.encode()) for word in joined], dtype=np.int64)
        cuts = np.searchsorted(np.cumsum(self._sizes[ids]), ends) + 1
        others = [self._ids(" " + word) for word in words[alone]]
        sizes = np.concatenate((np.diff(cuts, prepend=0), [len(x) for x in others])).astype(np.int64)
        place = np.empty(len(words), np.int64)
        place[order] = np.arange(len(words))
        return pa.LargeListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))),
                                             np.concatenate((ids, *others))), place

    def encode(self, text: str) -> bytes:
        return self.encode_all(pa.array([text], pa.string()))[0]

    def encode_all(self, column: pa.Array) -> list[bytes]:
        """The ids of every text of a column; a null text has none.

        Arrow finds the column's distinct words and puts their ids in the words' places, so a word
        is tokenised once however often it comes.
        """
        column = column.fill_null("")
        texts = column.to_pylist()
        whole = [self._inner_space.search(text) is not None for text in texts]
        words = pc.split_pattern(pc.if_else(pa.array(whole, pa.bool_()), "", column), " ")
        counts = pc.list_value_length(words).to_numpy().astype(np.int64)
        first = np.cumsum(counts) - counts
        words = words.flatten()
        # The first word of a text has no space before it.
        later = np.ones(len(words), bool)
        later[first] = False
        coded = words.filter(pa.array(later)).dictionary_encode()
        lists, place = self._word_ids(coded.dictionary.to_numpy(False))
        lists = lists.take(pa.array(place[coded.indices.to_numpy()]))
        ids, ends = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        ends = ends[np.cumsum(counts - 1)]
        return [self._ids(text).tobytes() if odd else self._ids(start).tobytes() + ids[at:end].tobytes()
                for text, odd, start, at, end
                in zip(texts, whole, words.take(pa.array(first)).to_pylist(), [0, *ends], ends)]


class Packer:
    """Windows of ``size`` tokens, filled online by the sum-of-squares rule.

    A piece is (document row, start, token bytes). ``closed`` collects finished sequences.
    """

    def __init__(self, size: int):
        self.size = size
        self.open: list[list[list]] = [[] for _ in range(size)]
        self.level = np.zeros(size + 1, np.int64)
        self.closed: list[list] = []

    def add(self, document, tokens: bytes) -> None:
        """Cut full windows off a long document and place the rest."""
        n, full = len(tokens) // 4, len(tokens) // 4 // self.size * self.size
        for start in range(0, full, self.size):
            self.closed.append([(document, start, tokens[4 * start:4 * (start + self.size)])])
        if n > full:
            self._place((document, full, tokens[4 * full:]), n - full)

    def _place(self, piece: tuple, n: int) -> None:
        # Moving a window from level h to h + n changes the sum of squares by
        # 2 * (level[h + n] - level[h]) + 2; a new window or a full one changes one count only.
        before = self.level[:self.size - n + 1]
        change = 2 * (self.level[n:] - before) + 2
        change[0] = 2 * self.level[n] + 1
        change[-1] = 1 - 2 * before[-1] if len(change) > 1 else 0
        change[1:][before[1:] == 0] = np.iinfo(np.int64).max
        best = len(change) - 1 - int(np.argmin(change[::-1]))
        window = self.open[best].pop() if best else []
        if best:
            self.level[best] -= 1
        window.append(piece)
        if best + n == self.size:
            self.closed.append(window)
        else:
            self.open[best + n].append(window)
            self.level[best + n] += 1

    def finish(self) -> None:
        """Join what the open windows hold and cut it into full windows.

        The last tokens, fewer than a window, become sequences whose lengths are powers of two.
        """
        pieces = [p for windows in reversed(self.open) for w in windows for p in w]
        left = sum(len(p[2]) for p in pieces) // 4
        self.open, self.level[:] = [[] for _ in range(self.size)], 0
        sequence, room = [], 0
        for document, start, tokens in pieces:
            while tokens:
                if not room:
                    room = self.size if left >= self.size else 1 << (left.bit_length() - 1)
                    sequence = []
                    self.closed.append(sequence)
                part = tokens[:4 * room]
                n = len(part) // 4
                sequence.append((document, start, part))
                tokens, start, room, left = tokens[4 * n:], start + n, room - n, left - n


def pack_documents(docs: DataFrame, vocabulary: str, size: int = 2048) -> DataFrame:
    """Pack all documents into sequences of at most ``size`` tokens (a power of two).

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A document is the ids of its
    whole text by the rank file ``vocabulary`` of a byte-level tokenizer and one end id, so a null or empty text is the
    end id alone. Rows with a null or repeated ``doc_id`` are packed like any other. Returns a row
    per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``doc_tokens``,
    ``sequence_id``, ``offset`` in the sequence and the piece's ``tokens`` (little-endian 32-bit
    ids). Every sequence is full or has a power of two tokens, so none needs padding.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = TokenBytes(vocabulary), Packer(size)
        base = TaskContext.get().partitionId() << 40
        count = 0

        def rows() -> Iterator[pa.RecordBatch]:
            nonlocal count
            for at in range(0, len(packer.closed), 512):
                out = []
                for sequence in packer.closed[at:at + 512]:
                    offset = 0
                    for (doc_id, total), start, tokens in sequence:
                        n = len(tokens) // 4
                        out.append((doc_id, start, n, total, base + count, offset, tokens))
                        offset += n
                    count += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, kind) for c, kind in zip(zip(*out), [pa.int64()] * 6 + [pa.binary()])],
                    names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset",
                           "tokens"])
            packer.closed = []

        end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in batches:
            ids = batch.column(0).to_pylist()
            for first, last in slices(batch.column(1), SLICE_BYTES):
                texts = batch.column(1).slice(first, last - first)
                for doc_id, tokens in zip(ids[first:last], encoder.encode_all(texts)):
                    tokens += end
                    packer.add((doc_id, len(tokens) // 4), tokens)
                    if len(packer.closed) >= 1024:
                        yield from rows()
        packer.finish()
        yield from rows()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, PIECES)


def packed_documents_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Packed pieces of ``documents`` with a checksum of their ids.

    The tokenizer file is read from the folder that the environment variable TOKENIZER_DIR names.
    """
    pieces = pack_documents(spark.read.parquet(f"{tables_root}/documents.parquet"),
                            os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
