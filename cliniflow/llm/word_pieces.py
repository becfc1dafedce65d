"""Encoding texts with a merge-type sentencepiece vocabulary, and decoding them again.

Words are built up from single characters. An agenda holds the adjacent pairs that the vocabulary
can merge, best score first; merging one pair puts its new neighbours on the agenda. Each batch's new
words are also encoded by the sentencepiece library, and any difference stops the job.
"""

from __future__ import annotations

import codecs
import os
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliniflow.llm.words import text_slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
#: Words of up to this many characters are encoded together, and a task remembers about this many.
SHORT = 64
REMEMBERED_WORDS = 400_000
#: Cost of a pair that can't be merged.
NEVER = np.int64(1 << 30)

_WORDS = re.compile(" +[^ ]*")


def _processor(model: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model)


class PieceEncoder(dict):
    """Word to the ids of its pieces, for vocabularies whose pieces hold spaces at the start only.

    A word is a run of spaces and what follows up to the next space. No piece spans two words, so
    they can be encoded one by one. Characters that the vocabulary lacks become their UTF-8 bytes.
    """

    def __init__(self, model: str):
        self.library = library = _processor(model)
        names = library.id_to_piece(list(range(library.get_piece_size())))
        self.ids = {name: i for i, name in enumerate(names)
                    if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))}
        if (any(SPACE in name.lstrip(SPACE) or not set(name) <= self.ids.keys() for name in self.ids)
                or any(map(library.is_unused, range(len(names))))):
            raise ValueError(f"{model} has pieces that span words, lack a character or may not be used")
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # A merge's cost is the place of its piece in the order of scores, the best first.
        ranked = sorted(self.ids, key=lambda name: (-library.get_score(self.ids[name]), self.ids[name]))
        self.cost = {name: rank for rank, name in enumerate(ranked)}
        # The same merges as arrays: (left, right) of every way to cut a piece in two, and its cost.
        merges = sorted((self.ids[name[:k]] << 32 | self.ids[name[k:]], rank) for name, rank in self.cost.items()
                        for k in range(1, len(name)) if name[:k] in self.ids and name[k:] in self.ids)
        self.pairs, self.pair_costs = map(np.array, zip(*merges))
        self.ranked_ids = np.array([self.ids[name] for name in ranked])
        self.characters = np.full(0x110000, -1, np.int64)
        self.characters[:128] = self.bytes[:128]
        for name, i in self.ids.items():
            if len(name) == 1:
                self.characters[ord(name)] = i
        self.characters[ord(" ")] = self.ids[SPACE]

    def merged(self, word: str) -> bytes:
        """Ids of one word of any length as 32-bit integers."""
        word, cost, end = word.replace(" ", SPACE), self.cost, len(word)
        symbols = list(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        agenda = [(cost[pair], i, pair) for i in range(end - 1) if (pair := word[i:i + 2]) in cost]
        heapify(agenda)
        while agenda:
            _, i, pair = heappop(agenda)
            j = after[i]
            # One of the two may have been merged with its other neighbour since.
            if j == end or symbols[i] + symbols[j] != pair:
                continue
            symbols[i], symbols[j] = pair, ""
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (longer := pair + symbols[k]) in cost:
                    heappush(agenda, (cost[longer], i, longer))
            k = before[i]
            if k >= 0 and (longer := symbols[k] + pair) in cost:
                heappush(agenda, (cost[longer], k, longer))
        ids = array("i")
        for symbol in filter(None, symbols):
            ids.extend([self.ids[symbol]] if symbol in self.ids
                       else [self.bytes[b] for b in symbol.encode("utf-8", "surrogatepass")])
        return ids.tobytes()

    def _costs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Cost of merging each pair of symbols, or NEVER."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.pair_costs[at], NEVER)

    def merged_together(self, words: list[str]) -> list[bytes]:
        """Ids of many short words: one agenda for all, from which each step takes every word's best pair."""
        text = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        symbols = self.characters[text]
        unknown = np.zeros(len(words), bool)
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        unknown[word[symbols < 0]] = True
        agenda = np.full(len(symbols), NEVER)
        same = np.flatnonzero(word[1:] == word[:-1])
        agenda[same] = self._costs(symbols[same], symbols[same + 1])
        done = [(word[:0], symbols[:0])]
        while len(word):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(agenda << 32 | np.arange(len(agenda)), starts)
            at, cost = best & 0xFFFFFFFF, best >> 32
            going = cost < NEVER
            at, cost = at[going], cost[going]
            symbols[at] = self.ranked_ids[cost]
            # The merged pair's right half goes, and so do words without a pair left.
            stays = np.repeat(going, np.diff(starts, append=len(word)))
            done.append((word[~stays], symbols[~stays]))
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            word, symbols, agenda = word[stays], symbols[stays], agenda[stays]
            # Only the pairs on both sides of a merge are new.
            agenda[at] = NEVER
            for pair in (at, at - 1):
                pair = pair[(pair >= 0) & (pair + 1 < len(word))]
                pair = pair[word[pair] == word[pair + 1]]
                agenda[pair] = self._costs(symbols[pair], symbols[pair + 1])
        word, symbols = (np.concatenate(part) for part in zip(*done))
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words))) * 4
        ids = symbols[order].astype("<i4").tobytes()
        return [self.merged(w) if odd else ids[start:end]
                for w, odd, start, end in zip(words, unknown, [0, *ends], ends)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of whole texts as 32-bit integers; every text that isn't empty begins with a space."""
        split = [_WORDS.findall(" " + text.replace(SPACE, " ")) if text else [] for text in texts]
        new = list(set().union(*split).difference(self))
        short = [word for word in new if len(word) <= SHORT]
        long = [word for word in new if len(word) > SHORT]
        self.update(zip(short, self.merged_together(short)))
        self.update(zip(long, map(self.merged, long)))
        self.check(new)
        ids = [b"".join(map(self.__getitem__, words)) for words in split]
        for word in long:
            del self[word]
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        return ids

    def check(self, words: list[str]) -> None:
        """Compare the ids of ``words`` with those of the library."""
        # Some words in a row are a text whose first space the library adds. Spaces alone would run
        # into the next word, so they are texts of their own; the library leaves an empty text empty.
        plain = [word for word in words if word[-1] != " "]
        texts = [plain[i:i + 100] for i in range(0, len(plain), 100)]
        texts += [[word] for word in words if word[-1] == " " != word]
        for text, expected in zip(texts, self.library.encode(["".join(text)[1:] for text in texts], num_threads=1)):
            if array("i", expected).tobytes() != b"".join(map(self.__getitem__, text)):
                raise ValueError("the sentencepiece library encodes a word of this batch differently")


def with_piece_ids(docs: DataFrame, model: str, column: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of each whole ``text`` in ``column``, an array of integers.

    ``model`` is the path of a sentencepiece model that merges pairs, has byte pieces and leaves
    texts as they are. No begin or end ids are added. A null or empty text has no ids.
    """
    kept = [c for c in docs.columns if c != column]
    schema = docs.select(kept).withColumn(column, F.lit(None).cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for start, end in text_slices(texts):
                ids = encoder.encode(texts[start:end])
                ends = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int32())
                ids = pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [batch[name].slice(start, end - start) for name in kept] + [ids], names=kept + [column])

    return docs.mapInArrow(encode, schema)


class PieceDecoder:
    """Texts of piece ids."""

    def __init__(self, model: str):
        library = _processor(model)
        ids = range(library.get_piece_size())
        self.control = {i for i in ids if library.is_control(i)}
        self.texts = [None if i in self.control else " \u2047 ".encode() if library.is_unknown(i)
                      else bytes([int(name[3:5], 16)]) if library.is_byte(i) else name.replace(SPACE, " ").encode()
                      for i, name in zip(ids, library.id_to_piece(list(ids)))]
        self.words = {i for i in ids if not (library.is_unknown(i) or library.is_byte(i) or i in self.control)
                      and self.texts[i].startswith(b" ")}
        # Every byte of a broken character gives one replacement character.
        codecs.register_error("each byte", lambda e: ("\ufffd" * (e.end - e.start), e.end))

    def decode(self, ids: list[int]) -> str:
        """The text, without the space that encoding puts in front."""
        try:
            text = b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", "each byte")
        except TypeError:
            # Control ids have no text, and part the bytes on their two sides.
            runs = [list(run) for control, run in groupby(ids, self.control.__contains__) if not control]
            text = "".join([b"".join(map(self.texts.__getitem__, run)).decode("utf-8", "each byte") for run in runs])
            ids = runs[0] if runs else ()
        return text[1:] if len(ids) and ids[0] in self.words else text


def with_piece_texts(encoded: DataFrame, model: str, column: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``encoded`` with the text that the ids in ``column`` stand for in ``text``; null for null ids."""
    kept = [c for c in encoded.columns if c != text]
    schema = encoded.select(kept).withColumn(text, F.lit(None).cast("string")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = PieceDecoder(model)
        for batch in batches:
            texts = [decoder.decode(ids.values.to_numpy().tolist()) if ids.is_valid else None for ids in batch[column]]
            yield pa.RecordBatch.from_arrays([batch[c] for c in kept] + [pa.array(texts, pa.string())],
                                             names=kept + [text])

    return encoded.mapInArrow(decode, schema)


def piece_digests_job(spark: SparkSession, tables_root: str) -> DataFrame:
    """Digests of the piece ids of all ``documents`` and of the texts decoded from them.

    The model file is read from the folder that the environment variable TOKENIZER_DIR names.
    """
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    docs = spark.read.parquet(f"{tables_root}/documents.parquet").select("doc_id", "text")
    encoded = with_piece_ids(docs, model).select("doc_id", "piece_ids")
    return with_piece_texts(encoded, model).select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("piece_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
