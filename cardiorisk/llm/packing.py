"""Best-fit packing of documents into training sequences, planned on lengths alone.

Documents of equal length are interchangeable, so the plan places counts: from
the longest length down, each piece goes where the least room is left over.  The
plan's size depends on the capacity, not on the number of documents.  A document
then takes the slot that belongs to its rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from tokenizers import Tokenizer

from cardiorisk.llm.bpe import byte_symbols
from cardiorisk.llm.memo import Memo
from cardiorisk.llm.numbering import numbered
from cardiorisk.session import written

CAPACITY = 4096
END = 1  # id that closes each document
WIDTH = 4  # bytes of an id
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SIMPLE = 0x130  # letters below this code point are never composed, and have one lower case
SLICE = 500  # rows whose ids are held at once


class WordIds:
    """Ids of a tokenizer file that cuts at white space and ignores case, remembered by word.

    An id is a little-endian 32-bit number, so the ids of a text are those of its words, joined.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            self.file = f.read()
        self.tokenizer = None

    def __getstate__(self) -> dict:
        return {"file": self.file, "tokenizer": None}

    def _word(self, word: bytes) -> bytes:
        text = word.decode()
        if text[-1] in ".," and text[-2:-1].isalpha():  # a sign after a letter is a run of its own
            return self.words[word[:-1]] + self.words[word[-1:]]
        if text.isalpha() and ord(max(text)) < SIMPLE:  # one run of letters: no need for the normalizer
            tokens = self.tokenizer.model.tokenize("".join(map(self.symbols.__getitem__, text.lower().encode())))
            return np.array([t.id for t in tokens], "<u4").tobytes()
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if self.tokenizer is None:
            self.tokenizer = Tokenizer.from_str(self.file)
            self.tokenizer.no_truncation()
            self.tokenizer.no_padding()
            self.symbols = byte_symbols()
            self.words = Memo(self._word, limit=600_000)
        if "<|" in text:  # the names of special tokens depend on case
            return self._plain(text)
        return b"".join(map(self.words.__getitem__, text.encode("utf-8", "replace").translate(LOWER).split()))


def token_pieces(docs: DataFrame, vocabulary: str, key: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """Each document's ids and an end, cut every ``capacity`` ids: (key, piece, start, length, ids_crc32).

    Null texts count as empty: one piece that holds the end alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(WordIds(vocabulary))
    end = np.array([END], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part, rows, found = batch.slice(at, SLICE), [], []
                for row, text in enumerate(part.column(1).to_pylist()):
                    whole = memoryview(ids.encode(text or "") + end)
                    for piece, start in enumerate(range(0, len(whole), capacity * WIDTH)):
                        own = whole[start : start + capacity * WIDTH]
                        rows.append(row)
                        found.append((piece, start // WIDTH, len(own) // WIDTH, zlib.crc32(own)))
                piece, start, length, crc = np.array(found).T
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), pa.array(piece, pa.int32()), *map(pa.array, (start, length, crc))],
                    names=[key, "piece", "start", "length", "ids_crc32"],
                )

    long = [StructField(name, LongType()) for name in ("start", "length", "ids_crc32")]
    return docs.select(key, "text").mapInArrow(cut, StructType([docs.schema[key], StructField("piece", IntegerType()), *long]))


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> pd.DataFrame:
    """Slots for ``counts`` pieces of each length, by best fit from the longest down.

    A row serves the pieces of one ``length`` from rank ``first`` on: ``each`` of them
    go to every sequence from ``sequence`` on, the first one at ``offset``.
    """
    slots, opened = [], 0
    open_runs: dict[int, list[tuple[int, int]]] = {}  # by the room left: (first sequence, how many)
    rooms: list[int] = []

    def leave(room: int, run: tuple[int, int]) -> None:
        if room and run[1]:
            if room not in open_runs:
                insort(rooms, room)
                open_runs[room] = []
            open_runs[room].append(run)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(rooms, length)
            room = rooms[at] if at < len(rooms) else capacity
            each = min(room // length, left)
            if at < len(rooms):
                first, many = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[at]
            else:
                first, many = opened, left // each
                opened += many
            used = min(many, left // each)
            slots.append((length, rank, first, each, capacity - room))
            leave(room, (first + used, many - used))
            leave(room - each * length, (first, used))
            rank, left = rank + used * each, left - used * each
    return pd.DataFrame(slots, columns=["length", "first", "sequence", "each", "offset"], dtype="int64")


def pack(pieces: DataFrame, order: list[str], capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (with a ``length`` from 1 to ``capacity``) with their ``sequence_id`` and ``offset`` there.

    ``order`` decides which of equally long pieces comes first; repeated rows each
    get a slot.  An empty table stays empty.  Other columns are kept; any named like
    the new ones are replaced.  Only the counts per length reach the driver.
    """
    pieces = written(pieces.drop("sequence_id", "offset"), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = plan(counts, capacity).sort_values(["length", "first"], ignore_index=True)
    shared = pieces.sparkSession.sparkContext.broadcast(slots)

    @F.pandas_udf("sequence_id long, offset long")
    def slot(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        known = shared.value
        starts = known["length"].to_numpy() << 48 | known["first"].to_numpy()
        own = known.iloc[np.searchsorted(starts, length.to_numpy() << 48 | rank.to_numpy(), side="right") - 1]
        further, inside = np.divmod(rank.to_numpy() - own["first"].to_numpy(), own["each"].to_numpy())
        return pd.DataFrame({"sequence_id": own["sequence"].to_numpy() + further, "offset": own["offset"].to_numpy() + inside * length.to_numpy()})

    ranked = numbered(pieces, "length", order, place="__rank", size="__size")
    return ranked.withColumn("__slot", slot("length", "__rank")).select(*pieces.columns, "__slot.*")
