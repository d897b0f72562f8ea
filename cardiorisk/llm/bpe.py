"""Byte-pair encoding and decoding in bounded memory.

``Encoder`` gives the ids of a tokenizer file of the ``tokenizers`` library
(byte-pair merges with word ends, lower case).  A text is cut at white space
and, inside, into runs of letters, single digits and runs of other characters;
merges never cross such a cut.  A run is fed through a transducer: how far a
merge can depend on what follows is computed from the merge list, so a token is
emitted as soon as it is that far behind the input, and a run of any length
needs a window of fixed size.

``Decoder`` is the reverse: a state machine fed with ids in pieces of any size.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from cardiorisk.llm.memo import Memo

#: Unicode white space.
WHITE = "\t-\r \x85\xa0  -     　"
RUNS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{WHITE}\p{{L}}\p{{N}}]+")
WORD_END = "</w>"
SLICE = 250  # rows whose tokens are held at once


def newest_letters() -> re.Pattern | None:
    """Finds letters and digits that are younger than Python's Unicode tables."""
    characters = "".join(map(chr, chain(range(0xD800), range(0xE000, 0x110000))))
    newest = {ord(c) for c in regex.findall(r"[\p{L}\p{N}]", characters) if unicodedata.category(c) == "Cn"}
    starts, ends = (sorted(newest - {c + step for c in newest}) for step in (1, -1))
    return re.compile("[" + "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(starts, ends, strict=True)) + "]") if newest else None


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    stands = dict(zip([b for b in range(256) if b not in plain], range(256, 512), strict=False))
    return [chr(stands.get(b, b)) for b in range(256)]


def sufficient_lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Symbols behind a token that can still change it.

    A merge (a, b) is only pre-empted by an earlier merge of b's right edge with
    what follows, which in turn is only pre-empted by one earlier still.  The
    bound follows the longest such chain in order of rank.
    """
    reach: dict[str, int] = {}  # by the left part of a merge: symbols that its outcome can depend on
    edges: dict[str, frozenset[str]] = {}  # a token's right edge: itself and what its last merges had on the right
    most = 1
    for a, b in merges:
        edge = edges.get(b) or frozenset((b,))
        far = len(b) + max((reach.get(x, 0) for x in edge), default=0)
        reach[a] = max(reach.get(a, 0), far)
        edges.setdefault(a + b, edge | {a + b})
        most = max(most, far)
    return most


class Encoder:
    """Text to ids.  ``vocab``: ids by token; ``merges``: pairs, first to last.

    Inside, a symbol is a number: a byte, a byte that ends a word (256 more), or
    512 plus the rank of the merge that makes it.  The least number among the
    symbols that neighbours could become is then the merge that comes first.

    ``reader``, the library's normalizer and splitter, cuts the few texts with letters younger than Python's Unicode
    tables: which of them are letters, and their lower case, differ by version.
    """

    def __init__(
        self,
        vocab: dict[str, int],
        merges: list[tuple[str, str]],
        special: dict[str, int] | None = None,
        window: int = 256,
        reader: tuple[Normalizer, PreTokenizer] | None = None,
    ):
        self.vocab, self.special = vocab, special or {}
        single = byte_symbols()
        names = [*single, *(s + WORD_END for s in single), *(a + b for a, b in merges)]
        number = {name: k for k, name in reversed(list(enumerate(names)))}
        self.none = len(names)
        self.becomes = {number[a] << 20 | number[b]: 512 + k for k, (a, b) in reversed(list(enumerate(merges)))}
        self.ids = [vocab[name] for name in names]
        self.widths = [len(name.removesuffix(WORD_END)) for name in names]
        self.window = max(window, *self.widths)  # has room for any token
        self.lookahead = sufficient_lookahead(merges)
        self.newest, self.reader = newest_letters(), reader
        self.special_parts = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.runs = Memo(self._encode_run, limit=300_000, longest=self.window)

    @classmethod
    def from_file(cls, path: str) -> Encoder:
        with open(path, encoding="utf-8") as f:
            told = json.load(f)
        model = told["model"]
        merges = [tuple(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        library = Tokenizer.from_file(path)
        special = {x["content"]: x["id"] for x in told["added_tokens"]}
        return cls(model["vocab"], merges, special, reader=(library.normalizer, library.pre_tokenizer))

    def merge(self, symbols: list[int]) -> list[int]:
        """Applies the merges to ``symbols``, earliest first, each from left to right."""
        becomes, none = self.becomes.get, self.none
        following = [becomes(a << 20 | b, none) for a, b in zip(symbols, symbols[1:], strict=False)]
        while following and (best := min(following)) < none:
            i = following.index(best)
            symbols[i] = best
            del symbols[i + 1], following[i]
            if i:
                following[i - 1] = becomes(symbols[i - 1] << 20 | best, none)
            if i < len(following):
                following[i] = becomes(best << 20 | symbols[i + 1], none)
        return symbols

    def transduce(self, symbols: Iterable[int]) -> Iterator[int]:
        """The merged symbols of one run of any length, each as soon as it can't change any more."""
        source, held, ended = iter(symbols), [], False
        while not ended or held:
            while not ended and len(held) < self.window + self.lookahead:
                symbol = next(source, None)
                ended = symbol is None
                if not ended:
                    held.append(symbol)
            stable = len(held) if ended else len(held) - self.lookahead
            done = 0
            for merged in self.merge(held[:]):
                if done + self.widths[merged] > stable:
                    break
                done += self.widths[merged]
                yield merged
            del held[:done]

    def _encode_run(self, run: str) -> tuple[int, ...]:
        spelled = run.encode("utf-8", "replace")
        symbols = chain(spelled[:-1], (spelled[-1] + 256,))
        return tuple([self.ids[x] for x in (self.transduce(symbols) if len(spelled) > self.window else self.merge(list(symbols)))])

    def encode(self, text: str) -> list[int]:
        if self.special_parts and "<|" in text:
            parts = self.special_parts.split(text)
            return [x for i, part in enumerate(parts) for x in ([self.special[part]] if i % 2 else self.encode_plain(part))]
        return self.encode_plain(text)

    def encode_plain(self, text: str) -> list[int]:
        # Lower case is taken letter by letter: a sigma at a word's end is no exception.
        if text.isascii():
            runs = RUNS.findall(text.lower())
        elif self.reader and self.newest and self.newest.search(text):
            normalizer, splitter = self.reader
            text = normalizer.normalize_str(text)
            runs = [text[a:b] for _, (a, b) in splitter.pre_tokenize_str(text)]
        else:
            runs = RUNS.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())
        return list(chain.from_iterable(map(self.runs.__getitem__, runs)))


class Decoder:
    """Ids to text, fed in pieces.

    ``readable``: bytes become characters as soon as they are complete, and word
    ends become spaces.  Otherwise the text lists the tokens as the vocabulary
    writes them, one space between, as the ``tokenizers`` library does for a
    file that names no decoder.
    """

    def __init__(self, tokens: dict[int, str], special: Iterable[int] = (), readable: bool = False):
        self.readable, self.tokens = readable, tokens
        if readable:
            byte = {s: bytes([b]) for b, s in enumerate(byte_symbols())}
            special = set(special)
            self.bytes = {
                k: t.encode() + b" " if k in special else b"".join(byte[c] for c in t.removesuffix(WORD_END)) + b" " * t.endswith(WORD_END)
                for k, t in tokens.items()
            }
        self.reset()

    def reset(self) -> None:
        self.first = True
        self.partial = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` complete."""
        if self.readable:
            return self.partial.decode(b"".join(map(self.bytes.__getitem__, ids)))
        text = " ".join(map(self.tokens.__getitem__, ids))
        lead = "" if self.first or not text else " "
        self.first = self.first and not text
        return lead + text

    def end(self) -> str:
        return self.partial.decode(b"", True) if self.readable else ""

    def decode(self, ids: Iterable[int]) -> str:
        self.reset()
        return self.feed(ids) + self.end()


def tokenize(docs: DataFrame, encoder: Encoder, readable: bool = False) -> DataFrame:
    """``docs`` with the token ``ids`` of each ``text`` and what they decode to, ``decoded``.

    Whole texts are encoded; null counts as empty.  Other columns are kept; any
    already named ``ids`` or ``decoded`` are replaced.  Rows pass through in small
    slices, so memory doesn't grow with the size of a batch.
    """
    docs = docs.drop("ids", "decoded")
    tokens = {k: t for t, k in chain(encoder.vocab.items(), encoder.special.items())}
    shared = docs.sparkSession.sparkContext.broadcast((encoder, Decoder(tokens, encoder.special.values(), readable)))
    place = docs.columns.index("text")

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, decoder = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE):
                part = batch.slice(at, SLICE)
                ids = [own.encode(t or "") for t in part.column(place).to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                values = pa.array(np.fromiter(chain.from_iterable(ids), np.int32, ends[-1]))
                decoded = pa.array(map(decoder.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(pa.array(ends), values), decoded], names=[*part.schema.names, "ids", "decoded"]
                )

    return docs.mapInArrow(convert, StructType([*docs.schema.fields, StructField("ids", ArrayType(IntegerType())), StructField("decoded", StringType())]))
