"""SentencePiece encoding and decoding for vocabularies of the merge type.

Characters start as symbols. An agenda holds the adjacent pairs that the
vocabulary knows, the best score first and then the leftmost; each merge puts
its new neighbours on it. A text is cut where no piece can join both sides, so
every distinct part is merged once and remembered. The sentencepiece library
encodes the new parts of each Arrow batch as well; if it ever disagrees, the
job fails.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor

from xmpforge.llm.common import Memo, text_slices

# The character that stands for a blank in pieces.
BLANK = "▁"
# Parts remembered per worker, in two generations of this size.
MEMO_PARTS = 250_000
# Longer parts hardly come again.
MEMO_CHARACTERS = 64
# Characters up to which an agenda needs no heap.
SHORT_PART = 24
# Text bytes encoded and rows decoded at once; the objects made of them take some twenty times as much.
BATCH_BYTES = 1_000_000
BATCH_ROWS = 500
# Signs that follow a word, and the letters before them.
SIGNS = ".,;:!?"
LETTERS = "A-Za-zÀ-ÿ"
# The place of pairs that are no piece: after all others.
NEVER = 1 << 30


class Pieces:
    """A vocabulary with what this worker has encoded so far."""

    def __init__(self, path: str):
        self.library = library = SentencePieceProcessor(model_file=path)
        self.odd = {i for i in range(len(library)) if library.is_control(i) or library.is_unknown(i)}
        plain = [i for i in range(len(library)) if i not in self.odd and not library.is_byte(i)]
        self.ids = {library.id_to_piece(i): i for i in plain}
        places = {score: place for place, score in enumerate(sorted({library.get_score(i) for i in plain}, reverse=True))}
        self.places = {piece: places[library.get_score(i)] for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.texts = [self._text(i) for i in range(len(library))]
        self.parts = self._cuts()
        self.known = Memo(MEMO_PARTS)

    def _cuts(self) -> re.Pattern:
        """The parts of a text: cut before blanks, around line breaks and before signs, unless a piece spans the cut."""

        def spanned(pattern: str) -> bool:
            return any(re.search(pattern, piece) for piece in self.ids)

        if spanned(f"[^{BLANK}]{BLANK}"):
            return re.compile("(?s).+")
        lines = "" if spanned("(?s).\n|\n.") else "\n"
        signs = "".join(sign for sign in SIGNS if not spanned(f"[{LETTERS}]{re.escape(sign)}"))
        return re.compile("|".join(filter(None, [
            signs and f"{BLANK}*[{LETTERS}]+(?=[{signs}])", lines, f"{BLANK}*[^{BLANK}{lines}]+", f"{BLANK}+"])))

    def _text(self, i: int) -> bytes:
        piece = self.library.id_to_piece(i)
        if self.library.is_byte(i):
            return bytes([int(piece[3:5], 16)])
        if i in self.odd:
            return self.library.decode([i]).encode()
        return piece.replace(BLANK, " ").encode()

    def _short_symbols(self, text: str) -> list[str]:
        """The symbols of a part whose agenda is so short that its best pair is found by looking."""
        place_of, symbols = self.places.get, list(text)
        agenda = [place_of(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
        while agenda and (best := min(agenda)) < NEVER:
            i = agenda.index(best)
            del agenda[i]
            joined = symbols[i] = symbols[i] + symbols.pop(i + 1)
            if i:
                agenda[i - 1] = place_of(symbols[i - 1] + joined, NEVER)
            if i < len(agenda):
                agenda[i] = place_of(joined + symbols[i + 1], NEVER)
        return symbols

    def _long_symbols(self, text: str) -> list[str]:
        """The symbols of any part; the agenda is a heap."""
        place_of, size = self.places.get, len(text)
        symbols, after, before = list(text), list(range(1, size + 1)), list(range(-1, size))
        # The place of the pair that each symbol forms with the next one.
        pairs = [place_of(a + b, NEVER) for a, b in zip(symbols, symbols[1:])] + [NEVER]
        agenda = [(place, i) for i, place in enumerate(pairs) if place < NEVER]
        heapify(agenda)
        while agenda:
            place, start = heappop(agenda)
            if pairs[start] != place:
                continue  # one of the two has been merged otherwise
            middle = after[start]
            joined = symbols[start] = symbols[start] + symbols[middle]
            symbols[middle], pairs[middle], pairs[start] = "", NEVER, NEVER
            end = after[start] = after[middle]
            before[end] = start
            if end < size and (place := place_of(joined + symbols[end], NEVER)) < NEVER:
                pairs[start] = place
                heappush(agenda, (place, start))
            if start:
                left = before[start]
                pairs[left] = place = place_of(symbols[left] + joined, NEVER)
                if place < NEVER:
                    heappush(agenda, (place, left))
        return [symbol for symbol in symbols if symbol]

    def merge(self, text: str) -> list[int]:
        """The ids of one part."""
        symbols = self._short_symbols(text) if len(text) <= SHORT_PART else self._long_symbols(text)
        found = list(map(self.ids.get, symbols))
        if None not in found:
            return found
        if self.bytes[0] in self.odd:  # a vocabulary without bytes
            return [self.library.unk_id() if i is None else i for i in found]
        return [x for i, symbol in zip(found, symbols)
                for x in ([self.bytes[b] for b in symbol.encode()] if i is None else [i])]

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        merged = [self.merge(part) for part in new]
        lead = self.library.encode("\n")
        for part, ours, theirs in zip(new, merged, self.library.encode(["\n" + part for part in new], num_threads=1)):
            if lead + ours != theirs:
                raise ValueError(f"sentencepiece encodes {part!r} as {theirs[len(lead):]}, not {ours}")
        return {part: array("i", ids).tobytes() for part, ids in zip(new, merged)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers."""
        cut = [self.parts.findall(text) for text in self.library.normalize(texts)]
        known = self.known
        new = known.missing(set().union(*cut))
        known.update(self._learn(list(new)))
        encoded = [b"".join(map(known.__getitem__, parts)) for parts in cut]
        for part in new:
            if len(part) > MEMO_CHARACTERS:
                del known[part]
        return encoded

    def decode(self, ids: list[int]) -> str:
        """The text of one list of ids."""
        text = b"".join(map(self.texts.__getitem__, ids))
        first = next((i for i in ids if self.texts[i]), None)
        if text.startswith(b" ") and first not in self.odd and not self.library.is_byte(first):
            text = text[1:]  # the blank that encoding puts before every text
        try:
            return text.decode()
        except UnicodeDecodeError:  # the library has its own marks for broken characters
            return self.library.decode(ids)


@functools.lru_cache(maxsize=2)
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def encode(docs: DataFrame, model: str) -> DataFrame:
    """``docs`` with ``ids``, an array of piece ids, in place of ``text``.

    ``model`` is the path of a sentencepiece model of the merge type that every
    executor has. No begin or end ids are added. A null or empty text has no
    ids; repeated rows are encoded alike. An input column named ``ids`` is
    replaced.
    """
    rest = [c for c in docs.columns if c not in ("text", "ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in text_slices(batches, "text", BATCH_BYTES):
            ids = pieces.encode([t or "" for t in batch.column("text").to_pylist()])
            ends = np.cumsum([0, *map(len, ids)]) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), lists], [*rest, "ids"])

    return docs.select(*rest, "text").mapInArrow(run, docs.select(*rest).schema.add("ids", ArrayType(IntegerType())))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` with the column ``text`` that its ``ids`` stand for; null or no ids give an empty text.

    An input column named ``text`` is replaced.
    """
    rest = [c for c in encoded.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model)
        for batch in (b.slice(at, BATCH_ROWS) for b in batches for at in range(0, b.num_rows, BATCH_ROWS)):
            texts = [pieces.decode(ids.values.to_numpy().tolist() if ids.is_valid else []) for ids in batch.column("ids")]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(texts, pa.string())],
                                             [*rest, "text"])

    return encoded.select(rest).mapInArrow(run, encoded.select(rest).schema.add("text", "string"))
