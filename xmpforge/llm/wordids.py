"""Token ids by the tokenizers library, with a memo of words.

For tokenizers that drop white space, the ids of a text are those of its
words in a row, so the library only sees each word once per worker.
"""

from __future__ import annotations

import functools
import os
import re
from array import array
from unicodedata import is_normalized

from tokenizers import Tokenizer

from xmpforge.llm.common import Memo

# Words, and runs within them, that a worker remembers in each of two generations.
MEMO_WORDS = 300_000
# Words of Latin letters, digits and common signs are cut into runs here, and only the library's model
# is left to apply. Others, as those with an apostrophe or a special token, go through all of it.
LETTERS = "a-z\u00df-\u00f6\u00f8-\u024f"
PLAIN = re.compile(f"[!-&(-;=-~{LETTERS}]+")
RUNS = re.compile(f"[{LETTERS}]+|[0-9]|[^{LETTERS}0-9]+")
# Byte-level tokenizers show the bytes of non-ASCII letters as these characters: those without a
# printable form in Latin-1 are counted up from U+0100, in the order of the bytes.
_HIDDEN = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_CHARACTERS = {byte: 0x100 + i for i, byte in enumerate(_HIDDEN)}


class WordIds:
    """Ids of whole texts as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already fill the cores
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.words, self.runs = Memo(MEMO_WORDS), Memo(MEMO_WORDS)

    def encode(self, texts: list[bytes]) -> list[bytes]:
        # Case is dropped by the tokenizer itself, but decides what a special token is.
        words = [(t if b"<|" in t else t.lower()).split() for t in texts]
        self._learn(self.words.missing(set().union(*words)))
        return [b"".join(map(self.words.__getitem__, ws)) for ws in words]

    def _learn(self, new: set[bytes]) -> None:
        known, tokenize, cut = self.words, self.tokenizer.model.tokenize, {}
        for word in new:
            text = word.decode().lower()
            if PLAIN.fullmatch(text) and (text.isascii() or is_normalized("NFC", text)):
                cut[word] = RUNS.findall(text)
            else:
                known[word] = array("I", self.tokenizer.encode(word.decode(), add_special_tokens=False).ids).tobytes()
        for run in self.runs.missing(set().union(*cut.values())):
            shown = run if run.isascii() else run.encode().decode("latin-1").translate(BYTE_CHARACTERS)
            self.runs[run] = array("I", [t.id for t in tokenize(shown)]).tobytes()
        for word, runs in cut.items():
            known[word] = b"".join(map(self.runs.__getitem__, runs))


@functools.lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """The worker's encoder for a tokenizer file, with what it has learnt so far."""
    return WordIds(path)
