"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
import re
from array import array

from tokenizers import Tokenizer

# Words a task remembers.  Later new words are encoded each time; results don't depend on it.
REMEMBERED_WORDS = 150_000

# A full stop or comma between a letter and white space, the commonest sign behind a word.
STOP = re.compile(rb"[.,](?<=[a-z].)(?=\s)")

PROBE = "A bold  fox, isn't\n it? Éa 12 --"


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens.

    Where a tokenizer drops white space, the ids of a text are those of its words in a row, and each
    word is encoded once and remembered.  Other tokenizers get whole texts.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.by_word = self._encode(PROBE) == b"".join(map(self._encode, PROBE.split()))
        self.folds_case = self._encode("ABC XYZ") == self._encode("abc xyz")
        self.words = _Words(self.tokenizer, self._encode)

    def _encode(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_word:
            return self._encode(text)
        data = text.encode()
        if self.folds_case and b"<" not in data:  # a special token is written in one case only
            data = data.lower()
        if self.words.stops:
            data = STOP.sub(rb" \g<0>", data)
        return b"".join(map(self.words.__getitem__, data.split()))


class _Words(dict):
    """Ids by word.

    A word of plain Latin letters is one unit to the tokenizer's model, in the spelling that its
    pre-tokenizer gives each letter, and goes straight to the model.  Signs behind it are a unit of
    their own.  Any other word takes the tokenizer's whole path.
    """

    def __init__(self, tokenizer: Tokenizer, encode):
        self.encode, self.model = encode, tokenizer.model
        apart = lambda signs: encode("abc" + signs) == encode("abc") + encode(signs)
        self.stops = apart(".") and apart(",")
        self.letters = {}
        for c in filter(str.isalpha, map(chr, range(0x250))):
            normal = tokenizer.normalizer.normalize_str(c) if tokenizer.normalizer else c
            units = tokenizer.pre_tokenizer.pre_tokenize_str(normal) if tokenizer.pre_tokenizer else []
            if len(normal) == len(units) == 1 and self._ids(units[0][0] * 3) == encode(c * 3):
                self.letters[ord(c)] = units[0][0]
        signs = "".join(re.escape(c) for c in "!#$%&()*+,-./:;=?@[]^_`{|}~" if apart(c) and apart(c + "!"))
        letters = "".join(map(chr, self.letters))
        self.plain = re.compile(f"([{letters}]+)([{signs}]*)").fullmatch if letters and signs else lambda word: None

    def _ids(self, unit: str) -> bytes:
        return array("I", [t.id for t in self.model.tokenize(unit)]).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        plain = self.plain(text)
        if plain and plain[2]:
            return self[plain[1].encode()] + self[plain[2].encode()]
        ids = self._ids(text.translate(self.letters)) if plain else self.encode(text)
        if len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids


_encoders: dict[str, TextEncoder] = {}


def encoder(path: str) -> TextEncoder:
    """The process's encoder for ``path``; a worker keeps it from task to task."""
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
