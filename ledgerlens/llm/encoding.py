"""Encoding texts with a stored tokenizer, word by word.

The BPE tokenizers used here never merge across a space: a text's ids are the
ids of its space-separated parts, one after another.  Most parts occur again
and again, so each is encoded once per worker process and looked up after
that, which is several times faster than encoding whole texts.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Sequence

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"

# A space followed by more white space (or by what some definition counts as such) belongs to a
# longer run, which a byte-level tokenizer may keep as one token; such texts are encoded whole.
_BLANK = "\\s\x00-\x20\x7f-\xa0\u1680\u180e\u2000-\u200f\u2028-\u202f\u205f-\u2064\u3000\ufeff"
_SPACE_RUN = re.compile(f" (?=[{_BLANK}])")
# A single line break between words is a token of its own.
_LINE_BREAK = re.compile(f"(?<=[^{_BLANK}])\n(?=[^{_BLANK}])")
_LETTERS = re.compile("\n?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# Byte-level tokenizers spell a text's UTF-8 bytes as visible characters: those of a space and of Latin letters.
_BYTE_LETTERS = {32: "Ġ"} | {
    c: "Ã" + ("Ń" if c == 0xED else chr(c - 0x40) if c > 0xE0 else chr(c - 0x40 - 0x80 + 0x122))
    for c in range(0xC0, 0x100)
}
_encoders: dict[tuple[str, bool, int], TextEncoder] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    return name if os.path.isabs(name) else os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class TextEncoder(dict):
    """Ids of texts as little-endian unsigned 32-bit integers; as a dictionary, those of the parts seen so far.

    ``keeps_spaces`` says whether the tokenizer marks a word's leading space
    (byte-level ones do) or drops white space and case.  ``max_words`` bounds
    the parts remembered; beyond it the memory starts afresh.
    """

    def __init__(self, path: str, keeps_spaces: bool, max_words: int = 600_000):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        # Control strings inside a text become their own ids, which only the whole text's encoding gives.
        controls = [re.escape(token.content) for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.controls = re.compile("|".join(controls) or "(?!)")
        self.merges = self.tokenizer.model
        self.keeps_spaces = keeps_spaces
        self.lead = " " if keeps_spaces else ""
        self.max_words = max_words
        self.stops = {stop: self._whole(stop) for stop in ".,"}
        self.line_break = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        return _packed(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def __missing__(self, part: str) -> bytes:
        # Letters and the stop or comma after them are always cut apart, so words share their ids with or without it.
        # A word of plain letters needs no further cutting and goes straight to the merges.
        if part[-1:] in self.stops and _LETTERS.fullmatch(part, 0, len(part) - 1):
            word = part[:-1]
            again = word in self
            ids = self[word] + self.stops[part[-1]]
            if not again:
                return ids
        elif _LETTERS.fullmatch(part):
            if part[0] == "\n":
                ids = self.line_break + self._merged(part[1:])
            else:
                ids = self._merged(self.lead + part)
        else:
            ids = self._whole(part if part[:1] == "\n" else self.lead + part)
        self[part] = ids
        return ids

    def _merged(self, word: str) -> bytes:
        spelled = _as_byte_letters(word if self.keeps_spaces else word.lower())
        return _packed([token.id for token in self.merges.tokenize(spelled)])

    def encode_batch(self, texts: Sequence[str]) -> list[bytes]:
        """The ids of each text, as bytes."""
        if len(self) > self.max_words:
            self.clear()
        results = []
        for text in texts:
            if self.controls.search(text) or (self.keeps_spaces and _SPACE_RUN.search(text)):
                results.append(self._whole(text))
            else:
                apart = _LINE_BREAK.sub(" \n", text) if self.keeps_spaces else text.replace("\n", " ")
                first, *parts = apart.split(" ")
                results.append(b"".join([self._whole(first), *map(self.__getitem__, parts)]))
        return results


def _as_byte_letters(text: str) -> str:
    return text.replace(" ", "Ġ") if text.isascii() else text.translate(_BYTE_LETTERS)


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def encoder(name: str, keeps_spaces: bool, max_words: int = 600_000) -> TextEncoder:
    """The worker process's encoder for a tokenizer file, loaded once."""
    key = (tokenizer_path(name), keeps_spaces, max_words)
    if key not in _encoders:
        _encoders[key] = TextEncoder(*key)
    return _encoders[key]
