"""Splitting text into the pieces inside which a byte-pair tokenizer merges.

A tokenizer file names its special strings, its normalizer and its splitting
pattern. For Latin-1 text, which is most of a Western corpus, one compiled
pattern gives the same pieces as the library many times faster; any other text
is split by the library itself.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

from tokenizers import Tokenizer

_LETTER, _NUMBER, _SPACE = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", "\t-\r \x85\xa0"
_ENDINGS = "'s|'t|'re|'ve|'m|'ll|'d"
_OTHER = f"[^{_SPACE}{_LETTER}{_NUMBER}]+"

#: Pieces without white space, digits one by one (the text is in lower case).
WORDS_ONLY = re.compile(f"{_ENDINGS}|[{_LETTER}]+|[{_NUMBER}]|{_OTHER}")
#: Pieces that keep all characters; a space belongs to the word after it.
WITH_SPACES = re.compile(f"{_ENDINGS}| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?{_OTHER}"
                         f"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in ``folder``, by default the one in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def token_bytes(token: str, letters: dict[str, int]) -> bytes:
    """A vocabulary string as the bytes it stands for."""
    return bytes(letters[c] for c in token)


class Splitter:
    """The library's pieces of a text, for one tokenizer definition (JSON text)."""

    def __init__(self, definition: str, pattern: re.Pattern[str], lower: bool):
        # Each task is one process among many: the library's own threads would only compete.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.pattern, self.lower = pattern, lower
        self._letters = {byte: letter for letter, byte in byte_letters().items()}
        added = json.loads(definition)["added_tokens"]
        self.special = {t["content"]: t["id"] for t in added}
        self._special = re.compile("|".join(map(re.escape, sorted(self.special, reverse=True))))

    def segments(self, text: str) -> Iterator[tuple[str, int | None]]:
        """The text cut at special strings: (stretch, None) or (special string, its id)."""
        done = 0
        for m in self._special.finditer(text) if self.special and "<|" in text else ():
            yield text[done:m.start()], None
            yield m[0], self.special[m[0]]
            done = m.end()
        yield text[done:], None

    def pieces(self, stretch: str) -> list[str]:
        try:
            stretch.encode("latin-1")
        except UnicodeEncodeError:
            if self.tokenizer.normalizer:
                stretch = self.tokenizer.normalizer.normalize_str(stretch)
            split = self.tokenizer.pre_tokenizer.pre_tokenize_str(stretch)
            return [stretch[a:b] for _, (a, b) in split]
        return self.pattern.findall(stretch.lower() if self.lower else stretch)

    def merge(self, pieces: list[str]) -> list[list[int]]:
        """The ids of each piece by the vocabulary's merges."""
        spelled = (p.encode().decode("latin-1").translate(self._letters) for p in pieces)
        return [[token.id for token in self.model.tokenize(s)] for s in spelled]
