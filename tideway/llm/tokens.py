"""Token ids of whole texts, with the ids of recurring words kept per Python worker."""

from __future__ import annotations

import functools
import os
import re
from array import array
from operator import itemgetter

from tokenizers import Tokenizer

#: Letters that every supported tokenizer treats as letters, and as nothing else.
LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
#: ASCII characters that are neither letters, digits, white space nor apostrophes.
MARKS = r"!-&(-/:-@\[-`{-~"
#: A text's chunks. They part where no token crosses: before white space, and between letters and marks.
CHUNKS = re.compile(rf"[ \n]*[{LETTERS}]+(?=[ \n{MARKS}])|[ \n]*[{MARKS}]+(?=[{LETTERS}])|[ \n]*[^ \n]+|[ \n]+")
#: Chunks that may be one word for a tokenizer's model, letter by letter.
WORD = re.compile(rf" [{LETTERS}]+")
#: White space other than blanks and line feeds. Texts that hold any are encoded in one piece.
OTHER_SPACE = re.compile(r"[^\S \n]")
#: Chunks kept before those not seen lately are dropped: about 70 MB, and as much again for the older ones.
KEPT_CHUNKS = 300_000


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder(dict):
    """Maps a chunk to its ids as little-endian unsigned 32-bit integers."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        #: Strings with an id of their own, such as an end mark. They may lie across chunks.
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[str, bytes] = {}
        self.model = self.tokenizer.model
        #: What the model gets for a blank before a word, and for each letter. None if letters change with their neighbours.
        self.blank, self.letters = self.spelling()

    def spelled(self, text: str) -> str:
        """``text`` as the model gets it, or nothing if it isn't one word."""
        normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        words = splitter.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text) if splitter else []
        return words[0][0] if len(words) == 1 else ""

    def spelling(self) -> tuple[str, dict[int, str] | None]:
        every = "".join(re.findall(f"[{LETTERS}]", "".join(map(chr, range(256)))))
        start = self.spelled(" a")
        letters = {letter: self.spelled(f" a{letter}")[len(start) :] for letter in every}
        blank, table = start.removesuffix(letters["a"]), str.maketrans(letters)
        probe = every + every[::-1]
        return blank, table if self.spelled(f" {probe}") == blank + probe.translate(table) else None

    def word(self, chunk: str) -> bytes:
        """The ids of a blank and letters, straight from the model: a fraction of the time that a whole text's steps take."""
        tokens = self.model.tokenize(self.blank + chunk[1:].translate(self.letters))
        return array("I", [token.id for token in tokens]).tobytes()

    def whole(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def __missing__(self, chunk: str) -> bytes:
        ids = self.older.get(chunk)
        if ids is None:
            ids = self.word(chunk) if self.letters and WORD.fullmatch(chunk) else self.whole(chunk)
        self[chunk] = ids
        return ids

    def ids(self, text: str | None) -> bytes:
        """The ids of the whole text, the same as without the memory; none for NULL."""
        if not text:
            return b""
        if OTHER_SPACE.search(text) or any(token in text for token in self.added):
            return self.whole(text)
        if len(self) > KEPT_CHUNKS:
            self.older = dict(self)
            self.clear()
        chunks = CHUNKS.findall(text)
        return b"".join(itemgetter(*chunks)(self)) if len(chunks) > 1 else self[chunks[0]]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """One encoder per file and Python worker; workers serve many tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Encoder(path)
