"""Token ids of whole texts with a public byte-level BPE tokenizer file.

A byte-level BPE tokenizer always splits a text before a single space that has a character
other than white space on one side. So a text equals the sequence of its pieces between
spaces, each encoded with its space, and a piece that repeats needs encoding only once. A word
and the punctuation after it are encoded apart as well, so both are shared by pieces. Texts
with white space on both sides of a space, or with a special token's string, are encoded as
they are.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

#: Pieces that a task remembers before it forgets those that it hasn't met for as many.
REMEMBERED = 200_000
#: Texts split at a time.
GROUP = 256

_LETTERS = string.ascii_letters + "".join(
    char for char in map(chr, range(0xC0, 0x100)) if char.isalpha())
_WORD = re.compile(f"[{_LETTERS}]+")


class TokenEncoder:
    """Encodes texts to ids with a tokenizer file."""

    loaded: dict[str, "TokenEncoder"] = {}

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [str(token.content) for token in added]
        self.line_feed = self.tokenizer.encode("\n", add_special_tokens=False).ids[0]
        self.known: dict[str, bytes | None] = {}
        self.older: dict[str, bytes | None] = {}
        self.endings: dict[str, bytes] = {"": b""}
        self.symbols = {ord(char): self.tokenizer.pre_tokenizer.pre_tokenize_str(char)[0][0]
                        for char in " " + _LETTERS}
        # The same model without the rules that split a text, for words that are split already.
        self.words = Tokenizer(self.tokenizer.model)
        self.words.pre_tokenizer = CharDelimiterSplit("\n")
        vocabulary = self.tokenizer.get_vocab()
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token[0] == self.symbols[32]]] = True

    @classmethod
    def load(cls, path: str) -> "TokenEncoder":
        """The encoder for a file, loaded once in a Python process."""
        if path not in cls.loaded:
            cls.loaded[path] = cls(path)
        return cls.loaded[path]

    def _encode(self, text: str) -> np.ndarray:
        found = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found[0].ids, dtype="<u4")

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """The ids of a space and each word of Latin letters, which the model merges as one."""
        for start in range(0, len(words), 5000):
            lines = "\n".join([" " + word for word in words[start:start + 5000]])
            found = self.words.encode_batch_fast([lines.translate(self.symbols)],
                                                 add_special_tokens=False)
            ids = np.array(found[0].ids, dtype="<u4")
            data, starts = ids.tobytes(), (4 * np.flatnonzero(self.opens[ids])).tolist()
            yield from (data[low:high] for low, high in zip(starts, [*starts[1:], len(data)]))

    def _learn(self, pieces: set[str]) -> None:
        """Remember the ids of pieces; None for those that start with white space or are empty.

        Other pieces than words with their punctuation are encoded many at a time, with line
        feeds between them, if they hold no white space.
        """
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
            self.endings = {"": b""}
        known, older = self.known, self.older
        others, words, ended = [], set(), []
        for piece in pieces.difference(known):
            if piece in older:
                known[piece] = older[piece]
                continue
            word = piece.rstrip(string.punctuation)
            if not (word.isalpha() if word.isascii() else _WORD.fullmatch(word)):
                others.append(piece)
                continue
            if len(word) < len(piece):
                ended.append((piece, word, piece[len(word):]))
            if word not in known:
                words.add(word)
        words = list(words)
        known.update(zip(words, self._encode_words(words)))
        for piece, word, ending in ended:
            if ending not in self.endings:
                self.endings[ending] = self._encode(ending).tobytes()
            known[piece] = known[word] + self.endings[ending]
        pieces = others
        plain = [piece for piece in pieces if piece.split() == [piece]]
        for piece in set(pieces).difference(plain):
            blank = not piece or piece[0].isspace()
            self.known[piece] = None if blank else self._encode(" " + piece).tobytes()
        for start in range(0, len(plain), 5000):
            part = plain[start:start + 5000]
            ids = self._encode("\n ".join(["", *part, ""]))
            data, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self.line_feed)).tolist()
            for piece, low, high in zip(part, ends[:-1], ends[1:]):
                self.known[piece] = data[low + 4:high]

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        for start in range(0, len(texts), GROUP):
            group = texts[start:start + GROUP]
            pieces = [text.split(" ") for text in group]
            self._learn(set().union(*(x[1:] for x in pieces)))
            for text, (first, *rest) in zip(group, pieces):
                if any(token in text for token in self.special):
                    yield self._encode(text)
                    continue
                try:
                    ids = b"".join(map(self.known.__getitem__, rest))
                except TypeError:  # white space on both sides of a space
                    yield self._encode(text)
                    continue
                head = self._encode(first).tobytes() if first else b""
                yield np.frombuffer(head + ids, dtype="<u4")
