"""Tokens of texts by way of their pieces, for vocabularies that mark where words end.

Byte-pair encoders first split a text into pieces (words, numbers, runs of
signs) and encode each piece by itself. Pieces repeat far more often than they
differ, so a table from piece to token ids makes encoding a matter of looking
up. The tokenizer library fills the table, and it encodes whole texts where a
split by Python's patterns might differ from its own: special strings, and
characters outside the Latin range below.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from itertools import chain

import numpy as np

#: Pieces kept in one worker's table; beyond them it starts afresh, which costs time only.
MAX_PIECES = 400_000
#: Characters that Python's \\w, \\d and \\s class as the tokenizers' patterns do.
UNUSUAL = re.compile("[^\x00-\x1b\x20-\xb1\xb4-\xb8\xba\xbb\xbf-įı-ɏ‐-‧]")
LETTERS = r"[^\W\d_]+"
CONTRACTION = "'(?:s|t|re|ve|m|ll|d)"
#: Drops white space and takes digits one by one.
PIECE = re.compile(rf"{LETTERS}|\d|{CONTRACTION}|(?:[^\s\w]|_)+")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file of ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class PieceEncoder:
    """Encodes texts with the vocabulary file ``path``, as the tokenizer library would.

    Special strings inside texts become special tokens, the library's default.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.table: dict[str, int] = {}
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def plain(self, text: str) -> bool:
        """Whether Python's patterns split the text as the library does. Its case then has no effect on its length."""
        return not (UNUSUAL.search(text) or self.special.search(text))

    def learn(self, pieces: set[str]) -> None:
        """Counts the tokens of pieces that the table lacks. Joined by spaces they stay apart, so few calls do."""
        new = sorted(pieces.difference(self.table))
        for i in range(0, len(new), 2000):
            group = new[i:i + 2000]
            made = self.tokenizer.encode(" ".join(group), add_special_tokens=False)
            self.table.update(zip(group, np.bincount(np.array(made.word_ids), minlength=len(group)).tolist(), strict=True))

    def counts(self, texts: list[str]) -> list[list[int]]:
        """For each text the number of tokens of each of its pieces, or of the whole where only the library can split it."""
        split = [PIECE.findall(t.lower()) if self.plain(t) else None for t in texts]
        if len(self.table) > MAX_PIECES:
            self.table.clear()
        self.learn(set(chain.from_iterable(s for s in split if s is not None)))
        get = self.table.__getitem__
        return [list(map(get, s)) if s is not None else [len(self.tokenizer.encode(t, add_special_tokens=False).ids)]
                for t, s in zip(texts, split)]

    def ends(self, text: str) -> tuple[list[int], list[int]]:
        """Where each piece of a text ends, and how many tokens it has, whatever its characters."""
        if self.plain(text):
            return [m.end() for m in PIECE.finditer(text.lower())], self.counts([text])[0]
        made = self.tokenizer.encode(text, add_special_tokens=False)
        ends, counts, last = [], [], None
        for (_, end), word in zip(made.offsets, made.word_ids):
            if word is None or word != last:
                ends.append(end)
                counts.append(0)
            ends[-1], last = max(ends[-1], end), word
            counts[-1] += 1
        return ends, counts


@lru_cache(maxsize=1)
def encoder(path: str) -> PieceEncoder:
    """One encoder per worker process."""
    return PieceEncoder(path)
