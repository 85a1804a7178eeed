"""Token ids of texts by a byte-level vocabulary.

A vocabulary file of the tokenizers library also holds all that the faster
tiktoken library needs: the bytes of each token, ranked by id. Both give the
same ids. The few texts that are beyond the faster one's split, such as a
million spaces in a row, are left to the library the file is made for.
"""

from __future__ import annotations

import json
import os
from functools import cached_property, lru_cache

import numpy as np

#: How byte-level vocabularies split texts, with their letters and digits of all scripts.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairEncoder:
    """Encodes texts as the tokenizers library would with the vocabulary file ``path``.

    Special strings inside texts become special tokens, the library's default.
    """

    def __init__(self, path: str):
        import tiktoken
        with open(path, encoding="utf-8") as file:
            held = json.load(file)
        special = {t["content"]: t["id"] for t in held["added_tokens"]}
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in held["model"]["vocab"].items() if token not in special}
        self.path = path
        self.fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def library(self):
        from tokenizers import Tokenizer
        return Tokenizer.from_file(self.path)

    def ids(self, text: str) -> np.ndarray:
        """The text's token ids as little-endian 32-bit integers."""
        try:
            made = self.fast.encode(text, allowed_special="all")
        except ValueError:
            made = self.library.encode(text, add_special_tokens=False).ids
        return np.array(made, "<u4")


@lru_cache(maxsize=1)
def encoder(path: str) -> BytePairEncoder:
    """One encoder per worker process."""
    return BytePairEncoder(path)
