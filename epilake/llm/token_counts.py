"""Exact token counts at every prefix of a text.

A tokenizer encodes a text piece by piece, so the count of a prefix is the
count up to its last whole piece plus that of the piece it cuts. One pass
stores the running count at the end of every piece; truncation ("how much
fits into 2048 tokens?") and budget questions ("how many tokens are the first
10,000 characters?") then are look-ups, and only a cut piece is encoded.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from epilake.llm.frames import map_texts, read_table
from epilake.llm.pieces import PieceEncoder, encoder, tokenizer_path

VOCABULARY = "word_bpe_49k.json"
TOKEN_LIMIT = 2048


class PrefixCounts:
    """Token counts of all prefixes of one text.

    ``counts[i]`` is the number of tokens of the first ``i`` pieces, and
    ``ends[i]`` where the last of these ends in the text.
    """

    def __init__(self, text: str, source: PieceEncoder):
        self.text, self.source = text, source
        ends, counts = source.ends(text)
        self.ends, self.counts = [0, *ends], list(accumulate(counts, initial=0))

    def at(self, length: int) -> int:
        """Tokens of the first ``length`` characters."""
        k = bisect_right(self.ends, length) - 1
        return self.counts[k] + sum(self.source.counts([self.text[self.ends[k]:length]])[0])

    def fits(self, limit: int) -> int:
        """Characters of the longest run of whole pieces from the start with at most ``limit`` tokens."""
        return len(self.text) if self.counts[-1] <= limit else self.ends[bisect_right(self.counts, limit) - 1]


def count_tokens(df: DataFrame, vocabulary: str, limit: int = TOKEN_LIMIT, text: str = "text",
                 keep: list[str] | None = None) -> DataFrame:
    """``row`` (the kept columns) and ``result``: n_bytes, n_tokens, over_limit, fitting_chars.

    ``vocabulary`` is the path of a word-end vocabulary file. No begin or end
    tokens are added. ``fitting_chars`` is how many characters may stay so
    that at most ``limit`` tokens remain, cutting between pieces. Null and
    empty texts have no tokens; repeated rows are counted each, long texts
    whole, and an empty table has no counts.
    """
    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType()),
              T.StructField("over_limit", T.BooleanType()), T.StructField("fitting_chars", T.LongType())]

    def run(texts):
        source, values = encoder(vocabulary), texts.to_pylist()
        totals = list(map(sum, source.counts(values)))
        # Only texts beyond the limit need to know where their pieces end.
        return [[len(t.encode()) for t in values], totals, [n > limit for n in totals],
                [PrefixCounts(t, source).fits(limit) if n > limit else len(t) for t, n in zip(values, totals)]]

    return map_texts(df, run, fields, text, keep)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 2048 tokens."""
    counted = count_tokens(read_table(spark, folder, "documents"), tokenizer_path(VOCABULARY), keep=["doc_id"])
    return counted.select("row.doc_id", "result.*")
