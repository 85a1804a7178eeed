"""Fill-in-the-middle: texts cut at two token boundaries and put together in another order.

The boundaries of a text are a set of integers, kept in containers of 65,536
places: a sorted array where few are set, a bitmap where many are, and runs
where they lie side by side. Cumulative cardinalities say which container holds
the k-th boundary; a select inside that container finds its place.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epilake.llm.frames import column, read_table, row_of

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
SEED = 1
#: Per cent of texts that are rearranged, and of these that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 90, 20
PLACES = 1 << 16
#: A sorted array of more places than this is larger than a bitmap.
ARRAY_LIMIT = 4096


class ArrayContainer:
    """Sorted places."""

    def __init__(self, places: np.ndarray):
        self.places = places.astype(np.uint16)

    def select(self, k: int) -> int:
        return int(self.places[k])


class BitmapContainer:
    """One bit for each place, with the number of bits set before each byte."""

    def __init__(self, places: np.ndarray):
        bits = np.zeros(PLACES, bool)
        bits[places] = True
        self.bytes = np.packbits(bits, bitorder="little")
        self.before = np.cumsum(np.bitwise_count(self.bytes)) - np.bitwise_count(self.bytes)

    def select(self, k: int) -> int:
        byte = int(np.searchsorted(self.before, k, "right")) - 1
        inside = np.flatnonzero(np.unpackbits(self.bytes[byte:byte + 1], bitorder="little"))
        return 8 * byte + int(inside[k - int(self.before[byte])])


class RunContainer:
    """First places of runs, with the number of places before each run."""

    def __init__(self, places: np.ndarray):
        first = np.flatnonzero(np.diff(places, prepend=-2) != 1)
        self.starts, self.before = places[first].astype(np.uint16), first

    def select(self, k: int) -> int:
        run = int(np.searchsorted(self.before, k, "right")) - 1
        return int(self.starts[run]) + k - int(self.before[run])


def container(places: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted places below 65,536."""
    runs = 1 + np.count_nonzero(np.diff(places) != 1)
    if 2 * runs < min(len(places), ARRAY_LIMIT):
        return RunContainer(places)
    return ArrayContainer(places) if len(places) <= ARRAY_LIMIT else BitmapContainer(places)


class BoundarySet:
    """A set of positions, from which the k-th smallest can be selected."""

    def __init__(self, positions: np.ndarray):
        high = positions // PLACES
        self.keys, first = np.unique(high, return_index=True)
        cuts = [*first, len(positions)]
        self.containers = [container(positions[a:b] % PLACES) for a, b in zip(cuts, cuts[1:])]
        self.upto = np.cumsum(np.diff(cuts))

    def __len__(self) -> int:
        return int(self.upto[-1]) if len(self.upto) else 0

    def select(self, k: int) -> int:
        """The k-th smallest position, counted from 0."""
        i = int(np.searchsorted(self.upto, k, "right"))
        return int(self.keys[i]) * PLACES + self.containers[i].select(k - int(self.upto[i - 1]) if i else k)


def boundaries(text: str) -> BoundarySet:
    """Where the tokens of a text end: runs of ASCII letters, and all other characters one by one."""
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    letter = (points | 32) - 97 < 26
    return BoundarySet(np.flatnonzero(~(letter & np.append(letter[1:], False))) + 1)


def draws(key: str, seed: int) -> list[int]:
    """Four numbers of 32 bits that depend on the seed and a text's key alone."""
    made = hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()
    return [int(made[8 * i:8 * i + 8], 16) for i in range(4)]


def rearranged(text: str, key: str, seed: int = SEED, share: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> tuple:
    """The number of tokens, the form, the characters of prefix and middle, and the new text."""
    ends = boundaries(text)
    n, (one, other, whether, which) = len(ends), draws(key, seed)
    if not text or whether % 100 >= share or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
        return n, PLAIN, None, None, text
    a, b = (ends.select(k - 1) if k else 0 for k in sorted((one % (n + 1), other % (n + 1))))
    prefix, middle, suffix = PREFIX + text[:a], MIDDLE + text[a:b], SUFFIX + text[b:]
    form = SPM if which % 100 < suffix_first else PSM
    return n, form, a, b - a, (suffix + prefix if form == SPM else prefix + suffix) + middle


def restored(output: Column, form: Column) -> Column:
    """The text that a rearranged one was made from. No mark can arise where parts meet, so each occurs once."""
    part = F.split(output, "|".join(map(re.escape, (PREFIX, SUFFIX, MIDDLE))))
    first, second, middle = (F.get(part, F.lit(i)) for i in (1, 2, 3))
    return F.when(form == PLAIN, output).when(form == PSM, F.concat(first, middle, second)) \
        .otherwise(F.concat(second, middle, first))


def rearrange_texts(df: DataFrame, key: str = "doc_id", text: str = "text", keep: list[str] | None = None,
                    seed: int = SEED) -> DataFrame:
    """``row`` and ``result``: the kept columns, and each text made ready for training to fill gaps.

    ``result`` has the number of tokens ``n``, the ``form``, ``prefix_chars`` and
    ``middle_chars``, null for plain texts, and ``output``. The form is "plain"
    for a text left as it is, as are empty texts and those that hold a mark;
    "psm" puts the prefix first and "spm" the suffix, and the middle comes last
    in both. Cuts and form depend on ``seed`` and ``key`` alone, so rows that
    share a key are cut by the same draws, and a null key counts as an empty
    one. Null texts are empty. Long texts are cut anywhere, never shortened. An
    empty table gives an empty result.
    """
    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def result(texts: pd.Series, keys: pd.Series) -> pd.DataFrame:
        made = pd.DataFrame([rearranged(t, k, seed) for t, k in zip(texts, keys)],
                            columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return made.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})

    return df.select(row_of(df, keep).alias("row"), result(*[
        F.coalesce(column(c).cast("string"), F.lit("")) for c in (text, key)]).alias("result"))


def document_infilling(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged and restored again, as digests of both texts."""
    made = rearrange_texts(read_table(spark, folder, "documents"), keep=["doc_id"])
    output, form = F.col("result.output"), F.col("result.form")
    return made.select("row.doc_id", "result.n", "result.form", "result.prefix_chars", "result.middle_chars",
                       F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"))
