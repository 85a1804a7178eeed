"""Personal data in texts: strict patterns, and a skip-chain random field beside them.

The patterns find well-formed addresses and numbers. The random field labels
the tokens that hold a digit or an at sign; a number written in groups is one
token. Neighbouring tokens share a potential, and so do distant tokens with the
same letters and digits and numbers that end alike, so that a number written in
full once is also known where it stands in another form. Loopy message passing
settles the labels of a document together. Potentials are learned from what the
patterns find in a sample of the texts.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from epilake.llm.frames import column, map_texts, read_table

KINDS = ("email", "ip", "card", "phone")
#: A run of signs is tried once, from its start, so long runs without an at sign or a dot cost no more than others.
PATTERNS = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: An address that starts where the last one ended, in the midst of a run.
NEXT_EMAIL = re.compile(PATTERNS["email"].pattern.partition(")")[2])
#: Texts that the potentials are learned from, at most about; a hash of the text chooses them.
SAMPLE = 20_000
#: Least probability of a label for a span that no pattern found.
CERTAIN = 0.95
#: Messages have settled when none changes by more.
SETTLED = 1e-3
#: Rounds after which messages that still swing are damped more and more, if a text has fewer tokens.
PATIENCE = 100
CENTRE = re.compile(r"[0-9@]\S*")
#: A part of a number in groups, and what stands between two parts.
GROUP, BETWEEN = re.compile(r"[+(]*[0-9][0-9().+/-]*"), re.compile(r"[\x20\xA0().-]{1,3}")
#: Digits that two numbers share at their end if they are linked, and the most that a number has.
ENDING, LONGEST = 7, 19


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _valid(kind: str, found: str) -> bool:
    if kind == "email":
        return True
    if kind == "ip":
        return all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in found.split("."))
    digits = re.sub("[^0-9]", "", found)
    return 13 <= len(digits) <= 19 and luhn(digits) if kind == "card" else 9 <= len(digits) <= 15


def _matches(kind: str, text: str) -> Iterator[re.Match]:
    """Leftmost matches that don't overlap."""
    if kind != "email":
        yield from PATTERNS[kind].finditer(text)
        return
    at = 0
    while found := NEXT_EMAIL.match(text, at) or PATTERNS[kind].search(text, at):
        yield found
        at = found.end()


def strict_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all that the patterns find, by kind and start."""
    need = {"email": "@", "ip": ".", "card": "", "phone": "+"}
    return [(n, m.start(), m.end()) for n, kind in enumerate(KINDS) if need[kind] in text
            for m in _matches(kind, text) if _valid(kind, m.group())]


def tokens(text: str) -> list[tuple[int, int]]:
    """Places of the tokens with a digit or an at sign, without signs around them."""
    made, last = [], 0
    for m in CENTRE.finditer(text):
        start, end = m.span()
        while start > last and not text[start - 1].isspace():
            start -= 1
        last = end
        while end > start + 1 and not text[end - 1].isalnum():
            end -= 1
        while start < end - 1 and not (text[start].isalnum() or text[start] in "+("):
            start += 1
        made.append((start, end))
    return _whole_numbers(text, made)


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _whole_numbers(text: str, found: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The tokens, with groups of digits that make up one number joined."""
    runs: list[list[tuple[int, int]]] = []
    for start, end in found:
        here = text[start:end]
        if runs and here[0] != "+" and GROUP.fullmatch(here) and BETWEEN.fullmatch(text, runs[-1][-1][1], start):
            last = text[slice(*runs[-1][-1])]
            # Two long groups are two numbers, and so is whatever stands beside an IP address.
            if GROUP.fullmatch(last) and min(len(_digits(last)), len(_digits(here))) < ENDING \
                    and not any(PATTERNS["ip"].fullmatch(t) for t in (last, here)):
                runs[-1].append((start, end))
                continue
        runs.append([(start, end)])
    made = []
    for run in runs:
        whole = run[0][0], run[-1][1]
        made += [whole] if len(run) > 1 and len(_digits(text[slice(*whole)])) <= LONGEST else run
    return made


def shape(token: str) -> str:
    """Runs of digits with their length up to 4, runs of letters, and signs as they are; long ones end early."""
    return re.sub(r"[0-9]+|[^\W\d_]+", lambda m: f"9{min(len(m.group()), 4)}" if m.group()[0] in "0123456789" else "a",
                  token[:200])[:24]


def _edges(text: str, found: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """(node, later node, type): 0 for neighbours, 1 for tokens with the same letters and digits or the same ending.

    Later mentions are linked to the first one, so a label has a short way to all of them.
    """
    made, first, ending = [], {}, {}
    for i, (start, end) in enumerate(found):
        if i and start - found[i - 1][1] <= 2:
            made.append((i - 1, i, 0))
        key = re.sub(r"\W", "", text[start:end]).lower()
        number = key.isascii() and key.isdigit()
        if number:
            key = key.lstrip("0")
        if len(key) < (ENDING if number else 6):
            continue
        if key in first:
            made.append((first[key], i, 1))
            continue
        first[key] = i
        if number and len(key) <= LONGEST:
            ends = [key[k:] for k in range(1, len(key) - ENDING + 1)]
            made += [(at, i, 1) for at in sorted({first[e] for e in ends if e in first} | {ending.get(key, i)} - {i})]
            for e in ends:
                ending.setdefault(e, i)
    return made


def _labels(text: str, found: list[tuple[int, int]]) -> list[int]:
    """The pattern, from 1, that covers each token; 0 for none."""
    starts, ends = [[] for _ in KINDS], [[] for _ in KINDS]
    for kind, start, end in strict_spans(text):
        starts[kind].append(start)
        ends[kind].append(end)

    def covers(kind: int, start: int, end: int) -> bool:
        at = bisect_right(ends[kind], start)
        return at < len(ends[kind]) and starts[kind][at] < end

    return [next((k + 1 for k in range(len(KINDS)) if covers(k, *place)), 0) for place in found]


#: Log potentials of tokens that a pattern found, by label.
KNOWN = np.log(np.full((len(KINDS) + 1,) * 2, 1e-6) + np.eye(len(KINDS) + 1))


@dataclass
class Field:
    """Log potentials of the random field."""
    shapes: dict[str, np.ndarray]
    unknown: np.ndarray
    pairs: np.ndarray

    def marginals(self, nodes: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """Label probabilities by loopy sum-product message passing; exact where no cycle is."""
        n = len(edges)
        if not n:
            return _normal(nodes)
        source = np.concatenate([edges[:, 0], edges[:, 1]])
        target = np.concatenate([edges[:, 1], edges[:, 0]])
        own = self.pairs[edges[:, 2]]
        pair = np.concatenate([own, own.transpose(0, 2, 1)])
        back = np.concatenate([np.arange(n, 2 * n), np.arange(n)])
        messages = np.zeros((2 * n, nodes.shape[1]))
        step, rounds, active = 0.5, 0, np.arange(2 * n)
        while len(active):
            belief = nodes.copy()
            np.add.at(belief, target, messages)
            out = (belief[source[active]] - messages[back[active]])[:, :, None] + pair[active]
            top = out.max(1)
            new = top + np.log(np.exp(out - top[:, None]).sum(1))
            change = step * (new - new.max(1, keepdims=True) - messages[active])
            messages[active] += change
            moving = active[abs(change).max(1) > SETTLED]
            # Only these messages, and those that leave the nodes they reach, can still change.
            reached = np.zeros(len(nodes), bool)
            reached[target[moving]] = True
            again = reached[source]
            again[moving] = True
            active, rounds = np.flatnonzero(again), rounds + 1
            if rounds > max(PATIENCE, len(nodes)):
                step *= 0.9
        belief = nodes.copy()
        np.add.at(belief, target, messages)
        return _normal(belief)

    def find(self, texts: list[str]) -> list[list[tuple[int, int, int]]]:
        """All spans of each text: those of the patterns, and certain ones that none of them touches."""
        nodes, edges, places = [], [], []
        for i, text in enumerate(texts):
            found = tokens(text)
            links = _edges(text, found)
            edges += [(a + len(nodes), b + len(nodes), t) for a, b, t in links]
            linked = {i for a, b, t in links if t for i in (a, b)}
            for k, ((a, b), label) in enumerate(zip(found, _labels(text, found))):
                own = self.shapes.get(shape(text[a:b]), self.unknown)
                # What a pattern found is certain. A form that patterns hardly find says nothing against a link.
                if k in linked and (own[1:] <= self.unknown[1:]).all():
                    own = self.unknown
                nodes.append(KNOWN[label] if label else own)
                places.append((i, a, b, label))
        made = [strict_spans(t) for t in texts]
        if nodes:
            likely = self.marginals(np.array(nodes), np.array(edges, np.int64).reshape(-1, 3))
            best = likely.argmax(1)
            for at in np.flatnonzero((best > 0) & (likely.max(1) >= CERTAIN)):
                i, start, end, covered = places[at]
                if not covered:
                    made[i].append((int(best[at]) - 1, start, end))
        return [sorted(m) for m in made]


def _normal(log: np.ndarray) -> np.ndarray:
    p = np.exp(log - log.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def learn_field(df: DataFrame, text: str = "text") -> Field:
    """Potentials from about 20,000 texts: how often labels go with shapes, and with each other."""
    value = F.coalesce(column(text).cast("string"), F.lit(""))
    share = max(1, -(-df.count() // SAMPLE))
    sample = df.where(F.pmod(F.xxhash64(value), F.lit(share)) == 0).select(value.alias("text"))

    def count(texts):
        seen = Counter()
        for t in texts.to_pylist():
            found = tokens(t)
            labels = _labels(t, found)
            seen.update(("s", shape(t[a:b]), label, 0) for (a, b), label in zip(found, labels))
            # Where a pattern finds only one of two linked tokens, the other's label is unknown, not none.
            seen.update(("e", str(kind), labels[a], labels[b]) for a, b, kind in _edges(t, found)
                        if not kind or bool(labels[a]) == bool(labels[b]))
        return [[[{"what": w, "key": k, "a": a, "b": b, "n": n} for (w, k, a, b), n in seen.items()]]
                + [[]] * (len(texts) - 1)]

    cell = T.StructType([T.StructField("what", T.StringType()), T.StructField("key", T.StringType()),
                         *[T.StructField(c, T.LongType()) for c in ("a", "b", "n")]])
    counted = map_texts(sample, count, [T.StructField("cells", T.ArrayType(cell))], keep=[]) \
        .select(F.explode("result.cells").alias("cell")).groupBy("cell.what", "cell.key", "cell.a", "cell.b") \
        .agg(F.sum("cell.n").alias("n"))
    size = len(KINDS) + 1
    prior, shapes, pairs = np.ones(size), {}, np.zeros((2, size, size))
    # Rare shapes tell nothing; the rest are few, for shapes are short.
    for r in counted.where("what = 'e' or n >= 3").collect():
        if r["what"] == "s":
            shapes.setdefault(r["key"], np.zeros(size))[r["a"]] += r["n"]
            prior[r["a"]] += r["n"]
        else:
            pairs[int(r["key"]), r["a"], r["b"]] += r["n"]
    prior /= prior.sum()
    for kind in range(2):
        # Before any is seen, neighbours are taken as independent, and linked tokens as mentions of one thing.
        expected = np.outer(prior, prior) + 100 * np.diag(prior) if kind else 20 * np.outer(prior, prior)
        joint = pairs[kind] + pairs[kind].T + expected
        joint /= joint.sum()
        pairs[kind] = np.log(joint / np.outer(joint.sum(0), joint.sum(0)))
    return Field({k: np.log((n + prior) / (n.sum() + 1)) for k, n in shapes.items()}, np.log(prior), pairs)


def find_personal_data(df: DataFrame, field: Field, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``row`` (the kept columns) and ``result``: base and spans, arrays of kind, start and end in code points.

    ``base`` holds what the patterns find, ``spans`` that and what the random
    field adds. Null texts count as empty; repeated rows are searched each.
    """
    sent = df.sparkSession.sparkContext.broadcast(field)
    span = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
                                     T.StructField("end", T.LongType())]))

    def run(texts):
        values = texts.to_pylist()
        return [[[{"kind": KINDS[k], "start": a, "end": b} for k, a, b in found] for found in made]
                for made in ([strict_spans(t) for t in values], sent.value.find(values))]

    return map_texts(df, run, [T.StructField("base", span), T.StructField("spans", span)], text, keep)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the strict spans, and all spans."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_personal_data(documents, learn_field(documents), keep=["doc_id"]).select("row.doc_id", "result.*")

    def count(kind):
        return F.size(F.filter("base", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(spans):
        return F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")

    return found.select("doc_id", *[count(k) for k in KINDS], F.sha2(joined("base"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))
