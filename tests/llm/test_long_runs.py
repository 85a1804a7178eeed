"""Patterns over long unbroken runs: the same places as the plain patterns, in time that grows with the length."""

from __future__ import annotations

import random
import re
import time

from epilake.llm import personal_data, secret_scan

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PLAIN_SECRETS = {
    "url_login": r"[A-Za-z][A-Za-z0-9+.-]*://[^\s:/@]+:[^\s:/@]+@",
    "web_token": r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+",
}


def made_up(parts: list[str], n: int) -> list[str]:
    rng = random.Random(3)
    return ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(n)]


def test_personal_data_patterns_keep_their_places():
    for text in made_up(["a", "b.c", "1", "25", ".", "@", "_", "%", "-", "+", " ", "(", "a@b.c"], 20_000):
        for kind, plain in PLAIN.items():
            assert [m.span() for m in personal_data._matches(kind, text)] == [m.span() for m in re.finditer(plain, text)]


def test_secret_patterns_keep_their_places():
    find = secret_scan.finder(tuple(r for r in secret_scan.RULES if r.kind in PLAIN_SECRETS))
    texts = made_up(["a", "1", ".", "+", "://", "u:p@", ":", "@", " ", "/", "h://u:p@"], 20_000)
    for text in texts + made_up(["eyJ", "eyJ0123456789", ".", ".eyJabcdefgh", "_", "x", " ", "1234"], 20_000):
        plain = sorted((m.start(), m.end(), k) for k, p in PLAIN_SECRETS.items() for m in re.finditer(p, text))
        assert sorted((f["start"], f["end"], f["kind"]) for f in find(text)) == plain


def test_a_million_signs_take_seconds():
    n, find = 1_000_000, secret_scan.finder(secret_scan.RULES)
    started = time.monotonic()
    for run in ("7", "x", "0", "7.", "x.", "7 ", "eyJ", "a1", "-", "+1", "x@", "x:"):
        text = run * (n // len(run)) + " @ . + :// eyj token secret"
        personal_data.strict_spans(text)
        personal_data.tokens(text)
        find(text)
    assert time.monotonic() - started < 120
