"""Find credentials in text, also those that only show when their parts stand together.

Some spans are secrets on their own: a labelled key of some length, an access key id, a long
run of hexadecimal digits. Others are weak candidates: a user name, a short password, a random
token, a server address. Around each identifier lies a scope, at most ``REACH`` characters to
both sides and within its paragraph. An interval join of scopes and candidates reports a weak
candidate only if the scope holds the other part: an identifier needs a secret, a secret an
identifier, and an address both.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from hazardlens.llm.common import text_or_empty

REACH = 300
#: Spans that count on their own: pattern, group whose length decides, and its least length.
STRONG = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                          r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
_SIGN = r"""["']?\x20{0,9}[:=]\x20{0,9}["']?"""
#: Parts of credentials that mean nothing alone.
WEAK = {
    "identifier": re.compile(
        r"(?:user(?:_?name|_?id)?|login|client_?id|account(?:_?id)?|access_?key(?:_?id)?)" + _SIGN
        + r"[A-Za-z0-9@._+-]{3,}|\bA(?:SIA|IDA|ROA)[A-Z0-9]{12,}", re.IGNORECASE | re.ASCII),
    "secret": re.compile(  # a labelled one, or 40 random characters
        r"(?:pass(?:word|wd|phrase)?|pwd|secret(?:_?(?:access_?)?key)?|private_?key|auth|credentials?|token|api_?key)"
        + _SIGN + r"""[^\s"',;]{6,}|(?<![A-Za-z0-9+/=_-])(?-i:(?=[a-z0-9+/]{0,39}[A-Z])(?=[A-Za-z+/]{0,39}[0-9]))"""
        r"[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/_-])", re.IGNORECASE | re.ASCII),
    "endpoint": re.compile(
        r"\b(?:https?|ftp|s3|jdbc:[a-z]{2,12}|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s\"'<>]+"
        r"|(?:host(?:_?name)?|endpoint|server|bucket)" + _SIGN + r"[A-Za-z0-9._:/-]{3,}", re.IGNORECASE | re.ASCII),
}
KINDS = [*STRONG, *WEAK]
PARAGRAPH_END = re.compile(r"\n[\x20\t\r]*\n")
SPANS = "array<struct<kind string, start int, end int>>"


def _spans(found) -> np.ndarray:
    return np.array(list(found), dtype=np.int64).reshape(-1, 2)


def _apart(weak: np.ndarray, strong: np.ndarray) -> np.ndarray:
    """Spans of ``weak`` that overlap none of ``strong``, which is in order and without overlaps."""
    after = np.searchsorted(strong[:, 1], weak[:, 0], "right")
    return weak[after == np.searchsorted(strong[:, 0], weak[:, 1], "left")]


def _join(scopes: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which scopes hold a part, and which parts lie in a scope. Parts are in order, without overlaps."""
    first = np.searchsorted(parts[:, 0], scopes[:, 0], "left")
    last = np.searchsorted(parts[:, 1], scopes[:, 1], "right")
    holds = last > first
    steps = np.zeros(len(parts) + 1, dtype=np.int64)
    np.add.at(steps, first[holds], 1)
    np.add.at(steps, last[holds], -1)
    return holds, np.cumsum(steps)[:-1] > 0


def _linked(text: str, strong: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Weak candidates whose other parts stand in the same scope."""
    ids = _apart(_spans(m.span() for m in WEAK["identifier"].finditer(text)), strong["access"])
    if not len(ids) + len(strong["access"]):
        return {}
    secrets = _apart(_spans(m.span() for m in WEAK["secret"].finditer(text)), strong["assign"])
    if not len(secrets) + len(strong["assign"]):
        return {}
    ends = _spans(m.span() for m in PARAGRAPH_END.finditer(text))
    breaks = np.concatenate([[0], ends[:, 1], [len(text)]])

    holders = np.concatenate([ids, strong["access"]])
    at = np.searchsorted(breaks[1:-1], holders[:, 0], "right")
    scopes = np.stack([np.maximum(holders[:, 0] - REACH, breaks[at]),
                       np.minimum(holders[:, 1] + REACH, breaks[at + 1])], axis=1)
    with_weak, near_identifier = _join(scopes, secrets)
    complete = with_weak | _join(scopes, strong["assign"])[0]
    places = _spans(m.span() for m in WEAK["endpoint"].finditer(text))
    for kind in ("assign", "access"):
        places = _apart(places, strong[kind])
    served = _join(scopes[complete], places)[1]
    return {"identifier": ids[complete[:len(ids)]], "secret": secrets[near_identifier], "endpoint": places[served]}


def secret_spans(text: str) -> list[dict]:
    """Every secret of one text, by start, then in the order of ``KINDS``."""
    strong = {kind: _spans(m.span() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least)
              for kind, (pattern, group, least) in STRONG.items()}
    found = sorted((start, KINDS.index(kind), end) for kind, spans in (strong | _linked(text, strong)).items()
                   for start, end in spans.tolist())
    return [{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in found]


def secrets(text: str = "text") -> Column:
    """Secrets in the column ``text``: an array of kind, start and end in characters, end exclusive.

    Null and empty texts have none. Repeated rows each get their own spans; no other column is
    read. Texts are searched whole, in time that grows with their length.
    """
    @F.pandas_udf(SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        return pd.Series([secret_spans(t) for t in texts])

    return scan(text_or_empty(text))
