"""All names, keys and passwords here are made up for the tests."""

import random
import re

from hazardlens.llm.secret_scan import KINDS, PARAGRAPH_END, REACH, WEAK, secret_spans, secrets
from tests.llm.rows import documents, odd_texts, sentence

ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|"""
                    r"""[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
PIECES = ["user=bob", "password=hunter2", "AKIAMADEUP00TEST42", "token = 'abcdefghijkl12'", "secret: token = abcdefghijkl12",
          "https://db.example.com/x", "host: db1", "deadbeefdeadbeef00", "AKIASHORT", "0123456789abcde",
          "Q2hhbmdlTWUhMTIzNDU2Nzg5MGFiY2RlZmdoaWpr", "\n\n", "\n", "kaso " * 80, "pwd: a-b-c-d", "apiKey=x", "ſecret=abcdefghijklm",
          "paſsword=abcdefghijklmn", "access_key=AKIAMADEUP00TEST42", "PASSWORD:LONGENOUGH12"]


def plain_spans(text):
    """The same rules by comparing every identifier with every other part."""
    strong = {"assign": [m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 12],
              "access": [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18],
              "hex": [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]}
    stops = [0, *(m.end() for m in PARAGRAPH_END.finditer(text)), len(text)]

    def candidates(kind, *against):
        return [m.span() for m in WEAK[kind].finditer(text)
                if all(m.end() <= a or m.start() >= b for k in against for a, b in strong[k])]

    def inside(part, scope):
        return scope[0] <= part[0] and part[1] <= scope[1]

    found = {(a, KINDS.index(kind), b) for kind, spans in strong.items() for a, b in spans}
    keys, places = candidates("secret", "assign"), candidates("endpoint", "assign", "access")
    for kind, holder in [("identifier", s) for s in candidates("identifier", "access")] + [
            ("access", s) for s in strong["access"]]:
        scope = (max(holder[0] - REACH, max(s for s in stops[:-1] if s <= holder[0])),
                 min(holder[1] + REACH, min([s for s in stops[1:] if s > holder[0]], default=len(text))))
        weak = [k for k in keys if inside(k, scope)]
        if weak or any(inside(k, scope) for k in strong["assign"]):
            found |= {(holder[0], KINDS.index(kind), holder[1])} | {(a, KINDS.index("secret"), b) for a, b in weak}
            found |= {(a, KINDS.index("endpoint"), b) for a, b in places if inside((a, b), scope)}
    return [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in sorted(found)]


def test_matches_comparing_all_pairs(spark):
    rng = random.Random(3)
    texts = odd_texts() + [" ".join(rng.choice(PIECES) for _ in range(rng.randint(1, 25))) for _ in range(400)]
    table = documents(spark, texts, extra=True)
    rows = table.select("doc_id", secrets().alias("spans")).collect()
    assert {r["doc_id"]: [s.asDict() for s in r["spans"]] for r in rows} == {
        i: plain_spans(t or "") for i, t in enumerate(texts)}
    assert table.limit(0).select(secrets()).count() == 0


def test_weak_parts_count_only_together():
    def kinds(text):
        return [s["kind"] for s in secret_spans(text)]

    assert kinds("user=bob") == kinds("password=hunter2") == kinds("https://db.example.com") == []
    assert kinds("user=bob\n\npassword=hunter2") == [], "another paragraph is another scope"
    assert kinds("user=bob password=hunter2 at https://db.example.com") == ["identifier", "secret", "endpoint"]
    assert kinds("user=bob https://db.example.com") == []
    assert kinds("AKIAMADEUP00TEST42 Q2hhbmdlTWUhMTIzNDU2Nzg5MGFiY2RlZmdoaWpr") == ["access", "secret"]


def test_very_long_text():
    rng = random.Random(4)
    filler = sentence(rng, 400_000)
    text = filler + " user=bob password=hunter2 " + "a" * 2_000_000 + " " * 500_000 + "password" + " " * 500_000
    found = secret_spans(text)
    assert [s["kind"] for s in found] == ["identifier", "secret", "hex"]
    assert found[0]["start"] == len(filler) + 1
