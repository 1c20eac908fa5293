"""Query results on made-up texts and addresses, against plain searches of the same rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest

from stockroom.llm import queries
from stockroom.llm.personal_data import luhn

# Pieces that known formats are made of, real ones and near misses; none was ever in use.
PIECES = [
    "password", "API_KEY", "token", "secret", "=", ":", '"', "'", " ", " ", "\n", "AKIA", "AKIA0123456789ABCD", "QQ77QQ77",
    "0123456789abcdef", "abcdef01", "abcDEF12+/_.=-xyz", "a.b", "@", "shop.example", "x-y.zz", ".", "..", "10.0.0.7", "300.1.1.1",
    "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-7788", "+", "12", "7", "-", "(", ")", "é", "中", "🙂",
]
SECRETS = {
    "assign": r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}
PERSONAL = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def fits(kind: str, m: re.Match) -> bool:
    digits = re.sub("[^0-9]", "", m[0])
    return {
        "assign": lambda: len(m[2]) >= 12,
        "access": lambda: len(m[0]) >= 18,
        "hex": lambda: len(m[0]) >= 16,
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in m[0].split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def spans(text: str | None, kinds: dict[str, str]) -> list[str]:
    found = [
        (m.start(), order, f"{kind}:{m.start()}:{m.end()}")
        for order, (kind, pattern) in enumerate(kinds.items())
        for m in re.finditer(pattern, text or "", re.ASCII)
        if fits(kind, m)
    ]
    return [span for _, _, span in sorted(found)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(11)
    rows = [(k, "".join(rng.choices(PIECES, k=rng.randint(0, 60)))) for k in range(1500)]
    rows += [(None, None), (3, "ip 10.0.0.7"), (3, "hi"), (None, "token=abcdefabcdef0123"), (5, "x" * 100_000 + "@a.b")]
    path = tmp_path_factory.mktemp("texts")
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(path / "documents.parquet"))
    return str(path), rows


@pytest.mark.parametrize("query, kinds", [(queries.secrets, SECRETS), (queries.personal_data, PERSONAL)])
def test_known_formats_in_every_row(spark, folder, query, kinds):
    path, rows = folder
    want = Counter()
    for id, text in rows:
        found = spans(text, kinds)
        counts = [sum(s.startswith(f"{kind}:") for s in found) for kind in kinds]
        want[id, *counts, hashlib.sha256(",".join(found).encode()).hexdigest()] += 1
    got = query(spark, path)
    assert Counter(tuple(r)[: len(kinds) + 2] for r in got.collect()) == want


@pytest.mark.parametrize("query", [queries.secrets, queries.personal_data])
def test_empty_tables_give_empty_results(spark, tmp_path, query):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert query(spark, str(tmp_path)).isEmpty()


def test_every_address_is_judged(spark, tmp_path):
    rng = random.Random(5)
    hosts = ["Example.NET", "a.example.net", "example.com", "x.example.com", "fr.org", "org", "netx", "a.b.c.net", "", "example.net."]
    paths = ["", "/", "/en/", "/en", "/en/a/b", "/de/x", "/fr/", "/fr//", "?q=/en/", "#/fr/", "/" + "deep/" * 2000]
    urls = [rng.choice(["http://", "://", ""]) + rng.choice(hosts) + rng.choice(paths) for _ in range(400)] + [None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    for r in queries.url_verdicts(spark, str(tmp_path)).collect():
        host, path = "", ""
        if "://" in (urls[r.page_id] or ""):
            host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", urls[r.page_id].split("://", 1)[1]).groups()
        host = host.lower()
        fitting = [
            (len(h + p), h + p, verdict)
            for h, p, verdict in queries.URL_RULES
            if (host == h or host.endswith(f".{h}")) and path.startswith(p)
        ]
        _, rule, verdict = max(fitting, default=(0, None, "allow"))
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, verdict)
