from __future__ import annotations

import hashlib
import re

from tallymart.llm import secrets

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

#: Credentials made up for the tests.
TEXTS = [
    None, "", "nothing here", "token=token:abcdef", "x\U0001F600 é password = 'abc123' token=ab secret:hunter2hunter",
    "AKIA" + "B" * 16 + " AKIA1 " + "0f" * 12 + " " + "0f" * 11, "password=password=abcdef AKIAAKIA" + "C" * 12,
    "user=anna " + "pwd: k9k9k9", "pwd: k9k9k9 alone", "user=anna alone", "user=anna" + " far" * 100 + " pwd: k9k9k9",
    "token=abcdef " * 3000,
]


def base(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(spans)


def test_strong_spans_match_brute_force(spark, data_root):
    made = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3]), (None, TEXTS[4])], "doc_id long, text string")
    given = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    for docs in (made, given):
        want = sorted(str((r[0], base(r[1]))) for r in docs.collect())
        got = secrets.find_secrets(docs).collect()
        assert sorted(str((r["doc_id"], [tuple(s) for s in r["spans"] if s["kind"] < 3])) for r in got) == want


def test_weak_parts_need_a_complement(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    got = {r["doc_id"]: [secrets.KINDS[s["kind"]][0] for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert got[7] == ["login", "entry"] and got[8] == got[9] == got[10] == []


def test_access_ids_and_logins_meet_their_secrets(spark):
    # Credentials made up for the test.
    access, key = "AKIA" + "B" * 16, "wJa+" * 9 + "K7/x"
    texts = {
        f"{access}\naws_secret_access_key = {key}": ["access", "secret_key"], f"{access} {key}": ["access", "secret_key"],
        f"{access} " + "0f" * 20: ["access", "hex"], f"aws_secret_access_key = {key}": [], key: [],
        "DB_USER=anna\nDB_PASS=k9k9": ["login", "entry"], "token=" + "Zz9" * 200 + " user=anna": ["assign", "login"],
        "user=anna" + " far" * 60 + " token=abcdef": ["assign"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: [secrets.KINDS[s["kind"]][0] for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert got == dict(enumerate(texts.values()))


def test_digest_of_spans(spark, data_root):
    rows = secrets.secret_spans(spark, f"{data_root}/sf0.001").collect()
    assert all(len(r["base_sha256"]) == 64 for r in rows)
    none = [r for r in rows if not r["n_assign"] + r["n_access"] + r["n_hex"]]
    assert none and {r["base_sha256"] for r in none} == {hashlib.sha256(b"").hexdigest()}
