from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from ringside.llm.quality_cascade import  measured, rejected
from ringside.llm.secret_ledger import MASK, SecretRule, findings, scan_new_texts, scanned_documents, spelled, without_secrets

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    words = WORD.findall(text or "")
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)} if len(windows) < 3000 else set()
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


@pytest.mark.parametrize("text", ["a b c d e f g h " * 2, "a b c d e f g h i " * 3, "x " * 9, "x " * 40, "1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6 7 8 q 2 3 4 5 6 7 8 9"])
def test_overlapping_repeats_count_each_word_once(spark, text):
    assert measured(spark.createDataFrame([(text,)], "text string")).first().n_repeat_words == plain_measures(text)[4]


PLAIN = {
    "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 6),
    "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile(r"([0-9a-f]+)"), 24),
}


def plain_secrets(text):
    spans = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, least)) in enumerate(PLAIN.items()) for m in pattern.finditer(text or "") if len(m[1]) >= least]
    return ",".join(x for *_, x in sorted(spans))


def test_only_unseen_texts_and_rule_versions_are_scanned(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    rules = (SecretRule("hex", r"[0-9a-f]{24,}"), SecretRule("word", "open sesame"))
    # Invented secrets, made up for this test.
    rows = [(1, "a " + "0af1" * 8), (2, "open sesame"), (3, "open sesame"), (4, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scanned = lambda: sorted((r.blob, sorted(r.rules)) for r in spark.read.parquet(ledger).collect())
    scan_new_texts(docs.where("doc_id < 3"), ledger, rules)
    first = scanned()
    assert len(first) == 2 and all(names == ["hex@1", "word@1"] for _, names in first)
    scan_new_texts(docs, ledger, rules)
    assert len(scanned()) == 3
    newer = (rules[0], SecretRule("word", "sesame", version=2))
    scan_new_texts(docs, ledger, newer)
    assert sorted(names for _, names in scanned())[-3:] == [["word@2"]] * 3
    blob = hashlib.sha256(b"open sesame").hexdigest()
    assert [(r.kind, r.start, r.end) for r in findings(spark, ledger, newer).where(F.col("blob") == blob).collect()] == [("word", 5, 11)]
    found = scanned_documents(docs, ledger, newer).select("doc_id", spelled(F.col("found")).alias("spans"))
    assert sorted(map(tuple, found.collect())) == [(1, "hex:2:34"), (2, "word:5:11"), (3, "word:5:11"), (4, "")]


def test_private_keys_are_masked_to_their_end(spark):
    # Invented keys, made up for this test.
    begin, end, body = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----", "\n".join(["MIIabc+/09" * 6] * 2000)
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n\n"
    inline = lambda text: text.replace("\n", "\\n")
    texts = {
        f"a {begin}\n{body}\n{end} z": f"a {MASK} z",
        f'{{"key": "{inline(f"{begin}\n{body}\n{end}\n")}", "id": 1}}': f'{{"key": "{MASK}\\n", "id": 1}}',
        f"a {begin}\n{headers}{body}\n{end}\nz": f"a {MASK}\nz",
        f"{begin}\n{body}\n{end} - and - {begin}\n{headers}{body}\n{end}": f"{MASK} - and - {MASK}",
        # Cut off before the END line.
        f"a {begin}\n{headers}{body}": f"a {MASK}",
        f"a {inline(f'{begin}\n{headers}{body}')}": f"a {MASK}",
        f"{begin}\n{body}\n- kept - {begin}\n{body}\n{end} z": f"{MASK}- kept - {MASK} z",
        f"{begin}\n{body}\n. " + "kept - " * 50_000: f"{MASK}. " + "kept - " * 50_000,
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in sorted(without_secrets(rows).collect())] == list(texts.values())
