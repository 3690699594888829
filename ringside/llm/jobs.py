"""Corpus jobs over a folder of tables: each takes ``(spark, root)`` and returns a DataFrame.

``documents`` holds ``doc_id, text, lang, source, n_chars``; ``pages`` holds
``page_id, url, html``; ``labels`` marks documents as good or bad; ``benchmark``
holds test items. Tokenizer files are looked for in the folder TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringside.llm.alignment import aligned_documents, with_link_counts
from ringside.llm.decontamination import benchmark_leaks
from ringside.llm.hidden_markov import scores
from ringside.llm.packing import packed_documents
from ringside.llm.quality_cascade import judged_documents
from ringside.llm.quality_learning import quality_scores
from ringside.llm.secret_ledger import BASE_KINDS, scanned_documents, spelled
from ringside.llm.sentence_pieces import encoded_documents
from ringside.llm.simhash import near_duplicate_groups
from ringside.llm.storage import saved
from ringside.llm.token_files import token_file_round_trip
from ringside.llm.tokens import tokenizer_spec
from ringside.llm.url_model import UrlRule, judged_urls
from ringside.llm.warc import archive_round_trip
from ringside.sources.tables import read_table

URL_RULES = [
    UrlRule("com/", allow=True),
    UrlRule("example.com/en/", allow=False),
    UrlRule("www.example.com/en/", allow=True),
    UrlRule("net/es/", allow=False),
    UrlRule("net/fr/", allow=False),
]


def tokenizer_file(name: str) -> str:
    return tokenizer_spec(os.path.join(os.environ["TOKENIZER_DIR"], name))


def piece_model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def sha256(column: str) -> Column:
    return F.sha2(F.col(column).cast("binary"), 256).alias(f"{column}_sha256")


def with_digests(rows: DataFrame) -> DataFrame:
    """``rows`` with the crc32 of ``ids`` (32-bit little-endian numbers) and their number, in place of ``ids``."""
    return rows.withColumns({"ids_crc32": F.crc32("ids"), "n_tokens": (F.octet_length("ids") / 4).cast("long")}).drop("ids")


def text_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document's text is to a Markov model with hidden states, and to single-word counts."""
    return scores(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return sequence_pieces(read_table(spark, root, "documents"))


def sequence_pieces(docs: DataFrame) -> DataFrame:
    pieces = with_digests(packed_documents(docs, tokenizer_file("word_bpe_49k.json")))
    return pieces.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "cost")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep, by their URLs."""
    return judged_urls(read_table(spark, root, "pages"), URL_RULES)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """How good each document's text is, learnt from trusted documents and the corpus itself."""
    return quality_scores(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """The records of a web archive of all pages, read back from its files."""
    return archive_round_trip(read_table(spark, root, "pages"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures of each document's text, and whether the quality rules keep it."""
    judged = judged_documents(read_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Documents with passages of benchmark items, also where a few words differ."""
    return benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def token_id_files(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place and digest in binary token files, read back from them."""
    return with_digests(token_file_round_trip(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json")))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash and the near-duplicate group it belongs to."""
    groups = near_duplicate_groups(read_table(spark, root, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: counts and places of the basic kinds, and the places of all kinds."""
    found = scanned_documents(read_table(spark, root, "documents"))
    of = lambda *kinds: F.filter("found", lambda x: x["kind"].isin(*kinds))
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(spelled(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), spelled(F.col("found")).alias("spans"))


def sentence_piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text that they decode to."""
    found = encoded_documents(read_table(spark, root, "documents"), piece_model())
    return found.select("doc_id", "n_tokens", sha256("ids"), sha256("decoded"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document, and how common their links are in the corpus."""
    spec, model = tokenizer_file("byte_bpe_50k.json"), piece_model()
    found = aligned_documents(read_table(spark, root, "documents"), spec, model)
    digest = F.when(F.col("groups") == "", "").otherwise(sha256("groups")).alias("groups_sha256")
    aligned = saved(found.select("doc_id", "n_a", "n_b", "n_overlaps", "n_groups", digest, "links"), "aligned-documents")
    return with_link_counts(aligned, spec, model)
