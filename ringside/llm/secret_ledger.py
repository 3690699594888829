"""Secret scanning that reads each distinct text once for each version of a rule.

Texts are known by their SHA-256. A ledger remembers what each rule version has
found in each text, so a new run scans new texts with all rules and old texts
with new rules only. Findings are then joined back to every document that holds
the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringside.llm.storage import saved
from ringside.llm.words import bound, whole_text
from ringside.sources.tables import fresh_folder, scan_or_empty

MASK = "[secret]"
LEDGER = "blob string, rules array<string>, matches array<struct<rule:string,gap:int,size:int,good:boolean>>"


@dataclass(frozen=True)
class SecretRule:
    """A pattern and the least length of a real finding: of the whole match, or of a group in it.

    Raise ``version`` when a rule changes, and texts are scanned with it again.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"

    def matches(self, text: Column) -> Column:
        """All matches in order: characters since the last one, characters of its own, and whether it is long enough."""
        pattern = F.lit(self.pattern)
        parts = F.struct(
            F.split(text, self.pattern, -1).alias("gaps"),
            F.regexp_extract_all(text, pattern, F.lit(0)).alias("found"),
            F.regexp_extract_all(text, pattern, F.lit(self.group)).alias("values"),
        )
        each = lambda p: F.transform(p["found"], lambda match, i: F.struct(
            F.lit(self.name).alias("rule"), F.length(F.get(p["gaps"], i)).alias("gap"), F.length(match).alias("size"),
            (F.length(F.get(p["values"], i)) >= self.least).alias("good"),
        ))
        return F.when(text.rlike(self.pattern), bound(parts, each))


# A private key up to its END line, whatever it holds, such as headers or line breaks written as \n.
# Without an END line before the next BEGIN line, it is the headers and all that may be key text.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    r"(?:(?:[^-]|-(?!----(?:BEGIN [A-Z ]*-----|END [A-Z ]*PRIVATE KEY-----)))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:(?:\s|\\+[nr])*+[A-Z][A-Za-z]*-[A-Za-z-]+:[^\r\n\\]*+)*+[A-Za-z0-9+/=\s\\]*+)"
)
# Assigned passwords and tokens, access keys, long hexadecimal strings; then keys and tokens with a form of their own.
RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    SecretRule("access", r"AKIA[A-Z0-9]+", 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", PRIVATE_KEY, version=2),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("service_token", r"(?:gh[pousr]_|xox[abprs]-|sk_live_|AIza)[A-Za-z0-9_-]{16,}"),
)
BASE_KINDS = ("assign", "access", "hex")


def blob_of(text: Column) -> Column:
    """The address of a text's content; a missing text counts as an empty one."""
    return F.sha2(whole_text(text).cast("binary"), 256)


def scan_new_texts(docs: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> None:
    """Scan what the ledger in folder ``ledger`` has not seen, and add it there.

    Copies of a text are merged before they are moved. The ledger gets one row
    per scanned text with all its matches, so a run that fails adds nothing and
    the next one scans again.
    """
    spark = docs.sparkSession
    known = scan_or_empty(spark, ledger, LEDGER).groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
    texts = docs.select(blob_of(F.col("text")).alias("blob"), whole_text("text").alias("text")).dropDuplicates(["blob"])
    every = F.array(*[F.lit(rule.name) for rule in rules])
    unseen = F.when(F.col("seen").isNull(), every).otherwise(F.array_except(every, F.col("seen")))
    todo = texts.join(known, "blob", "left").withColumn("rules", unseen).where(F.size("rules") > 0)
    none = F.array().cast("array<struct<rule:string,gap:int,size:int,good:boolean>>")
    found = [F.coalesce(F.when(F.array_contains("rules", rule.name), rule.matches(F.col("text"))), none) for rule in rules]
    todo.select("blob", "rules", F.concat(*found).alias("matches")).write.mode("append").parquet(ledger)


def findings(spark, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``blob, kind, start, end``: where the ledger's texts hold secrets by the current ``rules`` (code points, end exclusive)."""
    rows = spark.read.schema(LEDGER).parquet(ledger).where(F.size("matches") > 0).select("blob", F.posexplode("matches").alias("at", "match")).select("blob", "at", "match.*")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob", "rule").orderBy("at"))
    kinds = F.create_map(*[F.lit(x) for rule in rules for x in (rule.name, rule.kind)])
    placed = rows.withColumn("end", end).where("good").withColumn("kind", kinds[F.col("rule")]).where("kind is not null")
    return placed.select("blob", "kind", (F.col("end") - F.col("size")).alias("start"), "end").distinct()


def findings_by_text(spark, ledger: str, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``blob, found``: the findings of each text that has any, by start and then in the rules' order."""
    place = F.array_position(F.array(*[F.lit(rule.kind) for rule in rules]), F.col("kind"))
    return findings(spark, ledger, rules).groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", place.alias("place"), "kind", "end"))).alias("found"))


def spelled(found: Column) -> Column:
    """Findings as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(found, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def scanned_documents(docs: DataFrame, ledger: str | None = None, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``doc_id, found`` for every document: its secrets, an empty array if there are none.

    The ledger defaults to a new one in the shared work folder. NULL texts are
    empty ones; repeated rows are reported each.
    """
    spark = docs.sparkSession
    ledger = ledger or fresh_folder(spark, "secret-ledger")
    scan_new_texts(docs, ledger, rules)
    held = docs.select("doc_id", blob_of(F.col("text")).alias("blob"))
    none = F.array().cast("array<struct<start:bigint,place:bigint,kind:string,end:bigint>>")
    return held.join(findings_by_text(spark, ledger, rules), "blob", "left").select("doc_id", F.coalesce("found", none).alias("found"))


def without_secrets(docs: DataFrame, ledger: str | None = None, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """``docs`` with a mark in place of every secret, and ``n_chars`` (if there is one) brought up to date.

    Secrets that overlap or touch get one mark. Texts without secrets and all
    other columns stay as they are.
    """
    spark = docs.sparkSession
    ledger = ledger or fresh_folder(spark, "secret-ledger")
    scan_new_texts(docs, ledger, rules)
    earlier = Window.partitionBy("blob").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    apart = findings(spark, ledger, rules).withColumn("start", F.greatest("start", F.max("end").over(earlier))).where("end > start")
    # Saved first, so that Spark knows their size when it chooses how to join the texts.
    cuts = saved(apart.groupBy("blob").agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("__cuts")), "secret-cuts")
    cut, text = F.col("__cuts"), F.col("text")
    until = lambda i: F.when(i == 0, F.lit(0)).otherwise(F.get(cut, i - 1)["end"])
    piece = lambda x, i: F.when((i == 0) | (x["start"] > until(i)), F.concat(F.substring(text, (until(i) + 1).cast("int"), (x["start"] - until(i)).cast("int")), F.lit(MASK))).otherwise("")
    masked = F.concat(F.array_join(F.transform(cut, piece), ""), F.substring(text, (F.element_at(cut, -1)["end"] + 1).cast("int"), F.length(text)))
    found = docs.withColumn("__blob", blob_of(text)).join(cuts.withColumnRenamed("blob", "__blob"), "__blob", "left").withColumn("__masked", masked)
    clean = {"text": F.when(cut.isNull(), text).otherwise(F.col("__masked"))}
    if "n_chars" in docs.columns:
        clean["n_chars"] = F.when(cut.isNull(), F.col("n_chars")).otherwise(F.length("__masked").cast(docs.schema["n_chars"].dataType))
    return found.withColumns(clean).select(*docs.columns)
