"""Find leaked secrets with a ledger of scanned contents.

Every text is addressed by its SHA-256.  The ledger is a table of the contents scanned
so far, the versions of the rules each was scanned with, and what they found.  A run
scans only pairs of content and rule version that the ledger lacks, each content once
however many rows hold it, appends them, and joins the findings back to every row.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<version:bigint,start:int,end:int>>"
LEDGER = f"blob binary, versions array<long>, spans {SPANS}"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> int:
        return zlib.crc32(f"{self.name}\0{self.pattern}\0{self.group}\0{self.least}".encode())


#: Counted repeats find the same spans as matching whole runs and dropping short ones,
#: because a run's later starts are shorter still.  That does not hold for ``assign``.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)


def blob_id(text: Column) -> Column:
    """Content address of a text; a null text counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")).cast("binary"), 256))


def rule_spans(text: Column, rule: Rule) -> Column:
    """The rule's spans in ``text``: leftmost matches that do not overlap, in code points.

    Positions come from the lengths of the matches and of the pieces between them.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(
        matches.alias("match"), judged.alias("judged"), F.split(text, rule.pattern, -1).alias("gap")
    )

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(F.lit(rule.version).cast("long").alias("version"), start.alias("start"), end.alias("end"))
        found = F.when(F.length(part["judged"]) >= rule.least, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.concat(state["spans"], found).alias("spans"))

    none = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(F.regexp_like(text, pattern), F.aggregate(parts, start, add, lambda s: s["spans"])).otherwise(none)


def update_ledger(texts: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> None:
    """Scan the contents in ``texts`` (blob, text) that ``ledger`` lacks and append them.

    ``ledger`` is a folder in shared storage; it is created if it does not exist.  A
    failed run appends nothing and can simply run again.
    """
    spark = texts.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    seen = (
        spark.read.schema(LEDGER)
        .parquet(ledger)
        .select("blob", F.explode("versions").alias("version"))
        .groupBy("blob")
        .agg(F.collect_set("version").alias("__seen"))
    )
    current = F.array(*[F.lit(r.version).cast("long") for r in rules])
    pending = (
        texts.join(seen, "blob", "left")
        .withColumn("versions", F.array_except(current, F.coalesce("__seen", F.array().cast("array<long>"))))
        .where(F.size("versions") > 0)
        .select("blob", "text", "versions")
        .dropDuplicates(["blob"])
    )
    found = [
        F.when(F.array_contains("versions", r.version), rule_spans(F.col("text"), r)).otherwise(F.array().cast(SPANS))
        for r in rules
    ]
    pending.select("blob", "versions", F.concat(*found).alias("spans")).write.mode("append").parquet(ledger)


def ledger_findings(spark, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(blob, spans) for contents with findings under exactly the given rules, ordered by start, then rule.

    What earlier versions of a rule found stays in the ledger but is not returned.
    """
    names = F.array(*[F.lit(r.name) for r in rules])
    versions = F.array(*[F.lit(r.version).cast("long") for r in rules])
    rank = F.array_position(versions, F.col("s.version"))
    return (
        spark.read.schema(LEDGER)
        .parquet(ledger)
        .where(F.arrays_overlap("versions", versions) & (F.size("spans") > 0))
        .select("blob", F.explode("spans").alias("s"), rank.alias("rank"))
        .where("rank > 0")
        .select("blob", F.struct("s.start", "rank", F.element_at(names, F.col("rank").cast("int")).alias("rule"), "s.end").alias("span"))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set("span")).alias("spans"))
    )


def find_secrets(rows: DataFrame, ledger: str, text: str = "text", rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add ``secrets``, an array of (start, rank, rule, end), to every row.

    ``ledger`` can be kept from run to run: texts that it holds are not scanned again, and
    a changed rule is a new one.  Null and empty texts have none.  Repeated rows each keep their own row, an empty
    input gives an empty result, and an input column named ``secrets`` is replaced.
    """
    keyed = rows.drop("secrets").withColumn("__blob", blob_id(F.col(text)))
    update_ledger(
        keyed.select(F.col("__blob").alias("blob"), F.coalesce(text, F.lit("")).alias("text")), ledger, rules
    )
    found = ledger_findings(rows.sparkSession, ledger, rules).withColumnsRenamed({"blob": "__found", "spans": "secrets"})
    joined = keyed.join(found, F.col("__blob") == F.col("__found"), "left")
    none = F.array().cast("array<struct<start:int,rank:bigint,rule:string,end:int>>")
    return joined.withColumn("secrets", F.coalesce("secrets", none)).drop("__blob", "__found")


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """``text`` with each span, or run of overlapping spans, replaced by ``mark``."""

    def cut(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = (span["start"] >= state["at"]) | (state["at"] == 0)
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(fresh, F.concat(state["out"], gap, F.lit(mark))).otherwise(state["out"]).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    rest = lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, cut, rest)).otherwise(text)
