"""Secret scanning with an incremental ledger of blobs.

Every version of every text is addressed by its SHA-256. The ledger, a Parquet table, remembers
which blob was scanned with which version of each rule. A scan reads only the texts of blobs that
have an unseen pair, one copy of each, and joins the findings back to all places that hold the
blob. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgepole.llm.common import materialise
from lodgepole.sources.workspace import path_exists

LEDGER_SCHEMA = "blob binary, rule string, version int, spans array<struct<start:long,end:long>>"
NO_ID = -(1 << 63)
CHUNK_HITS = 256


@dataclass(frozen=True)
class Rule:
    """A pattern; a match counts if its group `value_group` has at least `min_length` characters."""

    name: str
    version: int
    pattern: str
    value_group: int = 0
    min_length: int = 1


RULES = (
    Rule("assign", 1, r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", 1, r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", 1, r"[0-9a-f]{32,}"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as (start, end), in code points, end exclusive.

    The texts between and within the matches alternate, so their lengths add up to the places. They
    are added up within chunks of matches first and then over the chunks, as a list that grows by
    one match at a time would be copied for each of them.
    """
    gaps, hits = F.split(text, rule.pattern, -1), F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    parts = F.zip_with(gaps, hits, lambda gap, hit: F.struct(F.length(gap).cast("long").alias("gap"), hit.alias("hit")))
    none = F.array().cast("array<struct<start:long,end:long>>")
    walk = F.struct(F.lit(0).cast("long").alias("at"), none.alias("spans"))

    def step(seen: Column, part: Column) -> Column:
        start = seen.at + part.gap
        end = start + F.coalesce(F.length(part.hit).cast("long"), F.lit(0))
        value = F.regexp_extract(part.hit, rule.pattern, rule.value_group)
        found = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(F.length(value) >= rule.min_length, F.concat(seen.spans, found)).otherwise(seen.spans).alias("spans"))

    def chunked(all_parts: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.size(all_parts), F.lit(CHUNK_HITS))
        return F.transform(firsts, lambda first: F.aggregate(F.slice(all_parts, first, CHUNK_HITS), walk, step))

    def moved(chunks: Column) -> Column:
        zero = F.array(F.lit(0).cast("long"))
        starts = F.aggregate(chunks, zero, lambda seen, chunk: F.concat(seen, F.array(F.element_at(seen, -1) + chunk.at)))
        placed = F.zip_with(chunks, starts, lambda chunk, start: F.transform(
            chunk.spans, lambda s: F.struct((s.start + start).alias("start"), (s.end + start).alias("end"))))
        return F.flatten(F.slice(placed, 1, F.size(chunks)))

    return F.when(text.rlike(rule.pattern), _once(_once(parts, chunked), moved)).otherwise(none)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value), with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def scan(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find secrets in every row of `versions(doc_id, text)`, scanning only what `ledger` lacks.

    ledger is a folder; it is created if missing, and new results are appended to it. Returns
    doc_id and findings, an array of (start, order, kind, end) by start and then by rule, one row per
    input row. Null texts count as empty. Repeated rows each give a row. An empty table gives an
    empty result. Other columns are ignored.
    """
    spark = versions.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    blobs = versions.select(F.col("doc_id").cast("long"), text.alias("text")).withColumns({
        "blob": F.unhex(F.sha2("text", 256)), "holder": F.coalesce("doc_id", F.lit(NO_ID))})
    held = materialise(blobs.select("doc_id", "holder", "blob"), "secrets-versions")

    current = F.array(*(F.struct(F.lit(r.name).alias("rule"), F.lit(r.version).alias("version")) for r in rules))
    wanted = held.groupBy("blob").agg(F.min("holder").alias("holder")).select("blob", "holder", F.explode(current).alias("r")).select("blob", "holder", "r.*")
    if path_exists(spark, ledger):
        wanted = wanted.join(spark.read.schema(LEDGER_SCHEMA).parquet(ledger), ["blob", "rule", "version"], "left_anti")
    pending = materialise(wanted.groupBy("blob", "holder").agg(F.collect_set("rule").alias("rules")), "secrets-pending")

    texts = blobs.drop("doc_id").join(pending, ["holder", "blob"])
    results = F.array(*(
        F.when(F.array_contains("rules", r.name), F.struct(
            F.lit(r.name).alias("rule"), F.lit(r.version).alias("version"), find_spans(F.col("text"), r).alias("spans")))
        for r in rules))
    texts.select("blob", F.explode(results).alias("r")).where("r is not null").select("blob", "r.*").write.mode("append").parquet(ledger)

    order = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(r.name), F.lit(i))))
    known = spark.createDataFrame([(r.name, r.version) for r in rules], "rule string, version int")
    found = (
        spark.read.schema(LEDGER_SCHEMA).parquet(ledger).where(F.size("spans") > 0).join(F.broadcast(known), ["rule", "version"])
        .select("blob", F.explode("spans").alias("s"), "rule")
        .groupBy("blob").agg(F.array_sort(F.collect_set(F.struct(
            F.col("s.start"), order[F.col("rule")].alias("order"), F.col("rule").alias("kind"), F.col("s.end")))).alias("findings"))
    )
    findings = materialise(found, "secrets-findings")
    return held.select("doc_id", "blob").join(findings, "blob", "left").select(
        "doc_id", F.coalesce("findings", F.array().cast(findings.schema["findings"].dataType)).alias("findings"))


def spans_text(findings: Column) -> Column:
    """Findings as kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f.kind, f.start, f.end)), ",")
