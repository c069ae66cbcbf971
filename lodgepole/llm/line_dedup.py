"""Removal of line runs that repeat across or within documents.

All documents together are one long sequence of lines. Its suffix array is built by distributed
prefix doubling: suffixes are ranked by their first line, then by their first two, four, eight
lines, where each ranking joins the one before it with itself. Only suffixes that still share
their prefix with another one take part. Two ranks of the last doubling name any run of lines, so
one grouping finds the intervals of suffixes that have a whole run in common. The first copy of a
run stays; the others are deleted.

Only DataFrame functions are used. A document's own lines are the most that one task must hold
together; groups of equal lines are reduced before each shuffle, however large they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgepole.llm.common import materialise

DOC = ["doc", "body"]  # the id of a document and a hash of its text, as ids may repeat
LAST_ID = (1 << 63) - 1  # documents without an id come last


def _keyed(docs: DataFrame) -> DataFrame:
    """The key of each document beside its whole row, so that no column name can clash."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc"), F.xxhash64(text).alias("body"), text.alias("text"),
        F.struct(*(docs[c] for c in docs.columns)).alias("row"))


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line: its place, a 128-bit hash of it and its number of words."""
    rows = _keyed(docs).select(*DOC, F.posexplode(F.split("text", "\n")).alias("line", "value"))
    return rows.select(
        *DOC, F.col("line").cast("long").alias("line"), F.xxhash64("value").alias("one"), F.xxhash64(F.lit(1), "value").alias("two"),
        F.regexp_count("value", F.lit(r"\S+")).cast("long").alias("words"))


def _ranked(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Rank the rows by `keys`, leaving out those whose keys occur at one place only.

    Adds rank (equal for equal keys, in the order of the keys) and first (the first place).
    The groups are far fewer than the rows, and are what is sorted.
    """
    place = F.struct(*DOC, "line")
    groups = (
        rows.groupBy(*keys).agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(F.col("first") != F.col("last")).orderBy(*keys)
        .select(F.struct(*keys).alias("key"), "first", F.monotonically_increasing_id().alias("rank"))
    )
    return rows.withColumn("key", F.struct(*keys)).join(materialise(groups, name), "key").drop("key", *keys)


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """The shortest runs of at least `min_words` words that begin or end at each line.

    They cover every longer run. `lines` holds places in unbroken stretches with `before`, the
    words of the stretch ahead of each line.
    """
    stretch = Window.partitionBy(*DOC, "stretch")
    after = F.col("before") + F.col("words")
    told = lines.withColumns({
        "after": after, "total": F.max(after).over(stretch), "top": F.min("line").over(stretch), "end": F.max("line").over(stretch) + 1})
    ahead = stretch.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing)
    behind = stretch.orderBy("after").rangeBetween(Window.unboundedPreceding, -min_words)
    told = told.withColumns({"stop": F.min("line").over(ahead), "start": F.max("line").over(behind) + 1})
    begins = told.where(F.col("total") - F.col("before") >= min_words).select(
        *DOC, "line", (F.coalesce("stop", "end") - F.col("line")).alias("length"))
    ends = told.where(F.col("after") >= min_words).select(
        *DOC, F.coalesce("start", "top").alias("line"), (F.col("line") + 1 - F.coalesce("start", "top")).alias("length"))
    return begins.union(ends).distinct()


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Every run of lines with at least `min_words` words that occurs at an earlier place too.

    Returns (doc, body, first_line, end_line): maximal runs, end exclusive. doc is doc_id (the
    largest long where it is null) and body a hash of the text. Places are ordered by document
    id, then by line.
    """
    lines = materialise(_lines(docs).distinct(), "lines")
    repeated = _ranked(lines, ["one", "two"], "line-ranks")
    by_line = Window.partitionBy(*DOC).orderBy("line")
    stretched = repeated.withColumn("stretch", F.col("line") - F.row_number().over(by_line))
    in_stretch = Window.partitionBy(*DOC, "stretch")
    ranks = materialise(
        stretched.withColumns({
            "before": F.sum("words").over(in_stretch.orderBy("line")) - F.col("words"), "total": F.sum("words").over(in_stretch)})
        .where(F.col("total") >= min_words).drop("total", "first"), "line-stretches")
    windows = materialise(_windows(ranks, min_words), "line-windows")
    longest = windows.agg(F.max("length")).first()[0] or 0

    level = ranks.select(*DOC, "line", "rank")
    levels = level.withColumn("level", F.lit(0))
    for k in range(longest.bit_length() - 1):
        step = 1 << k
        paired = level.withColumn("next", F.max("rank").over(by_line.rangeBetween(step, step))).where("next is not null")
        level = materialise(
            _ranked(paired.withColumnRenamed("rank", "this"), ["this", "next"], "line-ranks").drop("first"), f"line-ranks-{2 * step}")
        levels = levels.union(level.select(*DOC, "line", "rank", F.lit(k + 1).alias("level")))

    # A run of n lines is named by the ranks of its first and last 2^k lines, 2^k <= n < 2^(k+1).
    named = windows.withColumn("level", F.floor(F.log2("length")).cast("int"))
    head = levels.select(*DOC, "line", "level", F.col("rank").alias("head"))
    tail = levels.select(*DOC, F.col("line").alias("tail_line"), "level", F.col("rank").alias("tail"))
    named = (
        named.join(head, [*DOC, "line", "level"])
        .withColumn("tail_line", F.col("line") + F.col("length") - F.expr("shiftleft(1L, level)"))
        .join(tail, [*DOC, "tail_line", "level"]).select(*DOC, "line", "length", "head", "tail", F.col("length").alias("lines"))
    )
    copies = _ranked(named, ["lines", "head", "tail"], "line-runs").where(F.struct(*DOC, "line") != F.col("first"))
    ends = copies.withColumn("end", F.col("line") + F.col("length"))
    earlier = F.max("end").over(Window.partitionBy(*DOC).orderBy("line", "end").rowsBetween(Window.unboundedPreceding, -1))
    opened = ends.withColumn("opens", F.coalesce(F.col("line") > earlier, F.lit(True)).cast("int"))
    runs = opened.withColumn("run", F.sum("opens").over(Window.partitionBy(*DOC).orderBy("line", "end")))
    return runs.groupBy(*DOC, "run").agg(F.min("line").alias("first_line"), F.max("end").alias("end_line")).drop("run")


def drop_repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """`docs` with later copies of repeated line runs deleted from text.

    Keeps all rows and columns and adds removed_lines. A run counts if it has at least
    `min_words` words; shorter repeated lines stay. A document that is a copy as a whole is left
    with no lines and an empty text. A null text stays null. Rows that repeat an id and a text
    are one document and all get its result. An empty table gives an empty result.
    """
    cuts = (
        repeated_runs(docs, min_words).groupBy(*DOC)
        .agg(F.collect_list(F.struct("first_line", "end_line")).alias("cuts"), F.sum(F.col("end_line") - F.col("first_line")).alias("removed_lines"))
    )
    rows = _keyed(docs).join(materialise(cuts, "line-cuts").hint("shuffle_hash"), DOC, "left")
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.exists("cuts", lambda c: (at >= c.first_line) & (at < c.end_line)))
    text = F.when(F.col("cuts").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.select(
        *((text if c == "text" else F.col("row")[c]).alias(c) for c in docs.columns if c != "removed_lines"),
        F.coalesce("removed_lines", F.lit(0)).alias("removed_lines"))
