"""The corpus operators applied to the tables of a data folder.

Every function takes a Spark session and the folder of the Parquet tables, works on whole tables
and whole texts, and returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgepole.llm import byte_dedup, language_model, line_dedup, main_text, pieces, quality, secrets, simhash, top_k, vector_codes, warc, whitening
from lodgepole.llm.common import crc_remainder, materialise, read_table
from lodgepole.sources.workspace import new_run_dir

KEEP_SCORE = 0.3
BASE_KINDS = ("assign", "access", "hex")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without later copies of line runs of 50 words or more."""
    return line_dedup.drop_repeated_lines(read_table(spark, folder, "documents"), min_words=50)


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document: counts by kind, a digest of the base kinds and all places."""
    found = secrets.scan(read_table(spark, folder, "documents"), new_run_dir(spark, "secrets-ledger"))
    base = F.filter("findings", lambda f: f.kind.isin(*BASE_KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("findings", lambda f: f.kind == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *(count(kind) for kind in BASE_KINDS), F.sha2(secrets.spans_text(base), 256).alias("base_sha256"), secrets.spans_text(F.col("findings")).alias("spans"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to WARC archives, found again through the capture index and read back."""
    pages = read_table(spark, folder, "pages")
    archive, index = new_run_dir(spark, "warc"), new_run_dir(spark, "warc-index")
    captures = warc.write_archives(pages, archive, date="2026-01-01T00:00:00Z")
    found = warc.find_captures(pages, warc.write_index(captures, index), index)
    return warc.read_records(found, archive).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is of good quality, learnt from four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    weights = quality.train_on_labels(docs, labels, crc_remainder("doc_id", 5) != 0)
    return quality.score(docs, weights).select(
        "doc_id", (crc_remainder("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-copy group of every document."""
    groups = simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """log10 probability of every document under a model learnt from six sevenths of them."""
    scored = language_model.score_texts(read_table(spark, folder, "documents"), crc_remainder("doc_id", 7) != 2)
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur more than once."""
    found = byte_dedup.repeated_spans(read_table(spark, folder, "documents"), length=400)
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 highest inner products of every hundredth embedding among all others."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", top_k.quantised(F.col("embedding"), 1024).alias("vector"))
    return top_k.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """An 8-part code for every embedding, with its error and that of all embeddings of its label."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "label", top_k.quantised(F.col("embedding"), 4096).alias("vector"))
    coded, codebooks = vector_codes.compress(vectors, parts=8, entries=16, rounds=6)
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    coded = materialise(coded.select("vec_id", "label", "code", "error"), "embedding-codes")
    errors = materialise(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    code = F.array_join(F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0")), "")
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four leading principal components, scaled to unit variance."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", top_k.quantised(F.col("embedding"), 256).alias("vector"))
    return whitening.whiten(vectors, components=4).withColumn("deviation", F.col("deviation").cast("long"))


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece tokens of every document, checked by decoding them."""
    return pieces.tokenise(read_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, folder, "pages")
    return main_text.extract_main_text(pages, main_text.train(pages)).withColumn("n_chars", F.length("text").cast("long"))
