"""The corpus operators applied to whole tables of a folder.

Each function reads ``<folder>/<table>.parquet``, runs one operator with its standard
parameters and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homesale.llm import (conversation_repair, decontamination, lexical_search, license_scan, line_dedup, main_text,
                          mixing, ngram_model, personal_data, quality_ranking, quality_rules, secret_scan, simhash)
from homesale.operators import sqlframe


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _span_text(spans: str) -> str:
    """Spans as text: kind:start:end, comma-joined."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents look like ordinary prose of their language, with the counts behind it."""
    return quality_rules.apply_rules(_table(spark, folder, "documents"))


def document_license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document: where the fixed phrases stand and all labels found."""
    found = license_scan.scan_licenses(_table(spark, folder, "documents"))
    flat = sqlframe.select(found, [
        "doc_id", "n_words", "labels", "score", "flatten(map_values(places)) AS starts",
        "map_keys(map_filter(places, (k, v) -> size(v) > 0)) AS base"])
    return sqlframe.select(flat, [
        "doc_id", "n_words", "CAST(size(starts) AS BIGINT) AS n_base",
        "CAST(array_min(starts) AS BIGINT) AS first_word",
        "CAST(array_max(starts) AS BIGINT) AS last_word",
        "array_join(sort_array(base), ',') AS base_labels",
        "array_join(sort_array(array_union(base, labels)), ',') AS labels", "score"])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of e-mail addresses, IP addresses, cards, phones and account numbers."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    base = ("email", "ip", "card", "phone")
    counts = [f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}" for k in base]
    named = ", ".join(f"'{k}'" for k in base)
    return sqlframe.select(found, [
        "doc_id", *counts,
        f"sha2({_span_text(f'filter(spans, s -> s.kind IN ({named}))')}, 256) AS base_sha256",
        f"{_span_text('spans')} AS spans",
        "coalesce(array_max(transform(spans, s -> s.score)), 0D) AS top_score"])


def document_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is text of benchmark items, and of which ones."""
    found = decontamination.find_passages(_table(spark, folder, "documents"),
                                          _table(spark, folder, "benchmark"))
    return sqlframe.select(found, [
        "doc_id", "n_words", "n_hit", "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256", "n_hit > 0 AS contaminated"])


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=4, max_bits=4)
    return sqlframe.select(found, ["doc_id", "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
                                   "component_id"])


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0"
    ranking = quality_ranking.learn(docs, _table(spark, folder, "labels").filter(f"NOT {held_out}"))
    scored = docs.select("doc_id", F.expr(held_out).alias("held_out"), ranking.score("text").alias("score"))
    return scored.withColumn("predicted", F.expr(f"IF(score >= {quality_ranking.CUT_SCORE}, 1, 0)"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of credentials in each document."""
    found = secret_scan.scan(_table(spark, folder, "documents"))
    counts = [f"CAST(size(filter(spans, s -> s.kind = '{k}')) AS BIGINT) AS n_{k}"
              for k in ("assign", "access", "hex")]
    base = _span_text("filter(spans, s -> s.kind <> 'entropy')")
    return sqlframe.select(found, ["doc_id", *counts, f"sha2({base}, 256) AS base_sha256",
                                   f"{_span_text('spans')} AS spans"])


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated or left out so that large sources weigh less, in random order."""
    return mixing.mix(_table(spark, folder, "documents"))


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to a language model trained on four fifths of them."""
    docs = _table(spark, folder, "documents")
    held_out = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 1"
    model = ngram_model.train(docs.filter(f"NOT coalesce({held_out}, false)"))
    return sqlframe.select(ngram_model.score(docs, model), [
        "doc_id", f"coalesce({held_out}, false) AS held_out", "n_tokens", "n_known",
        f"{model.tokens}L AS train_tokens", "base_score", "score"])


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article of each web page as plain text."""
    return sqlframe.select(main_text.extract(_table(spark, folder, "pages")), [
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"])


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document other documents have too, and the digest of the rest."""
    return sqlframe.select(line_dedup.drop_shared_lines(_table(spark, folder, "documents")), [
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"])


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that share most with each benchmark item, best first."""
    return lexical_search.search(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired turns for each ``conv_id`` of ``conversations``.

    A conversation without any row in ``turns`` needs no repair: its counts are 0, its texts empty.
    """
    repairs, repaired = conversation_repair.repair(turns)
    counts = ", ".join(f"coalesce({c}, 0L) AS {c}" for c in ("gaps", *conversation_repair.FAULTS, "illegal", "cost"))
    return sqlframe.run(f"""
        SELECT c.conv_id, {counts}, coalesce(audit, '') AS audit, coalesce(sha256, sha2('', 256)) AS repaired_sha256
        FROM (SELECT DISTINCT conv_id FROM {{c}}) c LEFT JOIN {{r}} r ON c.conv_id <=> r.conv_id
        LEFT JOIN {{d}} d ON c.conv_id <=> d.conv_id""",
                        c=conversations, r=repairs, d=conversation_repair.text_digests(repaired))
