"""Named corpus jobs over the tables ``documents``, ``labels`` and ``pages``.

Every job is a function of ``(spark, root)`` that reads whole tables from the
folder ``root`` and returns one row per document, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsmarket.llm.line_rules import apply_line_rules, words
from newsmarket.llm.packed_sequences import pack_documents
from newsmarket.llm.perplexity_filter import judge_quality
from newsmarket.llm.personal_data import FORMATS, find_personal_data, spans_text
from newsmarket.llm.phrase_counts import phrase_collocations
from newsmarket.llm.repeated_passages import remove_repeated_passages
from newsmarket.llm.similar_documents import similar_documents
from newsmarket.llm.slot_shards import shard_documents
from newsmarket.llm.source_mix import mix_sources
from newsmarket.llm.token_counts import count_tokens
from newsmarket.llm.url_rules import UrlRule, judge_urls, page_redirects
from newsmarket.session import read_table, scratch_path

URL_RULES = (UrlRule("net", "/", "block"), UrlRule("example.net", "/en/", "allow"),
             UrlRule("example.com", "/de/", "block"), UrlRule("org", "/fr/", "allow"))
SOURCE_WEIGHTS = (3, 1, 2)


def tokenizer_file() -> str:
    """The word vocabulary in the folder that TOKENIZER_DIR names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def trusted_ids(spark: SparkSession, root: str) -> DataFrame:
    """Documents that people marked as good and not toxic."""
    return read_table(spark, root, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by host and path rules that also reach a page's other addresses."""
    pages = read_table(spark, root, "pages")
    return judge_urls(pages, URL_RULES, page_redirects(pages)).select("page_id", "host", "path", "rule", "verdict")


def passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document an earlier one already has, in runs of 13 words, and a digest of the rest."""
    cut = remove_repeated_passages(read_table(spark, root, "documents").select("doc_id", "text"))
    spaced = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.trim(spaced), 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """A shard of 24 and a place in it for each document; the shards hold near equal bytes."""
    return shard_documents(read_table(spark, root, "documents"), 24, scratch_path(spark, "slot-map")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 2048 tokens."""
    return count_tokens(read_table(spark, root, "documents").select("doc_id", "text"), tokenizer_file()).drop("text")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of each document under a model of trusted text, and whether it is low enough to keep it."""
    documents = read_table(spark, root, "documents").select("doc_id", "lang", "text")
    return judge_quality(documents, trusted_ids(spark, root)).drop("text")


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return similar_documents(read_table(spark, root, "documents")).select("doc_id", "n_shingles", "component_id")


def document_line_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts behind the quality rules for each document, and whether it passes them."""
    return apply_line_rules(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost")


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times the corpus, by source weights."""
    documents = read_table(spark, root, "documents")
    sized = documents.select("doc_id", "source", "text", F.size(words(F.col("text"))).cast("long").alias("size"))
    return mix_sources(sized, "size", SOURCE_WEIGHTS).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, root, "documents"), tokenizer_file(), with_ids=False)


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 phrases of each language whose words keep together most."""
    return phrase_collocations(read_table(spark, root, "documents").select("lang", "text"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data: counts of the proven kinds, their digest, and all spans."""
    found = find_personal_data(read_table(spark, root, "documents"))
    kinds = F.transform("base", lambda x: x["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(FORMATS)]
    every = F.array_sort(F.concat("base", "added"))
    return found.select("doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"), spans_text(every).alias("spans"))
