"""From raw documents to packed training sequences.

Each stage takes what the one before it kept and returns documents again,
until the last packs them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsmarket.llm.jobs import SOURCE_WEIGHTS, tokenizer_file, trusted_ids
from newsmarket.llm.line_rules import words
from newsmarket.llm.packed_sequences import pack_documents
from newsmarket.llm.perplexity_filter import judge_quality
from newsmarket.llm.repeated_passages import remove_repeated_passages
from newsmarket.llm.similar_documents import row_name, similar_documents
from newsmarket.llm.source_mix import mix_sources, repeat_by_copies
from newsmarket.session import read_table, stage


def keep_fluent(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds too surprising."""
    return judge_quality(docs, trusted_ids(spark, sf_dir)).where("kept").select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies; rows without an id come last.

    Different texts under one id are judged apart.  A text without words has
    no copies, but of rows alike in id and text one stays.
    """
    first = similar_documents(docs).where("row_id = first_row").select(F.col("row_id").alias("_row")).distinct()
    nth = F.row_number().over(Window.partitionBy("_row").orderBy("_row"))
    return (docs.withColumn("_row", row_name()).join(first, "_row", "left_semi").withColumn("_nth", nth)
            .where("_nth = 1").select(*docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of which nothing is left goes."""
    cut = remove_repeated_passages(docs).where("n_removed = 0 or n_removed < n_words")
    return cut.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their weights in words."""
    sized = docs.withColumn("_size", F.size(words(F.col("text"))).cast("long"))
    return repeat_by_copies(mix_sources(sized, "_size", SOURCE_WEIGHTS)).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_fluent),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of the table ``documents``; each stage's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
