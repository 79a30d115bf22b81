"""Prepare a corpus for training: one language each, no near copies, no repeated passages, no benchmark items, as tokens.

Every stage takes (spark, docs, data_dir), works on all documents that the
stage before it kept, and returns the columns it was given with their values,
whatever their names (only texts and character counts change); the last
returns tokens.  ``run`` applies the stages to the documents of a data folder
and writes the rows between them to the shared folder, so that a lost executor
never sets back more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import benchmarks, jobs, language, passages, simhash
from wattlake.sources.tables import fresh_output_dir, read_table

#: Out-of-place score below which a text resembles no known language.
LEAST_LANGUAGE_SCORE = 0.3


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``_key``, by which documents are told apart although ids can be null or repeated; only equal texts of one id share it."""
    return docs.withColumn("_key", F.xxhash64("doc_id", "text"))


def _set_aside(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Put all columns in a struct beside ``doc_id`` and ``text``, where an operator can't take one for its own; and how to get them back."""
    kept = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), "doc_id", "text")
    return kept, [F.col(f"_row.`{c}`").alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters, and those that resemble no language of the corpus.

    A corpus in which no document has a language label teaches none, so only documents without letters go.
    """
    profiles = language.learn_profiles(docs)
    rows, columns = _set_aside(docs)
    if not profiles.languages:
        return rows.filter(F.col("text").rlike(r"\p{L}")).select(*columns)
    found = language.identify_languages(rows, profiles)
    return found.filter((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; one without an id only if none has one."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicate_groups(keyed, width=3, radius=3, id_col="_key").select("_key", "component_id").distinct()
    first = F.min_by("_key", F.struct(F.col("doc_id").isNull(), "doc_id", "_key"))
    kept = groups.join(keyed.select("_key", "doc_id").distinct(), "_key").groupBy("component_id").agg(first.alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of 20 words or more that also occur earlier, and count the characters anew."""
    rest = [c for c in docs.columns if c != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("_row"), "doc_id", "text")
    cut = passages.cut_repeated_passages(rows, window=20)
    n_chars = F.when(F.col("passages.n_removed") > 0, F.char_length("text")).otherwise(F.col("_row.n_chars")).cast(docs.schema["n_chars"].dataType)
    new = {"text": F.col("text"), "n_chars": n_chars}
    return cut.select(*[new.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items, also with other numbers, names and units."""
    keyed = _keyed(docs)
    found = benchmarks.contaminated_documents(keyed, read_table(spark, data_dir, "benchmark"), id_col="_key")
    return keyed.join(found.select("_key").distinct(), "_key", "left_anti").drop("_key")


def encode_as_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests of the remaining texts."""
    return jobs.token_digests(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_items", drop_benchmark_items),
    ("tokens", encode_as_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs, folder = read_table(spark, data_dir, "documents"), fresh_output_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
