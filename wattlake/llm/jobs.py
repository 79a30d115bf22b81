"""The operators applied to whole stored tables, each ``(spark, data_dir) -> DataFrame``.

Texts, spans and files stay with the operators; these jobs return ids, counts
and digests, by which two runs or two engines can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlake.llm import alignment, benchmarks, infill, language, packing, passages, sharding, simhash, tokens, topk, toxicity, urls
from wattlake.sources.tables import read_table


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many were cut as repeated passages, and a digest of the words kept."""
    cut = passages.cut_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its SimHash fingerprint and the smallest document id among its near duplicates."""
    groups = simhash.near_duplicate_groups(read_table(spark, data_dir, "documents"), width=3, radius=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def _scaled(x: Column) -> Column:
    """A component as a whole number; null for NaN and infinity, which rounding down would turn into numbers."""
    return F.when(~F.isnan(x) & (F.abs(x) < float("inf")), F.floor(256 * x.cast("double")).cast("double"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others, on components scaled to integers."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", _scaled).alias("embedding"))
    return topk.best_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; the third whose ids hash to 1 is held out from learning."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    profiles = language.learn_profiles(docs.filter("not held_out"))
    return language.identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop("text")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document; labels of the fifth whose ids hash to 0 are held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = read_table(spark, data_dir, "documents").select("doc_id", held_out.alias("held_out"), "text")
    model = toxicity.learn_toxicity(docs, read_table(spark, data_dir, "labels").filter(~held_out))
    return toxicity.score_toxicity(docs, model).select("doc_id", "held_out", "score", "predicted")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard (0 to 7) and slot of every document, packed by bytes with equal texts kept together."""
    dealt = sharding.shard_documents(read_table(spark, data_dir, "documents"), n_shards=8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's url, by rule or by its host's path templates."""
    return urls.judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).drop("url")


def documents_with_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that hold benchmark items, literally or with other numbers, names and units."""
    return benchmarks.contaminated_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of tokens, and digests of their ids and of the bytes they decode to."""
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return tokens.encode_documents(docs).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all documents under the multilingual byte-level BPE."""
    return token_digests(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the pieces of every document lie in training sequences of 2,048 tokens."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), capacity=2048, end_id=0)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and digests of it and of the text rebuilt from it."""
    made = infill.fill_in_middle(read_table(spark, data_dir, "documents"), unit="lines", percent=100, suffix_first_percent=50, seed=7)
    restored = infill.restore_text(F.col("output"), F.col("form"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"), F.sha2(restored, 256).alias("restored_sha256"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, with a digest of the groups they form."""
    found = alignment.align_tokens(read_table(spark, data_dir, "documents"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
