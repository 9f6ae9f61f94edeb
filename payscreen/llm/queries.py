"""Jobs over the training tables; each takes (spark, folder of the tables)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from payscreen.llm import decontaminate, katz, mixing, neighbours, ngram_join, pii, quality, secrets, sharding, token_links, warc
from payscreen.session import new_run_dir

SHARDS = [f"shard-{i:03d}" for i in range(64)]


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one of 64 shards that holds it."""
    return sharding.place(table(spark, folder, "documents"), SHARDS)


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from every document."""
    docs = table(spark, folder, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs)
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select("doc_id", "size", "source_size", "target", taken, "copies")


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it passes at 0.3."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = quality.fit(docs, table(spark, folder, "labels"))
    scored = quality.score(docs, model, keep=["doc_id"])
    passes = (F.col("score") >= 0.3).cast("int").alias("predicted")
    return scored.select("doc_id", quality.held_out().alias("held_out"), "score", passes)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    return pii.find_personal_data(table(spark, folder, "documents"), keep=["doc_id"])


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of secrets in every document."""
    return secrets.find_secrets(table(spark, folder, "documents"), keep=["doc_id"])


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page as read back from the WARC files it was written to."""
    path = f"{new_run_dir(spark, 'archives')}/warc"
    warc.write_archives(table(spark, folder, "pages"), path)
    found = warc.read_archives(spark, path, payload=False)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "complete")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, also an edited one."""
    return decontaminate.contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.filter("vec_id % 100 = 0"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document."""
    return token_links.link_tokens(table(spark, folder, "documents"), keep=["doc_id"])


def language_score(spark: SparkSession, folder: str) -> DataFrame:
    """How probable a word-pair model, learned from four fifths of the documents, finds each of them."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 5 == 1).alias("held_out")
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return katz.score_texts(docs, ~held_out).select("doc_id", (~F.col("trained")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
