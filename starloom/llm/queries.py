"""The operators applied to the tables of one folder; each function takes (spark, folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import alignment, embeddings, language, packing, pieces, quality, repeats, sharding, simhash
from starloom.session import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fixed split of documents by their id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents pass the quality rules, whose cutoffs are proven per language on ``labels``."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    return quality.judge(docs, labels, stratum=F.col("lang"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from two of three folds; the third is held out."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(3) == 1
    found = language.identify(docs, docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents: SimHash of three-word shingles, at most two bits apart."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=2)


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), length=2048)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document after removing 50-byte passages that a smaller id holds."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), length=50)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Links and classes of near-duplicate vectors of the same label: cosine of 0.93 or more."""
    return embeddings.near_duplicates(_table(spark, folder, "embeddings"), threshold=0.93)


def sentencepiece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the checksum of the text decoded from them."""
    found = pieces.decode_ids(pieces.encode_texts(_table(spark, folder, "documents")))
    return found.select("doc_id", F.size("ids").alias("n_ids"), "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, by a map of their own."""
    found = sharding.assign(_table(spark, folder, "documents"), 16, new_work_dir(spark, "slot-map"))
    return found.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
                        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers cut every document alike, and how usual the meetings of their tokens are."""
    found = alignment.align(_table(spark, folder, "documents"), written=True)
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.weigh(found.select("doc_id", "n_a", "n_b", "n_groups", digest.alias("groups_sha256"), "links"))
