"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and works on all that the one before
kept.  The first numbers the rows it keeps (``row_id``), as document ids may
be null or repeated.  ``run`` writes and rereads every stage's rows, so a later failure never
repeats an earlier stage.  ``folder`` holds ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, packing, quality, repeats, simhash
from starloom.llm.store import save


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules proven on the labelled ones, each with a ``row_id`` of its own."""
    good = quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"), stratum=F.col("lang"))
    return good.withColumn("row_id", F.monotonically_increasing_id())


def keep_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose language is recognised: not ``und``, and a win of the chosen language in every vote."""
    return language.identify(docs, docs, whole_rows=True).where("lang_pred != 'und' AND score >= 0.5").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row, that of the smallest document id, of each class of near-duplicates."""
    classes = simhash.near_duplicates(docs, id_col="row_id", shingle=3, distance=2).join(docs.select("row_id", "doc_id"), "row_id")
    classes = save(classes.select("component_id", "row_id", "doc_id"), "near-duplicates")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("first")
    several = classes.groupBy("component_id").agg(first, F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = save(classes.join(several, "component_id").where("row_id != first.row_id").select("row_id"), "near-copies")
    return docs.join(copies, "row_id", "left_anti")


def drop_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 bytes that an earlier one holds; those left without a word go."""
    found = repeats.remove_repeats(docs, length=50, whole_characters=True)
    left = found.select("row", F.col("kept").cast("string").alias("text")).where(F.trim("text") != "")
    new = {"text": F.col("text"), "n_chars": F.length("text").cast(docs.schema["n_chars"].dataType)}
    return left.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents' pieces, packed into sequences of 2,048 tokens."""
    return packing.pack_documents(docs, length=2048)


STAGES = [
    ("quality rules", keep_quality),
    ("language", keep_language),
    ("near-duplicates", drop_near_copies),
    ("repeated passages", drop_repeats),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
