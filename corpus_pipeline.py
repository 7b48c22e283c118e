"""From raw documents to packed training sequences, in five stages.

Every stage is a function of (session, documents, table folder). All but the
last return the columns of the documents table. ``run`` applies them in order
and stores what each returns in the shared work folder, so a stage that fails
does not repeat those before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import outliers, packing
from fraudlens.llm.compression_quality import score_quality
from fraudlens.llm.jobs import LIKELY, tokenizer
from fraudlens.llm.near_copies import near_copies
from fraudlens.llm.repeats import remove_repeats
from fraudlens.session import work_dir
from fraudlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that compress like bad text."""
    scores = score_quality(docs.withColumnRenamed("score", "_score"), read_table(spark, folder, "labels"))
    return scores.where(F.col("score") >= LIKELY).drop("score").withColumnRenamed("_score", "score")


def keep_normal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the base rules or stand out from their language and source."""
    # Other columns travel in a struct, so that none is taken for one of the rule's own.
    judged = ("doc_id", "text", "lang", "source")
    rest = F.struct(F.lit(0).alias("_"), *(f"`{c}`" for c in docs.columns if c not in judged)).alias("_rest")
    kept = outliers.judge(docs.select(*judged, rest), keep_columns=True).where("kept")
    return kept.select(*(F.col(c if c in judged else f"_rest.`{c}`").alias(c) for c in docs.columns))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the smallest id of every class of near copies, once; rows without an id stay."""
    stored = work_dir(spark, "classes")
    # Stored on their own, the few ids that matter have a size that Spark knows when it plans the joins.
    docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").write.parquet(f"{stored}/repeated")
    repeated = spark.read.schema("doc_id bigint").parquet(f"{stored}/repeated").withColumn("again", F.lit(True))
    rest = F.struct(F.lit(0).alias("_"), *(f"`{c}`" for c in docs.columns if c not in ("doc_id", "text"))).alias("rest")
    # Rows that share an id are known by id and text, as numbers above those of other documents.
    by_text = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2) + F.lit(1 << 62)
    known = docs.select("doc_id", "text", rest).join(repeated, "doc_id", "left").withColumn("key", F.when(F.col("again"), by_text).otherwise(F.col("doc_id")))
    classes = near_copies(known.select(F.col("key").alias("doc_id"), "text"))
    classes.where("doc_id != component_id").select(F.col("doc_id").alias("key")).distinct().write.parquet(f"{stored}/copies")
    left = known.join(spark.read.schema("key bigint").parquet(f"{stored}/copies"), "key", "left_anti")
    once = left.where("again").dropDuplicates(["key"])
    kept = left.where("again is null").unionByName(once)
    return kept.select(*(F.col(c if c in ("doc_id", "text") else f"rest.`{c}`").alias(c) for c in docs.columns))


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of 50 words that an earlier document has; documents of nothing else go."""
    kept = remove_repeats(docs, keep_columns=True)
    return kept.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else kept


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.pack(docs, tokenizer("byte_bpe_50k.json"))


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_normal),
    ("near copies", keep_one_copy),
    ("repeated passages", cut_repeats),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed pieces of the documents table, after all stages."""
    docs = read_table(spark, sf_dir, "documents")
    work = work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
