"""The operators of this package applied to whole tables of a folder.

Every function takes a session and the folder that holds the tables as Parquet.
Tokenizer files are looked up in the folder that TOKENIZER_DIR names, which must
exist on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.llm import bpe, centroids, packing, warc
from fraudlens.llm.collocations import collocations
from fraudlens.llm.compression_quality import score_quality
from fraudlens.llm.contamination import contamination
from fraudlens.llm.learning import fold
from fraudlens.llm.near_copies import near_copies
from fraudlens.llm.outliers import judge
from fraudlens.llm.repeats import remove_repeats
from fraudlens.llm.toxicity import score_toxicity
from fraudlens.llm.url_rules import Rule, judge_urls
from fraudlens.session import work_dir
from fraudlens.sources.tables import read_table

URL_RULES = (
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
LIKELY = 0.3  # scores from here on predict label 1


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block the URL of every page."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def filter_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Keep documents whose text statistics are normal for their language and source."""
    return judge(read_table(spark, folder, "documents")).drop("n_upper", "n_marks", "n_short_words")


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens; a CRC-32 stands for the ids of each piece."""
    pieces = packing.pack(read_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record, and list the records as they read back."""
    work = work_dir(spark, "warc")
    index = warc.write_archives(read_table(spark, folder, "pages"), f"{work}/archives")
    return warc.catalogue(warc.read_records(index, f"{work}/archives"), f"{work}/catalogue")


def _with_prediction(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= LIKELY).cast("int").alias("predicted"))


def score_document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned without the labels of one fold in five."""
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 5) != 0)
    scores = score_quality(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return _with_prediction(scores, fold("doc_id", 5) == 0)


def score_document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned without the labels of one fold in four."""
    labels = read_table(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    scores = score_toxicity(read_table(spark, folder, "documents").select("doc_id", "text"), labels)
    return _with_prediction(scores, fold("doc_id", 4) == 2)


def link_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents whose four-word shingles are at least 85 percent alike."""
    return near_copies(read_table(spark, folder, "documents"), percent=85, shingle=4)


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps when passages of 50 words stay in the first document only."""
    return remove_repeats(read_table(spark, folder, "documents"))


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document and the text they decode to, as digests."""
    vocabulary = tokenizer("word_bpe_49k.json")
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), vocabulary), vocabulary)
    text = F.col("text").cast("binary")
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(text, 256).alias("decoded_sha256"))


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in ten consecutive words of a benchmark item, and the items found."""
    docs, items = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = contamination(docs, items, work_dir(spark, "contamination"))
    listed = F.sha2(F.array_join("items", ",").cast("binary"), 256)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), listed.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations(read_table(spark, folder, "documents"), work_dir(spark, "collocations"))


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest of 40 centroids for every embedding, after five rounds, with the squared distances and their sums."""
    work = work_dir(spark, "centroids")
    vectors = centroids.whole_vectors(read_table(spark, folder, "embeddings"), size=64, scale=256)
    order = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    assigned, final = centroids.cluster_vectors(vectors, centroids.first_centroids(vectors, 40, order), work)
    # One row per centroid.
    sums = assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()
    rows = [(r.cluster, r.inertia, sum(x.inertia for x in sums), centroids.digest(final[r.cluster])) for r in sums]
    named = spark.createDataFrame(rows, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
