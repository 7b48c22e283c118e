"""Find benchmark text in training documents with a positional inverted index.

The index is a stored table of postings: which word stands at which position of
which document. A phrase is looked up from its rarest words. Their postings are
shifted by the words' places in the phrase, so that all of them name the same
start where the phrase occurs; only starts that two rare words agree on are then
compared word by word. Common words are therefore read for few documents.

Everything is built from DataFrame functions. Postings are single rows that are
joined on document and position, so neither a common word nor a long document
ever has to fit into one task.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.operators.dimensions import bounded_broadcast

# Characters between words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Tables up to so many rows are broadcast; larger ones are joined by shuffling both sides.
BROADCAST_ROWS = 500_000
NO_ID = -(1 << 63)  # stands for a missing id, so that its rows can be joined
DOC = ("doc_id", "digest")
INDEX = "doc_id bigint, digest bigint, position int, word string"


def words(text: Column) -> Column:
    """Words of a text with A-Z in lower case; other letters stay as they are. Null has none."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def item_words(items: DataFrame) -> DataFrame:
    """One row per word of each item: item (a key for its id and text), item_id, at, word, size (words of the item)."""
    found = items.select("item_id", words(F.col("text")).alias("words"), F.xxhash64("item_id", "text").alias("item")).distinct()
    return found.select("item", "item_id", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))


def write_index(docs: DataFrame, path: str, only: DataFrame | None = None) -> DataFrame:
    """Store the postings of ``docs`` (``doc_id`` and ``text``) under ``path`` and return them.

    ``only`` (column ``word``) limits the index to words that will be looked up.
    Besides its postings every document has one for the empty word, whose position
    is the document's length. A document is known by its id and a digest of its
    text, so rows that share an id do not mix.
    """
    listed = F.posexplode(F.array_append(words(F.col("text")), "")).alias("position", "word")
    postings = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc_id"), F.xxhash64("text").alias("digest"), listed)
    if only is not None:
        end = only.sparkSession.createDataFrame([("",)], "word string")
        asked = only.select("word").unionByName(end).distinct()
        postings = postings.join(bounded_broadcast(asked, BROADCAST_ROWS), "word")
    postings.select(*DOC, "position", "word").write.parquet(path)
    return docs.sparkSession.read.schema(INDEX).parquet(path)


def _rare_words(index: DataFrame, items: DataFrame, window: int) -> DataFrame:
    """The two rarest words of every window of every item: item, size, at, word.

    Windows with a word that no document has are left out.
    """
    counts = index.where("word != ''").groupBy("word").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("item").orderBy("at").rowsBetween(0, window - 1)
    known = items.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = F.slice(F.sort_array(F.collect_list(F.struct("n", "at", "word")).over(ahead)), 1, 2)
    whole = (F.col("at") == 0) | (F.col("at") + window <= F.col("size"))
    starts = known.withColumn("rarest", rarest).where(whole).where(F.col("rarest")[0]["n"] > 0)
    return starts.select("item", "size", F.explode("rarest").alias("r")).select("item", "size", "r.at", "r.word").distinct()


def find_phrases(index: DataFrame, items: DataFrame, path: str, window: int = 10) -> DataFrame:
    """Every place where ``window`` or more consecutive words of an item occur in a document.

    ``index`` is a stored index that has the words of ``items``, which is the
    result of ``item_words``; an item of fewer words has to occur whole. ``path``
    is a new folder for what is compared. Returns doc_id, digest, item_id, start
    (in the document), at (in the item) and length, one row for each longest run.
    """
    spark = index.sparkSession
    rare = bounded_broadcast(_rare_words(index, items, window), BROADCAST_ROWS)
    shifted = index.join(rare, "word").withColumn("shift", F.col("position") - F.col("at"))
    starts = shifted.groupBy(*DOC, "item", "shift").agg(F.min("at").alias("low"), F.max("at").alias("high"), F.first("size").alias("size"))
    # A document holds a window only where both of its rare words name the same start.
    starts.where("low < high or size = 1").drop("size").write.parquet(path)
    starts = spark.read.schema("doc_id bigint, digest bigint, item bigint, shift int, low int, high int").parquet(path)

    near = F.col("at").between(F.col("low") - window + 1, F.col("high") + window - 1)
    expected = starts.join(bounded_broadcast(items, BROADCAST_ROWS), "item").where(near)
    expected = expected.withColumn("position", F.col("shift") + F.col("at"))
    affected = bounded_broadcast(starts.select(*DOC).distinct(), BROADCAST_ROWS)
    equal = index.join(affected, list(DOC), "left_semi").join(expected, [*DOC, "position", "word"])
    in_order = Window.partitionBy(*DOC, "item", "shift").orderBy("at")
    # A repeated document has every posting twice, which ranks and lengths must not count.
    runs = equal.withColumn("run", F.col("at") - F.dense_rank().over(in_order)).groupBy(*DOC, "item", "item_id", "size", "shift", "run")
    found = runs.agg(F.min("position").alias("start"), F.min("at").alias("at"), (F.max("at") - F.min("at") + 1).alias("length"))
    return found.where(F.col("length") >= F.least(F.lit(window), "size")).select(*DOC, "item_id", "start", "at", "length")


def find_near(index: DataFrame, items: DataFrame, within: int) -> DataFrame:
    """Places where all words of an item lie within ``within`` consecutive words of a document, in any order.

    Returns doc_id, digest, item_id, start and end: the first and last word of
    each such place, one row for each last word. Only documents that have an item's rarest word
    are looked at.
    """
    counts = index.where("word != ''").groupBy("word").agg(F.count("*").alias("n"))
    asked = items.select("item", "item_id", "word").distinct().join(counts, "word", "left")
    per_item = Window.partitionBy("item")
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "word")).over(per_item)["word"]
    asked = asked.withColumn("needed", F.count("*").over(per_item)).withColumn("rarest", F.col("word") == rarest)
    asked = bounded_broadcast(asked.drop("n"), BROADCAST_ROWS)
    held = index.join(asked, "word")
    held = held.join(held.where("rarest").select(*DOC, "item").distinct(), [*DOC, "item"], "left_semi")
    behind = Window.partitionBy(*DOC, "item").orderBy("position").rangeBetween(1 - within, 0)
    seen = held.withColumn("last", F.collect_list(F.struct("word", "position")).over(behind))
    words_seen = F.size(F.array_distinct(F.col("last.word")))
    place = F.array_min("last.position").alias("start"), F.col("position").alias("end")
    return seen.where(words_seen == F.col("needed")).select(*DOC, "item_id", *place).distinct()


def contamination(docs: DataFrame, benchmark: DataFrame, folder: str, window: int = 10) -> DataFrame:
    """How much of every document is benchmark text.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored. A word is hit when it lies in ``window``
    consecutive words that an item has too, or in an occurrence of a whole shorter
    item. Null, empty and wordless texts have no words, hit nothing and are never hit.
    Repeated rows give repeated results; an empty table of documents gives no rows.
    ``folder`` is a new shared folder for the index.

    Returns doc_id, n_words, n_hit and items, the sorted ids (as text) of the items found.
    """
    items = item_words(benchmark)
    index = write_index(docs, f"{folder}/postings", only=items)
    found = find_phrases(index, items, f"{folder}/starts", window)
    found.write.parquet(f"{folder}/found")
    found = docs.sparkSession.read.schema(found.schema).parquet(f"{folder}/found")
    place = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    hit = found.select(*DOC, place.alias("place")).distinct().groupBy(*DOC).agg(F.count("*").alias("n_hit"))
    named = found.groupBy(*DOC).agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    lengths = index.where("word = ''").select(*DOC, F.col("position").cast("bigint").alias("n_words"))
    out = lengths.join(hit.join(named, list(DOC)), list(DOC), "left")
    none = F.array().cast("array<string>")
    doc_id = F.when(F.col("doc_id") != NO_ID, F.col("doc_id"))
    return out.select(doc_id.alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", none).alias("items"))
