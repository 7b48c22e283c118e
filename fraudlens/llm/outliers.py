"""Reject documents whose text statistics are unlike those of their language and source.

Statistics of a text are transformed to a vector whose spread does not depend
much on length. For each language and source the minimum covariance
determinant estimate describes the tightest half of the vectors: from a robust
start, the half nearest to the current centre gives the next centre and
covariance, which can only shrink the determinant. Junk, even if it is a large
part of a group, thus does not widen the picture of what is normal. Documents
beyond a Mahalanobis distance are rejected.

A small source says little about itself, so every estimate is blended with that
of its language, and that with the estimate of all documents. The weight of a
group's own estimate grows smoothly with its size.

Each step is one pass of grouped sums and quantiles over a narrow table. The
estimates travel to the rows, so a group of any size is summed up where its rows are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from fraudlens.llm.schema import added
from fraudlens.llm.text import chunks
from fraudlens.llm.text_stats import COUNTS, text_counts
from fraudlens.session import work_dir

# Word length, symbols, capitals, marks and repeated words: names of the vector's entries and
# the least spread each is granted, so that a statistic that hardly varies rejects nothing. With
# that of repeated words, a share just within the base rule is too far from a group without any.
VECTOR = ("v_length", "v_symbols", "v_upper", "v_marks", "v_repeats")
FLOOR = np.array([0.03, 0.1, 0.04, 0.06, 0.12])
MEDIAN_CHI2 = 4.351  # of as many degrees of freedom as the vector has entries
STEPS = 5
EVEN = 20  # documents of a group whose own estimate weighs as much as the wider one
MOST_GROUPS = 50_000  # whose estimates every task can hold, about 20 MB
SALTS = 64
FARTHEST = 30.0  # squared distance; a normal vector exceeds it once in 70,000


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the counts of every whole text to the columns of ``docs``, replacing columns of their names."""
    docs = docs.drop(*COUNTS)
    schema = added(docs, LongType(), *COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in chunks(batch.column("text")):
                own = batch.slice(texts.first, len(texts)).columns
                counts = text_counts(texts)
                yield pa.RecordBatch.from_arrays([*own, *(pa.array(counts[c], pa.int64()) for c in COUNTS)], schema.names)

    return docs.mapInArrow(run, schema)


def _vector() -> dict[str, Column]:
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "v_length": F.log(F.greatest(chars / words, F.lit(1.0))),
        "v_symbols": F.sqrt(F.col("n_symbols") / words),
        "v_upper": F.sqrt(F.col("n_upper") / chars),
        "v_marks": F.sqrt(F.col("n_marks") / words),
        "v_repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance of the vector from its group's centre."""
    off = [F.col(v) - F.col("_centre")[i] for i, v in enumerate(VECTOR)]
    n = len(off)
    return sum((off[i] * off[j] * F.col("_inverse")[i * n + j] for i in range(n) for j in range(n)), F.lit(0.0))


def base_failed() -> Column:
    """Fewer than 50 words, or over half of them in three-word windows that come again."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _levels() -> list[Column]:
    """Names of the groups that a row belongs to: its language and source, its language, all. Null is a value like others."""
    return [F.concat(F.lit("source "), F.to_json(F.struct("lang", "source"))), F.concat(F.lit("language "), F.to_json(F.struct("lang"))), F.lit("all")]


def _beside(rows: DataFrame, groups: DataFrame, how: str = "inner") -> DataFrame:
    """Join stored per-group values to the rows of each ``_group`` without gathering a group in one task."""
    if groups.count() <= MOST_GROUPS:
        return rows.join(F.broadcast(groups), "_group", how)
    copies = groups.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = rows.withColumn("_salt", (F.monotonically_increasing_id() % SALTS).cast("int"))
    return salted.join(copies, ["_group", "_salt"], how).drop("_salt")


ESTIMATE = "_group string, size long, _centre array<double>, _inverse array<double>"


def _matrices(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).reshape(-1, len(VECTOR), len(VECTOR))


def _estimates(f: pd.DataFrame, centre: np.ndarray, spread: np.ndarray) -> pd.DataFrame:
    inverse = np.linalg.inv(spread).reshape(len(f), -1)
    return pd.DataFrame({"_group": f["_group"], "size": f["size"], "_centre": list(centre), "_inverse": list(inverse)})


def _from_moments(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance of each group from the sums of its tightest half."""
    n = len(VECTOR)
    for f in frames:
        if len(f):
            means = np.stack(f["sums"].to_numpy()) / f["n"].to_numpy()[:, None]
            centre = means[:, :n]
            yield _estimates(f, centre, means[:, n:].reshape(-1, n, n) - centre[:, :, None] * centre[:, None, :] + 0.3 * np.diag(FLOOR**2))


def _rescaled(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Widen the covariance of the tightest half to that of all normal rows, and by the least spread."""
    for f in frames:
        if len(f):
            spread = np.linalg.inv(_matrices(f["_inverse"])) * (f["median"].to_numpy() / MEDIAN_CHI2)[:, None, None] + np.diag(FLOOR**2)
            yield _estimates(f, np.stack(f["_centre"].to_numpy()), spread)


def _blended(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Mean and covariance of the mixture of each group with the wider one it belongs to."""
    for f in frames:
        if len(f):
            own = (f["size"] / (f["size"] + EVEN)).to_numpy()[:, None]
            a, b = np.stack(f["_centre"].to_numpy()), np.stack(f["wide_centre"].to_numpy())
            w, off = own[:, :, None], a - b
            spread = w * np.linalg.inv(_matrices(f["_inverse"])) + (1 - w) * np.linalg.inv(_matrices(f["wide_inverse"]))
            yield _estimates(f, own * a + (1 - own) * b, spread + w * (1 - w) * off[:, :, None] * off[:, None, :])


def estimate(counts: DataFrame) -> DataFrame:
    """Centre and inverse covariance for the ``_group`` of every language and source of a table of counts.

    Documents that fail the base rules do not take part.
    """
    spark = counts.sparkSession
    folder = work_dir(spark, "outliers")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vectors = stored(counts.where(~base_failed()).withColumns(_vector()).select(F.array(*_levels()).alias("levels"), *VECTOR), "vectors")
    wider = vectors.select(F.col("levels")[0].alias("_group"), F.col("levels")[1].alias("language")).distinct()
    wider = stored(wider, "wider")
    vectors = vectors.select(F.explode("levels").alias("_group"), *VECTOR)

    n = len(VECTOR)
    start = [F.lit(float(1 / (4 * FLOOR[i] ** 2)) if i == j else 0.0) for i in range(n) for j in range(n)]
    medians = F.array(*(F.percentile_approx(v, 0.5, 1000) for v in VECTOR))
    first = vectors.groupBy("_group").agg(F.count("*").alias("size"), medians.alias("_centre"))
    current = stored(first.withColumn("_inverse", F.array(*start)), "start")
    products = [F.col(a) * F.col(b) for a in VECTOR for b in VECTOR]
    sums = F.array(*(F.sum(c) for c in [*VECTOR, *products]))
    for step in range(STEPS + 1):
        placed = _beside(vectors, current).groupBy("_group").agg(F.percentile_approx(_distance(), 0.5, 1000).alias("median"))
        half = stored(current.join(placed, "_group"), f"half-{step}")
        if step < STEPS:
            inner = _beside(vectors, half).where(_distance() <= F.col("median"))
            current = stored(inner.groupBy("_group", "size").agg(F.count("*").alias("n"), sums.alias("sums")).mapInPandas(_from_moments, ESTIMATE), f"estimate-{step}")
    found = stored(half.mapInPandas(_rescaled, ESTIMATE), "groups")

    def blend(groups: DataFrame, wide: DataFrame) -> DataFrame:
        """``groups`` have the name of their wider group as ``wide``."""
        return groups.join(wide.select(F.col("_group").alias("wide"), F.col("_centre").alias("wide_centre"), F.col("_inverse").alias("wide_inverse")), "wide").mapInPandas(
            _blended, ESTIMATE
        )

    languages = blend(found.where("_group like 'language %'").withColumn("wide", F.lit("all")), found)
    sources = blend(found.join(wider.withColumnRenamed("language", "wide"), "_group"), languages)
    return stored(sources.select("_group", "_centre", "_inverse"), "blended")


def judge(docs: DataFrame, farthest: float = FARTHEST, keep_columns: bool = False) -> DataFrame:
    """Base rules and the outlier verdict for every document.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``. Null and empty texts
    have no words; null languages and sources form groups of their own. Repeated
    rows count as often as they come. An empty table gives no rows.

    Returns doc_id, the text's counts, base_failed, the squared ``distance`` from
    the documents of its language and source (null where the base rules fail)
    and kept: the base rules hold and the distance is at most ``farthest``. With
    ``keep_columns`` the columns of ``docs`` come first, unless they have one of
    these names, and every text is counted twice instead of being shuffled.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "text-counts")
    with_counts(docs.select("doc_id", "lang", "source", "text")).drop("text").write.parquet(folder)
    counts = spark.read.parquet(folder)
    estimates = estimate(counts)
    if keep_columns:
        counts = with_counts(docs.drop("base_failed", "distance", "kept"))
    failed = F.coalesce(base_failed(), F.lit(True))
    judged = _beside(counts.withColumns({"_group": _levels()[0], "base_failed": failed}), estimates, "left").withColumns(_vector())
    judged = judged.withColumn("distance", F.when(~F.col("base_failed"), _distance()))
    kept = ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= farthest)
    first = [c for c in (docs.columns if keep_columns else ["doc_id"]) if c not in {*COUNTS, "base_failed", "distance", "kept"}]
    return judged.select(*first, *COUNTS, "base_failed", kept.alias("kept"), "distance")
