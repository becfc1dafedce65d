"""Bounded training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on. The choice is by a hash of the id.
SAMPLE_ROWS = 20_000


def is_held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a document is kept out of every fit: a fifth of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int = SAMPLE_ROWS
                   ) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents not held out.

    The sampled ids are few by construction, so they are broadcast and no text is shuffled.
    """
    sample = (labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
              .where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~is_held_out())
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    return docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("text", "label")
