"""Select documents and labels for model training."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, xxhash64

from skyheft.llm.expressions import sanitized_text
from skyheft.sources.scratch import materialize


@dataclass(frozen=True)
class Holdout:
    """A holdout split of rows where ``crc32(str(doc_id)) % folds == fold``. Null ids are never held out."""

    folds: int
    fold: int

    def contains_row(self) -> Column:
        """Return a boolean column that is true for held-out rows."""
        return (crc32(col("doc_id").cast("string")) % self.folds).eqNullSafe(self.fold)

    def remove_from(self, df: DataFrame) -> DataFrame:
        """Drop held-out rows and return the training split."""
        return df.filter(~self.contains_row())


def get_consistent_labels(labels: DataFrame, key: str = "doc_id") -> DataFrame:
    """Deduplicate labels to one row of ``key`` and ``label`` per id.

    Rows with a null id or a label other than 0 or 1 are dropped, as are ids with conflicting labels.
    """
    valid = labels.select(key, col("label").cast("int")).filter(
        col(key).isNotNull() & col("label").isin(0, 1)
    )
    label_ranges = valid.groupBy(key).agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for a sample of at most ``max_examples`` labelled documents.

    Sampling uses a hash of the id, so it is independent of partitioning. For duplicate ids, the text that
    sorts first is kept. Only texts with duplicate ids are shuffled.
    """
    candidates = get_consistent_labels(labels).join(
        docs.groupBy("doc_id").count(), "doc_id"
    )
    sample = materialize(
        candidates.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples), "sample"
    )
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    unique, duplicates = (
        texts.join(broadcast(sample.filter(cond)), "doc_id")
        for cond in ("count = 1", "count > 1")
    )
    deduplicated = duplicates.groupBy("doc_id", "label").agg(
        F.min("text").alias("text")
    )
    return unique.select("doc_id", "label", "text").union(deduplicated)
