"""Bounded sampling of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from curbcast.llm.staging import broadcast_if_small
from curbcast.llm.texts import sanitise_text
from curbcast.session import materialize


def labelled_sample(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Sample up to ``max_documents`` by id hash, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label``; labels other than 0 or 1 are ignored. Both tables are
    deduplicated by id, keeping the maximum label and text.
    """
    labels = labels.filter(col("label").cast("int").isin(0, 1))
    labels = labels.groupBy("doc_id").agg(F.max("label").cast("int").alias("label"))
    sampled_labels = materialize(
        labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    )
    labelled_docs = docs.select("doc_id", "text").join(
        broadcast_if_small(sampled_labels), "doc_id"
    )
    return labelled_docs.groupBy("doc_id", "label").agg(
        F.max(sanitise_text("text")).alias("text")
    )
