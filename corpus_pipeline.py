"""Convert raw documents into packed training sequences.

The toxicity and quality filters run first, so the similarity join processes less text and the
document retained from each near-duplicate cluster has already passed both. Both classifiers are
trained on the labelled documents in ``sf_dir`` and then score the stage's input.

The four filters return rows unchanged, with all their columns. Null text is treated as an empty
string, and empty input produces empty output. Duplicate rows receive the same classifier scores
and are then deduplicated.
"""

import argparse
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from curbcast.llm import decontamination, jaccard, jobs, packing
from curbcast.llm.staging import scratch, stored

# Spark's default batch sizes suit small rows. Batches of full documents would each use tens of
# megabytes of on-heap and off-heap memory, and executors retain their peak memory across stages.
DOCUMENT_BATCH_CONFIG = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def _with_document_batch_config(stage: Stage) -> Stage:
    """Wrap a stage to apply ``DOCUMENT_BATCH_CONFIG`` without overriding session settings."""

    @wraps(stage)
    def wrapper(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in DOCUMENT_BATCH_CONFIG.items():
            spark.conf.set(key, spark.conf.get(key, value))
        return stage(spark, docs, sf_dir)

    return wrapper


@_with_document_batch_config
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return docs.filter(
        jobs.toxicity_model(spark, sf_dir).score("text") < jobs.SCORE_THRESHOLD
    )


@_with_document_batch_config
def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return docs.filter(
        jobs.quality_model(spark, sf_dir).score("text") >= jobs.SCORE_THRESHOLD
    )


@_with_document_batch_config
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    return jaccard.drop_near_duplicates(docs)


@_with_document_batch_config
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.drop_contaminated(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )


@_with_document_batch_config
def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the pieces of all packed sequences, each with its token ids and their CRC-32."""
    pieces = packing.pack_pieces(docs, jobs.packing_encoder())
    return pieces.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with scratch(spark) as store:
        for stage in filter_stages:
            docs = store(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with the documents, labels and benchmark")
    parser.add_argument("out", help="new folder for the sequences, as Parquet")
    args = parser.parse_args(argv)
    pieces = run(
        SparkSession.builder.appName("corpus pipeline").getOrCreate(), args.data
    )
    packing.assemble_sequences(pieces, pad_id=jobs.END_ID).write.parquet(args.out)


if __name__ == "__main__":
    main()
