"""Jobs that run each operator with production settings on the Parquet tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    count,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from curbcast.llm import (
    chat,
    decontamination,
    jaccard,
    neighbours,
    packing,
    token_files,
    warc,
)
from curbcast.llm.quality import QualityModel, train_quality
from curbcast.llm.tokenizing import Encoder, vocabulary_path
from curbcast.llm.toxicity import ToxicityModel, train_toxicity
from curbcast.llm.url_filter import ALLOW, BLOCK, classify_urls
from curbcast.session import new_scratch_path, create_small_dataframe
from curbcast.sources.files import resolve_path

# Minimum score for a text to be classified as toxic or as high quality.
SCORE_THRESHOLD = 0.3
END_ID = 1

# Host, path prefix and action.
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)

# For each label: the number of folds, and the fold held out from training.
_HOLDOUT_FOLDS = {"toxic": (4, 2), "quality": (5, 0)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(resolve_path(data_dir, f"{name}.parquet"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on ``URL_RULES`` and the aliases that the pages declare."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, action string"
    )
    return classify_urls(read_table(spark, data_dir, "pages"), rules)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Build training examples, then count and hash each conversation's turns and trainable text.

    Both are parsed back from the formatted examples.
    """
    turn_lines = transform(
        chat.parse_turns(col("text")),
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    parsed_examples = chat.build_training_examples(turns).select(
        "conv_id",
        when(col("is_whole"), turn_lines).alias("lines"),
        struct("n_turns", chat.trainable_text().alias("text")).alias("reply"),
        length("text").alias("chars"),
    )
    replies = sort_array(collect_list("reply"))["text"]
    return parsed_examples.groupBy("conv_id").agg(
        F.max(size("lines")).cast("long").alias("n_turns"),
        F.max(_sha256(col("lines"))).alias("turns_sha256"),
        F.sum(length("reply.text")).alias("loss_chars"),
        _sha256(replies).alias("loss_sha256"),
        F.sum("chars").alias("formatted_chars"),
        count("*").alias("n_examples"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination by matched words and matched items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_overlaps(docs, items).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        _sha256(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (size("hit_words") > 0).alias("contaminated"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose five-word shingle sets have a Jaccard similarity of at least 0.75."""
    return jaccard.cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return train_toxicity(*_load_training_tables(spark, data_dir, "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on three quarters of the labels and score every document."""
    model = toxicity_model(spark, data_dir)
    return _score_documents(
        read_table(spark, data_dir, "documents"), model.score("text"), "toxic"
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    return train_quality(*_load_training_tables(spark, data_dir, "quality"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on four fifths of the labels and score every document."""
    model = quality_model(spark, data_dir)
    return _score_documents(
        read_table(spark, data_dir, "documents"), model.score("text"), "quality"
    )


def packing_encoder(tokenizer_dir: str | None = None) -> Encoder:
    return Encoder(vocabulary_path("byte_bpe_50k.json", tokenizer_dir), END_ID)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences and return each piece's position and checksum."""
    docs = read_table(spark, data_dir, "documents")
    return with_checksum(packing.pack_pieces(docs, packing_encoder(tokenizer_dir)))


def token_file_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read back each document's position and checksum."""
    path = out_dir or new_scratch_path(spark)
    encoder = Encoder(vocabulary_path("word_bpe_49k.json", tokenizer_dir), END_ID)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), path, encoder
    )
    return with_checksum(token_files.read_token_files(spark, path))


def web_archive_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, then read back each page's record metadata."""
    path = out_dir or new_scratch_path(spark)
    warc.write_warc(read_table(spark, data_dir, "pages"), path)
    records = warc.resolve_revisits(warc.read_warc(spark, path, with_payloads=False))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def with_checksum(df: DataFrame) -> DataFrame:
    """Replace the token ``ids`` column with its CRC-32 checksum, ``ids_crc32``."""
    return df.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _load_training_tables(
    spark: SparkSession, data_dir: str, label: str
) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "labels").filter(~_is_held_out(label))
    labels = labels.select("doc_id", col(label).alias("label"))
    return read_table(spark, data_dir, "documents"), labels


def _is_held_out(label: str) -> Column:
    n_folds, holdout_fold = _HOLDOUT_FOLDS[label]
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds == holdout_fold


def _score_documents(docs: DataFrame, score: Column, label: str) -> DataFrame:
    scored = docs.select(
        "doc_id", _is_held_out(label).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= SCORE_THRESHOLD).cast("int"))


def _sha256(texts: Column, separator: str = "") -> Column:
    return sha2(array_join(texts, separator), 256)
