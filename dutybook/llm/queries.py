"""Each operator applied to a folder with ``documents.parquet``, with its production settings.

Bulky outputs, such as token ids and cleaned texts, are reported by their digests.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dutybook.llm import (
    jaccard_join,
    licenses,
    line_dedup,
    packing,
    phrase_fingerprints,
    piece_encoding,
    quality_classifier,
    quality_rules,
    token_counts,
    training_order,
)
from dutybook.llm.nbsvm import LinearModel
from dutybook.llm.vocabulary import resolve_tokenizer_path

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
CONTEXT_TOKENS = 1024
# End-of-document token ids for packed sequences and for shards.
PACKING_END_ID = 0
SHARD_END_ID = 50256
# Labels are split into this many folds by id, and one fold is held out from training.
LABEL_FOLDS = 4
HELD_OUT_FOLD = 2


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB reference implementation from ``sql/<name>.sql``."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it is an inlier for its language and source."""
    results = quality_rules.evaluate_quality_rules(read_documents(spark, data_dir))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    distance = F.round("distance", 3).alias("distance")
    return results.select("doc_id", *count_cols, "base_failed", "kept", distance)


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = token_counts.count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_BPE_FILE)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def build_checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces for packing, adding an ``ids_crc32`` checksum of ``ids``."""
    pieces = packing.split_into_pieces(
        docs, resolve_tokenizer_path(BYTE_BPE_FILE), PACKING_END_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    docs = read_documents(spark, data_dir)
    return packing.pack_pieces(build_checksummed_pieces(docs).drop("ids"), docs.count())


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text."""
    round_tripped = piece_encoding.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_MODEL_FILE)
    )
    return round_tripped.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def file_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's license. The corpus must have a ``path`` column."""
    return licenses.scan_licenses(read_documents(spark, data_dir))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Lempel-Ziv signature and fingerprint."""
    return phrase_fingerprints.fingerprints(read_documents(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its group at Jaccard similarity 0.8."""
    return jaccard_join.find_similar_groups(read_documents(spark, data_dir))


def near_duplicate_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first exact copy and near-duplicate count of each document that has words."""
    return jaccard_join.count_links(
        jaccard_join.find_similar_pairs(read_documents(spark, data_dir))
    )


def training_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, key: str = "epoch-0"
) -> DataFrame:
    """Write the corpus as token shards in the order set by ``key``, and return the shard index."""
    docs = read_documents(spark, data_dir)
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE_FILE)
    return training_order.write_training_order(
        docs, tokenizer_path, SHARD_END_ID, key, out_dir
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts, and a digest of its cleaned text."""
    cleaned = line_dedup.compute_line_removals(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    text_digest = F.sha2("text", 256).alias("kept_sha256")
    return cleaned.select("rest.doc_id", "n_lines", "n_dropped", text_digest)


def is_held_out() -> Column:
    """Return whether a document is in the fold held out to evaluate the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % LABEL_FOLDS == HELD_OUT_FOLD


def train_quality_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """The classifier of ``quality`` in ``labels.parquet``, fitted without the held-out fold."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out())
    train_labels = labels.select("doc_id", F.col("quality").alias("label"))
    return quality_classifier.train(read_documents(spark, data_dir), train_labels)


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label."""
    model = train_quality_model(spark, data_dir)
    scored = quality_classifier.quality_scores(read_documents(spark, data_dir), model)
    predicted = (
        (F.col("score") >= quality_classifier.MIN_SCORE).cast("int").alias("predicted")
    )
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


JOBS = (
    quality_outliers,
    quality_predictions,
    common_line_removal,
    near_duplicate_groups,
    near_duplicate_links,
    document_fingerprints,
    file_licenses,
    document_lengths,
    piece_round_trip,
    packing_layout,
    training_shards,
)
