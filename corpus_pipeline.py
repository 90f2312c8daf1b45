"""Five-stage pipeline that converts a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages
except the last preserve their input columns, regardless of column names. Texts are never truncated,
null text is treated as empty, and empty input produces empty output. Duplicate rows are processed
identically until the fourth stage deduplicates them.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dutybook.cli import main
from dutybook.llm import (
    jaccard_join,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
)
from dutybook.llm.queries import (
    build_checksummed_pieces,
    read_documents,
    train_quality_model,
)
from dutybook.plans.run import open_run
from dutybook.sources.raw import RawTables


def drop_outliers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop outliers within each language and source, and documents with null or empty text."""
    return quality_rules.filter_by_quality_rules(docs)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality, treating null text as empty.

    The classifier is trained on the raw corpus in ``sf_dir``, which still contains the negative
    examples already filtered out of ``docs``.
    """
    return quality_classifier.filter_by_quality_score(
        docs, train_quality_model(spark, sf_dir)
    )


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines found in at least ten documents and update ``n_chars``. No rows are dropped."""
    return line_dedup.drop_common_lines(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicate documents and duplicate rows, keeping the lowest ID in each group."""
    return jaccard_join.drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each piece with its token ``ids`` and position."""
    return packing.pack_pieces(build_checksummed_pieces(docs), docs.count())


STAGES = [
    ("quality_rules", drop_outliers),
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is written to ``out_dir`` under the stage name and read by the next stage.
    Rerunning with the same directory resumes after the last completed stage.
    """
    pipeline_run = open_run(
        "corpus_pipeline", RawTables(spark, sf_dir), ["documents", "labels"], out_dir
    )
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = pipeline_run.write(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    main(available={"run": run})
