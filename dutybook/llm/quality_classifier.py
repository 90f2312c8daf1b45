"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dutybook.llm.batches import find_runs, slice_batches, make_text_udf, sanitize_text
from dutybook.llm.nbsvm import FEATURE_BITS, Example, LinearModel
from dutybook.llm.words import TokenizedTexts, hash_strings, mix64

MIN_SCORE = 0.7
# The model is fitted on the driver, so the training sample is capped in rows and bytes.
MAX_EXAMPLES = 10_000
MAX_EXAMPLE_BYTES = 24 << 20

# Word shapes keep punctuation and symbols, and collapse each letter or digit run to a, A or 0.
_SHAPE_RULES = ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_bytes: int = MAX_EXAMPLE_BYTES,
) -> LinearModel:
    """Fit a model to the texts of ``docs`` whose ``doc_id`` has a ``label`` of 0 or 1.

    Whole texts are sampled in order of their id hash until ``max_examples`` or ``max_bytes`` is
    reached. Null ids, other labels and ids with conflicting labels are ignored, and duplicate rows
    count once. With fewer than two classes, the model gives every text the same score: the
    smoothed positive rate, which is 0.5 if there are no examples.
    """
    valid_labels = labels.select("doc_id", F.col("label").cast("int")).filter(
        "label IN (0, 1)"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .filter("label IN (0, 1)")
    )
    texts = docs.select("doc_id", sanitize_text()).withColumn(
        "content", F.xxhash64("text")
    )
    doc_sizes = texts.select(
        "doc_id", "content", F.octet_length("text").alias("size")
    ).distinct()
    eligible = doc_sizes.filter(F.col("size") <= max_bytes).join(
        consistent_labels, "doc_id"
    )
    candidates = (
        eligible.orderBy(F.xxhash64("doc_id"), "content").limit(max_examples).toArrow()
    )
    n_within_budget = sum(
        total <= max_bytes for total in accumulate(candidates["size"].to_pylist())
    )

    sample_keys = docs.sparkSession.createDataFrame(
        candidates[:n_within_budget], eligible.schema
    )
    sample = texts.join(F.broadcast(sample_keys), ["doc_id", "content"]).distinct()
    sample_table = sample.select("content", "label", "text").toArrow()
    sorted_table = sample_table.sort_by(
        [("content", "ascending"), ("label", "ascending")]
    )
    batches = slice_batches(sorted_table.to_batches(max_chunksize=100))
    examples = [example for batch in batches for example in features(batch["text"])]
    return LinearModel.fit(examples, sorted_table["label"].to_numpy() == 1)


def quality_scores(docs: DataFrame, model: LinearModel) -> DataFrame:
    """Return ``doc_id`` and a quality ``score`` from 0 to 1 for every row, regardless of its id.

    The score depends only on the text. Null texts and texts with no words are scored by the bias
    alone. Long texts are not truncated, other columns are ignored, and empty input yields no rows.
    """
    return docs.select("doc_id", _score_column(docs, model).alias("score"))


def filter_by_quality_score(
    docs: DataFrame, model: LinearModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep the rows whose quality score is at least ``min_score``, preserving all columns."""
    return docs.filter(_score_column(docs, model) >= min_score)


def features(texts: pa.Array) -> list[Example]:
    """Extract hashed indicators of each text's word unigrams, bigrams and word-shape n-grams.

    Shapes, which also encode whether a word repeats the previous one, generalise to words and
    languages unseen in training. Each of the two feature families is L2-normalised, so that neither
    text length nor vocabulary size outweighs the shape features.
    """
    words = TokenizedTexts.of(texts)
    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shapes = words.vocabulary
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    encoded_shapes = shapes.dictionary_encode()
    shape_hashes = hash_strings(encoded_shapes.dictionary)[
        encoded_shapes.indices.to_numpy()
    ][words.codes]
    shape_hashes[1:] += (word_hashes[1:] == word_hashes[:-1]) & (
        words.owners[1:] == words.owners[:-1]
    )

    # Each key packs the text index, feature family and hash bucket, from high bits to low.
    hash_bits, keys = FEATURE_BITS - 1, []
    for family, (hashes, max_width) in enumerate([(word_hashes, 2), (shape_hashes, 3)]):
        for width in range(1, max_width + 1):
            starts, ngrams = words.ngrams(hashes, width)
            buckets = (mix64(ngrams) >> (64 - hash_bits)).view(np.int64)
            keys.append((2 * words.owners[starts] + family) << hash_bits | buckets)
    sorted_keys = np.sort(np.concatenate(keys))
    unique_keys = sorted_keys[find_runs(sorted_keys)[0]]
    _, family_sizes = find_runs(unique_keys >> hash_bits)
    values = np.repeat(family_sizes**-0.5, family_sizes).astype(np.float32)
    text_idx, feature_idx = np.divmod(unique_keys, 1 << FEATURE_BITS)
    splits = np.searchsorted(text_idx, np.arange(1, len(texts)))
    return list(
        map(
            Example,
            np.split(feature_idx.astype(np.int32), splits),
            np.split(values, splits),
        )
    )


def _score_column(docs: DataFrame, model: LinearModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(partial(_predict_probabilities, broadcast_model), "double")(
        F.col("text")
    )


def _predict_probabilities(model: Broadcast, texts: pa.Array) -> np.ndarray:
    return model.value.probabilities(features(texts))
