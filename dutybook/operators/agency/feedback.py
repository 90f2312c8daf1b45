"""Language-independent topic modeling of free-text visit feedback.

Words of the same theme co-occur, while stop words co-occur with everything. Each word gets a
low-dimensional embedding that is iteratively updated to the mean of its co-occurring words. Stop
words converge to the origin and each theme to its own direction, with a larger norm for rarer
themes. This is correspondence analysis by subspace iteration. Embeddings are stored in a DataFrame,
each iteration takes two joins, and only a dimensions-by-dimensions matrix reaches the driver.
"""

from functools import reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dutybook.functions.attendance import is_completed
from dutybook.functions.text import split_words
from dutybook.operators.skew import join_skewed, look_up
from dutybook.sources.scratch import Scratch, stage

# Dimensions of the first fit, doubled until the weakest component is too weak to be a theme.
INITIAL_DIMENSIONS = 20
NUM_TOP_TERMS = 6
NUM_ITERATIONS = 8
# Pseudo-count of texts that shrinks embeddings toward zero, so noise doesn't form a theme.
PRIOR_TEXTS = 2.0
# The theme cutoff is the last eigengap >= MIN_DROP that follows an eigenvalue >= MIN_STRENGTH.
MIN_DROP = 0.04
MIN_STRENGTH = 0.15
# A word is assigned to a theme only if their cosine similarity exceeds this threshold.
MIN_PURITY = 0.75
# Sentinel theme id for feedback that contains no lexicon word.
NO_THEME = -1


def feedback_themes(
    visits: DataFrame, themes: int | None = None, max_themes: int | None = None
) -> DataFrame:
    """Return ``tone``, ``terms``, ``mentions`` and ``share_pct`` per worker and theme.

    Each comment is assigned to the theme on which its words score highest. A theme is a
    ``complaint`` if its miss rate exceeds that of all visits with feedback, and ``praise``
    otherwise. Unless given, the number of ``themes`` is inferred from the data, limited only by
    the optional ``max_themes``. All words and comments are used for fitting, but identical texts
    are deduplicated.
    """
    if (themes or 2) < 2 or (max_themes is not None and max_themes < 2):
        raise ValueError("it takes at least two themes to tell them apart")
    with_feedback = visits.filter(F.isnotnull("worker_id") & (F.trim("feedback") != ""))
    comments = with_feedback.withColumn("text_id", F.xxhash64("feedback"))
    with Scratch(visits.sparkSession) as scratch:
        tokens = scratch.stage(_extract_word_occurrences(comments))
        lexicon = scratch.stage(_learn_lexicon(tokens, themes, max_themes, scratch))
        labeled = look_up(
            comments, _assign_texts_to_themes(tokens, lexicon), "text_id"
        ).fillna(NO_THEME, ["theme_id"])
        mentions = stage(
            labeled.groupBy("worker_id", "theme_id").agg(
                F.count("*").alias("mentions"),
                F.count_if(~is_completed()).alias("misses"),
            )
        )
        # Safe to broadcast: one row per theme.
        theme_summaries = F.broadcast(stage(_describe_themes(lexicon, mentions)))
    worker_total = F.sum("mentions").over(Window.partitionBy("worker_id"))
    share = (100 * F.col("mentions") / worker_total).alias("share_pct")
    return mentions.join(theme_summaries, "theme_id", "left").select(
        "worker_id", "theme_id", "tone", "terms", "mentions", share
    )


def _extract_word_occurrences(comments: DataFrame) -> DataFrame:
    """Return one row per distinct text and ``word``; ``others`` counts the text's other words."""
    texts = comments.select("text_id", "feedback").distinct()
    tokenized = texts.withColumn("words", F.array_distinct(split_words("feedback")))
    return tokenized.selectExpr(
        "text_id", "explode(words) AS word", "size(words) - 1D AS others"
    )


def _learn_lexicon(
    tokens: DataFrame, num_themes: int | None, max_themes: int | None, scratch: Scratch
) -> DataFrame:
    """Return the words assigned to a theme, with their ``theme_id``, ``leaning`` and ``mass``."""
    dims = max(max_themes or INITIAL_DIMENSIONS, 2 * (num_themes or 0))
    embeddings, center, eigvals, eigvecs = _fit_axes(tokens, dims, scratch)
    # Negatively associated words also use up dimensions, with negative eigenvalues. The loop ends
    # at the latest when dimensions exceed the vocabulary size, as the extra eigenvalues are zero.
    while not (num_themes or max_themes) and abs(eigvals).min() >= MIN_STRENGTH:
        dims *= 2
        embeddings, center, eigvals, eigvecs = _fit_axes(tokens, dims, scratch)

    eigvals = eigvals.clip(min=0)
    num_themes = num_themes or _count_themes(eigvals)
    # n themes span n - 1 dimensions.
    projection = _project(center, (eigvecs * np.sqrt(eigvals))[:, : num_themes - 1])
    return _assign_words_to_themes(
        scratch.stage(embeddings.select("word", "mass", projection.alias("place"))),
        num_themes,
    )


def _fit_axes(
    tokens: DataFrame, dims: int, scratch: Scratch
) -> tuple[DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Return word embeddings, their mean, and the eigenvalues and eigenvectors, largest first."""
    # Each text's word pair weights sum to 1, so long texts can't dominate the co-occurrences.
    weighted = tokens.filter("others > 0").withColumn(
        "pair", F.expr("1 / (others * (others + 1))")
    )
    initial_embedding = F.array(
        *[F.hash("word", F.lit(dim)) / 2**31 for dim in range(dims)]
    )
    embeddings = (
        weighted.select("word").distinct().withColumn("place", initial_embedding)
    )
    for _ in range(NUM_ITERATIONS):
        updated = scratch.stage(_update_embeddings(embeddings, weighted, dims))
        center, scatter, cross_products = _compute_moments(updated, dims)
        scales, eigvecs = np.linalg.eigh(scatter)
        whitening = eigvecs * np.where(scales > 1e-9, scales.clip(min=1e-9) ** -0.5, 0)
        embeddings = updated.select("word", _project(center, whitening).alias("place"))

    neg_eigvals, eigvecs = np.linalg.eigh(-cross_products)
    return updated, center, -neg_eigvals, eigvecs


def _update_embeddings(
    embeddings: DataFrame, weighted_tokens: DataFrame, dims: int
) -> DataFrame:
    """Return each word's context mean (``place``), previous embedding (``was``) and ``mass``."""
    embedded = join_skewed(weighted_tokens, embeddings, "word")
    vector, weight = F.col("place"), F.col("pair")
    text_window = Window.partitionBy("text_id")
    context = F.array(
        *[F.sum(vector[dim]).over(text_window) - vector[dim] for dim in range(dims)]
    )
    mass = F.sum(weight * F.col("others"))
    means = [
        F.sum(weight * F.col("pull")[dim]) / (mass + PRIOR_TEXTS) for dim in range(dims)
    ]
    by_word = embedded.withColumn("pull", context).groupBy("word", vector.alias("was"))
    return by_word.agg(F.array(*means).alias("place"), mass.alias("mass"))


def _compute_moments(
    embeddings: DataFrame, dims: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the embeddings' mean, scatter matrix and cross-products with their previous values."""
    weight = F.col("mass") + PRIOR_TEXTS
    factors = F.concat(F.array(F.col("mass") / weight, F.lit(1.0)), "place", "was")
    exploded = embeddings.select(
        "mass", "place", F.posexplode(factors).alias("row", "factor")
    )
    columns = [F.lit(1.0), *(F.col("place")[dim] for dim in range(dims))]
    products = [F.sum(weight * F.col("factor") * column) for column in columns]
    sums = np.zeros((2 * dims + 2, dims + 1))
    for row, *values in exploded.groupBy("row").agg(*products).collect():
        sums[row] = values
    center = sums[0, 1:] / (sums[0, 0] or 1)
    centering = np.vstack([-center, np.eye(dims)])
    return (
        center,
        centering.T @ sums[1 : dims + 2] @ centering,
        sums[dims + 2 :] @ centering,
    )


def _dot(vector: Column, dims: int) -> Column:
    return reduce(add, (F.col("place")[dim] * vector[dim] for dim in range(dims)))


def _project(origin: np.ndarray, directions: np.ndarray) -> Column:
    """Project ``place``, centered on ``origin``, onto each column of ``directions``."""
    affine_rows = np.vstack([directions, -origin @ directions]).T.tolist()
    matrix = F.from_json(F.lit(str(affine_rows)), "array<array<double>>")
    return F.transform(matrix, lambda row: _dot(row, len(origin)) + row[len(origin)])


def _count_themes(eigvals: np.ndarray) -> int:
    gaps = -np.diff(eigvals)
    cutoffs = np.flatnonzero((gaps >= MIN_DROP) & (eigvals[:-1] >= MIN_STRENGTH))
    return int(cutoffs[-1] if len(cutoffs) else gaps.argmax()) + 2


def _assign_words_to_themes(embeddings: DataFrame, num_themes: int) -> DataFrame:
    """Assign words to themes, anchoring each theme on the word least explained by earlier ones."""
    origin = np.zeros(num_themes - 1)
    norm = F.sqrt(_dot(F.col("place"), len(origin)))
    directions = np.zeros((len(origin), num_themes))
    for theme in range(num_themes):
        residual = (norm - F.array_max(_project(origin, directions))) * F.sqrt("mass")
        for (anchor,) in (
            embeddings.orderBy(residual.desc(), "word").select("place").take(1)
        ):
            directions[:, theme] = np.divide(anchor, np.linalg.norm(anchor) or 1)
    score = F.array_max("leanings").alias("leaning")
    theme_id = (F.array_position("leanings", score) - 1).cast("int").alias("theme_id")
    scored = embeddings.withColumn("leanings", _project(origin, directions))
    return scored.filter(score > MIN_PURITY * norm).select(
        "word", "mass", theme_id, score
    )


def _assign_texts_to_themes(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return the highest-scoring ``theme_id`` for each text that contains a lexicon word."""
    scores = (
        join_skewed(tokens, lexicon, "word")
        .groupBy("text_id", "theme_id")
        .sum("leaning")
    )
    top_theme = F.max_by("theme_id", F.struct("sum(leaning)", "theme_id"))
    return scores.groupBy("text_id").agg(top_theme.alias("theme_id"))


def _describe_themes(lexicon: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return each theme's ``tone``, and its top-ranked words as ``terms``."""
    rank_window = Window.partitionBy("theme_id").orderBy(
        F.expr("leaning * mass").desc(), "word"
    )
    ranked = lexicon.withColumn("rank", F.row_number().over(rank_window))
    sorted_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    top_words = ranked.filter(F.col("rank") <= NUM_TOP_TERMS).groupBy("theme_id")
    miss_rate = F.sum("misses") / F.sum("mentions")
    is_complaint = F.col("miss_rate") > mentions.agg(miss_rate).scalar()
    miss_rates = mentions.groupBy("theme_id").agg(miss_rate.alias("miss_rate"))
    tones = miss_rates.withColumn(
        "tone", F.when(is_complaint, "complaint").otherwise("praise")
    )
    return top_words.agg(F.array_join(sorted_words, " ").alias("terms")).join(
        tones, "theme_id"
    )
