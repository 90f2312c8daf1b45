"""Detect each file's licence from its own text or from its ancestor folders.

Everything here is Spark SQL; no Python runs on the executors.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dutybook.llm.license_templates import TEMPLATES
from dutybook.operators.skew import join_skewed, look_up
from dutybook.sources.scratch import Scratch, stage

MIN_SIMILARITY = 0.75
# Assigned to a licence file that matches no template.
UNKNOWN = "unknown"
LICENSE_FILE_NAME = r"(?i)^(licen[sc]e|copying|unlicense)([._-]|$)"
# Templates are broadcast, so their total length is limited.
MAX_TEMPLATE_CHARS = 10_000_000
# The longest standard header (BSD-3-Clause) has a preamble, three clauses and a disclaimer.
HEADER_PARAGRAPHS = 5

_FILE_KEY = ["doc_id", "path"]
_WORD = r"[\p{L}\p{N}]+"
_EMPTY_LINE = r"\n\h*+\r?\n"
# A line that is blank or has only comment markers, which are words in batch files, m4 and Fortran.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+(?:(?i:rem|dnl|c)\h*+\r?)?\n"
# English stop words occur in almost any text. They are scored, but avoided as anchor terms.
_STOP_WORDS = (
    "a all an and any are as at be but by can for from if in into is it its may not of on one or "
    "so that the this to under was will with without you your"
).split()


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``license``, ``similarity`` and source file ``stated_in`` per ``doc_id`` and ``path``.

    Every line, paragraph and block between blank lines is a candidate header, as is the full text
    of a licence file. Lines with only comment markers also separate paragraphs. Spans of adjacent
    paragraphs detect a header within a longer comment. The passage with the highest TF-IDF cosine
    similarity to a template determines the file's licence, if it reaches ``min_similarity``. If a
    whole licence file matches a multi-paragraph template, that takes precedence over any licence
    quoted in its passages.

    A file with no licence of its own takes that of the licence file in its nearest ancestor folder,
    and is marked ``inherited``. A licence file that matches no template is ``UNKNOWN``, and still
    blocks inheritance from higher folders. With no declared or inherited licence, it is null.

    Rows with the same id and path, including nulls, are treated as one file. A null or empty text
    declares no licence, and a null path inherits none. Ties are broken by licence name, then path.
    Long texts are not truncated, other columns are ignored, and empty input returns no rows.
    """
    files = files.select(*_FILE_KEY, F.make_valid_utf8("text").alias("text"))
    with Scratch(files.sparkSession) as scratch:
        weights = scratch.stage(_template_weights(files.sparkSession, templates))
        unseen_idf = _idf(len(templates), F.lit(0))
        passages = _extract_candidate_passages(
            files, weights, unseen_idf, min_similarity
        )
        scores = _compute_cosine_similarities(passages, weights, unseen_idf)
        declared_licenses = stage(
            _select_best_match_per_file(
                files, scores.filter(F.col("similarity") >= min_similarity)
            )
        )
    return _inherit_licenses(declared_licenses)


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD), 0)


def _term_frequencies(text: Column) -> Column:
    """Explode a text into one row per distinct ``term``, with its log-scaled frequency ``tf``."""

    def count_runs(words: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(words))
        starts = F.filter(
            indices, lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1))
        )
        return _evaluate_once(
            starts, lambda run_starts: _count_term_runs(words, run_starts)
        )

    return F.inline(_evaluate_once(F.sort_array(_words(text)), count_runs))


def _count_term_runs(words: Column, starts: Column) -> Column:
    def to_term_frequency(start: Column, end: Column) -> Column:
        return F.struct(
            F.get(words, start).alias("term"), (1 + F.log(end - start)).alias("tf")
        )

    runs = F.zip_with(starts, F.slice(starts, 2, F.size(starts)), to_term_frequency)
    return F.filter(runs, lambda entry: entry["term"].isNotNull())


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _idf(license_count: int, doc_frequency: Column) -> Column:
    """Return the smoothed IDF of a term found in the templates of ``doc_frequency`` licences."""
    return 1 + F.log((1 + license_count) / (1 + doc_frequency))


def _template_weights(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Build unit TF-IDF vectors as ``license``, ``template``, ``term``, ``idf``, ``weight`` rows.

    ``is_long`` marks templates with multiple paragraphs.
    """
    template_texts = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    if not 0 < sum(len(text) for _, text in template_texts) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"templates must have from 1 to {MAX_TEMPLATE_CHARS} characters"
        )
    rows = [
        F.struct(*map(F.lit, (i, *entry))) for i, entry in enumerate(template_texts)
    ]
    templates_df = (
        spark.range(1)
        .select(F.inline(F.array(*rows)))
        .toDF("template", "license", "text")
    )
    is_long = F.col("text").rlike(_PARAGRAPH_BREAK).alias("is_long")
    terms = templates_df.select(
        "template", "license", is_long, _term_frequencies(F.col("text"))
    )
    doc_frequency = F.size(F.collect_set("license").over(Window.partitionBy("term")))
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    with_idf = terms.withColumn("idf", _idf(len(templates), doc_frequency))
    return with_idf.withColumn("weight", weight / norm).drop("tf")


def _select_anchor_terms(weights: DataFrame, min_similarity: float) -> list[str]:
    """Return the anchor terms: a passage must contain at least one to match any template.

    Cosine similarity is bounded by the norm of the template vector over the shared terms. Each
    template can thus omit its most generic terms, as long as their norm stays below the threshold.
    """
    sort_cols = [~F.col("term").isin(_STOP_WORDS), F.length("term"), "term"]
    template_window = Window.partitionBy("template").orderBy(*sort_cols)
    cumulative_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(template_window))
    anchors = weights.withColumn("reach", cumulative_norm).filter(
        F.round("reach", 9) >= min_similarity
    )
    return sorted(term for (term,) in anchors.select("term").distinct().collect())


def _extract_candidate_passages(
    files: DataFrame, weights: DataFrame, unseen_idf: Column, min_similarity: float
) -> DataFrame:
    """Return the distinct passages that could match a template, of ``kind`` part, span or whole.

    A candidate contains an anchor term, and template terms make up enough of its squared norm. Each
    occurrence of a template term adds at most 4 / e times its squared IDF, and each other distinct
    term adds at least its own squared IDF. Both bounds are checked within the row.
    """
    anchors = _select_anchor_terms(weights, min_similarity)
    idf_by_term = dict(weights.select("term", "idf").distinct().collect())
    max_contribution = 4 / math.e * max(idf_by_term.values(), default=0) ** 2

    def contains_anchor(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(anchors))

    def has_enough_template_terms(words: Column) -> Column:
        def meets_norm_bound(unseen_words: Column) -> Column:
            known_upper_bound = max_contribution * (
                F.size(words) - F.size(unseen_words)
            )
            unseen_lower_bound = unseen_idf**2 * F.size(F.array_distinct(unseen_words))
            return known_upper_bound >= min_similarity**2 * (
                known_upper_bound + unseen_lower_bound
            )

        return _evaluate_once(
            F.filter(words, lambda word: ~word.isin(list(idf_by_term))),
            meets_norm_bound,
        )

    def may_match(passage: Column) -> Column:
        return _evaluate_once(
            _words(passage),
            lambda words: contains_anchor(words) & has_enough_template_terms(words),
        )

    def tag_passages(kind: str, texts: Column) -> Column:
        def add_kind(passage: Column) -> Column:
            return F.struct(F.lit(kind).alias("kind"), passage.alias("text"))

        return F.transform(F.array_distinct(texts), add_kind)

    text = F.col("text")
    paragraphs = F.filter(
        F.split(text, _PARAGRAPH_BREAK), lambda part: part.rlike(_WORD)
    )
    all_passages = F.concat(
        tag_passages(
            "part",
            F.concat(F.split(text, "\n"), paragraphs, F.split(text, _EMPTY_LINE)),
        ),
        tag_passages("span", _evaluate_once(paragraphs, _paragraph_spans)),
        tag_passages("whole", F.array(F.when(_is_license_file(), text))),
    )
    candidates = F.inline(
        F.filter(all_passages, lambda passage: may_match(passage["text"]))
    )
    return (
        files.filter(contains_anchor(_words(text)))
        .select(*_FILE_KEY, candidates)
        .distinct()
    )


def _paragraph_spans(paragraphs: Column) -> Column:
    """Return the text of every span of 2 to ``HEADER_PARAGRAPHS`` consecutive paragraphs."""

    def build_spans(length: int) -> Column:
        spans = F.transform(paragraphs, lambda _, i: F.slice(paragraphs, i + 1, length))
        return F.filter(spans, lambda span: F.size(span) == length)

    spans = F.concat(*map(build_spans, range(2, HEADER_PARAGRAPHS + 1)))
    return F.transform(spans, lambda span: F.array_join(span, "\n"))


def _compute_cosine_similarities(
    passages: DataFrame, weights: DataFrame, unseen_idf: Column
) -> DataFrame:
    """Compute the cosine ``similarity`` of each passage to each template it shares a term with.

    Spans are compared only with long templates, because part of one header can equal another
    licence's entire grant, as the first two of the three BSD clauses do. ``is_decisive`` marks a
    match between a whole licence file and a long template.
    """
    postings = F.collect_list(F.struct("template", "license", "weight")).alias(
        "postings"
    )
    inverted_index = F.broadcast(weights.groupBy("term", "idf").agg(postings))
    passage_key = [*_FILE_KEY, "kind", "passage"]
    hashed_passages = passages.withColumn("passage", F.xxhash64("text"))
    terms = hashed_passages.select(*passage_key, _term_frequencies(F.col("text"))).join(
        inverted_index, "term", "left"
    )
    passage_weight = F.col("tf") * F.coalesce("idf", unseen_idf)
    # A passage's dot product with itself, keyed by a null template, gives its squared norm.
    null = F.lit(None)
    self_posting = F.struct(
        null.alias("template"), null.alias("license"), passage_weight.alias("weight")
    )
    all_postings = F.concat(F.array(self_posting), F.coalesce("postings", F.array()))
    weight_pairs = terms.select(
        *passage_key, passage_weight.alias("own"), F.inline(all_postings)
    )
    dot_products = weight_pairs.groupBy(*passage_key, "template", "license").agg(
        F.expr("sum(own * weight) AS dot")
    )
    squared_norm = F.max(F.when(F.isnull("template"), F.col("dot"))).over(
        Window.partitionBy(*passage_key)
    )
    scores = dot_products.withColumn(
        "similarity", F.round(F.col("dot") / F.sqrt(squared_norm), 9)
    )
    template_flags = F.broadcast(weights.select("template", "is_long").distinct())
    eligible_scores = scores.join(template_flags, "template").filter(
        "is_long OR kind != 'span'"
    )
    is_decisive = F.expr("is_long AND kind = 'whole'").alias("is_decisive")
    return eligible_scores.select(*_FILE_KEY, "license", "similarity", is_decisive)


def _select_best_match_per_file(files: DataFrame, matches: DataFrame) -> DataFrame:
    """Return every file with the licence declared in its own text, if any."""
    fallback = F.when(_is_license_file(), UNKNOWN).alias("license")
    candidates = files.select(*_FILE_KEY, fallback).unionByName(
        matches, allowMissingColumns=True
    )
    sort_key = F.struct(~F.coalesce("is_decisive", F.lit(False)), _match_sort_key())
    best_match = F.min_by(F.struct("license", "similarity"), sort_key).alias("best")
    return candidates.groupBy(*_FILE_KEY).agg(best_match).select(*_FILE_KEY, "best.*")


def _inherit_licenses(declared_licenses: DataFrame) -> DataFrame:
    segments = F.filter(F.split("path", "/"), lambda segment: ~segment.isin("", "."))
    folder = F.slice(segments, 1, F.greatest(F.size(segments) - 1, F.lit(0)))
    with_folder = declared_licenses.withColumn("folder", folder)
    declaration = F.struct("license", "similarity", F.col("path").alias("stated_in"))
    folder_licenses = (
        with_folder.filter(_is_license_file())
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.min_by(declaration, _match_sort_key()).alias("above"))
    )
    depths = F.sequence(F.lit(0), F.array_size("folder"))
    ancestors = F.explode(
        F.transform(depths, lambda depth: F.slice("folder", 1, depth))
    )
    folder_ancestors = (
        with_folder.select("folder").distinct().withColumn("ancestor", ancestors)
    )
    nearest_licenses = (
        join_skewed(folder_ancestors, folder_licenses, "ancestor")
        .groupBy("folder")
        .agg(F.max_by("above", F.size("ancestor")).alias("above"))
    )
    is_inherited = F.isnull("license") & F.isnotnull("above")
    effective_license = F.when(F.isnotnull("license"), declaration).otherwise(
        F.col("above")
    )
    resolved = look_up(with_folder, nearest_licenses, "folder")
    resolved = resolved.select(
        *_FILE_KEY, effective_license.alias("found"), is_inherited.alias("inherited")
    )
    return resolved.select(*_FILE_KEY, "found.*", "inherited")


def _is_license_file() -> Column:
    return F.substring_index("path", "/", -1).rlike(LICENSE_FILE_NAME)


def _match_sort_key() -> Column:
    return F.struct(-F.coalesce("similarity", F.lit(0.0)), "license", "path")
