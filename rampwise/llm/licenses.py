"""Detect the licence of every file in a directory tree, using only built-in Spark functions.

Notices and licence files are matched to templates by the cosine similarity of their sparse TF-IDF vectors over
unigrams and bigrams. A file without its own licence inherits one from the nearest enclosing directory that
contains a licence file. Texts are reduced to their notices before any shuffle, using prefilter terms derived from
the templates so that no sentence that could match is dropped.
"""

import re
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rampwise.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from rampwise.operators.keyed import attach, broadcast_if_small
from rampwise.operators.ordering import first_per_group
from rampwise.storage import materialize

MIN_SIMILARITY = 0.5
UNKNOWN = "Unknown"
# Sentences containing one of these keywords (case-insensitive) are also concatenated and matched as one notice.
_LICENSE_KEYWORD_PATTERN = "(?i)licen|copyright|rights reserved|permission|warrant|distribut|released|public domain"
_WORD_CHAR = r"[\p{L}\p{N}]"
_WORD_SEPARATOR = r"[^\p{L}\p{N}]++"
_LINE_MARGIN = r"[^\p{L}\p{N}\n]*+"
_LICENSE_FILE = r"(?i)^((un)?licen[cs]e|copying|copyright)([-_.](?!(py|js|ts|c|h|go|rs|rb|java|json)$)[\w.-]+)?$"
_SENTENCE_BREAK = r"[.!?]\s+(?!\d)|\n(?=[^\w\n]*+(\n|[A-Z][a-z]|SPDX))"
_PARAGRAPH_BREAK = r"\n\s*\n"


def _build_trie_pattern(terms: Sequence[str]) -> str:
    """Build a regex from sorted, distinct terms that tests each shared prefix only once."""
    if len(terms) == 1:
        return terms[0]
    branches = (
        prefix + _build_trie_pattern([term[1:] for term in group])
        for prefix, group in groupby(terms, lambda term: term[:1])
    )
    return f"(?:{'|'.join(branches)})"


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(f"{_WORD_CHAR}+"), F.lit(0))


def _extract_passages(files: DataFrame, sentences: Column) -> DataFrame:
    """Extract the ``passages`` to match: paragraphs for a licence file, otherwise the given ``sentences``."""
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), "path"), r"/(?:\.?/)+", "/")
    is_license_file = F.coalesce(
        F.substring_index("path", "/", -1).rlike(_LICENSE_FILE), F.lit(False)
    )
    paragraphs = F.when(is_license_file, F.split("text", _PARAGRAPH_BREAK))
    return files.select(
        "doc_id",
        "path",
        F.regexp_replace(normalized_path, r"/[^/]*\z", "").alias("directory"),
        is_license_file.alias("is_license_file"),
        F.coalesce(paragraphs, sentences, F.array()).alias("passages"),
    )


def _compute_term_frequencies(texts: DataFrame, key: str) -> DataFrame:
    """Compute the sublinear term frequency ``tf``, 1 + ln(count), per key and ``term`` (unigram or bigram)."""
    return (
        texts.select(key, _words("text").alias("words"))
        .select("*", F.posexplode("words").alias("at", "word"))
        .selectExpr(
            key, "explode(array(word, concat(word, ' ', get(words, at + 1)))) AS term"
        )
        .dropna()
        .groupBy(key, F.xxhash64("term").alias("term"))
        .agg((1 + F.ln(F.count("*"))).alias("tf"), F.first("term").alias("spelling"))
    )


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return the ``license``, ``idf`` and L2-normalized TF-IDF ``weight`` for each ``template`` and ``term``."""
    license_ids, texts = (F.lit(list(column)) for column in zip(*templates))
    templates_df = spark.range(0, 1, 1, 1).select(
        F.posexplode(texts).alias("template", "text")
    )
    idf = 1 + F.ln(
        (1 + len(templates)) / (1 + F.count("*").over(Window.partitionBy("term")))
    )
    weight = F.col("tf") * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    vectors = _compute_term_frequencies(templates_df, "template").withColumn("idf", idf)
    return materialize(
        vectors.withColumns(
            {"weight": weight / norm, "license": license_ids[F.col("template")]}
        ).drop("tf")
    )


def _unseen_term_idf(templates: Sequence[tuple[str, str]]) -> Column:
    return 1 + F.ln(F.lit(1 + len(templates)))


def _flag_prefilter_terms(vectors: DataFrame, min_similarity: float) -> dict[str, bool]:
    """Map each template term to whether it is a prefilter term. A text needs one to reach ``min_similarity``.

    Cosine similarity is bounded by the norm of the template's unit vector restricted to the terms in the text.
    Each template can therefore skip its lowest-weight, shortest words while their cumulative norm stays below the
    threshold. Every bigram is a prefilter term, which keeps the sentences of a long notice together.
    """
    is_bigram = F.col("spelling").contains(" ")
    window = Window.partitionBy("template").orderBy(
        is_bigram, F.col("weight") * F.length("spelling"), "spelling"
    )
    cumulative_norm = F.round(F.sqrt(F.sum(F.col("weight") ** 2).over(window)), 9)
    flagged = vectors.withColumn(
        "is_cue", is_bigram | (cumulative_norm >= min_similarity)
    )
    return dict(flagged.groupBy("spelling").agg(F.bool_or("is_cue")).collect())


def _can_reach_min_similarity(
    words: Column, vectors: DataFrame, unseen_idf: Column, min_similarity: float
) -> Column:
    """Check whether an upper bound on a text's cosine similarity to any template reaches ``min_similarity``.

    The bound is the largest fraction of the text vector's norm that template terms can account for. The squared
    tf of ``n`` occurrences lies between 1 and 2n - 1, so per-term counts are not needed.
    """
    terms_by_idf = (
        vectors.groupBy("idf").agg(F.collect_set("spelling")).orderBy("idf").collect()
    )

    def sum_squared_idfs(terms: Column) -> Column:
        def add_squared_idf(acc: Column, term: Column) -> Column:
            return acc + F.coalesce(
                *(
                    F.when(term.isin(idf_terms), idf**2)
                    for idf, idf_terms in terms_by_idf
                ),
                F.lit(0.0),
            )

        return F.aggregate(terms, F.lit(0.0), add_squared_idf)

    def meets_threshold(terms: Column) -> Column:
        known_terms = F.filter(
            terms,
            lambda term: term.isin(
                [spelling for _, idf_terms in terms_by_idf for spelling in idf_terms]
            ),
        )
        max_known_sq_norm = 2 * sum_squared_idfs(known_terms) - sum_squared_idfs(
            F.array_distinct(known_terms)
        )
        min_unseen_sq_norm = F.size(F.array_except(terms, known_terms)) * unseen_idf**2
        return (
            F.round(
                F.sqrt(
                    F.try_divide(
                        max_known_sq_norm, max_known_sq_norm + min_unseen_sq_norm
                    )
                ),
                9,
            )
            >= min_similarity
        )

    def append_bigrams(unigrams: Column) -> Column:
        bigrams = F.transform(
            unigrams, lambda word, i: F.concat(word, F.lit(" "), F.get(unigrams, i + 1))
        )
        return F.concat(unigrams, F.array_compact(bigrams))

    # Wrap the value in a single-element array so it is evaluated once, however often it is referenced.
    return F.exists(F.transform(F.array(words), append_bigrams), meets_threshold)


def _candidate_sentences(
    spark: SparkSession, templates: Sequence[tuple[str, str]], min_similarity: float
) -> Column:
    """Return the sentences of ``text`` that have a licence keyword or could reach ``min_similarity`` with a template.

    A single word counts as a licence name only if it is on its own line and matches a template word
    case-sensitively. Otherwise the German "Mit." and an emphatic "MIT!!" would be false positives.
    """
    vectors = _build_template_vectors(spark, templates)
    term_flags = _flag_prefilter_terms(vectors, min_similarity)
    prefilter_pattern = _build_trie_pattern(
        sorted(filter(term_flags.get, term_flags))
    ).replace(" ", _WORD_SEPARATOR)
    exact_word_pattern = _build_trie_pattern(
        sorted({word for _, text in templates for word in re.findall(r"[^\W_]+", text)})
    )
    standalone_pattern = F.lit(
        rf"\n{_LINE_MARGIN}({exact_word_pattern}){_LINE_MARGIN}(?![^\n])"
    )
    standalone_words = F.regexp_extract_all(
        F.concat(F.lit("\n"), "text"), standalone_pattern
    )

    def is_candidate(sentence: Column, standalone: Column) -> Column:
        is_standalone_word = F.array_contains(
            standalone, F.regexp_extract(sentence, f"{_WORD_CHAR}+", 0)
        )
        return sentence.rlike(_LICENSE_KEYWORD_PATTERN) | (
            F.lower(sentence).rlike(
                f"(?<!{_WORD_CHAR}){prefilter_pattern}(?!{_WORD_CHAR})"
            )
            & (
                sentence.rlike(f"{_WORD_CHAR}{_WORD_SEPARATOR}{_WORD_CHAR}")
                | is_standalone_word
            )
            & _can_reach_min_similarity(
                _words(sentence), vectors, _unseen_term_idf(templates), min_similarity
            )
        )

    sentences = F.split("text", _SENTENCE_BREAK)
    return F.transform(
        F.array(standalone_words),
        lambda standalone: F.filter(
            sentences, lambda sentence: is_candidate(sentence, standalone)
        ),
    )[0]


def match_templates(
    passages: DataFrame, templates: Sequence[tuple[str, str]] = TEMPLATES
) -> DataFrame:
    """Return the best-matching ``license`` and its ``similarity`` for each distinct ``passage`` id and ``text``.

    Document frequencies are computed over the templates, so a match does not depend on the rest of the corpus.
    Ties are broken by licence name, ascending. Passages that share no word with any template are omitted.
    """
    vectors = _build_template_vectors(passages.sparkSession, templates)
    idf = F.coalesce("idf", _unseen_term_idf(templates))
    weights = materialize(
        _compute_term_frequencies(passages, "passage")
        .join(
            broadcast_if_small(vectors.select("term", "idf").distinct()), "term", "left"
        )
        .select("passage", "term", (F.col("tf") * idf).alias("own_weight"))
    )
    dot_products = (
        weights.join(broadcast_if_small(vectors), "term")
        .groupBy("passage", "template", "license")
        .agg(F.sum(F.col("own_weight") * F.col("weight")).alias("product"))
    )
    norms = weights.groupBy("passage").agg(
        F.sqrt(F.sum(F.col("own_weight") ** 2)).alias("norm")
    )
    best_matches = first_per_group(
        dot_products, ["passage"], [F.round("product", 9).desc(), "license"]
    ).join(norms, "passage")
    return best_matches.select(
        "passage",
        "license",
        F.round(F.col("product") / F.col("norm"), 9).alias("similarity"),
    )


def _detect_direct_licenses(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Return the best match for each distinct ``notice``, preferring its full text over individual passages.

    The full text is matched both with and without the sentences that lack a licence keyword, since those may be
    ordinary text that happens to contain a prefilter term. A licence grant takes precedence over the
    "All rights reserved" statement that often precedes it.
    """
    notices = files.filter(F.size("passages") > 0).select(
        "notice", "is_license_file", "passages"
    )
    notices = first_per_group(notices, ["notice"], ["notice"])
    license_passages = F.filter(
        "passages",
        lambda text: F.col("is_license_file") | text.rlike(_LICENSE_KEYWORD_PATTERN),
    )
    full_texts = F.array(
        F.array_join(license_passages, "\n"), F.array_join("passages", "\n")
    )
    passages = notices.select(
        "notice", F.posexplode(F.concat(full_texts, "passages")).alias("part", "text")
    )
    passages = materialize(passages.withColumn("passage", F.xxhash64("text")))
    matches = match_templates(passages.select("passage", "text").distinct(), templates)
    matched = attach(passages.drop("text"), matches, ["passage"]).filter(
        F.col("similarity") >= min_similarity
    )
    order = [
        F.col("license") == ALL_RIGHTS_RESERVED,
        F.col("part") > 1,
        F.desc("similarity"),
        "part",
    ]
    return first_per_group(matched, ["notice"], order).select(
        "notice", "license", "similarity"
    )


def _resolve_inherited_licenses(
    files: DataFrame, direct_licenses: DataFrame
) -> DataFrame:
    """Return, as ``inherited``, the best licence file match in each ``directory`` or its nearest ancestor with one."""
    license_files = attach(
        files.filter("is_license_file").select("directory", "path", "notice"),
        direct_licenses,
        ["notice"],
    )
    order = [
        F.col("license").eqNullSafe(ALL_RIGHTS_RESERVED),
        F.desc_nulls_last("similarity"),
        "path",
    ]
    license_match = F.struct(
        F.coalesce("license", F.lit(UNKNOWN)).alias("license"), "similarity", "path"
    )
    directory_licenses = first_per_group(license_files, ["directory"], order).select(
        F.col("directory").alias("ancestor"), license_match.alias("inherited")
    )
    ancestors = (
        files.select("directory")
        .distinct()
        .selectExpr(
            "directory", "explode(sequence(1, size(split(directory, '/')))) AS depth"
        )
        .selectExpr("*", "substring_index(directory, '/', depth) AS ancestor")
    )
    candidates = attach(ancestors, directory_licenses, ["ancestor"]).dropna(
        subset="inherited"
    )
    return first_per_group(candidates, ["directory"], [F.desc("depth")]).select(
        "directory", "inherited"
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Detect the licence for each row of ``doc_id``, ``path`` and ``text``.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` and ``license_path``. The origin is
    ``header`` for a notice anywhere in the text, ``license_file``, ``inherited`` or ``none``, and ``license_path``
    is the file containing the licence text. A licence file that matches no template is ``Unknown`` and overrides
    those in ancestor directories. A null text has no notice, and a null path has no directory. Repeated and
    leading slashes are ignored. Duplicate rows are preserved.
    """
    # Salt the join key of files without a notice, so they match nothing and do not cause skew.
    notice_key = F.xxhash64(
        "passages",
        "is_license_file",
        F.when(F.size("passages") == 0, F.struct("doc_id", "path")),
    )
    sentences = _candidate_sentences(files.sparkSession, templates, min_similarity)
    files = materialize(
        _extract_passages(files, sentences).withColumn("notice", notice_key)
    )
    direct_licenses = materialize(
        _detect_direct_licenses(files, templates, min_similarity)
    )
    inherited_licenses = materialize(
        _resolve_inherited_licenses(files, direct_licenses)
    )
    has_direct_license = F.isnotnull("license") | F.col("is_license_file")
    direct_match = F.struct(
        F.coalesce("license", F.lit(UNKNOWN)).alias("license"), "similarity", "path"
    )
    license_match = F.when(has_direct_license, direct_match).otherwise(
        F.col("inherited")
    )
    return attach(
        attach(files.drop("passages"), direct_licenses, ["notice"]),
        inherited_licenses,
        ["directory"],
    ).select(
        "doc_id",
        "path",
        license_match["license"].alias("license"),
        license_match["similarity"].alias("similarity"),
        F.when(F.col("is_license_file"), "license_file")
        .when(has_direct_license, "header")
        .when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
        .alias("origin"),
        license_match["path"].alias("license_path"),
    )
