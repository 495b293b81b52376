"""Document fingerprints by consistent weighted sampling (Ioffe, 2010), in built-in functions only.

A text is a bag of lower-cased words, each weighted by how often it occurs. Two fingerprints agree in
any one sample with a probability equal to the generalised Jaccard similarity of the bags: the sum
over all words of the smaller weight, divided by the sum of the larger.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
_HEX_DIGITS_PER_SAMPLE = 8
# A 64-bit hash gives three coarse uniform numbers, whose logarithms are tabulated, and a fine one.
_COARSE_BITS, _FINE_BITS = 12, 28


def term_weights(docs: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keys`` with a hashed ``term`` and its ``weight`` for each distinct word; nulls for a text without any.

    Words are counted inside their row, by sorting them, so no word is ever shuffled.
    """
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[^\s\p{Z}]+"), F.lit(0))
    in_order = F.sort_array(F.transform(words, lambda word: F.xxhash64(word)))
    run_starts = "filter(sequence(0, size(terms)), at -> at IN (0, size(terms)) OR terms[at] != terms[at - 1])"
    return (
        docs.select(*keys, in_order.alias("terms"))
        .withColumn("runs", F.expr(run_starts))
        .select(
            "*",
            F.posexplode_outer(F.expr("slice(runs, 2, size(runs))")).alias(
                "run", "run_end"
            ),
        )
        .selectExpr(
            *keys, "terms[runs[run]] AS term", "double(run_end - runs[run]) AS weight"
        )
    )


def _sample_key_sql(bits: str) -> str:
    """SQL for the number by which a term competes in one sample; the smallest wins.

    With r = -ln(u1 u2) and c = -ln(u3 u4), both Gamma(2, 1), and the uniform b = -ln(u1) / r, the weight
    falls on step t = floor(ln(weight) / r + b) and the number is c / exp(r (t - b + 1)), which is
    c u2 (u1 u2)^t. It depends on term and step alone, and so identifies them. Most terms are on step 0.
    """
    first, third, fourth = (
        f"int(shiftright({bits}, {at * _COARSE_BITS}) & {2**_COARSE_BITS - 1})"
        for at in range(3)
    )
    u1 = f"(({first} + 0.5D) * {2.0**-_COARSE_BITS}D)"
    u2 = f"((shiftrightunsigned({bits}, {64 - _FINE_BITS}) + 0.5D) * {2.0**-_FINE_BITS}D)"
    step = f"floor((logs[{first}] - log_weight) / ln({u1} * {u2}))"
    factor = f"IF(weight * {u2} < 1 AND weight >= 1, 1D, pow({u1} * {u2}, {step}))"
    return f"-(logs[{third}] + logs[{fourth}]) * {u2} * {factor}"


def compute_weighted_fingerprints(
    weights: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    samples: int = SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """One ``fingerprint`` per key from rows of a 64-bit ``term`` and its ``weight``, which may be fractional.

    A fingerprint has eight hexadecimal digits per sample. Rows without a term or a positive weight do not
    count, and a term that is listed twice counts with its larger weight.
    """
    levels = 2**_COARSE_BITS
    logs = weights.sparkSession.range(levels).selectExpr(
        f"sort_array(collect_list(ln((id + 0.5D) / {levels})))"
    )
    hashes = [
        f"xxhash64(term ^ xxhash64({seed}, {sample})) AS bits{sample}"
        for sample in range(samples)
    ]
    winners = [
        F.expr(f"hash(min({_sample_key_sql(f'bits{sample}')}))")
        for sample in range(samples)
    ]
    weight = F.expr("IF(term IS NULL OR isnan(weight), NULL, double(weight))")
    return (
        weights.select(
            *keys, "term", weight.alias("weight"), logs.scalar().alias("logs")
        )
        .selectExpr(*keys, "logs", "weight", "ln(weight) AS log_weight", *hashes)
        .groupBy(*keys)
        .agg(
            F.format_string(f"%0{_HEX_DIGITS_PER_SAMPLE}x" * samples, *winners).alias(
                "fingerprint"
            )
        )
    )


def compute_fingerprints(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = SAMPLES
) -> DataFrame:
    """The ``keys`` and the ``fingerprint`` of each whole text; one row per key, however often it is repeated.

    Null texts and texts without words all have the same fingerprint. Null is a key like any other. Different texts
    under one key count as one bag, in which each word has the largest of its weights.
    """
    return compute_weighted_fingerprints(term_weights(docs, keys), keys, samples)


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """The share of samples in which two fingerprints agree, which estimates their similarity."""
    places = F.sequence(F.lit(1), F.length(first), F.lit(_HEX_DIGITS_PER_SAMPLE))
    first, second = first.cast("binary"), second.cast("binary")
    agreeing = F.filter(
        places,
        lambda at: F.substring(first, at, _HEX_DIGITS_PER_SAMPLE)
        == F.substring(second, at, _HEX_DIGITS_PER_SAMPLE),
    )
    return F.size(agreeing) / F.size(places)
