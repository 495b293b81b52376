"""The difficulty score (``fds``) and its buckets."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rampwise.functions.arithmetic import clip

# Bucket names in order of severity, and the inclusive upper bounds of the first two.
LOW, MEDIUM, HIGH = BUCKETS = ("Low", "Medium", "High")
LOW_MAX_SCORE = 33.33
MEDIUM_MAX_SCORE = 66.66


def difficulty_score(probability: Column) -> Column:
    """Scale a probability to a score from 0 to 100."""
    return clip(probability * 100.0, 0.0, 100.0)


def score_bucket(score: Column) -> Column:
    """Map a score to its bucket. Boundary values fall into the lower bucket."""
    return (
        F.when(score <= LOW_MAX_SCORE, LOW)
        .when(score <= MEDIUM_MAX_SCORE, MEDIUM)
        .when(score.isNotNull(), HIGH)
    )
