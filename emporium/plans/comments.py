"""The words of review comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.functions.scalars import ci_ai, exact_mean

#: A letter or digit, and all letters, combining marks and digits after it.
WORD = r"[\p{L}\p{Nd}][\p{L}\p{M}\p{Nd}]*"


def review_words(fact_reviews: DataFrame) -> DataFrame:
    """Per word, case and accents aside: the reviews that use it and their mean score.

    A word is shown by its binary-smallest lower-case spelling.
    """
    texts = [F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD), F.lit(0)) for c in ("review_comment_title", "review_comment_message")]
    words = fact_reviews.select("review_key", "review_score", F.explode(F.array_distinct(F.transform(F.concat(*texts), F.lower))).alias("word"))
    # Several spellings in one review are one use.
    used = words.groupBy("review_key", ci_ai(F.col("word")).alias("same")).agg(F.min("word").alias("word"), F.first("review_score").alias("review_score"))
    return used.groupBy("same").agg(
        F.min("word").alias("word"), F.count("*").alias("reviews"),
        exact_mean(F.col("review_score"), 2).cast("decimal(22,2)").alias("avg_review_score")).drop("same")
