"""Themes in the abandonment reasons that match no keyword rule, as candidates for new rules."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartflow.functions import measures as m
from cartflow.functions import rules
from cartflow.functions.numbers import percentage
from cartflow.operators.aggregate import summarize
from cartflow.operators.lookup import Lookup
from cartflow.plans.cleaning import reason_category_map
from cartflow.session import checkpoint

WORD_PATTERN = r"[\p{L}\p{M}]+(?:['-][\p{L}\p{M}]+)*"
STOP_WORD_LANGUAGES = ("english", "french", "german", "spanish")
NO_REASON_LABEL = "(no reason given)"
NO_THEME_LABEL = "(no recurring word)"


def other_reason_themes(carts: DataFrame, min_carts: int = 3) -> DataFrame:
    """Group the carts abandoned for an 'Other' reason by keyword, sorted by lost revenue descending.

    Each reason is assigned to its word with the highest cart frequency, the keyword whose rule would
    match the most carts. Greetings and asides are less frequent than the complaint, so they are not
    selected. Every cart is counted in exactly one row, and each row shows its most common reason.
    """
    other_reasons = reason_category_map(carts).filter(
        F.col("abandonment_category") == rules.OTHER
    )
    stop_words = [
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    ]
    tokens = F.regexp_extract_all(
        F.lower(F.coalesce("abandonment_reason", F.lit(""))), F.lit(WORD_PATTERN), 0
    )
    remover = StopWordsRemover(
        inputCol="tokens", outputCol="words", stopWords=stop_words, caseSensitive=True
    )
    tokenized = checkpoint(
        remover.transform(
            other_reasons.withColumn("tokens", F.array_distinct(tokens))
        ).drop("tokens")
    )

    occurrences = tokenized.withColumn("word", F.explode_outer("words")).drop("words")
    word_counts = summarize(
        occurrences.dropna(subset="word"), "word", reach=F.sum("abandoned_carts")
    )
    frequent_words = Lookup(word_counts.filter(F.col("reach") >= min_carts), ["word"])
    top_word = F.max(
        F.when(F.col("reach").isNotNull(), F.struct("reach", F.length("word"), "word"))
    )["word"]
    reason_themes = summarize(
        frequent_words.join(occurrences),
        "abandonment_reason",
        "abandoned_carts",
        "lost_revenue",
        theme=F.coalesce(
            top_word,
            F.when(F.count("word") == 0, NO_REASON_LABEL).otherwise(NO_THEME_LABEL),
        ),
    )
    total_carts = tokenized.agg(F.sum("abandoned_carts")).first()[0] or 0
    return summarize(
        reason_themes,
        "theme",
        typical_reason=F.min(F.struct(-F.col("abandoned_carts"), "abandonment_reason"))[
            "abandonment_reason"
        ],
        distinct_reasons=F.count("abandonment_reason"),
        abandoned_carts=F.sum("abandoned_carts"),
        percentage_of_other=percentage(F.sum("abandoned_carts"), F.lit(total_carts)),
        lost_revenue=m.total("lost_revenue"),
    ).orderBy(F.desc("lost_revenue"), "theme")
