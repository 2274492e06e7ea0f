"""Unsupervised theme extraction from members' free-text comments.

A theme is a group of frequently co-occurring words, in any language. Words are grouped by spectral
clustering, which works better than a topic model on very short comments. Stop words are removed,
but there is no minimum word frequency.
"""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    avg,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    regexp_extract_all,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from parkpulse.measures.parks import PARK_MONTH, map_to_park_month
from parkpulse.measures.satisfaction import (
    from_members,
    member_surveys,
    overall_answers,
    score,
)
from parkpulse.models.word_clusters import cluster_words
from parkpulse.operators.joins import skew_aware_join
from parkpulse.sources.scratch import materialize
from parkpulse.sources.warehouse import Warehouse

NUM_THEMES = 10
NUM_KEYWORDS = 8
STOP_WORD_LANGUAGES = ("english", "french", "spanish")
# Match runs of letters. Chinese has no spaces, so split it into two-character tokens, its most
# common word length.
WORD_PATTERN = r"\p{IsHan}{1,2}|[\p{L}\p{M}&&[^\p{IsHan}]]{2,}"
NO_THEME = "(other)"


def member_comments(warehouse: Warehouse) -> DataFrame:
    """Return deduplicated member comments with all their distinct ``words`` and their ``score``."""
    stop_words = {
        word
        for language in STOP_WORD_LANGUAGES
        for word in StopWordsRemover.loadDefaultStopWords(language)
    }
    remover = StopWordsRemover(
        inputCol="tokens",
        outputCol="words",
        stopWords=sorted(stop_words),
        caseSensitive=True,
    )
    text = col("responsetext")
    tokens = array_distinct(regexp_extract_all(lower(text), lit(WORD_PATTERN), 0))
    text_responses = warehouse["fact_survey_response"].where(text.rlike(r"\S"))
    comments = (
        map_to_park_month(warehouse, text_responses, "sk_date_survey")
        .select(*PARK_MONTH, "sk_survey", text)
        .distinct()
        .select(*PARK_MONTH, "sk_survey", tokens.alias("tokens"))
    )
    scores = (
        overall_answers(warehouse).groupBy("sk_survey").agg(avg(score()).alias("score"))
    )
    surveys = member_surveys(warehouse).join(scores, "sk_survey", "left")
    return skew_aware_join(
        remover.transform(comments).drop("tokens"), surveys, ["sk_survey"]
    )


def label_themes(word_clusters: DataFrame) -> DataFrame:
    """Label each cluster with its most frequent words (``keywords``) and a 1-based ``theme``."""
    frequency_window = Window.partitionBy("cluster").orderBy(desc("texts"), "word")
    keywords = array_join(
        sort_array(collect_list(struct("place", "word")))["word"], ", "
    )
    return (
        word_clusters.withColumn("place", row_number().over(frequency_window))
        .where(col("place") <= NUM_KEYWORDS)
        .groupBy("cluster")
        .agg(keywords.alias("keywords"), F.max("texts").alias("texts"))
        .withColumn(
            "theme", row_number().over(Window.orderBy(desc("texts"), "keywords"))
        )
    )


def with_dominant_cluster(comments: DataFrame, word_clusters: DataFrame) -> DataFrame:
    """Assign each comment the most common ``cluster`` among its words, or null if it has none.

    Ties go to the cluster of the word with the highest document frequency.
    """
    comment_cols = [name for name in comments.columns if name != "words"]
    comment_words = comments.select(*comment_cols, explode_outer("words").alias("word"))
    votes = struct(count("*"), F.max("texts"), F.max(xxhash64("word"))).alias("votes")
    return (
        skew_aware_join(comment_words, word_clusters, ["word"], "left")
        .groupBy(*comment_cols, "cluster")
        .agg(votes)
        .groupBy(*comment_cols)
        .agg(max_by("cluster", "votes").alias("cluster"))
    )


def track_themes(warehouse: Warehouse, theme_count: int = NUM_THEMES) -> DataFrame:
    """Count comments per park-month and dominant theme, with author and all-member mean scores."""
    with_ids = member_comments(warehouse).withColumn(
        "comment", monotonically_increasing_id()
    )
    comments = materialize(with_ids)
    word_clusters = materialize(cluster_words(comments, theme_count))
    survey_scores = (
        overall_answers(warehouse)
        .groupBy(*PARK_MONTH, "sk_survey")
        .agg(avg(score()).alias("score"))
    )
    park_scores = (
        from_members(warehouse, survey_scores)
        .groupBy(*PARK_MONTH)
        .agg(avg("score").alias("park_satisfaction"))
    )
    share = col("comments") / F.sum("comments").over(Window.partitionBy(*PARK_MONTH))
    return (
        with_dominant_cluster(comments, word_clusters)
        .groupBy(*PARK_MONTH, "cluster")
        .agg(count("*").alias("comments"), avg("score").alias("theme_satisfaction"))
        .join(label_themes(word_clusters), "cluster", "left")
        .fillna({"theme": 0, "keywords": NO_THEME})
        .join(park_scores, PARK_MONTH, "left")
        .select(
            *PARK_MONTH,
            "theme",
            "keywords",
            "comments",
            share.alias("share_of_comments"),
            "theme_satisfaction",
            "park_satisfaction",
        )
    )


def survey_comment_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report member comment themes and satisfaction scores by park and month.

    Returns one row per park, month and theme, labelled by its ``keywords``. ``theme_satisfaction``
    is the mean overall score of members who commented on the theme; ``park_satisfaction`` is the
    mean for all members who responded.
    """
    return track_themes(Warehouse.at(spark, data_dir))
