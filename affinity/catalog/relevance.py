"""Tokenization and TF-IDF scoring for movie tags and titles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from affinity.functions.text import split_tag, split_title
from affinity.operators.tfidf import tfidf


def tokenize_tags(tags: DataFrame) -> DataFrame:
    """Return one ``(user_id, movie_id, token)`` row per tag token, including duplicates and empty tokens."""
    return tags.select(
        "user_id", "movie_id", explode(split_tag(col("tag"))).alias("token")
    )


def tokenize_titles(movies: DataFrame) -> DataFrame:
    """Return one ``(movie_id, word)`` row per title word, excluding the release year."""
    return movies.select("movie_id", explode(split_title(col("title"))).alias("word"))


def tfidf_tags(tags: DataFrame) -> DataFrame:
    """Compute TF-IDF with tag tokens as terms and movies as documents."""
    return tfidf(tokenize_tags(tags), "token", "movie_id")


def tfidf_titles_and_tags(
    movies: DataFrame, tags: DataFrame, corpus: DataFrame | None = None
) -> DataFrame:
    """Compute TF-IDF over the union of title words (case preserved) and lowercase tag tokens.

    ``N`` is the number of movies in ``corpus``, which defaults to all movies with a title word or tag token.
    """
    tokens = tokenize_tags(tags).select("movie_id", col("token").alias("word"))
    return tfidf(
        tokenize_titles(movies).unionByName(tokens), "word", "movie_id", corpus
    )
