"""Movie, user and tag sets for Jaccard similarity, and user interaction histories."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnan, lit

from affinity.catalog.relevance import tokenize_tags
from affinity.functions.numeric import finite
from affinity.operators.graph import connected_components
from affinity.operators.jaccard.sets import build_sets
from affinity.operators.jaccard.strong import strong_links

LIKED_RATING = 4.0
MIN_LIKERS = 10


def likes(ratings: DataFrame, min_rating: float = LIKED_RATING) -> DataFrame:
    """Return ``(user_id, movie_id)`` for each rating of at least ``min_rating``, excluding NaN."""
    return ratings.filter((col("rating") >= min_rating) & ~isnan("rating")).select(
        "user_id", "movie_id"
    )


def build_movie_liker_sets(
    ratings: DataFrame, min_likers: int = MIN_LIKERS, min_rating: float = LIKED_RATING
) -> DataFrame:
    """Build the set of users who liked each movie. A like counts even if the user also gave a lower rating."""
    return build_sets(likes(ratings, min_rating), "movie_id", "user_id", min_likers)


def build_user_movie_sets(ratings: DataFrame, min_movies: int = 0) -> DataFrame:
    """Build the set of movies each user rated, regardless of the rating value."""
    return build_sets(ratings, "user_id", "movie_id", min_movies)


def build_token_movie_sets(tags: DataFrame, min_movies: int = 0) -> DataFrame:
    """Build the set of movies tagged with each token."""
    return build_sets(tokenize_tags(tags), "token", "movie_id", min_movies)


def get_seen_movies(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per user and movie they ``rated`` or ``tagged``, with their highest finite ``rating``."""
    rated = ratings.select(
        "user_id", "movie_id", "rating", lit(True).alias("is_rating")
    )
    tagged = tags.select("user_id", "movie_id", lit(False).alias("is_rating"))
    return (
        rated.unionByName(tagged, allowMissingColumns=True)
        .groupBy("user_id", "movie_id")
        .agg(
            bool_or("is_rating").alias("rated"),
            bool_or(~col("is_rating")).alias("tagged"),
            F.max(finite(col("rating"))).alias("rating"),
        )
    )


def cluster_movies(
    ratings: DataFrame, threshold: float, min_likers: int = MIN_LIKERS
) -> DataFrame:
    """Find connected components of movies linked by ``ji >= threshold``, each labelled with its smallest movie ID."""
    liker_sets = build_movie_liker_sets(ratings, min_likers)
    edges = strong_links(liker_sets, threshold).toDF("src", "dst")
    components = connected_components(liker_sets.select("entity").distinct(), edges)
    return components.toDF("movie_id", "group_id", "group_size")
