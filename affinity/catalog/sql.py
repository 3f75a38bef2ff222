"""What the catalog queries return, stated in DuckDB SQL with no regard for cost. The tests compare the two."""

from affinity.operators.jaccard.sql import jaccard_ctes
from affinity.sources.sql import parse_id_sql, parse_number_sql, split_lines_cte

_TOKENS = r"""tokens AS (
    SELECT user_id, movie_id,
           unnest(regexp_split_to_array(lower(tag), '[ \t\n*+&/%\-$#'')(\[\],.!?;:"]+')) AS token
    FROM movie_tags)"""

_TITLE_WORDS = r"""title_words AS (
    SELECT * FROM (SELECT movie_id, unnest(regexp_split_to_array(title, ' \([0-9]{4}\)| ')) AS word FROM movies)
    WHERE word <> '')"""

_ALL_WORDS = f"""{_TOKENS}, {_TITLE_WORDS},
words AS (SELECT movie_id, word FROM title_words UNION ALL SELECT movie_id, token FROM tokens)"""

_LIKES = "likes AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings WHERE rating >= 4 AND NOT isnan(rating))"

_SEEN = "seen AS (SELECT user_id, movie_id FROM movie_ratings UNION SELECT user_id, movie_id FROM movie_tags)"


def _build_tfidf_ctes(occurrences: str, term: str, corpus: str) -> str:
    return f"""counts AS (
    SELECT *, max(f) OVER (PARTITION BY movie_id) AS f_max, count(*) OVER (PARTITION BY {term}) AS n
    FROM (SELECT {term}, movie_id, count(*) AS f FROM {occurrences} GROUP BY ALL)),
scores AS (
    SELECT *, tf * idf AS tf_idf
    FROM (SELECT {term}, movie_id, f, f_max, f / f_max AS tf, n,
                 log2((SELECT nullif(count(DISTINCT movie_id), 0) FROM {corpus}) / n) AS idf
          FROM counts))"""


def _build_search_ranking_sql(term: str, min_f_max: int) -> str:
    return f"""sums AS (
    SELECT search_id, movie_id, title, sum(tf_idf) AS sum_tf_idf
    FROM (SELECT search_id, unnest(string_split(terms, ' ')) AS {term} FROM tag_searches)
    JOIN scores USING ({term}) JOIN movies USING (movie_id)
    WHERE f_max >= {min_f_max} GROUP BY ALL)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(sum_tf_idf, 9) DESC, title, movie_id)::INT AS rank,
       movie_id, title, sum_tf_idf
FROM sums QUALIFY rank <= 10"""


def _build_top_rated_sql(condition: str) -> str:
    return f"""
SELECT row_number() OVER (ORDER BY round(avg_rating, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, num, avg_rating
FROM ({MOVIE_RATING_STATS}) JOIN movies USING (movie_id)
WHERE num > 20 AND {condition} QUALIFY rank <= 20"""


def _substitute_train_tables(statement: str) -> str:
    return statement.replace("movie_ratings", "train_ratings").replace(
        "movie_tags", "train_tags"
    )


_TAG_SCORES = f"{_TOKENS}, {_build_tfidf_ctes('tokens', 'token', 'tokens')}"
_TAG_PAIRS = f"{_TOKENS}, {jaccard_ctes('tokens', 'token', 'movie_id')}"
_MOVIE_PAIRS = f"{_LIKES}, {jaccard_ctes('likes', 'movie_id', 'user_id', 10)}"
_USER_PAIRS = jaccard_ctes("movie_ratings", "user_id", "movie_id")

CATALOG_LOAD = f"""
WITH {split_lines_cte('catalog_lines')},
kinds AS (
    SELECT *, regexp_extract(file_name, '(movies|ratings|tags)[.]csv$', 1) AS kind FROM lines WHERE line_no <> 1),
checked AS (
    SELECT line_id, kind, coalesce({parse_id_sql('f[1]')} IS NOT NULL AND CASE kind
               WHEN 'movies' THEN len(f) = 2 AND f[2] IS NOT NULL
               WHEN 'ratings' THEN len(f) = 3 AND {parse_id_sql('f[2]')} IS NOT NULL
               ELSE len(f) = 4 AND {parse_id_sql('f[2]')} IS NOT NULL END, false) AS accepted,
           CASE WHEN accepted THEN f END AS g
    FROM kinds WHERE kind <> '')
SELECT line_id, kind, accepted,
       CASE WHEN kind <> 'movies' THEN {parse_id_sql('g[1]')} END AS user_id,
       CASE WHEN kind = 'movies' THEN {parse_id_sql('g[1]')} ELSE {parse_id_sql('g[2]')} END AS movie_id,
       CASE WHEN kind = 'movies' THEN g[2] END AS title,
       CASE WHEN kind = 'ratings' THEN {parse_number_sql('g[3]')} END AS rating,
       CASE WHEN kind = 'tags' THEN g[3] END AS tag,
       {parse_id_sql('g[4]')} AS tagged_at
FROM checked"""

CATALOG_EXPORT = """
SELECT 'movies' AS kind, NULL::BIGINT AS user_id, movie_id, nullif(title, '') AS title,
       NULL::DOUBLE AS rating, NULL::VARCHAR AS tag, NULL::BIGINT AS tagged_at FROM movies
UNION ALL SELECT 'ratings', user_id, movie_id, NULL, rating, NULL, NULL FROM movie_ratings
UNION ALL SELECT 'tags', user_id, movie_id, NULL, NULL, nullif(tag, ''), tagged_at FROM movie_tags"""

CATALOG_RELOAD = """
WITH stacked AS (
    SELECT 'movies' AS kind, NULL::BIGINT AS user_id, movie_id, title,
           NULL::DOUBLE AS rating, NULL::VARCHAR AS tag, NULL::BIGINT AS tagged_at FROM movies
    UNION ALL SELECT 'ratings', user_id, movie_id, NULL, rating, NULL, NULL FROM movie_ratings
    UNION ALL SELECT 'tags', user_id, movie_id, NULL, NULL, tag, tagged_at FROM movie_tags)
SELECT 'parquet' AS file_format, * FROM stacked
UNION ALL
SELECT 'csv', kind, user_id, movie_id, title, CASE WHEN isfinite(rating) THEN rating END, nullif(tag, ''),
       CASE WHEN tagged_at BETWEEN 0 AND 999999999999999999 THEN tagged_at END
FROM stacked
WHERE least(user_id, movie_id) >= 0 AND greatest(user_id, movie_id) <= 999999999999999999
      AND title IS DISTINCT FROM ''"""

TAG_TOKENS = f"WITH {_TOKENS} SELECT * FROM tokens"

TITLE_WORDS = f"WITH {_TITLE_WORDS} SELECT * FROM title_words"

TFIDF_TAGS = f"WITH {_TAG_SCORES} SELECT * FROM scores"

TFIDF_TITLES_AND_TAGS = f"WITH {_ALL_WORDS}, {_build_tfidf_ctes('words', 'word', 'tokens')} SELECT * FROM scores"

RECOMMEND_BY_TAG = f"""
WITH {_TAG_SCORES}
SELECT token, row_number() OVER (PARTITION BY token ORDER BY round(tf_idf, 9) DESC, title, movie_id)::INT AS rank,
       movie_id, title, tf_idf
FROM scores JOIN movies USING (movie_id) WHERE f_max >= 10 QUALIFY rank <= 10"""

RECOMMEND_BY_TAGS = f"WITH {_TAG_SCORES}, {_build_search_ranking_sql('token', 10)}"

SEARCH_TITLES_AND_TAGS = f"WITH {_ALL_WORDS}, {_build_tfidf_ctes('words', 'word', 'words')}, {_build_search_ranking_sql('word', 0)}"

SIMILAR_TAGS = (
    f"WITH {_TAG_PAIRS} SELECT a AS t1, b AS t2, i, u, ji FROM pairs WHERE a < b"
)

TAG_NEIGHBOURS = f"""
WITH {_TAG_PAIRS}
SELECT a AS token, row_number() OVER (PARTITION BY a ORDER BY ji DESC, b)::INT AS rank, b AS neighbour, ji
FROM pairs QUALIFY rank <= 10"""

RECOMMEND_TAGS = f"""
WITH {_TAG_PAIRS},
own AS (SELECT movie_id, token, count(DISTINCT user_id) AS weight FROM tokens GROUP BY ALL),
sums AS (SELECT movie_id, b AS token, sum(weight * ji) AS sum_ji FROM own JOIN pairs ON a = own.token GROUP BY 1, 2)
SELECT movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY round(sum_ji, 9) DESC, token)::INT AS rank,
       token, sum_ji
FROM sums ANTI JOIN own USING (movie_id, token) QUALIFY rank <= 5"""

SIMILAR_MOVIES = (
    f"WITH {_MOVIE_PAIRS} SELECT a AS m1, b AS m2, i, u, ji FROM pairs WHERE a < b"
)

MOVIE_NEIGHBOURS = (
    f"WITH {_MOVIE_PAIRS} SELECT a AS movie_id, b AS similar_id, ji FROM pairs"
)

SIMILAR_MOVIES_FULL_MATRIX = f"""
WITH {_MOVIE_PAIRS},
chosen AS (SELECT DISTINCT entity, size FROM members ORDER BY size DESC, entity LIMIT 500),
cells AS (
    SELECT x.entity AS m1, y.entity AS m2, coalesce(i, 0) AS shared, x.size + y.size - shared AS either
    FROM chosen x JOIN chosen y ON x.entity < y.entity LEFT JOIN pairs ON a = x.entity AND b = y.entity)
SELECT m1, m2, shared AS i, either AS u, shared / either AS ji FROM cells"""

SIMILAR_MOVIE_GROUPS = f"""
WITH RECURSIVE {_MOVIE_PAIRS},
links AS (SELECT a, b FROM pairs WHERE 5 * i >= u),
connected(movie_id, other) AS (
    SELECT entity, entity FROM members UNION SELECT movie_id, b FROM connected JOIN links ON a = other)
SELECT movie_id, min(other) AS group_id, count(*) AS group_size FROM connected GROUP BY ALL"""

RECOMMEND_BY_SIMILARITY = f"""
WITH {_MOVIE_PAIRS}
SELECT a AS movie_id, row_number() OVER (PARTITION BY a ORDER BY ji DESC, b)::INT AS rank, b AS similar_id, title, ji
FROM pairs JOIN movies ON movies.movie_id = b QUALIFY rank <= 10"""

RECOMMEND_FROM_LIKED_MOVIES = f"""
WITH {_MOVIE_PAIRS}, {_SEEN},
sums AS (SELECT member AS user_id, b AS movie_id, sum(ji) AS sum_ji FROM members JOIN pairs ON a = entity GROUP BY ALL)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(sum_ji, 9) DESC, movie_id)::INT AS rank,
       movie_id, title, sum_ji
FROM sums ANTI JOIN seen USING (user_id, movie_id) JOIN movies USING (movie_id) QUALIFY rank <= 10"""

SIMILAR_USERS = (
    f"WITH {_USER_PAIRS} SELECT a AS u1, b AS u2, i, u, ji FROM pairs WHERE a < b"
)

SIMILAR_USERS_STRONG = f"{SIMILAR_USERS} AND 2 * i >= u"

USER_NEIGHBOURS = f"""
WITH {_USER_PAIRS}
SELECT a AS user_id, row_number() OVER (PARTITION BY a ORDER BY ji DESC, b)::INT AS rank, b AS neighbour_id, ji
FROM pairs QUALIFY rank <= 10"""

RECOMMEND_BY_USER = f"""
WITH {_USER_PAIRS}, {_SEEN},
offers AS (
    SELECT a AS user_id, b AS similar_id, ji, movie_id, rating
    FROM pairs JOIN movie_ratings ON movie_ratings.user_id = b WHERE isfinite(rating)),
best AS (
    SELECT * FROM offers ANTI JOIN seen USING (user_id, movie_id)
    QUALIFY row_number() OVER (PARTITION BY user_id, similar_id ORDER BY rating DESC, movie_id) = 1)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY ji DESC, similar_id)::INT AS rank,
       similar_id, ji, movie_id, rating
FROM best QUALIFY rank <= 10"""

RELATED_MOVIES_BY_TAGS = f"""
WITH {_TAG_SCORES},
unit AS (
    SELECT movie_id, token, tf_idf / sqrt(sum(tf_idf ** 2) OVER (PARTITION BY movie_id)) AS weight
    FROM scores WHERE idf > 0),
cosines AS (
    SELECT x.movie_id AS a, y.movie_id AS b, sum(x.weight * y.weight) AS cosine
    FROM unit x JOIN unit y ON x.token = y.token AND x.movie_id <> y.movie_id GROUP BY ALL)
SELECT a AS movie_id, row_number() OVER (PARTITION BY a ORDER BY round(cosine, 9) DESC, b)::INT AS rank,
       b AS related_id, title, cosine
FROM cosines JOIN movies ON movies.movie_id = b QUALIFY rank <= 10"""

RECOMMENDER_EVALUATION = f"""
WITH {_LIKES},
held AS (
    SELECT user_id, movie_id
    FROM (SELECT *, count(*) OVER (PARTITION BY user_id) AS n FROM likes)
    QUALIFY n >= 2 AND row_number() OVER (PARTITION BY user_id ORDER BY movie_id) - 1 = (user_id % n + n) % n),
train_ratings AS (FROM movie_ratings ANTI JOIN held USING (user_id, movie_id)),
train_tags AS (FROM movie_tags ANTI JOIN held USING (user_id, movie_id)),
liked AS ({_substitute_train_tables(RECOMMEND_FROM_LIKED_MOVIES)}),
neighbour AS (SELECT user_id, movie_id, min(rank) AS rank FROM ({_substitute_train_tables(RECOMMEND_BY_USER)}) GROUP BY ALL),
likers AS (SELECT movie_id, count(*) AS n FROM likes ANTI JOIN held USING (user_id, movie_id) GROUP BY ALL),
{_substitute_train_tables(_SEEN)},
popular AS (
    SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, movie_id)::INT AS rank
    FROM (FROM (SELECT user_id FROM held), (FROM likers SEMI JOIN movies USING (movie_id)))
    ANTI JOIN seen USING (user_id, movie_id) QUALIFY rank <= 10)
SELECT user_id, movie_id AS held_id,
       liked.rank AS liked_rank, neighbour.rank AS neighbour_rank, popular.rank AS popular_rank
FROM held LEFT JOIN liked USING (user_id, movie_id) LEFT JOIN neighbour USING (user_id, movie_id)
LEFT JOIN popular USING (user_id, movie_id)"""

CATALOG_END_TO_END = f"""
WITH loaded AS (FROM ({CATALOG_LOAD}) WHERE accepted),
movies AS (SELECT movie_id, arg_min(title, line_id) AS title FROM loaded WHERE kind = 'movies' GROUP BY ALL),
movie_ratings AS (SELECT user_id, movie_id, rating FROM loaded WHERE kind = 'ratings'),
movie_tags AS (SELECT user_id, movie_id, tag FROM loaded WHERE kind = 'tags')
SELECT 'recommend_by_tag' AS kind, token AS asked, rank, movie_id::VARCHAR AS answer, tf_idf AS score,
       NULL::BIGINT AS via_id
FROM ({RECOMMEND_BY_TAG})
UNION ALL SELECT 'recommend_by_tags', search_id::VARCHAR, rank, movie_id::VARCHAR, sum_tf_idf, NULL
FROM ({RECOMMEND_BY_TAGS})
UNION ALL SELECT 'recommend_by_similarity', movie_id::VARCHAR, rank, similar_id::VARCHAR, ji, NULL
FROM ({RECOMMEND_BY_SIMILARITY})
UNION ALL SELECT 'recommend_tags', movie_id::VARCHAR, rank, token, sum_ji, NULL FROM ({RECOMMEND_TAGS})
UNION ALL SELECT 'recommend_by_user', user_id::VARCHAR, rank, movie_id::VARCHAR, ji, similar_id
FROM ({RECOMMEND_BY_USER})"""

TAG_COUNTS = """
SELECT tag, count(*) AS n, row_number() OVER (ORDER BY lower(tag), tag) AS seq
FROM movie_tags WHERE tag IS NOT NULL GROUP BY tag"""

TAG_PROFILE = """
SELECT tag, count(*) AS n, list_sort(list(DISTINCT movie_id)) AS movie_ids, max(tagged_at) AS last_tagged_at
FROM movie_tags WHERE tag IS NOT NULL GROUP BY tag"""

MOVIE_RATING_STATS = """
SELECT movie_id, count(r) AS num, avg(r) AS avg_rating, min(r) AS min_rating, max(r) AS max_rating
FROM (SELECT movie_id, CASE WHEN isfinite(rating) THEN rating END AS r FROM movie_ratings) GROUP BY movie_id"""

TOP_RATED_MOVIES = _build_top_rated_sql("true")

TITLE_CONTAINS_TOP_RATED = _build_top_rated_sql("contains(title, 'Christmas')")

TAGGED_MOVIES = """
SELECT movie_id, title FROM movies
WHERE movie_id IN (SELECT movie_id FROM movie_tags WHERE contains(tag, 'Christmas') OR contains(tag, 'christmas'))"""

TITLE_OR_TAGGED_MOVIES = f"{TAGGED_MOVIES} OR contains(title, 'Christmas')"

USER_RATING_LISTS = """
SELECT user_id, list(movie_id ORDER BY movie_id, rating) AS movie_ids, list(rating ORDER BY movie_id, rating) AS ratings
FROM movie_ratings WHERE isfinite(rating) GROUP BY user_id"""

USER_RATING_PAGES = """
SELECT user_id, (seq - 1) // 100 AS page, list(movie_id ORDER BY seq) AS movie_ids, list(rating ORDER BY seq) AS ratings
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY movie_id, rating) AS seq
      FROM movie_ratings WHERE isfinite(rating))
GROUP BY ALL"""

USER_SEEN_MOVIES = """
WITH lists AS (
    SELECT user_id, coalesce(r, []) AS rated, coalesce(t, []) AS tagged
    FROM (SELECT user_id, list(DISTINCT movie_id) AS r FROM movie_ratings GROUP BY ALL)
    FULL JOIN (SELECT user_id, list(DISTINCT movie_id) AS t FROM movie_tags GROUP BY ALL) USING (user_id))
SELECT user_id, list_sort(list_distinct(rated || tagged)) AS seen,
       list_sort([m FOR m IN tagged IF list_contains(rated, m)]) AS rated_and_tagged,
       list_sort([m FOR m IN tagged IF NOT list_contains(rated, m)]) AS tagged_only
FROM lists"""
