"""What the follow queries return, stated in DuckDB SQL with no regard for cost. The tests compare the two."""

from affinity.operators.jaccard.sql import jaccard_ctes
from affinity.sources.sql import parse_id_sql, split_lines_cte

_EDGES = "edges AS (SELECT DISTINCT user_id, follows_id FROM follow_edges)"
_BY_FOLLOWED = f"{_EDGES}, {jaccard_ctes('edges', 'user_id', 'follows_id', 20)}"
_BY_FOLLOWERS = f"{_EDGES}, {jaccard_ctes('edges', 'follows_id', 'user_id', 20)}"

FOLLOW_GRAPH_LOAD = f"""
WITH {split_lines_cte('follow_lines')}
SELECT {parse_id_sql('f[1]')} AS user_id, {parse_id_sql('f[2]')} AS follows_id, count(*) AS n_lines
FROM lines WHERE line_no <> 1 AND len(f) = 2 AND user_id IS NOT NULL AND follows_id IS NOT NULL GROUP BY ALL"""

MOST_FOLLOWERS = """
SELECT row_number() OVER (ORDER BY count(*) DESC, follows_id)::INT AS rank,
       follows_id AS user_id, count(*) AS followers
FROM follow_edges GROUP BY follows_id QUALIFY rank <= 10"""

MOST_FOLLOWING = """
SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS rank, user_id, count(*) AS n_following
FROM follow_edges GROUP BY user_id QUALIFY rank <= 10"""

MUTUAL_FOLLOWS = """
SELECT user_id AS u1, follows_id AS u2 FROM follow_edges WHERE user_id < follows_id
INTERSECT SELECT follows_id, user_id FROM follow_edges"""

ONE_WAY_FOLLOWS = "SELECT user_id, follows_id FROM follow_edges EXCEPT SELECT follows_id, user_id FROM follow_edges"

SIMILAR_BY_FOLLOWED = (
    f"WITH {_BY_FOLLOWED} SELECT a AS u1, b AS u2, ji FROM pairs WHERE a < b"
)

SIMILAR_BY_FOLLOWERS = (
    f"WITH {_BY_FOLLOWERS} SELECT a AS u1, b AS u2, ji FROM pairs WHERE a < b"
)

FOLLOW_PATHS_OF_SIMILAR = f"""
WITH {_BY_FOLLOWED},
closest AS (SELECT a, b FROM pairs WHERE a = (SELECT min(entity) FROM members) ORDER BY ji DESC, b LIMIT 100)
SELECT a AS target_id, b AS similar_id, edges.user_id AS mid_id, edges.follows_id AS end_id, count(*) AS n_copies
FROM closest JOIN follow_edges step ON step.user_id = b JOIN edges ON edges.user_id = step.follows_id
WHERE edges.follows_id <> a GROUP BY ALL"""

RECOMMEND_FOLLOW_BY_FOLLOWED = f"""
WITH {_BY_FOLLOWED},
vias AS (
    SELECT a, b, ji FROM pairs JOIN edges ON user_id = a AND follows_id = b
    QUALIFY row_number() OVER (PARTITION BY a ORDER BY ji DESC, b) = 1),
offers AS (SELECT a AS user_id, follows_id, b AS via_id, ji FROM vias JOIN edges ON edges.user_id = b)
SELECT user_id, follows_id AS recommended_id, via_id, ji
FROM offers ANTI JOIN edges USING (user_id, follows_id) WHERE follows_id <> user_id"""

RECOMMEND_FOLLOW_BY_FOLLOWERS = f"""
WITH {_BY_FOLLOWERS},
vias AS (
    SELECT user_id, follows_id AS via_id
    FROM (SELECT *, count(*) OVER (PARTITION BY follows_id) AS followers FROM edges) WHERE user_id <> follows_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY followers DESC, follows_id) = 1),
offers AS (SELECT user_id, via_id, b AS follows_id, ji FROM vias JOIN pairs ON a = via_id)
SELECT user_id, via_id, follows_id AS recommended_id, ji
FROM offers ANTI JOIN edges USING (user_id, follows_id) WHERE follows_id <> user_id
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ji DESC, follows_id) = 1"""
