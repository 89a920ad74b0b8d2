"""DuckDB reference SQL for the queries in this package that return exact results."""

from kithmart.sources.sql import FRIENDSHIP_CTES, VALID_ROWS_CTES

UNDIRECTED_FRIENDSHIPS_SQL = f"""
WITH {VALID_ROWS_CTES}
SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b, min(created_at) AS since,
    first(user_id ORDER BY created_at, user_id) AS initiator, list(created_at ORDER BY created_at)[2] AS returned_at,
    since::DATE + (since::TIME > TIME '23:59:59')::INTEGER AS first_day
FROM friends WHERE user_id <> friend_id GROUP BY user_a, user_b
"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH {FRIENDSHIP_CTES},
per_user AS (
    SELECT count(*) AS degree, avg(d.degree) AS mean
    FROM arcs a JOIN degrees d ON d.user_id = a.friend_id GROUP BY a.user_id)
SELECT degree, count(*) AS users,
    (SELECT count(*) FROM degrees d WHERE d.degree >= u.degree) / (SELECT count(*) FROM degrees) AS share_at_least,
    avg(mean) AS mean_friend_degree
FROM per_user u GROUP BY degree
"""

_MUTUAL_FRIENDS_CTES = f"""{FRIENDSHIP_CTES},
mutual AS (
    SELECT a.user_id, b.user_id AS friend_id, count(*) AS shared
    FROM arcs a JOIN arcs b ON a.friend_id = b.friend_id AND a.user_id <> b.user_id GROUP BY a.user_id, b.user_id)"""

FRIEND_TRIANGLES_SQL = f"""
WITH {_MUTUAL_FRIENDS_CTES}
SELECT user_id, degree, (coalesce(sum(shared), 0) // 2)::BIGINT AS triangles,
    if(degree = 1, 0, triangles / (degree * (degree - 1) / 2)) AS clustering
FROM degrees JOIN arcs USING (user_id) LEFT JOIN mutual USING (user_id, friend_id) GROUP BY user_id, degree
"""

FRIEND_SUGGESTIONS_SQL = f"""
WITH {_MUTUAL_FRIENDS_CTES}
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY shared DESC, friend_id)::INTEGER AS place,
    friend_id AS candidate_id, shared AS mutual_friends
FROM mutual ANTI JOIN arcs USING (user_id, friend_id) QUALIFY place <= 5
"""

APPROX_SIMILAR_USERS_SQL = f"""
WITH {_MUTUAL_FRIENDS_CTES}
SELECT a.user_id AS user_a, b.user_id AS user_b, shared AS shared_friends,
    shared / (a.degree + b.degree - shared) AS jaccard
FROM mutual m JOIN degrees a ON a.user_id = m.user_id JOIN degrees b ON b.user_id = m.friend_id
WHERE a.user_id < b.user_id AND least(a.degree, b.degree) >= 3 AND jaccard >= 0.5
"""
