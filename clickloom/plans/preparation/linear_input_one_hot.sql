WITH rated AS (
    SELECT rating_id, rating, coalesce(string_split(genres, '|'), []) AS pieces, [
        dense_rank() OVER (ORDER BY coalesce(movie_id, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(user_id, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(gender, '-1')) - 1,
        dense_rank() OVER (ORDER BY coalesce(age, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(occupation, -1)) - 1,
        dense_rank() OVER (ORDER BY coalesce(zip, '-1')) - 1
    ] AS sparse_ids
    FROM movie_ratings
), slots AS (
    SELECT rating_id, generate_subscripts(pieces, 1) AS slot, unnest(pieces) AS piece, len(pieces) AS total FROM rated
), held AS (
    SELECT rating_id, generate_subscripts(sparse_ids, 1) AS block, unnest(sparse_ids) AS id, 1::DOUBLE AS amount
    FROM rated
    UNION ALL
    SELECT rating_id, 7, dense_rank() OVER (ORDER BY piece), count(*) / total
    FROM slots
    GROUP BY rating_id, piece, total
), placed AS (
    SELECT *, dense_rank() OVER (ORDER BY block, id) - 1 AS place FROM held
)
SELECT rating_id, max(max(place)) OVER () + 1 AS vector_size,
    list(place ORDER BY place) AS indices, list(amount ORDER BY place) AS amounts
FROM placed
GROUP BY rating_id
