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
), numbers AS (
    SELECT piece, row_number() OVER (ORDER BY min([rating_id, slot])) AS id FROM slots GROUP BY piece
), listed AS (
    SELECT rating_id, list(id ORDER BY slot) AS ids FROM slots JOIN numbers USING (piece) GROUP BY rating_id
)
SELECT rating_id, rating, sparse_ids,
    list_resize(coalesce(ids, []), max(len(pieces)) OVER (), 0) AS genre_ids,
    len(pieces)::INT AS genre_count
FROM rated LEFT JOIN listed USING (rating_id)
