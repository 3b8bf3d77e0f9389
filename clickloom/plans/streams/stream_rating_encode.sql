WITH entries AS (
    SELECT feature, split_part(line, ',', 2) AS token, arg_min(split_part(line, ',', 1), line_no)::BIGINT AS token_id
    FROM vocabulary_lines
    WHERE regexp_full_match(line, '[0-9]{1,18},[^,]*')
    GROUP BY 1, 2
), kept AS (
    SELECT rating_id, age, coalesce(string_split(genres, '|'), [])[-6:] AS pieces FROM movie_ratings
), coded AS (
    SELECT rating_id, list(coalesce(token_id, 0) ORDER BY slot) AS ids
    FROM (SELECT rating_id, generate_subscripts(pieces, 1) AS slot, unnest(pieces) AS piece FROM kept)
    LEFT JOIN entries ON feature = 'genres' AND token = piece
    GROUP BY rating_id
)
SELECT rating_id, coalesce(token_id, 0) AS age_id, list_resize(coalesce(ids, []), 6, 0) AS genre_ids,
    len(pieces)::INT AS genre_count
FROM kept
LEFT JOIN coded USING (rating_id)
LEFT JOIN entries ON feature = 'age' AND token = coalesce(age::VARCHAR, '-1')
