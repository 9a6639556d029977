-- uses: game_states
WITH starts AS (
    SELECT *
    FROM game_states
    QUALIFY [name, developers, categories, genres] IS DISTINCT FROM
            lag([name, developers, categories, genres]) OVER (PARTITION BY appid ORDER BY changed_at NULLS FIRST)
)
SELECT appid, (row_number() OVER in_time)::INT AS version_no, name, developers, categories, genres,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM starts
WINDOW in_time AS (PARTITION BY appid ORDER BY changed_at NULLS FIRST)
