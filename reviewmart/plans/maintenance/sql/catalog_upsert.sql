-- uses: game_states
SELECT *,
       CASE WHEN changed_at IS NULL THEN 'kept'
            WHEN appid IN (SELECT app_id FROM entries) THEN 'updated'
            ELSE 'inserted' END AS outcome
FROM game_states
QUALIFY row_number() OVER (PARTITION BY appid ORDER BY changed_at DESC NULLS LAST) = 1
