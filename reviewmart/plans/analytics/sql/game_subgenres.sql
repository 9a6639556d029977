-- uses: entries
SELECT DISTINCT app_id, ltrim(unnest(string_split(split_part(genres, ';', 1), ',')), ' ') AS subgenre FROM entries
