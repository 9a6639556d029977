-- uses: game_subgenres
WITH RECURSIVE tagged AS (
    SELECT app_id, 'genre:' || subgenre AS tag FROM game_subgenres
    UNION
    SELECT app_id, 'category:' || ltrim(unnest(string_split(split_part(categories, ';', 1), ',')), ' ') FROM entries
), common AS (
    SELECT *
    FROM tagged
    WHERE tag NOT IN ('genre:', 'category:')
    QUALIFY 100 * count(*) OVER (PARTITION BY tag) >= (SELECT count(*) FROM entries)
), subsets AS (
    SELECT app_id, tag AS tags, tag AS last_tag, 1 AS tag_count FROM common
    UNION ALL
    SELECT app_id, tags || ',' || tag, tag, tag_count + 1 FROM subsets JOIN common USING (app_id) WHERE tag > last_tag
)
SELECT tags, tag_count, count(*) AS games
FROM subsets
GROUP BY ALL
HAVING games >= 2 AND 100 * games >= (SELECT count(*) FROM entries)
