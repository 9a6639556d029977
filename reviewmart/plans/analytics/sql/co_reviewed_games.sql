-- uses: complete_reviews
WITH audience AS (
    SELECT app_id, author_steamid, count(*) OVER (PARTITION BY app_id) AS authors
    FROM complete_reviews
    GROUP BY app_id, author_steamid
)
SELECT a.app_id, (row_number() OVER (PARTITION BY a.app_id ORDER BY count(*) DESC, b.app_id))::INT AS place,
       b.app_id AS other_app_id, count(*) AS shared_authors, count(*) / (a.authors + b.authors - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.author_steamid = b.author_steamid AND a.app_id <> b.app_id
GROUP BY a.app_id, b.app_id, a.authors, b.authors
HAVING count(*) >= 2
QUALIFY place <= 10
