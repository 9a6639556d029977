WITH review_values AS (
    SELECT row_no, if(typeof(COLUMNS(* EXCLUDE row_no)) = 'DOUBLE',
                      nullif(regexp_replace(COLUMNS(* EXCLUDE row_no)::TEXT, '^-(0\.0|nan)$', '\1'), 'nan'),
                      COLUMNS(* EXCLUDE row_no)::TEXT) AS "\0"
    FROM game_reviews
), catalog_values AS (
    SELECT row_no, appid::TEXT AS appid, name, developers, categories, genres,
           nullif(regexp_replace(price::TEXT, '^-(0\.0|nan)$', '\1'), 'nan') AS price, about_the_game
    FROM game_catalog
), cells AS (
    SELECT 'game_reviews' AS source, *
    FROM review_values UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
    UNION ALL
    SELECT 'game_catalog', *
    FROM catalog_values UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE row_no)))
)
SELECT source, column_name,
       count(*) FILTER (value IS NULL) AS missing_rows,
       count(*) FILTER (value IS NULL AND gaps = 1) AS sole_cause_rows,
       count(DISTINCT value) AS distinct_values,
       (max(length(value)) FILTER (
           column_name IN ('language', 'review_text', 'name', 'developers', 'categories', 'genres', 'about_the_game')
       ))::INT AS max_length
FROM (SELECT *, count(*) FILTER (value IS NULL) OVER (PARTITION BY source, row_no) AS gaps FROM cells)
GROUP BY source, column_name
