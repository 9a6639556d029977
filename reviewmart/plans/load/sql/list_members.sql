-- uses: clean_reviews, entries
WITH lists AS (
    UNPIVOT (SELECT row_no, developers, categories, genres FROM clean_reviews JOIN entries USING (app_id))
    ON developers, categories, genres INTO NAME list_column VALUE list
), items AS (
    SELECT list_column, row_no, unnest(string_split(list, ';')) AS name,
           generate_subscripts(string_split(list, ';'), 1) AS place
    FROM lists
), firsts AS (
    SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY list_column, name ORDER BY row_no, place) = 1
)
SELECT list_column, row_number() OVER (PARTITION BY list_column ORDER BY row_no, place) AS id, name FROM firsts
