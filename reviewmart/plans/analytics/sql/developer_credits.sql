-- uses: entries
SELECT DISTINCT app_id, developer, developer = split_part(developers, ';', 1) AS is_lead
FROM (SELECT *, unnest(string_split(developers, ';')) AS developer FROM entries)
WHERE developer <> ''
