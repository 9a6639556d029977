-- uses: developer_credits
WITH RECURSIVE links AS (
    SELECT DISTINCT a.developer, b.developer AS partner
    FROM developer_credits a JOIN developer_credits b USING (app_id)
), reached AS (
    -- Only a developer that sorts before all of its partners can name a network.
    SELECT developer AS origin, developer FROM links GROUP BY developer HAVING developer = min(partner)
    UNION
    SELECT origin, partner FROM reached JOIN links USING (developer) WHERE partner > origin
), members AS (
    SELECT developer, min(origin) AS network FROM reached GROUP BY developer
)
SELECT developer, network, network_developers, network_games
FROM members
JOIN (
    SELECT network, count(DISTINCT developer) AS network_developers, count(DISTINCT app_id) AS network_games
    FROM members JOIN developer_credits USING (developer)
    GROUP BY network
) USING (network)
