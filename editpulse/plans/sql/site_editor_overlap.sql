-- uses: changes, persons
WITH members AS (
    SELECT user_name, site, count(*) OVER (PARTITION BY site) AS users
    FROM persons
    GROUP BY user_name, site
)
SELECT
    a.site AS site_a,
    b.site AS site_b,
    count(*) AS shared_users,
    a.users AS users_a,
    b.users AS users_b,
    count(*) / (a.users + b.users - count(*)) AS jaccard
FROM members AS a JOIN members AS b ON a.user_name = b.user_name AND a.site < b.site
GROUP BY a.site, b.site, a.users, b.users
