WITH described AS (
    SELECT name, trait, count(*) OVER (PARTITION BY name) AS size
    FROM latest_submissions JOIN command_traits USING (submission_id) QUALIFY size >= 5
)
SELECT a.name AS name_a, b.name AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM described a JOIN described b ON a.trait = b.trait AND a.name < b.name
GROUP BY a.name, b.name, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
