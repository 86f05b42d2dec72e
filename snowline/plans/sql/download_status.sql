-- uses: source_manifest, route_landed_files
SELECT
    folder, variable, count(*) AS expected_count, count(size) AS landed_count,
    coalesce(sum(size), 0)::BIGINT AS landed_bytes, min(year) FILTER (size IS NULL) AS first_pending_year
FROM (SELECT *, unnest(if(family = 'snow', ['sd', 'all'], ['tg', 'rr', 'all'])) AS variable FROM source_manifest)
LEFT JOIN (
    SELECT
        folder, file_name,
        first(coalesce(size_bytes, 0) ORDER BY modified_at DESC, size_bytes DESC NULLS LAST) AS size
    FROM landed_files JOIN route_landed_files USING (path)
    GROUP BY ALL
) USING (folder, file_name)
GROUP BY ALL
