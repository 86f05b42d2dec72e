-- uses: expected_requests, readable_responses
SELECT
    area_id, variable, scenario,
    'climateIndex=' || variable || '&period=Annual&area=' || area_id || '&scenario=' || scenario AS request,
    CASE WHEN area IS NULL THEN 'unexpected' WHEN fetches IS NULL THEN 'missing'
         WHEN fetched_at IS NULL THEN 'unreadable' ELSE 'ok' END AS status,
    coalesce(fetches, 0) AS fetch_count, fetched_at AS used_fetch
FROM expected_requests
FULL JOIN (
    SELECT area_id, variable, scenario, count(DISTINCT fetched_at) AS fetches FROM projection_documents GROUP BY ALL
) USING (area_id, variable, scenario)
LEFT JOIN readable_responses USING (area_id, variable, scenario)
