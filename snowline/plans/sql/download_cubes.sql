-- uses: download_plan
WITH landed AS (
    SELECT folder, file_name, min(attempt) AS last_attempt, arg_min(content, attempt) AS file
    FROM mirror_transfers
    WHERE status = 200 AND octet_length(content) > 0
      AND (announced_bytes IS NULL OR announced_bytes = octet_length(content))
      AND (announced_sha256 IS NULL OR lower(announced_sha256) = sha256(content))
    GROUP BY ALL
)
SELECT
    folder, file_name,
    CASE WHEN file IS NOT NULL THEN 'landed' WHEN count(attempt) = 0 THEN 'unavailable' ELSE 'failed' END AS outcome,
    count(DISTINCT attempt) FILTER (last_attempt IS NULL OR attempt <= last_attempt)::INT AS attempt_count,
    octet_length(file) AS size_bytes, sha256(file) AS sha256
FROM download_plan LEFT JOIN landed USING (folder, file_name) LEFT JOIN mirror_transfers USING (folder, file_name)
GROUP BY folder, file_name, file
