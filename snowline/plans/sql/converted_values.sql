-- The decoded values of the files and variables that are converted.
-- uses: decode_cubes, cube_file_audit, timed_slabs
SELECT path, stem, variable, time, x, y, value
FROM decode_cubes
JOIN cube_file_audit USING (path)
JOIN (SELECT DISTINCT path, stem, needed FROM timed_slabs) USING (path)
WHERE status = 'ok' AND list_contains(needed, variable)
