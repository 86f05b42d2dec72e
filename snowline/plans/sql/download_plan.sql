-- uses: source_manifest, route_landed_files
SELECT * FROM source_manifest ANTI JOIN route_landed_files USING (folder, file_name)
