-- uses: decade_means
SELECT * EXCLUDE (baseline, latest) FROM decade_means
