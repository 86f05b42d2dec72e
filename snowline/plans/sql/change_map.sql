-- uses: decade_means
SELECT type, x, y, diff_abs, diff_rel FROM decade_means
