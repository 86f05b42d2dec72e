-- Krüger's coefficients for the GRS80 ellipsoid, and the radius that includes the UTM scale.
SELECT
    0.9996 * 6378137 / (1 + n) * (1 + n ^ 2 / 4 + n ^ 4 / 64) AS radius,
    2 * sqrt(n) / (1 + n) AS eccentricity,
    [n / 2 - 2 * n ^ 2 / 3 + 5 * n ^ 3 / 16 + 41 * n ^ 4 / 180, 13 * n ^ 2 / 48 - 3 * n ^ 3 / 5 + 557 * n ^ 4 / 1440,
     61 * n ^ 3 / 240 - 103 * n ^ 4 / 140, 49561 * n ^ 4 / 161280] AS alpha,
    [n / 2 - 2 * n ^ 2 / 3 + 37 * n ^ 3 / 96 - n ^ 4 / 360, n ^ 2 / 48 + n ^ 3 / 15 - 437 * n ^ 4 / 1440,
     17 * n ^ 3 / 480 - 37 * n ^ 4 / 840, 4397 * n ^ 4 / 161280] AS beta,
    [2 * n - 2 * n ^ 2 / 3 - 2 * n ^ 3 + 116 * n ^ 4 / 45, 7 * n ^ 2 / 3 - 8 * n ^ 3 / 5 - 227 * n ^ 4 / 45,
     56 * n ^ 3 / 15 - 136 * n ^ 4 / 35, 4279 * n ^ 4 / 630] AS delta
FROM (SELECT 1 / (2 * 298.257222101::DOUBLE - 1) AS n)
