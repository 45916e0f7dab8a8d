"""DuckDB SQL stating the size-brightness least-squares fit over the catalog."""

# Ordinary least squares of log10(diameter_km_max) on absolute_magnitude_h.
DIAMETER_MAGNITUDE_FIT_SQL = """
SELECT regr_slope(log10(diameter_km_max), absolute_magnitude_h) AS slope,
       regr_intercept(log10(diameter_km_max), absolute_magnitude_h) AS intercept,
       count(*) AS n,
       regr_r2(log10(diameter_km_max), absolute_magnitude_h) AS r2
FROM neo_catalog
WHERE absolute_magnitude_h IS NOT NULL AND diameter_km_max IS NOT NULL AND diameter_km_max > 0
"""
