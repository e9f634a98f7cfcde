"""DuckDB SQL equivalent of the only plan in :mod:`airshed.plans.estimates` with an exact result."""

APPROX_EXCEEDANCE_HOTSPOTS = """
SELECT city, count(*) AS exceedances, CAST(sum(count(*)) OVER () AS BIGINT) AS total_exceedances
FROM measurements JOIN locations USING (location_id)
WHERE parameter_name = 'pm25' AND isfinite(value) AND value > 35.4 AND city IS NOT NULL
GROUP BY city QUALIFY exceedances >= 0.005 * total_exceedances
"""
