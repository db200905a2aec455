SELECT zip_code_prefix, count(*) AS point_count, median(lat) AS lat, median(lng) AS lng
FROM (
    SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation
) AS points (zip_code_prefix, lat, lng)
WHERE zip_code_prefix IS NOT NULL
    AND lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
    AND CAST(lat + lng AS VARCHAR) NOT LIKE '%nan'
GROUP BY zip_code_prefix
