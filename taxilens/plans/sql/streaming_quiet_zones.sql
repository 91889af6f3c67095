SELECT pu_location_id, quiet_since, next_pickup
FROM (
    SELECT pu_location_id, quiet_since, LEAD(quiet_since) OVER (PARTITION BY pu_location_id ORDER BY quiet_since) AS next_pickup
    FROM (
        SELECT DISTINCT PULocationID AS pu_location_id, tpep_pickup_datetime AS quiet_since
        FROM trips
        WHERE PULocationID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
    )
)
WHERE next_pickup IS NULL OR next_pickup - quiet_since >= INTERVAL 30 MINUTE
