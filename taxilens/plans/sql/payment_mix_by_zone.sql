-- Per pickup zone id: trips and share of trips per payment type code.
SELECT PULocationID AS pu_location_id, payment_type, COUNT(*) AS trip_count,
       COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY PULocationID) AS share
FROM trips GROUP BY 1, 2
