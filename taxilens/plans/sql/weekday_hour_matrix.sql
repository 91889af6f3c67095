-- Trips per ISO weekday (rows) and pickup hour (columns) of January 2024; empty cells NULL.
SELECT CAST(isodow(tpep_pickup_datetime) AS INTEGER) AS iso_dow,
       CASE CAST(isodow(tpep_pickup_datetime) AS INTEGER)
            WHEN 1 THEN 'Monday' WHEN 2 THEN 'Tuesday' WHEN 3 THEN 'Wednesday' WHEN 4 THEN 'Thursday'
            WHEN 5 THEN 'Friday' WHEN 6 THEN 'Saturday' WHEN 7 THEN 'Sunday' END AS day_name,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 0), 0) AS h00,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 1), 0) AS h01,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 2), 0) AS h02,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 3), 0) AS h03,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 4), 0) AS h04,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 5), 0) AS h05,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 6), 0) AS h06,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 7), 0) AS h07,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 8), 0) AS h08,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 9), 0) AS h09,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 10), 0) AS h10,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 11), 0) AS h11,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 12), 0) AS h12,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 13), 0) AS h13,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 14), 0) AS h14,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 15), 0) AS h15,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 16), 0) AS h16,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 17), 0) AS h17,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 18), 0) AS h18,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 19), 0) AS h19,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 20), 0) AS h20,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 21), 0) AS h21,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 22), 0) AS h22,
       NULLIF(COUNT(*) FILTER (WHERE hour(tpep_pickup_datetime) = 23), 0) AS h23
FROM trips
WHERE tpep_pickup_datetime >= TIMESTAMP '2024-01-01 00:00:00'
  AND tpep_pickup_datetime < TIMESTAMP '2024-02-01 00:00:00'
GROUP BY 1, 2
ORDER BY 1
