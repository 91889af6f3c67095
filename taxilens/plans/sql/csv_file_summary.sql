-- Per raw CSV file: header differences from the expected trip columns and line counts by outcome.
WITH h AS (
  SELECT file_name,
         list_transform(string_split(line, ','), lambda f: lower(trim(regexp_replace(f, '^"(.*)"$', '\1')))) AS header
  FROM trip_csv_lines WHERE line_number = 1
), b AS (
  SELECT l.file_name, l.line_number, l.line, h.header,
         list_transform(string_split(l.line, ','), lambda f: nullif(regexp_replace(f, '^"(.*)"$', '\1'), '')) AS fields
  FROM trip_csv_lines l LEFT JOIN h ON l.file_name = h.file_name
  WHERE l.line_number > 1
), r AS (
  SELECT file_name, line_number, line,
         CASE WHEN line = '' THEN ['blank']
              ELSE list_filter([
                CASE WHEN coalesce((fields[list_position(header, 'vendorid')] IS NOT NULL AND (TRY_CAST(fields[list_position(header, 'vendorid')] AS INTEGER)) IS NULL) OR (fields[list_position(header, 'passenger_count')] IS NOT NULL AND (TRY_CAST(fields[list_position(header, 'passenger_count')] AS INTEGER)) IS NULL) OR (fields[list_position(header, 'trip_distance')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'trip_distance')], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(fields[list_position(header, 'trip_distance')] AS DECIMAL(12,2)) END) IS NULL) OR (fields[list_position(header, 'ratecodeid')] IS NOT NULL AND (TRY_CAST(fields[list_position(header, 'ratecodeid')] AS INTEGER)) IS NULL) OR (fields[list_position(header, 'pulocationid')] IS NOT NULL AND (TRY_CAST(fields[list_position(header, 'pulocationid')] AS INTEGER)) IS NULL) OR (fields[list_position(header, 'dolocationid')] IS NOT NULL AND (TRY_CAST(fields[list_position(header, 'dolocationid')] AS INTEGER)) IS NULL) OR (fields[list_position(header, 'payment_type')] IS NOT NULL AND (TRY_CAST(fields[list_position(header, 'payment_type')] AS INTEGER)) IS NULL) OR (fields[list_position(header, 'fare_amount')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'fare_amount')], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(fields[list_position(header, 'fare_amount')] AS DECIMAL(12,2)) END) IS NULL) OR (fields[list_position(header, 'extra')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'extra')], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(fields[list_position(header, 'extra')] AS DECIMAL(12,2)) END) IS NULL) OR (fields[list_position(header, 'mta_tax')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'mta_tax')], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(fields[list_position(header, 'mta_tax')] AS DECIMAL(12,2)) END) IS NULL) OR (fields[list_position(header, 'tip_amount')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'tip_amount')], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(fields[list_position(header, 'tip_amount')] AS DECIMAL(12,2)) END) IS NULL) OR (fields[list_position(header, 'tolls_amount')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'tolls_amount')], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(fields[list_position(header, 'tolls_amount')] AS DECIMAL(12,2)) END) IS NULL) OR (fields[list_position(header, 'improvement_surcharge')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'improvement_surcharge')], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(fields[list_position(header, 'improvement_surcharge')] AS DECIMAL(12,2)) END) IS NULL) OR (fields[list_position(header, 'total_amount')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'total_amount')], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(fields[list_position(header, 'total_amount')] AS DECIMAL(12,2)) END) IS NULL) OR (fields[list_position(header, 'congestion_surcharge')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'congestion_surcharge')], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(fields[list_position(header, 'congestion_surcharge')] AS DECIMAL(12,2)) END) IS NULL) OR (fields[list_position(header, 'airport_fee')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'airport_fee')], '\s*[+-]?(\d+\.?\d*|\.\d+)\s*') THEN TRY_CAST(fields[list_position(header, 'airport_fee')] AS DECIMAL(12,2)) END) IS NULL), false) THEN 'bad_number' END,
                CASE WHEN coalesce((fields[list_position(header, 'tpep_pickup_datetime')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'tpep_pickup_datetime')], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_strptime(fields[list_position(header, 'tpep_pickup_datetime')], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) WHEN regexp_full_match(fields[list_position(header, 'tpep_pickup_datetime')], '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}(\.\d{1,6})? [AaPp][Mm]') THEN try_strptime(upper(fields[list_position(header, 'tpep_pickup_datetime')]), ['%m/%d/%Y %I:%M:%S %p', '%m/%d/%Y %I:%M:%S.%f %p']) END) IS NULL) OR (fields[list_position(header, 'tpep_dropoff_datetime')] IS NOT NULL AND (CASE WHEN regexp_full_match(fields[list_position(header, 'tpep_dropoff_datetime')], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') THEN try_strptime(fields[list_position(header, 'tpep_dropoff_datetime')], ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) WHEN regexp_full_match(fields[list_position(header, 'tpep_dropoff_datetime')], '\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}(\.\d{1,6})? [AaPp][Mm]') THEN try_strptime(upper(fields[list_position(header, 'tpep_dropoff_datetime')]), ['%m/%d/%Y %I:%M:%S %p', '%m/%d/%Y %I:%M:%S.%f %p']) END) IS NULL), false) THEN 'bad_timestamp' END,
                CASE WHEN len(fields) < len(header) THEN 'too_few_fields' END,
                CASE WHEN len(fields) > len(header) THEN 'too_many_fields' END], lambda x: x IS NOT NULL)
         END AS reasons
  FROM b
), c AS (
  SELECT file_name, COUNT(*) AS data_lines,
         COUNT(*) FILTER (WHERE line = '') AS blank_lines,
         COUNT(*) FILTER (WHERE line <> '' AND len(reasons) > 0) AS malformed_lines,
         COUNT(*) FILTER (WHERE line <> '') AS parsed_rows
  FROM r GROUP BY 1
)
SELECT h.file_name, regexp_extract(h.file_name, '^raw/([^/]+)/', 1) AS delivered_month,
       list_sort(list_distinct(list_filter(['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid', 'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee'], lambda x: NOT list_contains(h.header, x)))) AS missing_columns,
       list_sort(list_distinct(list_filter(h.header, lambda x: NOT list_contains(['vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count', 'trip_distance', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid', 'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'improvement_surcharge', 'total_amount', 'congestion_surcharge', 'airport_fee'], x)))) AS extra_columns,
       COALESCE(c.data_lines, 0) AS data_lines, COALESCE(c.blank_lines, 0) AS blank_lines,
       COALESCE(c.malformed_lines, 0) AS malformed_lines, COALESCE(c.parsed_rows, 0) AS parsed_rows
FROM h LEFT JOIN c ON h.file_name = c.file_name
