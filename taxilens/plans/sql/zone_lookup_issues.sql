-- Issues of the zone lookup, one row per location id and issue.
WITH z AS (
  SELECT *, COUNT(*) OVER (PARTITION BY LocationID) AS id_rows FROM taxi_zones
), issues AS (
  SELECT LocationID AS location_id, 'repeated_id' AS issue FROM z WHERE id_rows > 1
  UNION SELECT LocationID, 'null_borough' FROM z WHERE Borough IS NULL
  UNION SELECT LocationID, 'null_zone' FROM z WHERE Zone IS NULL
  UNION SELECT LocationID, 'placeholder_zone' FROM z WHERE Zone IN ('N/A', 'Unknown')
  UNION SELECT LocationID, 'untrimmed_zone' FROM z WHERE regexp_matches(Zone, '^\s|\s$')
  UNION SELECT a.LocationID, 'shared_zone' FROM z a JOIN z b ON a.Zone = b.Zone AND a.LocationID <> b.LocationID
  UNION SELECT a.LocationID, 'case_variant_zone' FROM z a JOIN z b ON lower(a.Zone) = lower(b.Zone) AND a.Zone <> b.Zone
)
SELECT location_id, issue FROM issues
