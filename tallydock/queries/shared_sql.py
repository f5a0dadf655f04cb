"""DuckDB SQL fragments shared by multiple jobs."""

# Trips with timestamps converted to naive UTC, plus the start date as trip_date.
DATED_TRIPS = """(
    SELECT * REPLACE (start_date AT TIME ZONE 'UTC' AS start_date,
                      end_date AT TIME ZONE 'UTC' AS end_date,
                      loaded_at AT TIME ZONE 'UTC' AS loaded_at),
           CAST(trips.start_date AT TIME ZONE 'UTC' AS DATE) AS trip_date
    FROM trips
)"""

IS_LATE = "loaded_at >= trip_date + INTERVAL 29 HOUR"

FACT_MEASURES = """
    count(trip_id) AS total_trips, CAST(sum(duration_sec) AS BIGINT) AS sum_duration_sec,
    avg(duration_sec) AS avg_duration_sec"""

FACT = f"""(
    SELECT trip_date, start_station_id, {FACT_MEASURES}
    FROM {DATED_TRIPS} WHERE trip_date IS NOT NULL GROUP BY ALL
)"""

DIMENSION = """(
    SELECT station_id, s.name AS station_name, r.name AS region_name, capacity
    FROM stations s JOIN regions r ON s.region_id = CAST(r.region_id AS VARCHAR)
)"""

STATION_REGIONS = f"""(
    SELECT station_id AS start_station_id, min(region_name) AS region_name
    FROM {DIMENSION} GROUP BY ALL
)"""

BUSINESS_CALENDAR = """(
    SELECT CAST(day AS DATE) AS run_date
    FROM generate_series(DATE '2017-12-11', DATE '2018-01-21', INTERVAL 1 DAY) days(day)
)"""

RECORD_FIELDS = (
    "trip_id, start_date, start_station_id, start_station_name, duration_sec"
)

# Each raw input line with its validation status and parsed fields.
VALIDATED_LINES = r"""(
    WITH split AS (
        SELECT file_path, line_no,
               regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),){5}') AS shaped,
               list_transform(
                   regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
                   lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS f
        FROM trip_lines
    ), typed AS (
        SELECT *,
               if(regexp_full_match(f[1], '-?\d+'), try_cast(f[1] AS BIGINT), NULL) AS trip_id,
               if(regexp_full_match(f[2], '\d{4}(-\d\d){2} ([01]\d|2[0-3])(:\d\d){2}(\.\d{1,6})?')
                  AND f[2] >= '0001', try_cast(f[2] AS TIMESTAMP), NULL) AS start_date,
               f[3] AS start_station_id, f[4] AS start_station_name,
               if(regexp_full_match(f[5], '-?\d+'), try_cast(f[5] AS BIGINT), NULL) AS duration_sec
        FROM split
    )
    SELECT *, CASE WHEN NOT shaped THEN 'bad_shape'
                   WHEN f[1] IS NOT NULL AND trip_id IS NULL THEN 'bad_trip_id'
                   WHEN f[2] IS NOT NULL AND start_date IS NULL THEN 'bad_start_date'
                   WHEN f[5] IS NOT NULL AND duration_sec IS NULL THEN 'bad_duration_sec'
                   ELSE 'loaded' END AS verdict
    FROM typed
)"""

# Each validity period with the start of the member's next period.
NEXT_STARTS = """(
    SELECT dw_member_id, start_dttm, end_dttm,
           lead(start_dttm) OVER (PARTITION BY dw_member_id
                                  ORDER BY start_dttm NULLS FIRST, end_dttm NULLS FIRST)
               AS next_start_date
    FROM dw_member_history
)"""

IS_OVERLAP = "end_dttm > next_start_date"
IS_GAP = "end_dttm + INTERVAL 24 HOUR < next_start_date"
