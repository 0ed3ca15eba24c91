"""Reference SQL for the reports, written for DuckDB over the raw tables.

Each constant states in plain SQL what one report returns, over views named
``ems_calls``, ``weather_readings`` and ``value_lists``.  The tests run them
in DuckDB and compare with the Spark jobs.  They follow the cleaning and
matching rules directly (``STUDY_BASE``), not the Spark code.
"""

from __future__ import annotations

# Buckets shown in the ratio, z-score and percent matrices.
MATRIX_BUCKETS = [f"{10 * i}s" for i in range(11)]
PERCENT_BUCKETS = MATRIX_BUCKETS[:10]

STUDY_BASE = r"""
WITH
calls_parts AS (
    SELECT c.*,
        regexp_replace(c.zipcode, '[^0-9]+', '', 'g') AS zip_digits,
        regexp_extract(c.incident_date || ' ' || c.arrived_on_scene_time,
            '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})$',
            ['mo', 'd', 'y', 'h', 'mi', 's']) AS p
    FROM ems_calls c
),
calls_timed AS (
    SELECT * EXCLUDE (p),
        CASE WHEN p.y <> '' THEN try_strptime(
            '20' || p.y || '-' || p.mo || '-' || p.d || ' ' || p.h || ':' || p.mi || ':' || p.s,
            '%Y-%m-%d %H:%M:%S') END AS arrive_time
    FROM calls_parts
),
calls_flagged AS (
    SELECT *,
        CASE
            WHEN destination_patient_disposition IS NULL
                OR destination_patient_disposition IN
                    (SELECT value FROM value_lists WHERE list_name = 'excluded_disposition')
                THEN 'excluded_disposition'
            WHEN coalesce(arrived_on_scene_time = '' OR incident_number = ''
                    OR primary_impression = '' OR zipcode = '', false)
                OR incident_date IS NULL
                THEN 'incomplete'
            WHEN zip_digits IS NULL
                OR zip_digits NOT IN (SELECT value FROM value_lists WHERE list_name = 'study_zip')
                THEN 'outside_study_area'
            WHEN arrive_time IS NULL THEN 'unparsed_time'
        END AS reason
    FROM calls_timed
),
calls_grouped AS (
    SELECT *,
        CASE WHEN primary_impression IN
                (SELECT value FROM value_lists WHERE list_name = 'other_impression')
            THEN 'Other' ELSE primary_impression END AS grp
    FROM calls_flagged
    WHERE reason IS NULL OR reason = 'unparsed_time'
),
clean_calls AS (
    SELECT g.incident_number, g.incident_date, g.arrived_on_scene_time, g.primary_impression,
        g.zip_digits AS zipcode, g.destination_patient_disposition, g.destination_code,
        g.source_file, g.received_at, g.arrive_time,
        date_trunc('hour', g.arrive_time) + INTERVAL 54 MINUTE
            - CASE WHEN minute(g.arrive_time) < 24 THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END
            AS temp_time_legacy,
        date_trunc('hour', g.arrive_time - INTERVAL 24 MINUTE) + INTERVAL 54 MINUTE AS temp_time_nearest,
        g.grp AS primary_impression_group,
        CASE WHEN cat.value IS NOT NULL THEN cat.target ELSE g.grp END AS primary_impression_category
    FROM calls_grouped g
    LEFT JOIN (SELECT value, target FROM value_lists WHERE list_name = 'category') cat
        ON g.grp = cat.value
),
readings_parsed AS (
    SELECT station, DATE, TIME, TEMPERATURE, report_type,
        CASE WHEN regexp_full_match(TEMPERATURE, '[+-]?[0-9]+(\.[0-9]+)?')
            THEN TRY_CAST(round_even(TRY_CAST(TEMPERATURE AS DOUBLE), 0) AS INTEGER) END AS degree,
        CASE WHEN regexp_full_match(DATE, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                AND regexp_matches(TIME, '^[0-9]{1,2}:[0-9]{1,2}')
            THEN try_strptime(DATE || ' ' || regexp_extract(TIME, '^([0-9]{1,2}:[0-9]{1,2})', 1),
                '%Y-%m-%d %H:%M') END AS reading_time
    FROM weather_readings
),
readings_flagged AS (
    SELECT *,
        CASE
            WHEN NOT coalesce(contains(TIME, ':54'), false) THEN 'not_hourly'
            WHEN degree IS NULL OR degree = 1 THEN 'bad_temperature'
            WHEN reading_time IS NULL THEN 'unparsed_time'
        END AS reason
    FROM readings_parsed
),
clean_readings AS (
    SELECT DISTINCT station, DATE, TIME, report_type, reading_time, degree,
        CASE WHEN degree >= 0 AND degree < 120
            THEN CAST(CAST(floor(degree / 10) * 10 AS INTEGER) AS VARCHAR) || 's' END AS bucket,
        CASE WHEN degree >= 0 AND degree < 120
            THEN chr(65 + CAST(floor(degree / 10) AS INTEGER)) END AS bucket_order
    FROM readings_flagged
    WHERE reason IS NULL OR reason = 'unparsed_time'
),
enriched AS (
    SELECT c.*, r.degree, r.bucket, r.bucket_order
    FROM clean_calls c JOIN clean_readings r ON c.temp_time_legacy = r.reading_time
),
enriched_nearest AS (
    SELECT c.*, r.degree, r.bucket, r.bucket_order
    FROM clean_calls c JOIN clean_readings r ON c.temp_time_nearest = r.reading_time
),
hours AS (
    SELECT bucket, count(*) AS hours FROM clean_readings GROUP BY bucket
)
"""

CLEAN_CALLS = STUDY_BASE + "SELECT * FROM clean_calls"
CLEAN_READINGS = STUDY_BASE + "SELECT * FROM clean_readings"
ENRICHED_CALLS = STUDY_BASE + "SELECT * FROM enriched"
ENRICHED_CALLS_NEAREST = STUDY_BASE + "SELECT * FROM enriched_nearest"

QUARANTINED_CALLS = STUDY_BASE + """
SELECT incident_number, incident_date, arrived_on_scene_time, primary_impression, zipcode,
    destination_patient_disposition, destination_code, source_file, received_at, reason
FROM calls_flagged WHERE reason IS NOT NULL
"""

QUARANTINED_READINGS = STUDY_BASE + """
SELECT station, DATE, TIME, TEMPERATURE, report_type, reason
FROM readings_flagged WHERE reason IS NOT NULL
"""

CARE_CATEGORIES = STUDY_BASE + """
SELECT e.*,
    CASE WHEN cc.value IS NOT NULL THEN cc.target ELSE e.primary_impression_group END
        AS primary_impression_care_category
FROM enriched e
LEFT JOIN (SELECT value, target FROM value_lists WHERE list_name = 'care_category') cc
    ON e.primary_impression_group = cc.value
"""


CALL_COUNTS_CUBE = STUDY_BASE + """, labelled AS (
    SELECT e.*, CASE WHEN cc.value IS NOT NULL THEN cc.target ELSE e.primary_impression_group END AS care
    FROM enriched e
    LEFT JOIN (SELECT value, target FROM value_lists WHERE list_name = 'care_category') cc
        ON e.primary_impression_group = cc.value
),
leveled AS (
    SELECT 'all' AS level, 'all' AS label, zipcode, bucket FROM labelled
    UNION ALL SELECT 'impression', primary_impression, zipcode, bucket FROM labelled
    UNION ALL SELECT 'group', primary_impression_group, zipcode, bucket FROM labelled
    UNION ALL SELECT 'category', primary_impression_category, zipcode, bucket FROM labelled
    UNION ALL SELECT 'care_category', care, zipcode, bucket FROM labelled
),
areas AS (SELECT * FROM leveled UNION ALL SELECT level, label, NULL, bucket FROM leveled),
counted AS (SELECT level, label, zipcode, bucket, count(*) AS calls FROM areas GROUP BY ALL)
SELECT c.*, h.hours, CAST(h.hours AS DOUBLE) / c.calls AS hours_per_call, 100.0 * c.calls / t.calls AS percent
FROM counted c
LEFT JOIN hours h ON c.bucket IS NOT DISTINCT FROM h.bucket
JOIN counted t ON t.level = 'all' AND t.zipcode IS NOT DISTINCT FROM c.zipcode AND t.bucket IS NOT DISTINCT FROM c.bucket
"""


def _cells_sql(source: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    return f"cells AS (SELECT {key_list}, bucket, count(*) AS calls FROM {source} GROUP BY {key_list}, bucket)"


def _ratio_matrix(source: str, keys: list[str], where: str) -> str:
    key_list = ", ".join(f"c.{k}" for k in keys)
    cols = ",\n    ".join(
        f"max(CASE WHEN c.bucket = '{b}' THEN CAST(h.hours AS DOUBLE) / c.calls END) AS \"{b}\"" for b in MATRIX_BUCKETS
    )
    return (
        f", {_cells_sql(source, keys)}\n"
        f"SELECT {key_list},\n    {cols}\n"
        "FROM cells c LEFT JOIN hours h ON c.bucket IS NOT DISTINCT FROM h.bucket\n"
        f"WHERE {where}\nGROUP BY {key_list}"
    )


def _zscore_matrix(source: str, key: str, where: str) -> str:
    shown = ", ".join(f"'{b}'" for b in MATRIX_BUCKETS)
    cols = ",\n    ".join(
        f"max(CASE WHEN r.bucket = '{b}' AND s.sd <> 0 THEN (s.mean - r.ratio) / s.sd END) AS \"{b}_sd\""
        for b in MATRIX_BUCKETS
    )
    return (
        f", {_cells_sql(source, [key])},\n"
        "ratios AS (\n"
        f"    SELECT c.{key}, c.bucket,\n"
        f"        CASE WHEN c.bucket IN ({shown}) THEN CAST(h.hours AS DOUBLE) / c.calls END AS ratio\n"
        "    FROM cells c LEFT JOIN hours h ON c.bucket IS NOT DISTINCT FROM h.bucket\n"
        f"    WHERE {where}\n"
        "),\n"
        f"stats AS (SELECT {key}, avg(ratio) AS mean, stddev_samp(ratio) AS sd FROM ratios GROUP BY {key})\n"
        f"SELECT r.{key},\n    {cols},\n"
        "    s.mean AS call_to_temp_ratio_mean, s.sd AS call_to_temp_ratio_sd\n"
        f"FROM ratios r JOIN stats s ON r.{key} IS NOT DISTINCT FROM s.{key}\n"
        f"GROUP BY r.{key}, s.mean, s.sd"
    )


def _percent_matrix(source: str, key: str, where: str, buckets: list[str]) -> str:
    cols = ",\n    ".join(
        f"max(CASE WHEN c.bucket = '{b}' THEN 100.0 * c.calls / t.total END) AS \"{b}\"" for b in buckets
    )
    return (
        f", {_cells_sql(source, [key])},\n"
        "totals AS (SELECT bucket, sum(calls) AS total FROM cells GROUP BY bucket)\n"
        f"SELECT c.{key},\n    {cols}\n"
        "FROM cells c JOIN totals t ON c.bucket IS NOT DISTINCT FROM t.bucket\n"
        f"WHERE {where}\nGROUP BY c.{key}"
    )


GROUP = "primary_impression_group"
CATEGORY = "primary_impression_category"
IMPRESSION = "primary_impression"
CARE = "primary_impression_care_category"


def _not_other(key: str) -> str:
    return f"c.{key} <> 'Other'"


RATIO_BY_GROUP = STUDY_BASE + _ratio_matrix("enriched", [GROUP], _not_other(GROUP))
RATIO_BY_GROUP_NEAREST = STUDY_BASE + _ratio_matrix("enriched_nearest", [GROUP], _not_other(GROUP))
RATIO_BY_CATEGORY = STUDY_BASE + _ratio_matrix("enriched", [CATEGORY], _not_other(CATEGORY))
RATIO_BY_IMPRESSION = STUDY_BASE + _ratio_matrix("enriched", [IMPRESSION], _not_other(IMPRESSION))
ZSCORE_BY_GROUP = STUDY_BASE + _zscore_matrix("enriched", GROUP, "true")
ZSCORE_BY_GROUP_NEAREST = STUDY_BASE + _zscore_matrix("enriched_nearest", GROUP, "true")
ZSCORE_BY_CATEGORY = STUDY_BASE + _zscore_matrix("enriched", CATEGORY, _not_other(CATEGORY))
ZSCORE_BY_IMPRESSION = STUDY_BASE + _zscore_matrix("enriched", IMPRESSION, _not_other(IMPRESSION))
PERCENT_BY_CATEGORY = STUDY_BASE + _percent_matrix("enriched", CATEGORY, "true", MATRIX_BUCKETS)
PERCENT_BY_CATEGORY_NEAREST = STUDY_BASE + _percent_matrix("enriched_nearest", CATEGORY, "true", MATRIX_BUCKETS)
PERCENT_BY_GROUP = STUDY_BASE + _percent_matrix("enriched", GROUP, "c.primary_impression_group = 'Asthma'", PERCENT_BUCKETS)
PERCENT_ALL_CALLS = STUDY_BASE.rstrip() + """,
all_rows AS (SELECT 'all' AS primary_impression_group, bucket FROM enriched)
""" + _percent_matrix("all_rows", GROUP, "true", PERCENT_BUCKETS)
RATIO_BY_ZIP_GROUP = STUDY_BASE + _ratio_matrix(
    "enriched", ["zipcode", GROUP], "c.primary_impression_group = 'COPD (Emphysema/Chronic Bronchitis)'"
)
RATIO_BY_ZIP_CATEGORY = STUDY_BASE + _ratio_matrix(
    "enriched", ["zipcode", CATEGORY], "c.primary_impression_category = 'Heart/circulatory'"
)
_CARE_ROWS = """,
care AS (
    SELECT e.*,
        CASE WHEN cc.value IS NOT NULL THEN cc.target ELSE e.primary_impression_group END
            AS primary_impression_care_category
    FROM enriched e
    LEFT JOIN (SELECT value, target FROM value_lists WHERE list_name = 'care_category') cc
        ON e.primary_impression_group = cc.value
)
"""
_CARE_FOCUS = "c.primary_impression_care_category IN ('Asthma', 'COPD (Emphysema/Chronic Bronchitis)', 'Heart/circulatory')"
RATIO_BY_ZIP_CARE_CATEGORY = STUDY_BASE.rstrip() + _CARE_ROWS + _ratio_matrix(
    "care", ["zipcode", CARE], f"{_CARE_FOCUS} AND c.zipcode IN ('21201')"
)
CARE_CATEGORY_MATRIX_ALL_ZIPS = STUDY_BASE.rstrip() + _CARE_ROWS + _ratio_matrix("care", ["zipcode", CARE], _CARE_FOCUS)

HOURS_PER_DEGREE = STUDY_BASE + "SELECT degree, count(*) AS hours FROM clean_readings GROUP BY degree ORDER BY degree"
HOURS_PER_BUCKET = STUDY_BASE + """
SELECT bucket, count(*) AS hours FROM clean_readings GROUP BY bucket
ORDER BY TRY_CAST(regexp_extract(bucket, '^([0-9]+)s$', 1) AS INTEGER) NULLS LAST
"""
CALLS_PER_DEGREE = STUDY_BASE + "SELECT degree, count(*) AS calls FROM enriched GROUP BY degree ORDER BY degree"
CALLS_PER_BUCKET = STUDY_BASE + """
SELECT bucket, count(*) AS calls FROM enriched GROUP BY bucket
ORDER BY TRY_CAST(regexp_extract(bucket, '^([0-9]+)s$', 1) AS INTEGER) NULLS LAST
"""
CONDITION_COUNTS_BY_BUCKET = STUDY_BASE + """
SELECT primary_impression_group, bucket, count(*) AS calls FROM enriched
WHERE primary_impression_group = 'Asthma' GROUP BY primary_impression_group, bucket
"""
CONDITION_COUNTS_BY_DEGREE = STUDY_BASE + """
SELECT degree, count(*) AS condition_count FROM enriched
WHERE primary_impression = 'Asthma' AND degree <> 1 GROUP BY degree ORDER BY degree
"""
CONDITION_COUNTS_BY_ZIP = STUDY_BASE + """
SELECT zipcode, count(*) AS count FROM enriched
WHERE primary_impression = 'Chest Pain - STEMI' GROUP BY zipcode
"""
CONDITION_SUMMARY = STUDY_BASE + """
SELECT zipcode, avg(degree) AS temp,
    CAST(count_if(coalesce(primary_impression = 'Asthma', false)) AS BIGINT) AS illness_total,
    count(*) AS total_cases,
    count_if(coalesce(primary_impression = 'Asthma', false)) / count(*) AS illness_perc
FROM enriched GROUP BY zipcode
"""
SUMMARY_BY_DISPOSITION = STUDY_BASE + """
SELECT destination_patient_disposition, avg(degree) AS temp, count(*) AS count
FROM enriched GROUP BY destination_patient_disposition
"""
SUMMARY_BY_MONTH = STUDY_BASE + """
SELECT CAST(month(arrive_time) AS INTEGER) AS month, count(*) AS total_count, avg(degree) AS temp
FROM enriched GROUP BY month(arrive_time) ORDER BY 1
"""
CONDITION_PERCENT_BY_BIN = STUDY_BASE.rstrip() + """,
per_degree AS (
    SELECT degree, count(*) AS total, count_if(coalesce(primary_impression = 'Asthma', false)) AS cond
    FROM enriched WHERE degree IS NOT NULL GROUP BY degree
),
low AS (SELECT CAST(floor(min(degree) / 10) * 10 AS BIGINT) AS lo FROM per_degree),
binned AS (
    SELECT d.*,
        CASE WHEN d.degree <= l.lo + 10 THEN '[' || l.lo || ',' || (l.lo + 10) || ']'
            ELSE '(' || (CAST(ceil(d.degree / 10) * 10 AS BIGINT) - 10) || ','
                || CAST(ceil(d.degree / 10) * 10 AS BIGINT) || ']' END AS bins
    FROM per_degree d, low l
)
SELECT bins,
    CAST(sum(cond) AS BIGINT) AS condition_cases,
    CAST(CASE WHEN min(cond) > 0 THEN sum(cond) END AS BIGINT) AS condition_cases_strict,
    CAST(sum(total) AS BIGINT) AS total_cases,
    round_even(100.0 * sum(cond) / sum(total), 2) AS percent_condition
FROM binned GROUP BY bins ORDER BY min(degree)
"""
OVERALL_RATIO_BY_BUCKET = STUDY_BASE.rstrip() + """,
calls_b AS (SELECT bucket, count(*) AS calls FROM enriched GROUP BY bucket)
SELECT h.bucket, h.hours, coalesce(c.calls, 0) AS calls,
    CAST(h.hours AS DOUBLE) / nullif(coalesce(c.calls, 0), 0) AS hours_per_call
FROM hours h LEFT JOIN calls_b c ON h.bucket IS NOT DISTINCT FROM c.bucket
"""
CONDITION_SPREAD_BY_GROUP = STUDY_BASE + """
SELECT primary_impression_group, bucket, count(*) AS calls,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY primary_impression_group) AS percent
FROM enriched GROUP BY primary_impression_group, bucket
"""
CONDITION_MIX_BY_ZIP = STUDY_BASE + """
SELECT zipcode, primary_impression_group, count(*) AS calls,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY zipcode) AS percent
FROM enriched GROUP BY zipcode, primary_impression_group
"""
IMPRESSION_LABELS = STUDY_BASE + """
SELECT primary_impression, primary_impression_group, primary_impression_category, count(*) AS calls
FROM enriched GROUP BY ALL
"""
_UNMATCHED = """
SELECT c.* FROM clean_calls c
WHERE NOT EXISTS (SELECT 1 FROM clean_readings r WHERE r.reading_time = c.temp_time_legacy)
"""
CALLS_WITHOUT_READING = STUDY_BASE + _UNMATCHED
UNMATCHED_CALLS_BY_DATE = STUDY_BASE + f"SELECT incident_date, count(*) AS calls FROM ({_UNMATCHED}) GROUP BY incident_date"
READINGS_WITHOUT_CALLS = STUDY_BASE + """
SELECT r.* FROM clean_readings r
WHERE NOT EXISTS (SELECT 1 FROM clean_calls c WHERE c.temp_time_legacy = r.reading_time)
"""
JOIN_LOSS_SUMMARY = STUDY_BASE.rstrip() + """,
matched AS (
    SELECT count(*) AS n FROM clean_calls c
    WHERE EXISTS (SELECT 1 FROM clean_readings r WHERE r.reading_time = c.temp_time_legacy)
)
SELECT (SELECT count(*) FROM clean_calls) AS calls,
    (SELECT n FROM matched) AS matched,
    (SELECT count(*) FROM clean_calls) - (SELECT n FROM matched) AS unmatched,
    ((SELECT count(*) FROM clean_calls) - (SELECT n FROM matched))
        / nullif((SELECT count(*) FROM clean_calls), 0) AS unmatched_share,
    (SELECT count(*) FROM enriched) AS enriched_rows
"""
READINGS_PER_YEAR = STUDY_BASE + """
SELECT CAST(year(reading_time) AS INTEGER) AS year, count(*) AS hours FROM clean_readings
GROUP BY 1 ORDER BY 1 NULLS LAST
"""
READINGS_WITH_CONFLICTS = STUDY_BASE + """
SELECT reading_time, count(*) AS readings, min(degree) AS min_degree, max(degree) AS max_degree
FROM clean_readings WHERE reading_time IS NOT NULL GROUP BY reading_time HAVING count(*) >= 2
"""
DUPLICATE_INCIDENT_NUMBERS = """
SELECT incident_number, count(*) AS rows,
    (SELECT count(*) FROM (SELECT DISTINCT * FROM ems_calls d WHERE d.incident_number = e.incident_number)) AS distinct_rows,
    min(received_at) AS first_received, max(received_at) AS last_received,
    count(DISTINCT primary_impression) AS impressions
FROM ems_calls e WHERE incident_number <> '' GROUP BY incident_number HAVING count(*) >= 2
"""
INGEST_AUDIT_BY_EXTRACT = """
WITH counts AS (
    SELECT incident_number, count(*) AS n FROM ems_calls WHERE incident_number <> '' GROUP BY incident_number
)
SELECT e.source_file, count(*) AS rows,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ems_calls d WHERE d.source_file = e.source_file)) AS exact_repeats,
    count_if(e.incident_number = '') AS blank_numbers,
    (SELECT count(DISTINCT x.incident_number) FROM ems_calls x JOIN counts k USING (incident_number)
        WHERE x.source_file = e.source_file AND k.n > 1) AS repeated_numbers
FROM ems_calls e GROUP BY e.source_file
"""
MERGE_CALL_AMENDMENTS = """
WITH versions AS (SELECT DISTINCT * FROM ems_calls WHERE incident_number <> ''),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY incident_number) AS versions,
        row_number() OVER (PARTITION BY incident_number
            ORDER BY received_at DESC, source_file DESC, primary_impression DESC NULLS LAST,
                incident_date DESC NULLS LAST, arrived_on_scene_time DESC NULLS LAST, zipcode DESC NULLS LAST,
                destination_patient_disposition DESC NULLS LAST, destination_code DESC NULLS LAST) AS rn
    FROM versions
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""
CALL_VERSION_HISTORY = """
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY incident_number
        ORDER BY received_at, source_file, primary_impression NULLS FIRST, incident_date NULLS FIRST,
            arrived_on_scene_time NULLS FIRST, zipcode NULLS FIRST, destination_patient_disposition NULLS FIRST,
            destination_code NULLS FIRST) AS place
    FROM ems_calls WHERE incident_number <> ''
),
compared AS (
    SELECT o.*, CASE WHEN p.place IS NULL THEN [] ELSE list_filter([
        CASE WHEN o.incident_date IS DISTINCT FROM p.incident_date THEN 'incident_date' END,
        CASE WHEN o.arrived_on_scene_time IS DISTINCT FROM p.arrived_on_scene_time THEN 'arrived_on_scene_time' END,
        CASE WHEN o.primary_impression IS DISTINCT FROM p.primary_impression THEN 'primary_impression' END,
        CASE WHEN o.zipcode IS DISTINCT FROM p.zipcode THEN 'zipcode' END,
        CASE WHEN o.destination_patient_disposition IS DISTINCT FROM p.destination_patient_disposition
            THEN 'destination_patient_disposition' END,
        CASE WHEN o.destination_code IS DISTINCT FROM p.destination_code THEN 'destination_code' END
    ], lambda c: c IS NOT NULL) END AS changed
    FROM ordered o LEFT JOIN ordered p ON p.incident_number = o.incident_number AND p.place = o.place - 1
)
SELECT incident_number, incident_date, arrived_on_scene_time, primary_impression, zipcode,
    destination_patient_disposition, destination_code,
    CAST(row_number() OVER (PARTITION BY incident_number ORDER BY place) AS INTEGER) AS version,
    received_at AS valid_from, lead(received_at) OVER (PARTITION BY incident_number ORDER BY place) AS valid_to, changed
FROM compared WHERE place = 1 OR len(changed) > 0
"""
RATIO_ERROR_MARGINS = STUDY_BASE.rstrip() + """,
months AS (SELECT DISTINCT date_trunc('month', reading_time) AS month FROM clean_readings WHERE reading_time IS NOT NULL),
cells AS (
    SELECT primary_impression_group, bucket, count(*) AS calls FROM enriched
    WHERE primary_impression_group <> 'Other' AND bucket <> '110s' GROUP BY ALL
),
monthly_calls AS (
    SELECT primary_impression_group, bucket, date_trunc('month', temp_time_legacy) AS month, count(*) AS n FROM enriched GROUP BY ALL
),
monthly_hours AS (SELECT bucket, date_trunc('month', reading_time) AS month, count(*) AS n FROM clean_readings GROUP BY ALL),
whole AS (SELECT c.*, h.hours, CAST(h.hours AS DOUBLE) / c.calls AS hours_per_call FROM cells c JOIN hours h USING (bucket)),
without AS (
    SELECT w.*, w.calls - coalesce(c.n, 0) AS calls_left, w.hours - coalesce(h.n, 0) AS hours_left
    FROM whole w CROSS JOIN months m
    LEFT JOIN monthly_calls c ON c.primary_impression_group = w.primary_impression_group AND c.bucket = w.bucket AND c.month = m.month
    LEFT JOIN monthly_hours h ON h.bucket = w.bucket AND h.month = m.month
)
SELECT primary_impression_group, bucket, hours, calls, hours_per_call,
    CASE WHEN min(calls_left) > 0 THEN sqrt((count(*) - 1.0) / count(*) * sum(
        CASE WHEN calls_left > 0 THEN pow(CAST(hours_left AS DOUBLE) / calls_left - hours_per_call, 2) END)) END AS std_error
FROM without GROUP BY ALL
"""
FILL_MISSING_HOURS = STUDY_BASE.rstrip() + """,
timed AS (SELECT reading_time, degree, CAST(reading_time AS DATE) AS day FROM clean_readings WHERE reading_time IS NOT NULL),
per_time AS (SELECT reading_time, avg(degree) AS at_time FROM timed GROUP BY reading_time),
per_day AS (SELECT day, avg(degree) AS day_mean FROM timed GROUP BY day),
grid AS (
    SELECT CAST(day AS TIMESTAMP) + h * INTERVAL 1 HOUR + INTERVAL 54 MINUTE AS reading_time, day_mean
    FROM per_day, range(24) t(h)
)
SELECT g.reading_time, coalesce(p.at_time, g.day_mean) AS degree, p.at_time IS NULL AS filled
FROM grid g LEFT JOIN per_time p ON g.reading_time = p.reading_time
"""
EXPORT_STUDY_CSVS = STUDY_BASE + """
SELECT 'ems_clean' AS file, (SELECT count(*) FROM clean_calls) AS rows
UNION ALL SELECT 'full_data', (SELECT count(*) FROM enriched)
UNION ALL SELECT 'asthma', (SELECT count(DISTINCT bucket) + max(CASE WHEN bucket IS NULL THEN 1 ELSE 0 END)
    FROM enriched WHERE primary_impression_group = 'Asthma')
UNION ALL SELECT 'all', (SELECT count(DISTINCT bucket) + max(CASE WHEN bucket IS NULL THEN 1 ELSE 0 END) FROM enriched)
"""
STREAM_CALLS_PER_GROUP_BUCKET = STUDY_BASE + """
SELECT primary_impression_group, bucket, count(*) AS calls FROM enriched GROUP BY ALL
"""
EXPOSURE_ADJUSTED_SHARE = STUDY_BASE.rstrip() + """,
cells AS (SELECT primary_impression_group, bucket, count(*) AS calls FROM enriched GROUP BY ALL),
shares AS (
    SELECT *, 100.0 * calls / sum(calls) OVER (PARTITION BY primary_impression_group) AS percent_of_label_calls
    FROM cells
),
hour_shares AS (SELECT bucket, hours, 100.0 * hours / sum(hours) OVER () AS percent_of_hours FROM hours)
SELECT s.primary_impression_group, s.bucket, s.calls, coalesce(h.hours, 0) AS hours,
    s.percent_of_label_calls, h.percent_of_hours,
    s.percent_of_label_calls / nullif(h.percent_of_hours, 0) AS adjusted_index
FROM shares s LEFT JOIN hour_shares h ON s.bucket IS NOT DISTINCT FROM h.bucket
"""
STANDARDIZED_RATIO_BY_ZIP = STUDY_BASE.rstrip() + """,
cells AS (SELECT zipcode, primary_impression_group AS grp, bucket, count(*) AS calls FROM enriched GROUP BY ALL),
area_bucket AS (SELECT zipcode, bucket, sum(calls) AS n FROM cells GROUP BY ALL),
group_bucket AS (SELECT grp, bucket, sum(calls) AS n FROM cells GROUP BY ALL),
rates AS (SELECT grp, bucket, n / sum(n) OVER (PARTITION BY bucket) AS rate FROM group_bucket),
observed AS (SELECT zipcode, grp, sum(calls) AS observed FROM cells GROUP BY ALL),
expected AS (
    SELECT o.zipcode, o.grp, sum(a.n * coalesce(r.rate, 0)) AS expected
    FROM observed o
    JOIN area_bucket a ON a.zipcode = o.zipcode
    LEFT JOIN rates r ON r.grp IS NOT DISTINCT FROM o.grp AND r.bucket IS NOT DISTINCT FROM a.bucket
    GROUP BY o.zipcode, o.grp
)
SELECT o.zipcode, o.grp AS primary_impression_group, CAST(o.observed AS BIGINT) AS observed, e.expected,
    100.0 * o.observed / nullif(e.expected, 0) AS standardized_ratio
FROM observed o JOIN expected e ON o.zipcode = e.zipcode AND o.grp IS NOT DISTINCT FROM e.grp
"""
RAW_CALLS = "SELECT * FROM ems_calls"
RAW_READINGS = "SELECT * FROM weather_readings"

# Query name -> reference SQL.
BY_QUERY = {
    "clean_calls": CLEAN_CALLS,
    "clean_readings": CLEAN_READINGS,
    "enrich_calls": ENRICHED_CALLS,
    "enrich_calls_nearest": ENRICHED_CALLS_NEAREST,
    "care_categories": CARE_CATEGORIES,
    "call_counts_cube": CALL_COUNTS_CUBE,
    "call_version_history": CALL_VERSION_HISTORY,
    "ratio_error_margins": RATIO_ERROR_MARGINS,
    "quarantine_call_records": QUARANTINED_CALLS,
    "quarantine_readings": QUARANTINED_READINGS,
    "ratio_by_group": RATIO_BY_GROUP,
    "ratio_by_group_nearest": RATIO_BY_GROUP_NEAREST,
    "zscore_by_group": ZSCORE_BY_GROUP,
    "zscore_by_group_nearest": ZSCORE_BY_GROUP_NEAREST,
    "ratio_by_category": RATIO_BY_CATEGORY,
    "zscore_by_category": ZSCORE_BY_CATEGORY,
    "ratio_by_impression": RATIO_BY_IMPRESSION,
    "zscore_by_impression": ZSCORE_BY_IMPRESSION,
    "percent_by_category": PERCENT_BY_CATEGORY,
    "percent_by_category_nearest": PERCENT_BY_CATEGORY_NEAREST,
    "percent_by_group": PERCENT_BY_GROUP,
    "percent_all_calls": PERCENT_ALL_CALLS,
    "ratio_by_zip_group": RATIO_BY_ZIP_GROUP,
    "ratio_by_zip_category": RATIO_BY_ZIP_CATEGORY,
    "ratio_by_zip_care_category": RATIO_BY_ZIP_CARE_CATEGORY,
    "care_category_matrix_all_zips": CARE_CATEGORY_MATRIX_ALL_ZIPS,
    "hours_per_degree": HOURS_PER_DEGREE,
    "hours_per_bucket": HOURS_PER_BUCKET,
    "calls_per_degree": CALLS_PER_DEGREE,
    "calls_per_bucket": CALLS_PER_BUCKET,
    "condition_counts_by_bucket": CONDITION_COUNTS_BY_BUCKET,
    "condition_counts_by_degree": CONDITION_COUNTS_BY_DEGREE,
    "condition_percent_by_bin": CONDITION_PERCENT_BY_BIN,
    "condition_counts_by_zip": CONDITION_COUNTS_BY_ZIP,
    "condition_summary": CONDITION_SUMMARY,
    "summary_by_disposition": SUMMARY_BY_DISPOSITION,
    "summary_by_month": SUMMARY_BY_MONTH,
    "overall_ratio_by_bucket": OVERALL_RATIO_BY_BUCKET,
    "condition_spread_by_group": CONDITION_SPREAD_BY_GROUP,
    "condition_mix_by_zip": CONDITION_MIX_BY_ZIP,
    "impression_labels": IMPRESSION_LABELS,
    "calls_without_reading": CALLS_WITHOUT_READING,
    "unmatched_calls_by_date": UNMATCHED_CALLS_BY_DATE,
    "readings_without_calls": READINGS_WITHOUT_CALLS,
    "join_loss_summary": JOIN_LOSS_SUMMARY,
    "readings_per_year": READINGS_PER_YEAR,
    "readings_with_conflicts": READINGS_WITH_CONFLICTS,
    "duplicate_incident_numbers": DUPLICATE_INCIDENT_NUMBERS,
    "ingest_audit_by_extract": INGEST_AUDIT_BY_EXTRACT,
    "merge_call_amendments": MERGE_CALL_AMENDMENTS,
    "fill_missing_hours": FILL_MISSING_HOURS,
    "export_study_csvs": EXPORT_STUDY_CSVS,
    "resume_study_from_checkpoint": ENRICHED_CALLS,
    "exposure_matrix": RATIO_BY_GROUP,
    "method_4_unspecified": EXPOSURE_ADJUSTED_SHARE,
    "method_5_unspecified": STANDARDIZED_RATIO_BY_ZIP,
}
