-- uses: silver_tables
all_rows AS (
  SELECT trim(event_datetime, ' ') AS edt FROM incident_reports
),
parsed AS (
  SELECT edt,
    CASE
      WHEN regexp_matches(edt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:[.][0-9]+)?)?|T(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:[.][0-9]+)?)?$')
        THEN regexp_extract(edt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 1) || '-' ||
             regexp_extract(edt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 2) || '-' ||
             regexp_extract(edt, '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})', 3)
      WHEN regexp_matches(edt, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?)?$')
        THEN regexp_extract(edt, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})', 1) || '-' ||
             regexp_extract(edt, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})', 2) || '-' ||
             regexp_extract(edt, '^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})', 3)
      WHEN regexp_matches(edt, '^([0-9]{4})([0-9]{2})([0-9]{2})$')
        THEN substr(edt, 1, 4) || '-' || substr(edt, 5, 2) || '-' || substr(edt, 7, 2)
      WHEN regexp_matches(edt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})(?: (?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])?| (?:0?[1-9]|1[0-2]):[0-5][0-9](?::[0-5][0-9])? [AaPp][Mm])?$')
        THEN regexp_extract(edt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 3) || '-' ||
             regexp_extract(edt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 1) || '-' ||
             regexp_extract(edt, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})', 2)
    END AS ymd
  FROM all_rows WHERE edt <> ''
)
SELECT edt AS RawValue, CAST(count(*) AS BIGINT) AS RowCount
FROM parsed WHERE try_strptime(ymd, '%Y-%m-%d') IS NULL GROUP BY 1
