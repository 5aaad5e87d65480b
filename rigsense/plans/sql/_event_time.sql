-- Raw time text ($1) as a naive UTC timestamp, or NULL when it is not one of
-- the three accepted shapes or not a real calendar time.
CASE
  WHEN regexp_full_match($1, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z')
    THEN try_strptime(substr($1, 1, 19), '%Y-%m-%dT%H:%M:%S')
  WHEN regexp_full_match($1, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
    THEN try_strptime(substr($1, 1, 19), '%Y-%m-%dT%H:%M:%S')
         - to_minutes((CASE WHEN substr($1, 20, 1) = '+' THEN 1 ELSE -1 END)
                      * (CAST(substr($1, 21, 2) AS INTEGER) * 60 + CAST(substr($1, 24, 2) AS INTEGER)))
  WHEN regexp_full_match($1, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
    THEN try_strptime($1, '%Y-%m-%d %H:%M:%S')
END
