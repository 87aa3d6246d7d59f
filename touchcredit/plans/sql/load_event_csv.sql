-- Valid lines of landed export files as typed touch rows.
WITH l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM raw_event_lines),
b AS (SELECT file_name, line_no, line, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1) AS f
      FROM l WHERE line_no <> 1 AND trim(line, ' ') <> ''),
t AS (SELECT file_name, line_no, line, f,
             list_transform(f, lambda x: nullif(CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS v
      FROM b),
ok AS (SELECT * FROM t
       WHERE len(f) = 8
         AND (v[3] IS NULL OR (regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                               AND try_strptime(v[3], '%Y-%m-%d %H:%M:%S') IS NOT NULL))
         AND (v[8] IS NULL OR (regexp_full_match(v[8], '-?[0-9]+') AND try_cast(v[8] AS BIGINT) IS NOT NULL)))
SELECT v[1] AS session_id, v[2] AS user_id, CAST(try_strptime(v[3], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AS event_timestamp,
       v[4] AS channel, v[5] AS campaign, v[6] AS device, v[7] AS page_visited,
       CAST(v[8] AS BIGINT) AS session_duration_seconds, file_name, line_no
FROM ok
