-- Invalid lines of landed export files with the first reason that applies.
WITH l AS (SELECT DISTINCT ON (file_name, line_no) file_name, line_no, line FROM raw_event_lines WHERE line_no <> 1 AND trim(line, ' ') <> ''),
t AS (SELECT *, list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                               lambda x: CASE WHEN regexp_full_match(x, '"(?:[^"]|"")*"') THEN replace(x[2:-2], '""', '"') ELSE x END) AS v FROM l),
r AS (SELECT file_name, line_no, line,
             CASE WHEN len(v) <> 8 THEN 'field_count'
                  WHEN v[3] <> '' AND (NOT regexp_full_match(v[3], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                                       OR try_strptime(v[3], '%Y-%m-%d %H:%M:%S') IS NULL) THEN 'bad_timestamp'
                  WHEN v[8] <> '' AND (NOT regexp_full_match(v[8], '-?[0-9]+') OR try_cast(v[8] AS BIGINT) IS NULL) THEN 'bad_duration' END AS reason
      FROM t)
SELECT * FROM r WHERE reason IS NOT NULL
