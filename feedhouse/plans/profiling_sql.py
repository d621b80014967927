"""Independent DuckDB statements of the profiling jobs in ``feedhouse.plans.profiling``."""

from __future__ import annotations

from feedhouse.functions.text import WHITESPACE_CLASS_BODY
from feedhouse.plans.feed_sql import FEED_PROFILE_CTES, _clean, _key, _na, _tail, _trim, _whole

DAILY_FEED_VOLUME_SQL = f"""WITH {FEED_PROFILE_CTES},
t AS (SELECT CAST(arrived_at AS DATE) AS d, count(DISTINCT {_clean('raw_title')}) AS n_titles FROM lrec GROUP BY d)
SELECT CAST(p.arrived_at AS DATE) AS arrival_date, count(*) AS n_landings, count_if(p.status = 'loaded') AS n_loaded,
       sum(CASE WHEN p.status = 'loaded' THEN p.n_records ELSE 0 END)::BIGINT AS n_records,
       coalesce(any_value(t.n_titles), 0) AS n_titles
FROM prof p LEFT JOIN t ON t.d = CAST(p.arrived_at AS DATE)
GROUP BY arrival_date"""

HEADER_VARIANTS_SQL = f"""WITH {FEED_PROFILE_CTES}
SELECT header, len(header)::INT AS width, count(*) AS n_landings, count_if(status = 'loaded') AS n_loaded,
       min(arrived_at) AS first_arrived_at
FROM prof WHERE header IS NOT NULL GROUP BY header"""

DUPLICATE_RECORDS_SQL = """
SELECT file_id, line_no, count(*) AS copies, count(DISTINCT cells) = 1 AS identical
FROM feed_rows GROUP BY file_id, line_no HAVING count(*) > 1"""

REDELIVERED_FILES_SQL = """
WITH multi AS (SELECT path FROM feed_files GROUP BY path HAVING count(*) > 1),
l AS (SELECT f.file_id, f.path, f.header, f.arrived_at FROM feed_files f JOIN multi USING (path)),
r AS (SELECT DISTINCT file_id, line_no, cells FROM feed_rows WHERE file_id IN (SELECT file_id FROM l)),
n AS (SELECT l.file_id, l.path, (SELECT count(*) FROM r WHERE r.file_id = l.file_id) AS n FROM l),
recset AS (SELECT l.path, r.line_no, r.cells, count(*) AS holders FROM r JOIN l USING (file_id) GROUP BY ALL)
SELECT l.path, count(*) AS n_landings, min(l.arrived_at) AS first_arrived_at, max(l.arrived_at) AS last_arrived_at,
  (count(DISTINCT coalesce(l.header::VARCHAR, '<null>')) = 1
   AND coalesce((SELECT min(holders) FROM recset s WHERE s.path = l.path), count(*)) = count(*)) AS same_content,
  (SELECT min(n) FROM n WHERE n.path = l.path) AS n_records_min,
  (SELECT max(n) FROM n WHERE n.path = l.path) AS n_records_max
FROM l GROUP BY l.path"""

TITLE_FIRST_SEEN_SQL = f"""WITH {FEED_PROFILE_CTES},
t AS (SELECT DISTINCT {_clean('raw_title')} AS title, file_id, arrived_at FROM lrec)
SELECT title, arg_min(file_id, (arrived_at, file_id)) AS first_file_id, min(arrived_at) AS first_arrived_at,
       count(*) AS n_landings
FROM t GROUP BY title"""

FEED_HEADER_MAP_SQL = f"""WITH {FEED_PROFILE_CTES},
h AS (SELECT file_id, unnest(header) AS raw_header, unnest(range(len(header)))::INT AS position
      FROM prof WHERE status = 'loaded')
SELECT file_id, position, raw_header,
  CASE WHEN raw_header = '' OR raw_header = 'top related titles' THEN 'column_' || position
       ELSE lower(replace({_trim('raw_header')}, ' ', '_')) END AS name,
  (raw_header = '' OR raw_header = 'top related titles'
   OR contains(lower(replace({_trim('raw_header')}, ' ', '_')), 'column_')) AS is_tail
FROM h"""

INFER_COLUMN_TYPES_SQL = f"""WITH {FEED_PROFILE_CTES},
hm AS (SELECT file_id, position,
         lower(replace({_trim('raw_header')}, ' ', '_')) AS name
       FROM (SELECT file_id, unnest(header) AS raw_header, unnest(range(len(header)))::INT AS position
             FROM prof WHERE status = 'loaded')
       WHERE NOT (raw_header = '' OR raw_header = 'top related titles'
                  OR contains(lower(replace({_trim('raw_header')}, ' ', '_')), 'column_'))),
c AS (SELECT hm.file_id, hm.name, {_na('r.cells[hm.position + 1]')} AS v
      FROM (SELECT DISTINCT file_id, line_no, cells FROM feed_rows) r JOIN hm USING (file_id)),
a AS (SELECT file_id, name, count(*) AS n_cells, count_if(v IS NULL) AS n_null,
        count_if(v IS NOT NULL AND {_whole('v')} IS NULL) AS not_int,
        count_if(v IS NOT NULL AND NOT regexp_matches({_trim('v')}, '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')) AS not_num,
        count_if(v IS NOT NULL AND {_trim('v')} NOT IN ('True', 'False')) AS not_bool
      FROM c GROUP BY file_id, name)
SELECT file_id, name,
  CASE WHEN n_null = n_cells THEN 'double' WHEN not_int = 0 THEN 'bigint' WHEN not_num = 0 THEN 'double'
       WHEN not_bool = 0 THEN 'boolean' ELSE 'string' END AS data_type, n_null, n_cells
FROM a"""

_NUMBER = "'^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$'"
CAST_FEED_COLUMNS_SQL = f"""WITH {FEED_PROFILE_CTES},
hm AS (SELECT file_id, position, {_key('raw_header')} AS name
       FROM (SELECT file_id, unnest(header) AS raw_header, unnest(range(len(header)))::INT AS position
             FROM prof WHERE status = 'loaded')
       WHERE NOT {_tail('raw_header')}),
c AS (SELECT hm.*, r.line_no, {_na('r.cells[hm.position + 1]')} AS v
      FROM (SELECT DISTINCT file_id, line_no, cells FROM feed_rows) r JOIN hm USING (file_id)),
k AS (SELECT file_id, position,
        CASE WHEN count(v) = 0 THEN 'double' WHEN bool_and(v IS NULL OR {_whole('v')} IS NOT NULL) THEN 'bigint'
             WHEN bool_and(v IS NULL OR regexp_matches({_trim('v')}, {_NUMBER})) THEN 'double'
             WHEN bool_and(v IS NULL OR {_trim('v')} IN ('True', 'False')) THEN 'boolean' ELSE 'string' END AS data_type
      FROM c GROUP BY file_id, position)
SELECT file_id, line_no, position, name, data_type,
  CASE WHEN data_type = 'bigint' THEN {_whole('v')} END AS bigint_value,
  CASE WHEN data_type = 'double' THEN TRY_CAST({_trim('v')} AS DOUBLE) END AS double_value,
  CASE WHEN data_type = 'boolean' THEN {_trim('v')} = 'True' END AS boolean_value,
  CASE WHEN data_type = 'string' THEN v END AS string_value
FROM c JOIN k USING (file_id, position)"""

PDL_COUNT_QUANTILES_SQL = f"""WITH {FEED_PROFILE_CTES},
v AS (SELECT table_name, pdl_count AS x, count(*) OVER (PARTITION BY table_name) AS n,
             count(*) OVER (PARTITION BY table_name ORDER BY pdl_count
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
      FROM stage WHERE pdl_count IS NOT NULL)
SELECT table_name, max(n) AS n, min(x) FILTER (WHERE cum >= n * 0.5) AS p50,
       min(x) FILTER (WHERE cum >= n * 0.9) AS p90, min(x) FILTER (WHERE cum >= n * 0.99) AS p99
FROM v GROUP BY table_name"""

TITLE_WORD_FREQUENCY_SQL = f"""WITH {FEED_PROFILE_CTES},
w AS (SELECT title, source_file,
        unnest(list_distinct(list_filter(regexp_split_to_array(title, '[{WHITESPACE_CLASS_BODY}]+'),
                                         lambda x: x <> ''))) AS word
      FROM stage WHERE title <> 'no data')
SELECT word, count(*) AS n_rows, count(DISTINCT title) AS n_titles FROM w GROUP BY word"""

RELATED_PAIR_COOCCURRENCE_SQL = f"""WITH {FEED_PROFILE_CTES},
e AS (SELECT source_file, title, unnest(top_related_titles) AS el FROM stage)
SELECT a.el AS related_a, b.el AS related_b, count(*) AS n_rows
FROM e a JOIN e b ON a.source_file = b.source_file AND a.title = b.title AND a.el < b.el
GROUP BY a.el, b.el HAVING count(*) >= 3"""

NEAR_DUPLICATE_TITLES_SQL = f"""WITH {FEED_PROFILE_CTES},
t AS (SELECT DISTINCT title FROM stage WHERE title <> 'no data'),
s AS (SELECT title, CASE WHEN length(title) < 3 THEN [title]
                         ELSE list_distinct(list_transform(range(1, length(title) - 1), lambda i: substr(title, i, 3)))
                    END AS sh FROM t),
tok AS (SELECT title, unnest(sh) AS tk, len(sh) AS n FROM s),
cand AS (SELECT DISTINCT a.title AS title_a, b.title AS title_b FROM tok a JOIN tok b
         ON a.tk = b.tk AND a.title < b.title AND 5 * b.n >= 4 * a.n AND 5 * a.n >= 4 * b.n),
j AS (SELECT c.title_a, c.title_b,
        len(list_intersect(sa.sh, sb.sh)) AS i,
        len(sa.sh) + len(sb.sh) - len(list_intersect(sa.sh, sb.sh)) AS u
      FROM cand c JOIN s sa ON sa.title = c.title_a JOIN s sb ON sb.title = c.title_b)
SELECT title_a, title_b, i::DOUBLE / u AS similarity FROM j WHERE 5 * i >= 4 * u"""
