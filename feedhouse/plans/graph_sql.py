"""Independent DuckDB statements of the graph jobs in ``feedhouse.plans.graph``."""

from __future__ import annotations

_VERTS = """verts AS (
  SELECT job_title AS title FROM warehouse_titles
  UNION SELECT job_title FROM warehouse_related UNION SELECT related_title FROM warehouse_related)"""

TITLE_LOOKUP_TABLE_SQL = f"""WITH {_VERTS}
SELECT row_number() OVER (ORDER BY title) AS title_id, title FROM verts"""

RELATED_TITLE_FACTS_SQL = f"""WITH {_VERTS},
lk AS (SELECT row_number() OVER (ORDER BY title) AS title_id, title FROM verts)
SELECT r.id, a.title_id AS job_title_id, b.title_id AS related_title_id, t.pdl_count
FROM warehouse_related r JOIN lk a ON a.title = r.job_title JOIN lk b ON b.title = r.related_title
LEFT JOIN warehouse_titles t ON t.job_title = r.job_title"""

RECIPROCAL_RELATED_PAIRS_SQL = """
SELECT DISTINCT a.job_title AS title_a, a.related_title AS title_b
FROM warehouse_related a JOIN warehouse_related b
  ON a.job_title = b.related_title AND a.related_title = b.job_title
WHERE a.job_title < a.related_title"""

RELATED_TITLE_COMPONENTS_SQL = f"""WITH RECURSIVE {_VERTS},
und AS (SELECT job_title AS s, related_title AS d FROM warehouse_related
        UNION SELECT related_title, job_title FROM warehouse_related),
walk(v, label) AS (SELECT title, title FROM verts
                   UNION SELECT u.d, w.label FROM walk w JOIN und u ON u.s = w.v),
comp AS (SELECT v AS title, min(label) AS component FROM walk GROUP BY v)
SELECT title, component, count(*) OVER (PARTITION BY component) AS size FROM comp"""

TITLE_HOP_DISTANCE_SQL = """WITH RECURSIVE
n AS (SELECT count(*) AS k FROM (SELECT job_title FROM warehouse_related UNION SELECT related_title FROM warehouse_related)),
bfs(title, hops) AS (SELECT 'software engineer', 0
                     UNION SELECT r.related_title, b.hops + 1 FROM bfs b JOIN warehouse_related r ON r.job_title = b.title
                     WHERE b.hops < (SELECT k FROM n))
SELECT title, min(hops)::INT AS hops FROM bfs GROUP BY title"""

REACHABLE_TITLE_COUNTS_SQL = f"""WITH RECURSIVE {_VERTS},
e AS (SELECT DISTINCT job_title AS s, related_title AS d FROM warehouse_related),
reach(s, d) AS (SELECT s, d FROM e UNION SELECT r.s, e.d FROM reach r JOIN e ON e.s = r.d)
SELECT v.title, count(r.d) FILTER (WHERE r.d <> v.title) AS n_reachable
FROM verts v LEFT JOIN reach r ON r.s = v.title GROUP BY v.title"""
