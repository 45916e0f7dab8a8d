"""Reference SQL (DuckDB dialect) for identity resolution, by transitive closure.

The Spark job contracts stars; this statement instead follows every edge
from every node (a recursive closure), which is only practical on small
tables but shares nothing with the Spark method.
"""

from apsis.plans.approaches_sql import LATEST_PER_APPROACH_SQL
from apsis.plans.feed_sql import _CHECKED_RESPONSES

# One row per name: smallest catalog id of its group (else smallest numeric id text) and group size.
NAME_GROUPS_SQL = _CHECKED_RESPONSES.replace("WITH ", "WITH RECURSIVE ", 1) + """
, objects AS (
  SELECT unnest(from_json(neo -> date, '["JSON"]')) AS o FROM entries),
links AS (
  SELECT CAST(neo_id AS VARCHAR) AS id_text, name FROM neo_catalog
  UNION
  SELECT o ->> 'id', o ->> 'name' FROM objects
  WHERE json_type(o, '$.id') = 'VARCHAR' AND json_type(o, '$.name') = 'VARCHAR'),
edges AS (
  SELECT 'i:' || id_text AS a, 'n:' || name AS b FROM links
  UNION SELECT 'n:' || name, 'i:' || id_text FROM links),
nodes AS (SELECT DISTINCT a AS node FROM edges),
reach(node, root) AS (
  SELECT node, node FROM nodes
  UNION
  SELECT e.b, r.root FROM reach r JOIN edges e ON e.a = r.node),
comp AS (SELECT node, min(root) AS component FROM reach GROUP BY node),
groups AS (
  SELECT c.component,
         min(k.neo_id) AS catalog_key,
         min(TRY_CAST(substr(c.node, 3) AS BIGINT)) FILTER (WHERE c.node LIKE 'i:%') AS id_key,
         count(*) FILTER (WHERE c.node LIKE 'n:%') AS names_in_group
  FROM comp c LEFT JOIN neo_catalog k ON c.node = 'i:' || CAST(k.neo_id AS VARCHAR)
  GROUP BY c.component)
SELECT substr(c.node, 3) AS name, coalesce(g.catalog_key, g.id_key) AS object_key, g.names_in_group
FROM comp c JOIN groups g USING (component) WHERE c.node LIKE 'n:%'
"""

# One row per object key: all names, and the approaches under any of them.
OBJECTS_WITH_APPROACHES_SQL = "WITH resolved AS (" + NAME_GROUPS_SQL + """),
latest AS (""" + LATEST_PER_APPROACH_SQL + """),
named AS (SELECT name, object_key FROM resolved WHERE object_key IS NOT NULL),
passes AS (SELECT n.object_key, l.* FROM latest l JOIN named n USING (name)),
listed AS (SELECT n.object_key, c.* FROM neo_catalog c JOIN named n USING (name))
SELECT object_key,
       coalesce((SELECT min(name) FROM listed l WHERE l.object_key = n.object_key AND l.neo_id = n.object_key), min(name)),
       list(name ORDER BY name),
       (SELECT count(DISTINCT (date, close_approach_date)) FROM passes p WHERE p.object_key = n.object_key),
       (SELECT min(date) FROM passes p WHERE p.object_key = n.object_key),
       (SELECT max(date) FROM passes p WHERE p.object_key = n.object_key),
       (SELECT CAST(min(miss_distance) AS DOUBLE) FROM passes p WHERE p.object_key = n.object_key),
       EXISTS (FROM passes p WHERE p.object_key = n.object_key AND is_potentially_hazardous)
       OR EXISTS (FROM listed l WHERE l.object_key = n.object_key AND is_potentially_hazardous)
FROM named n GROUP BY object_key
"""
