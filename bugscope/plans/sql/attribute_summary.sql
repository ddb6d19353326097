-- needs: ingest_reports, base_reports
WITH h AS (
    SELECT id, attr, when_created, coalesce(lower(trim(what, ' ')), '') AS what
    FROM changes
    WHERE when_created IS NOT NULL AND id IS NOT NULL AND attr IN ('assigned_to', 'bug_status', 'cc', 'component', 'op_sys', 'priority', 'product', 'resolution', 'severity', 'short_desc', 'version')
),
ends AS (SELECT id, attr, min(when_created) AS t0, max(when_created) AS t1 FROM h GROUP BY id, attr),
s AS (
    SELECT h.id, h.attr, count(*) AS cnt, e.t0, e.t1,
           max(h.what) FILTER (WHERE h.when_created = e.t0) AS first_what,
           max(h.what) FILTER (WHERE h.when_created = e.t1) AS last_what
    FROM h JOIN ends e USING (id, attr)
    GROUP BY h.id, h.attr, e.t0, e.t1
),
grid AS (
    SELECT b.id, b.opening, a.attr
    FROM base_reports b CROSS JOIN (VALUES ('assigned_to'), ('bug_status'), ('cc'), ('component'), ('op_sys'), ('priority'), ('product'), ('resolution'), ('severity'), ('short_desc'), ('version')) a(attr)
)
SELECT g.id, g.attr, coalesce(s.cnt, 0) AS count_val,
       CASE WHEN s.t0 = g.opening THEN s.first_what ELSE '' END AS initial_val,
       coalesce(s.last_what, '') AS final_val,
       s.t1 AS final_when
FROM grid g LEFT JOIN s ON s.id = g.id AND s.attr = g.attr
