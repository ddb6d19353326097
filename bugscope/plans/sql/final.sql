-- Final table: each eligible report's state at creation and at closure.
-- Eligible: one row per report id (earliest opening, then smallest values,
-- NULLs last), current status closed, earliest description less than 10
-- minutes after opening.
WITH rep AS (
  SELECT id, opening, reporter, current_status, current_resolution
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id
      ORDER BY opening ASC NULLS LAST, current_status ASC NULLS LAST,
               current_resolution ASC NULLS LAST, reporter ASC NULLS LAST) AS rn
    FROM reports WHERE id IS NOT NULL)
  WHERE rn = 1
),
dfirst AS (
  SELECT id, when_created AS desc_when, descr AS desc_init
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY when_created, descr ASC NULLS LAST) AS rn
    FROM descriptions WHERE id IS NOT NULL AND when_created IS NOT NULL)
  WHERE rn = 1
),
base AS (
  SELECT r.*, d.desc_init
  FROM rep r JOIN dfirst d USING (id)
  WHERE r.current_status IN ('RESOLVED', 'VERIFIED', 'CLOSED')
    AND d.desc_when < r.opening + INTERVAL 10 MINUTE
),
h AS (
  SELECT id, attr, when_created, coalesce(lower(trim(what, ' ')), '') AS what
  FROM changes
  WHERE when_created IS NOT NULL AND id IS NOT NULL
    AND attr IN ('assigned_to', 'bug_status', 'cc', 'component', 'op_sys', 'priority', 'product', 'resolution', 'severity', 'short_desc', 'version')
),
ends AS (
  SELECT id, attr, min(when_created) AS t0, max(when_created) AS t1 FROM h GROUP BY id, attr
),
s AS (
  SELECT h.id, h.attr, count(*) AS cnt, e.t0, e.t1,
         max(h.what) FILTER (WHERE h.when_created = e.t0) AS first_what,
         max(h.what) FILTER (WHERE h.when_created = e.t1) AS last_what
  FROM h JOIN ends e USING (id, attr)
  GROUP BY h.id, h.attr, e.t0, e.t1
),
prior AS (
  SELECT b.id,
         (SELECT count(*) FROM base b2 WHERE b2.reporter = b.reporter AND b2.opening < b.opening) AS reporter_bug_cnt
  FROM base b
)
SELECT
    b.id, b.opening, b.reporter,
    coalesce(lower(trim(b.current_status, ' ')), '') AS current_status,
    coalesce(lower(trim(b.current_resolution, ' ')), '') AS current_resolution,
    coalesce(max(s.cnt) FILTER (WHERE s.attr = 'assigned_to'), 0) AS assigned_to_cnt,
    coalesce(max(CASE WHEN s.t0 = b.opening THEN s.first_what END) FILTER (WHERE s.attr = 'assigned_to'), '') AS assigned_to_init,
    coalesce(max(s.last_what) FILTER (WHERE s.attr = 'assigned_to'), '') AS assigned_to_final,
    coalesce(max(s.cnt) FILTER (WHERE s.attr = 'bug_status'), 0) AS bug_status_cnt,
    coalesce(max(CASE WHEN s.t0 = b.opening THEN s.first_what END) FILTER (WHERE s.attr = 'bug_status'), '') AS bug_status_init,
    coalesce(max(s.last_what) FILTER (WHERE s.attr = 'bug_status'), '') AS bug_status_final,
    coalesce(max(s.cnt) FILTER (WHERE s.attr = 'cc'), 0) AS cc_cnt,
    coalesce(max(CASE WHEN s.t0 = b.opening THEN s.first_what END) FILTER (WHERE s.attr = 'cc'), '') AS cc_init,
    coalesce(max(s.last_what) FILTER (WHERE s.attr = 'cc'), '') AS cc_final,
    coalesce(max(s.cnt) FILTER (WHERE s.attr = 'component'), 0) AS component_cnt,
    coalesce(max(CASE WHEN s.t0 = b.opening THEN s.first_what END) FILTER (WHERE s.attr = 'component'), '') AS component_init,
    coalesce(max(s.last_what) FILTER (WHERE s.attr = 'component'), '') AS component_final,
    coalesce(max(s.cnt) FILTER (WHERE s.attr = 'op_sys'), 0) AS op_sys_cnt,
    coalesce(max(CASE WHEN s.t0 = b.opening THEN s.first_what END) FILTER (WHERE s.attr = 'op_sys'), '') AS op_sys_init,
    coalesce(max(s.last_what) FILTER (WHERE s.attr = 'op_sys'), '') AS op_sys_final,
    coalesce(max(s.cnt) FILTER (WHERE s.attr = 'priority'), 0) AS priority_cnt,
    coalesce(max(CASE WHEN s.t0 = b.opening THEN s.first_what END) FILTER (WHERE s.attr = 'priority'), '') AS priority_init,
    coalesce(max(s.last_what) FILTER (WHERE s.attr = 'priority'), '') AS priority_final,
    coalesce(max(s.cnt) FILTER (WHERE s.attr = 'product'), 0) AS product_cnt,
    coalesce(max(CASE WHEN s.t0 = b.opening THEN s.first_what END) FILTER (WHERE s.attr = 'product'), '') AS product_init,
    coalesce(max(s.last_what) FILTER (WHERE s.attr = 'product'), '') AS product_final,
    coalesce(max(s.cnt) FILTER (WHERE s.attr = 'resolution'), 0) AS resolution_cnt,
    coalesce(max(CASE WHEN s.t0 = b.opening THEN s.first_what END) FILTER (WHERE s.attr = 'resolution'), '') AS resolution_init,
    coalesce(max(s.last_what) FILTER (WHERE s.attr = 'resolution'), '') AS resolution_final,
    coalesce(max(s.cnt) FILTER (WHERE s.attr = 'severity'), 0) AS severity_cnt,
    coalesce(max(CASE WHEN s.t0 = b.opening THEN s.first_what END) FILTER (WHERE s.attr = 'severity'), '') AS severity_init,
    coalesce(max(s.last_what) FILTER (WHERE s.attr = 'severity'), '') AS severity_final,
    coalesce(max(s.cnt) FILTER (WHERE s.attr = 'short_desc'), 0) AS short_desc_cnt,
    coalesce(max(CASE WHEN s.t0 = b.opening THEN s.first_what END) FILTER (WHERE s.attr = 'short_desc'), '') AS short_desc_init,
    coalesce(max(s.last_what) FILTER (WHERE s.attr = 'short_desc'), '') AS short_desc_final,
    coalesce(max(s.cnt) FILTER (WHERE s.attr = 'version'), 0) AS version_cnt,
    coalesce(max(CASE WHEN s.t0 = b.opening THEN s.first_what END) FILTER (WHERE s.attr = 'version'), '') AS version_init,
    coalesce(max(s.last_what) FILTER (WHERE s.attr = 'version'), '') AS version_final,
    any_value(b.desc_init) AS desc_init,
    max(s.t1) FILTER (WHERE s.attr = 'resolution') AS closing,
    coalesce(any_value(p.reporter_bug_cnt), 0) AS reporter_bug_cnt
FROM base b
LEFT JOIN s ON s.id = b.id
LEFT JOIN prior p ON p.id = b.id
GROUP BY b.id, b.opening, b.reporter, b.current_status, b.current_resolution
