SELECT attr, id, when_created, what, who FROM changes
WHERE when_created IS NOT NULL AND id IS NOT NULL AND attr IN ('assigned_to', 'bug_status', 'cc', 'component', 'op_sys', 'priority', 'product', 'resolution', 'severity', 'short_desc', 'version')
