SELECT attr, id, when_created, coalesce(lower(trim(what, ' ')), '') AS what
FROM changes WHERE when_created IS NOT NULL
