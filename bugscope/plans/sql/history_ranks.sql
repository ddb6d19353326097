SELECT c.attr, c.id, c.when_created, c.what, c.who,
       CAST(1 + (SELECT count(*) FROM changes x
                 WHERE x.id = c.id AND x.attr = c.attr AND x.when_created IS NOT NULL
                   AND (c.when_created IS NULL OR x.when_created < c.when_created)) AS INTEGER) AS rank_first,
       CAST(1 + (SELECT count(*) FROM changes x
                 WHERE x.id = c.id AND x.attr = c.attr AND c.when_created IS NOT NULL
                   AND (x.when_created IS NULL OR x.when_created > c.when_created)) AS INTEGER) AS rank_last
FROM changes c
