-- With an empty deny-list every row stays.
SELECT * FROM reports
