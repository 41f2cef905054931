SELECT count(*) AS total,
       count(*) FILTER (priority_bucket = 'Hot') AS hot, count(*) FILTER (priority_bucket = 'Warm') AS warm,
       count(*) FILTER (priority_bucket = 'Cool') AS cool, count(*) FILTER (priority_bucket = 'Cold') AS cold
FROM prospect_ranking
