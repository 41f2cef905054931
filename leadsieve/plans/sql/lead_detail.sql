WITH best AS (
    SELECT COLUMNS('name$|^lead_(owner_)?id$|^company$|^status$|_(source|role|bucket|action|summary|[123])$'),
           rtrim(rtrim(round(COLUMNS('(count|ratio|velocity|clean|recency_score|priority_score|ility|ile)$|days')
                             ::DECIMAL(38, 12), 4)::VARCHAR, '0'), '.')
    FROM distinct_prospects
    WHERE rank = 1
)
FROM best UNPIVOT (value FOR field IN (COLUMNS(*)))
