-- scorecard = equal_scorecard
FROM bucket_profile
