-- scorecard = context_scorecard
FROM bucket_profile
