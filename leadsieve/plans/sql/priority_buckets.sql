FROM (VALUES
    (-1, 25, 'Cold', 'Add to nurture campaign'),
    (25, 50, 'Cool', 'Nurture and monitor'),
    (50, 75, 'Warm', 'Follow up within 48 hours'),
    (75, 100, 'Hot', 'Contact today')
) buckets(above, up_to, priority_bucket, recommended_action)
