SELECT DISTINCT COLUMNS('(.*)') AS 'event_\1',
       CASE WHEN end_datetime >= start_datetime THEN date_diff('second', start_datetime, end_datetime) // 60 END
           AS duration_minutes
FROM typed_events
