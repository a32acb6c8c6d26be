SELECT count(*) AS total,
       count(*) FILTER (WHERE status = 'no_delay') AS no_delay,
       count(*) FILTER (WHERE status = 'over_limit') AS over_limit,
       count(*) FILTER (WHERE status = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE status = 'ok') AS accepted
FROM checked_status
