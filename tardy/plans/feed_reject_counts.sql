SELECT topic,
       count(*) AS total,
       count(*) FILTER (WHERE check_name = 'ok') AS ok,
       count(*) FILTER (WHERE check_name = 'bad_shape') AS bad_shape,
       count(*) FILTER (WHERE check_name = 'bad_time') AS bad_time,
       count(*) FILTER (WHERE check_name = 'bad_delay') AS bad_delay,
       count(*) FILTER (WHERE check_name = 'ok' AND (reason = 'Poison' OR year(occurred_on) = 3020)) AS markers
FROM feed_decoded GROUP BY topic
