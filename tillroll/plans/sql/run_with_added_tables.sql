WITH staged AS (
    SELECT event_type, user_id, CAST(ts AS DATE) AS date FROM events WHERE ts IS NOT NULL
), users AS (
    SELECT user_id, min(date) AS first_seen FROM staged WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT event_type, date, count(*) AS events, count(DISTINCT user_id) AS users,
       count(DISTINCT user_id) FILTER (WHERE first_seen = date) AS new_users
FROM staged LEFT JOIN users USING (user_id)
GROUP BY event_type, date
