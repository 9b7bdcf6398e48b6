SELECT session_key, max(starters) AS starters, count(*) AS events, count(*) FILTER (NOT sound) AS unsound_events,
       min(event_no) FILTER (NOT sound) AS first_unsound_event, last(sound ORDER BY event_no) AS final_sound
FROM (
    SELECT session_key, event_no, count(driver_number) AS starters,
           starters = 0 OR list_sort(list(coalesce(position, 0))) = range(1, starters + 1) AS sound
    FROM axis LEFT JOIN timeline USING (session_key, event_no)
    GROUP BY session_key, event_no
)
GROUP BY ALL
