PIVOT (SELECT event_no::VARCHAR AS events, 'driver_' || driver_number AS series, position
       FROM (SELECT DISTINCT event_no FROM home_race) LEFT JOIN home_timeline USING (event_no))
ON series IN (
    'driver_1', 'driver_2', 'driver_3', 'driver_4', 'driver_5', 'driver_6', 'driver_7', 'driver_8', 'driver_9',
    'driver_10', 'driver_11', 'driver_12', 'driver_13', 'driver_14', 'driver_15', 'driver_16', 'driver_17',
    'driver_18', 'driver_19', 'driver_20'
)
USING max(position)
