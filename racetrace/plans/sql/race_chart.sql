SELECT event_no, driver_number, position, event_no::VARCHAR AS event_label, driver_number::VARCHAR AS legend_label,
       in_order[(dense_rank() OVER (ORDER BY driver_number) - 1) % len(in_order) + 1] AS color
FROM home_timeline, colors
