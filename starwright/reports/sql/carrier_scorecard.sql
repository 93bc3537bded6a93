SELECT carrier_id, month_start, count(*) AS order_count, count(delivery) AS delivered,
       count(*) FILTER (delivery::DATE <= (shipped_at + to_hours(estimate))::DATE) AS on_time,
       on_time / nullif(delivered, 0) AS on_time_rate, median(actual_hours)::DOUBLE AS median_hours
FROM ${shipped_orders}
JOIN carriers USING (carrier_id)
JOIN (SELECT carrier_id, arg_min(estimated_hours, route_id) AS estimate
      FROM routes WHERE estimated_hours IS NOT NULL GROUP BY 1) USING (carrier_id)
GROUP BY 1, 2
