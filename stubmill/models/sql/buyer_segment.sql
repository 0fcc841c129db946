-- The segment that goes with total_spent.
CASE WHEN total_spent >= 500 THEN 'VIP' WHEN total_spent >= 200 THEN 'Regular'
     WHEN total_spent > 0 THEN 'Occasional' ELSE 'Inactive' END
