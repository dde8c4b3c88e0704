SELECT * FROM hourly_demand_rows
