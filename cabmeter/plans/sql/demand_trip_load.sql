SELECT * FROM demand_raw
