SELECT LocationCode, Commodity, ShipDate, Demand FROM demand_daily
