SELECT Date, Commodity, sum(Net_Position) AS Net_Position FROM master_view WHERE Commodity IS NOT NULL GROUP BY ALL
