SELECT Date, SKUKey, LocationKey, SKUCode, Commodity, LocationCode, LocationType, InventoryOnHand,
    Inbound_ExpectedQty, Inbound_ReceivedQty, TransfersInReceived, TotalSupply, GoodSalesShipping,
    Demand_OriginalQty, Demand_OutstandingQty, Donations, TransferShippingOut, NetAvailable, Net_Position,
    CASE WHEN Net_Position < 0 THEN 1 ELSE 0 END AS Shortage_Flag
FROM master_view
