SELECT report_file, StartRow, LocationCode, SKUCode, SnapshotDate, InventoryOnHand, TransfersInExpected,
    TransfersInReceived, InboundExpected, InboundReceived, TotalSupply, GoodSalesShipping, Donations,
    TransferShippingOut, NetAvailable
FROM pmerged
