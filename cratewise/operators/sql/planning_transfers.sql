SELECT report_file, StartRow, OriginLocationCode, DestLocationCode, SKUCode, ShipDate, TransferQty FROM ptransfers
