SELECT report_file, report_row, DeliveryDateKey, SKUKey, LocationKey, VendorKey, PONumber, ExpectedQty, ReceivedQty,
    ReceiptStatus, TimeReceived
FROM f_inbound
