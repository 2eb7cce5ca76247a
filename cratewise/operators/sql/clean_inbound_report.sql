SELECT report_file, report_row, DeliveryDate, LocationCode, PONumber, VendorCode, VendorName, SKUCode,
    ProductDescription, Commodity, Color, ExpectedQty, ReceivedQty, ReceiptStatus, TimeReceived
FROM inbound
