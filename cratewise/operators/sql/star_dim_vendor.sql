SELECT VendorKey, VendorCode, VendorName FROM vendors
