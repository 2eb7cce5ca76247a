SELECT report_file, LocationCode, DateCol, SnapshotDate FROM pheader
