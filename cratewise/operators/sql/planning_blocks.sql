SELECT report_file, StartRow, RawCode, BlockNo FROM pblocks
