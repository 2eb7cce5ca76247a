SELECT SKUKey, LocationKey FROM worst
