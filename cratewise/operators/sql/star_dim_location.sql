SELECT LocationKey, LocationCode, LocationType, Region FROM locations
