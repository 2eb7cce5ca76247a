SELECT AlertID, CustomerKey, ShipDate, SKUKey, OrderedQty, UnitPrice, FlatCutRate, Tier, CutRate, SuggestedCut,
    SuggestedAlloc, FillPct, TierRevenue, FlatAlloc, FlatRevenue, RevenueSaved, HighestTier
FROM allocation
