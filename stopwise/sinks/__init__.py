"""Writers for systems outside the store."""
