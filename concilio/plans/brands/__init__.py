"""Brand and advertiser name standardization for the advertising feed."""
