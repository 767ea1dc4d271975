SELECT DISTINCT advertiser, brand FROM ad_brands
