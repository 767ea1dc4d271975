SELECT listing_file, line_no, title, release_date
FROM listing_rows
WHERE snapshot_date = (SELECT max(snapshot_date) FROM listing_rows) AND year(release_date) = 2025
