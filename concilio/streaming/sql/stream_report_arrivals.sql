SELECT * FROM weekly_report_records
