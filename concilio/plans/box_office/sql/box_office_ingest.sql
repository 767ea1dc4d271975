SELECT title, line_no, file_name, week_no, country, gross, admissions, screens
FROM (SELECT DISTINCT title, file_name FROM report_file_status)
JOIN weekly_report_records USING (file_name)
