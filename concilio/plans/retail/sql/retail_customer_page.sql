SELECT * FROM retail_customer_value_bands WHERE page_no = 1
