SELECT * FROM trailing_sales
