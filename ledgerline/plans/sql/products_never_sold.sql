SELECT product_id, product_name FROM products WHERE product_id NOT IN (SELECT product_id FROM invoice_lines)
