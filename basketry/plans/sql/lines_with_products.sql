SELECT l.source, l.order_id, l.product_id, l.add_to_cart_order, l.reordered,
       c.aisle_id, c.department_id, c.aisle, c.department
FROM tagged_lines l LEFT JOIN catalog c ON c.product_id = l.product_id
