SELECT order_item_id, order_id, line_total, amount::DOUBLE AS expected_total,
    (line_total::DECIMAL(28, 2) - amount)::DOUBLE AS difference,
    if(difference IS NULL, 'missing_value', 'wrong_total') AS problem
FROM unique_lines WHERE difference IS NULL OR abs(difference) > 0.005
