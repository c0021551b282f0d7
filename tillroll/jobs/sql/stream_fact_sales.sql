SELECT order_item_id, order_id, product_id, customer_id, store_id, order_date, order_channel,
    quantity, unit_price, amount::DOUBLE AS revenue
FROM sold
