SELECT store_id, store_name, city, state, store_type FROM stores
