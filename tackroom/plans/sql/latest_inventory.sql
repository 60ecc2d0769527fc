SELECT * FROM latest_inventory
