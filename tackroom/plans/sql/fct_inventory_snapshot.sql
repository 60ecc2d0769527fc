SELECT * FROM fct_inventory_snapshot
