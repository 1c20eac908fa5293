-- Stock on hand per product and outlet in the stored catalogue.
SELECT * FROM inventory_snapshot
