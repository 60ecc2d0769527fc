"""Small raw tables for hand-worked cases, built as export text."""

from tackroom.sources.entities import raw_schema

LINEAGE = ("2024-04-01T06:00:00+00:00", "csv")


def raw_frame(spark, entity, rows):
    """rows hold the entity's canonical columns; lineage is appended when missing."""
    width = len(raw_schema(entity, lineage=False))
    full = [tuple(r) + LINEAGE if len(r) == width else tuple(r) for r in rows]
    return spark.createDataFrame(full, raw_schema(entity))


def worked_case(spark):
    """A hand-worked business day: five products, four good orders, dirty lines."""
    products = raw_frame(spark, "products", [
        (" A ", "Halters", "HAL", "Halter A", "Red", "M", "40.00", "16.00"),
        ("B", "Reins", "REI", "Rein B", "Black", "L", "20.00", "8.00"),
        ("C", "Reins", "REI", "Rein C", "Brown", "S", "10.00", "4.00"),
        ("D", "Bridles", "BRI", "Bridle D", "Tan", "M", "50.00", "20.00"),
        ("E", "Bridles", "BRI", "Bridle E", "Tan", "L", "30.00", "12.00"),
        ("Z", "Reins", "REI", "Rein Z", "Blue", "M", "0", "1.00"),
    ])
    orders = raw_frame(spark, "orders", [
        ("o1", "2024-03-31 10:00:00", " Amazon ", "TX", "US"),
        ("o2", "2024-03-24 09:00:00", "etsy", None, "US"),
        ("o3", "2024-03-03 12:00:00", "faire", "CA", "US"),
        ("o4", "junk", "ebay", "NY", "US"),
        ("o5", "2024-03-30 08:00:00", "kiosk", "WA", "US"),
    ])
    items = raw_frame(spark, "order_items", [
        ("o1", " A ", "2", "$40.00", "0"),
        ("o1", "A", "2", "40.0", "0"),
        ("o1", "B", "4", "20.00", None),
        ("o1", "E", "7", "30.00", "0"),
        ("o2", "A", "2", "38.50", "0.04"),
        ("o2", "D", "1", "-50.00", "0"),
        ("o3", "C", "3", "6.00", "0"),
        ("o1", "C", "0", "10.00", "0"),
        ("o2", "B", "1", "free", "0"),
        ("o4", "A", "1", "40.00", "0"),
        ("o5", "A", "1", "40.00", "0"),
    ])
    inventory = raw_frame(spark, "inventory_snapshots", [
        ("2024-03-30", "A", "50", "5"),
        ("2024-03-31", "A", "2", "5"),
        ("2024-03-31", "B", "3", "3"),
        ("2024-03-31", "C", "9", "5"),
        ("2024-03-29", "E", "11", "5"),
    ])
    return {"products": products, "orders": orders, "order_items": items, "inventory_snapshots": inventory}
