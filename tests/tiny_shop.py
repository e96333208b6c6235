"""Synthetic shop data small enough to verify manually. Line totals are 19, 50, 9, 12 and 110."""

from ordermill.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

TABLES = {
    CUSTOMERS: [
        ("c1", "Ana", "", "2025-08-15", "Verde", "KA", "Porto"),
        ("c2", "Bo", "", "2025-09-02", "Verde", "KA", "Alto"),
        ("c3", "Cy", "", "2025-09-20", "Verde", "LU", "Rio"),
        ("c4", "Di", "", "2025-10-01", "Verde", "LU", "Rio"),
    ],
    PRODUCTS: [
        ("p1", "S-1", "Mug", "Home", 10),
        ("p2", "S-2", "Lamp", "Home", 50),
        ("p3", "S-3", "Ball", "Sport", 5),
        ("p4", "S-4", "Net", "Sport", 1),
    ],
    ORDERS: [
        ("o1", "c1", "2025-09-10 10:00:00", "paid", "card"),
        ("o2", "c1", "2025-10-05 00:00:00", "cancelled", "pix"),
        ("o3", "c2", "2025-09-10 23:59:59", "paid", "pix"),
        ("o4", "c2", "2025-12-01 00:00:00", "paid", "card"),
        ("o5", "c3", "2025-10-07 00:00:00", "pending", "card"),
    ],
    ORDER_ITEMS: [
        ("i1", "o1", "p1", 2, 10, 1),
        ("i2", "o1", "p2", 1, 50, 0),
        ("i3", "o2", "p3", 2, 5, 1),
        ("i4", "o3", "p1", 1, 12, 0),
        ("i5", "o4", "p2", 2, 60, 10),
    ],
}
