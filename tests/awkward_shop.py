"""A small edge-case test dataset. All people, rows and corrupted records are synthetic."""

from ordermill.model import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS

EDGE_CASE_TABLES = {
    CUSTOMERS: [
        ("c1", "Ana", "ana@shop.example", "2024-01-05", "Verde", "KA", "Porto"),
        ("c2", "Ana", " ANA@shop.example ", "2025-09-20", "Verde", "KA", "Alto"),
        ("c3", 'Bo, "the" \\ 😀\r\nline', None, None, None, "KA", None),
        ("c4", None, "", "2025-12-31", "Verde", None, "Porto"),
        ("c5", "x" * 40_000, "never@shop.example", "2023-07-01", "", "", ""),
        ("c6", "Ana", "ÁNA@shop.example", "2024-01-31", "verde", "KA ", "Alto"),
        (
            "C1",
            " only undated ",
            "ána@shop.example",
            "0001-01-01",
            "Verde",
            "KA",
            "Porto",
        ),
        ("c7", "", "", "2024-02-29", "Verde", "KA", "Porto"),
        ("c8", "", "empty.order@shop.example", "2024-02-29", "Verde", "KA", "Porto"),
    ],
    PRODUCTS: [
        ("p1", "S-1", "Mug", "Home", "10.00"),
        ("p2", "S-1", "Mug", "home ", "20.00"),
        ("p3", None, None, None, None),
        ("p4", "", 'Screen 15", grey', "", "0.00"),
        ("p5", "S-5", "Never sold", "Home", "5.55"),
        ("p6", "S-6", "Yacht", "Sea", "9999999999999999.99"),
        ("p7", "S-7", "Uncounted", "Sea", "1.00"),
    ],
    ORDERS: [
        ("o1", "c1", "2024-01-04 23:59:59.999999", "paid", "card"),
        ("o2", "c1", "2024-02-01 00:00:00", "PAID", "card"),
        ("o3", "c1", "2024-02-01 00:00:00", "cancelled", None),
        ("o4", "c2", "2025-09-01 00:00:00", "refunded", "pix"),
        # This local time does not exist in the test session's time zone.
        ("o5", "c2", "2025-09-07 00:30:00", None, ""),
        ("o6", "c2", "2025-09-07 01:00:00", "paid", "pix"),
        ("o7", "c2", "2025-09-07 01:30:00.000001", "paid", "pix"),
        ("o8", "c3", "2025-12-31 23:59:59.999999", "", "card"),
        ("o9", "c4", "2025-08-31 23:59:59.999999", "pending", "boleto"),
        ("o10", "C1", None, "paid", "card"),
        ("o11", None, "2025-10-10 10:00:00", "paid", "card"),
        ("o12", "c20", "2025-10-11 10:00:00", "cancelled", "wallet"),
        ("o13", "c8", "2025-10-12 10:00:00", "paid", "card"),
        ("o14", "c6", "2025-10-12 10:00:00", "paid", "card"),
        ("o15", "c1", "2025-10-01 00:00:00", "paid", "card"),
        ("o16", "c7", "2026-01-03 08:00:00", "paid", "card"),
    ],
    ORDER_ITEMS: [
        ("i1", "o1", "p1", 2, "10.00", "0.50"),
        ("i2", "o1", "p1", 2, "10.00", "0.50"),
        ("i3", "o1", "p2", 1, "19.99", "0.00"),
        ("i4", "o2", "p3", -1, "7.00", "0.00"),
        ("i5", "o3", "p4", 1, "7.00", "0.00"),
        ("i6", "o4", "p1", 1, "10.00", "25.00"),
        ("i7", "o5", "p2", 3, "20.00", None),
        ("i8", "o6", "p2", 0, "20.00", "0.00"),
        ("i9", "o8", "p6", 2147483647, "9999999999999999.99", "0.01"),
        ("i10", "o9", "p7", None, "1.00", "0.00"),
        ("i11", "o10", "p1", 1, "12.00", "0.00"),
        ("i12", "o11", "p1", 1, "10.00", "0.00"),
        ("i13", "o12", "p2", 1, "20.00", "1.00"),
        ("i14", "o20", "p2", 4, "20.00", "0.00"),
        ("i15", None, "p1", 1, "10.00", "0.00"),
        ("i16", None, "p1", 1, None, "0.00"),
        ("i17", "o14", None, 1, "3.00", "0.00"),
        ("i18", "o14", "p20", 2, "3.00", "0.00"),
        ("i19", "o14", "p3", 1, "12.00", "0.00"),
        ("i20", "o15", "p1", 1, "10.00", "0.00"),
        ("i21", "o16", "p1", 1, "10.00", "0.00"),
        ("i22", "o99", "p99", 1, "1.00", "0.00"),
        ("i23", "o8", "p6", 2147483647, "0.01", "0.00"),
    ],
}

EDGE_CASE_FILES = {
    CUSTOMERS: {
        1: [
            "c1,Ana,ana@shop.example,2024-01-05,Verde,KA,Porto",
            'c4,"","", 2025-12-31 ,Verde,,Porto',
            'c10,"New, ""quoted""\nname",a"b@shop.example,2026-01-01,Verde,KA,back\\',
            "c10,Second,n@shop.example,2026-01-01,Verde,KA,Porto",
        ],
        2: [
            "c11,Only in a bad file,,2026-01-02,,,",
            "c12,Bad date,,2025-02-30,,,",
            "c13,Year zero,,0000-01-01,,,",
            "",
            'c14,"unclosed,,2026-01-02,,,',
            'c15,"closed"early,,2026-01-02,,,',
            "c16,Trailing comma,,2026-01-02,,,,",
        ],
        3: [
            "c20,Late parent,,2026-01-03,,,",
            "c1,Anna,ana@shop.example,2024-01-05,Verde,KA,Porto",
        ],
        4: [],
        5: [
            ",Empty key,,9999-12-31,,,",
            "c1,Ana,ana@shop.example,2024-01-05,Verde,KA,Porto",
        ],
    },
    PRODUCTS: {
        1: ["p1,S-1,Mug,Home,12.5", '"p1",S-1,Mug,Home,"12.50"', "p1,S-1,Mug,Home,+10"],
        2: ["p3,,,,0", "p20,S-20,Late parent,Home, 3.00 ", "p1,S-1,Cup,Kitchen,11"],
        3: [
            "p21,S,Rounded,Home,7.125",
            'p22,S,Comma,Home,"12,50"',
            "p1,S-1,Cup,Kitchen,13",
        ],
        5: [
            "p23,S,Empty,Home,",
            "p24,S,Long,Home,12345678901234567",
            "p25,S,Point,Home,1.",
        ],
        6: ["p2,S-1,Mug,home ,20", "p1,S-1,Cup,Kitchen,-1.5"],
    },
    ORDERS: {
        1: [
            "o1,c10,2025-10-12 00:00:00.5,refunded,card",
            "o20,c1,2025-12-30 10:00:00,pending,pix",
            "o20,c1,2025-12-30 10:00:00,paid,pix",
            "o21,c2,2026-01-02 10:00:00,pending,pix",
            "o5,c2,2025-09-07 00:30:00,,",
        ],
        2: [
            "o22,c11,2026-01-02 10:00:00,paid,pix",
            "o23,c20,2026-01-02 10:00:00,paid,pix",
        ],
        3: [
            "o23,c20,2026-01-02 10:00:00,paid,pix",
            "o10,C1,2025-10-01 12:00:00,paid,card",
        ],
        4: ["o24,,2026-01-04 10:00:00,paid,pix"],
        5: [
            "o24,,2026-01-04 10:00:00,pending,pix",
            "o1,c1,2024-01-04 23:59:59.999999,paid,card",
        ],
        6: [
            "o25,c1,2026-01-06 24:00:00,paid,pix",
            "o26,c1,2026-01-06T10:00:00,paid,pix",
            "o27,c1,2026-01-06 10:00:00.1234567,paid,pix",
            "o28,nobody,2026-01-06,paid,pix",
            "o20,c1,2025-12-30 10:00:00,pending,pix",
        ],
    },
    ORDER_ITEMS: {
        1: ["i30,o21,p1,1,10.0,0", "i1,o2,p2,5,10.00,0.5", "i30,o21,p1,1,10.00,0.00"],
        2: ["i31,o22,p21,1,1,0", "i32,o21,p20,1,3,0"],
        3: ["i32,o23,p20,+002,3,0", "i3,o1,p2,1,19.99,0"],
        4: [
            "i33,o1,p1,2.0,x,",
            "i34,o1,p1,2147483648,1,0",
            "i35,o1,p1,1,1",
            "i36,o1,p1,١,1\n,0",
        ],
        5: ["i1,o1,p1,-2147483648,0.01,0", "i37,o24,p1,1,11,0"],
        7: ["i30,o21,p1,1,10,0", "i38,O1,p1,1,1,0"],
    },
}
