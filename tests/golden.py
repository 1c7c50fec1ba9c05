"""A hand-traced golden case: seven tiny extracts written as landed CSV lines.

All ids, names and values are made up for the test. ``@N`` stands for N
left-padded with zeros to 32 characters.
"""

import datetime as dt

FILES = {
    "order_items_extract": """order,item,product,seller,limit,price,freight
"@1",1,p1,s1,2018-01-06 11:00:00,10.10,1.10
@1,2,p1,s1,2018-01-06 11:00:00,20.20,2.20
@1,3,p1,s1,2018-01-06 18:00:00,5.00,0.50
@2,1,p2,s2,2018-02-05 08:00:00,100.00,15.00
@2,2,p1,s9,2018-02-05 08:00:00,7.00,1.00
@2,3,p9,s1,2018-02-05 08:00:00,8.00,1.00
@3,1,p1,s1,2018-03-05 08:00:00,9.00,1.00
@4,1,p1,s1,2018-03-05 08:00:00,9.00,1.00
@6,1,p1,s1,2018-03-05 08:00:00,9.00,1.00
short,1,p1,s1,2018-03-05 08:00:00,9.00,1.00""",
    "sellers_extract": """seller,zip,city,state
"s1","13450",santa barbara d'oeste,SP
s2,93310,"novo hamburgo, rio grande do sul",RS""",
    "products_extract": """product,category,name,description,photos,weight,length,height,width
p1,perfumaria,40,280,1,225,16,10,14
p2,,,,,500,20,20,20""",
    "orders_extract": """order,customer,status,purchase,approved,carrier,delivered,estimated
@1,c1,delivered,2018-01-02 10:00:00,2018-01-03 11:00:00,2018-01-04 19:00:00,2018-01-10 23:59:59,2018-01-18 00:00:00
@2,c2,shipped,2018-02-01 08:00:00,,2018-02-03 09:00:00,,2018-02-20 00:00:00
@3,c1,created,2018-03-01 08:00:00,,,,
@4,c1,created,2018-03-01 08:00:00,,,,
@5,c1,created,2018-03-01 08:00:00,,,,
@6,c9,created,2018-03-01 08:00:00,,,,
short,c1,created,2018-03-01 08:00:00,,,,""",
    "reviews_extract": """review,order,score,title,message,created,answered
r1,@1,5,,,2018-01-11,2018-01-12
r2,@2,4,,"chegou bem

gostei, recomendo",2018-02-21,2018-02-22
r3,@2,4,,,2018-02-23,2018-02-24
r4,@4,3,,,2018-03-10,2018-03-11
r5,@5,2,,,2018-03-10,2018-03-11
r6,@6,1,,,2018-03-10,2018-03-11
r7,short,1,,,2018-03-10,2018-03-11""",
    "payments_extract": """order,sequential,type,installments,value
@1,1,credit_card,3,30.00
@1,2,voucher,1,9.10
@2,1,boleto,1,132.00
@3,1,boleto,1,10.00
@5,1,boleto,1,10.00
@6,1,boleto,1,10.00
short,1,boleto,1,10.00""",
    "customers_extract": """customer,unique,zip,city,state
c1,u1,01310,são paulo,SP
c2,u2,80010,curitiba,PR""",
}


def expand(text: str) -> str:
    for n in range(9, 0, -1):
        text = text.replace(f"@{n}", str(n).zfill(32))
    return text


def landed_lines(files=FILES, landed_at=dt.datetime(2021, 9, 1, 2, 30)):
    """Rows of (line_id, file_name, line_no, line, landed_at)."""
    rows, line_id = [], 0
    for extract, text in files.items():
        name = f"landing/20210901/{extract}_000.csv"
        for no, line in enumerate(expand(text).split("\n"), start=1):
            line_id += 1
            rows.append((line_id * 7919, name, no, line, landed_at))
    return rows


LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line string, landed_at timestamp"

D = dt.date
O1, O2 = "1".zfill(32), "2".zfill(32)
_O1 = (O1, "delivered", D(2018, 1, 2), D(2018, 1, 3), D(2018, 1, 4), D(2018, 1, 10), D(2018, 1, 18))
_O2 = (O2, "shipped", D(2018, 2, 1), None, D(2018, 2, 3), None, D(2018, 2, 20))
_G1 = (D(2018, 1, 6), "p1", "perfumaria", 2, 30.3, 3.3, "s1", "santa barbara doeste", "SP")
_G2 = (D(2018, 1, 6), "p1", "perfumaria", 1, 5.0, 0.5, "s1", "santa barbara doeste", "SP")
_G3 = (D(2018, 2, 5), "p2", None, 1, 100.0, 15.0, "s2", "novo hamburgo", " rio grande do sul")
_C1 = ("c1", "são paulo", "SP")
_C2 = ("c2", "curitiba", "PR")
PD = D(2021, 9, 1)
EXPECTED = [
    (PD, *_O1, 1, "credit_card", 3, 30.0, "5", *_C1, *_G1),
    (PD, *_O1, 1, "credit_card", 3, 30.0, "5", *_C1, *_G2),
    (PD, *_O1, 2, "voucher", 1, 9.1, "5", *_C1, *_G1),
    (PD, *_O1, 2, "voucher", 1, 9.1, "5", *_C1, *_G2),
    (PD, *_O2, 1, "boleto", 1, 132.0, "4", *_C2, *_G3),
    (PD, *_O2, 1, "boleto", 1, 132.0, "4", *_C2, *_G3),
]
