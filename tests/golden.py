"""A ten-line extract with known report results, worked out by hand.

The rows are made up for the tests. They cover a first line that must win
(C1 stays 'Renée Roy' in Consumer; P1 stays in Tables; P2 stays in Chairs,
which fails if row ids sort as text), a NULL ship date, a ship date before
the order date, a leap day, a year end, zero sales, a negative discount and
two namesakes with different ids.
"""

GOLDEN_CSV = '''Row ID,Order ID,Order Date,Ship Date,Ship Mode,Customer ID,Customer Name,Segment,Extra,City,State,Postal Code,Region,Product ID,Category,Sub-Category,Product Name,Sales,Quantity,Discount,Profit
1,O1,11/8/2015,11/11/2015,Ground,C1,Renée Roy,Consumer,x,Alder,VT,05408,East,P1,Furniture,Tables,"Table 48"", oak",400,2,0,80
2,O1,11/8/2015,11/20/2015,Ground,C1,Renée Roy,Consumer,x,Alder,VT,05408,East,P2,Furniture,Chairs,Chair,300,3,0.2,30
3,O2,2015-12-30,1/3/2016,Ground,C1,R. Roy,Corporate,x,Alder,VT,05408,East,P3,Office,Paper,Paper,100,5,0.21,-10
4,O2,2015-12-30,1/3/2016,Ground,C1,R. Roy,Corporate,x,Alder,VT,05408,East,P4,Office,Binders,Binder,100,4,0.4,-20
5,O3,2/28/2016,3/1/2016,Air,C2,Sam Lee,Consumer,x,Birch,NY,,East,P5,Tech,Phones,Phone,50,1,0.41,-25
6,O4,2/10/2016,,Air,C3,Sam Lee,Corporate,x,Cedar,CA,90001,West,P1,Furniture,Desks,Renamed table,200,1,0.8,-150
7,O4,2/10/2016,2/12/2016,Air,C3,Sam Lee,Corporate,x,Cedar,CA,90001,West,P5,Tech,Phones,Phone,250,2,0,100
8,O5,3/5/2016,3/4/2016,,C4,Kim Ode,Corporate,x,Cedar,CA,90001,West,P6,Office,Samples,Sample,0,1,0,-5
9,O6,4/1/2016,4/1/2016,Air,C4,Kim Ode,Corporate,x,Cedar,CA,90001,West,P3,Office,Paper,Paper,100,2,-0.1,40
10,O7,4/2/2016,4/7/2016,Air,C5,Lou Pak,Home,x,Cedar,CA,90001,West,P2,Furniture,Stools,Renamed chair,60,1,0.1,6
'''

N = None

EXPECTED = {
    "subcategory_profitability": [
        ("Furniture", "Tables", 600.0, -70.0, -11.7),
        ("Office", "Binders", 100.0, -20.0, -20.0),
        ("Office", "Samples", 0.0, -5.0, N),
        ("Office", "Paper", 200.0, 30.0, 15.0),
        ("Furniture", "Chairs", 360.0, 36.0, 10.0),
        ("Tech", "Phones", 300.0, 75.0, 25.0),
    ],
    "top_subcategories_by_region": [
        ("East", "Tables", 400.0, 1), ("East", "Chairs", 300.0, 2),
        ("East", "Binders", 100.0, 3), ("East", "Paper", 100.0, 3),
        ("West", "Phones", 250.0, 1), ("West", "Tables", 200.0, 2), ("West", "Paper", 100.0, 3),
    ],
    "monthly_revenue_growth": [
        ("2015-11", 700.0, N, N), ("2015-12", 200.0, 700.0, -71.4),
        ("2016-02", 500.0, 200.0, 150.0), ("2016-03", 0.0, 500.0, -100.0),
        ("2016-04", 160.0, 0.0, N),
    ],
    "discount_band_impact": [
        ("1-20%", 3, 460.0, 76.0, 16.5, 2.0), ("0%", 3, 650.0, 175.0, 26.9, 1.67),
        ("21-40%", 2, 200.0, -30.0, -15.0, 4.5), ("40%+", 2, 250.0, -175.0, -70.0, 1.0),
    ],
    "top_customers": [
        ("Renée Roy", "Consumer", 900.0, 2, 450.0, 57.69),
        ("Sam Lee", "Corporate", 450.0, 1, 450.0, 28.85),
        ("Kim Ode", "Corporate", 100.0, 2, 50.0, 6.41),
        ("Lou Pak", "Home", 60.0, 1, 60.0, 3.85),
        ("Sam Lee", "Consumer", 50.0, 1, 50.0, 3.21),
    ],
    "cumulative_revenue": [("2015", 900.0, 900.0), ("2016", 660.0, 1560.0)],
    "repeat_rate_by_segment": [
        ("Consumer", 2, 1, 1, 50.0, 1.5), ("Corporate", 2, 1, 1, 50.0, 1.5),
        ("Home", 1, 1, 0, 0.0, 1.0),
    ],
    "shipping_speed": [
        (N, "West", 1, -1.0, -1), ("Air", "West", 2, 2.5, 5), ("Air", "East", 1, 2.0, 2),
        ("Ground", "East", 2, 3.5, 4),
    ],
}

# Reports whose row order is part of the result.
ORDERED = {"monthly_revenue_growth", "discount_band_impact", "top_customers",
           "cumulative_revenue", "shipping_speed", "top_subcategories_by_region"}
