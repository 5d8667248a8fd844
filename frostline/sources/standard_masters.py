"""Default master data for data directories that do not provide their own."""

# Category, base shelf life in hours, safe minimum and maximum in degrees Celsius, sensitivity.
PRODUCTS = [
    ("Milk & Dairy", 48.0, 2.0, 8.0, 0.9),
    ("Leafy Greens", 96.0, 1.0, 4.0, 0.8),
    ("Tomatoes & Produce", 168.0, 10.0, 15.0, 0.5),
    ("Seafood", 36.0, 0.0, 4.0, 1.0),
    ("Poultry & Meat", 72.0, 0.0, 4.0, 0.85),
    ("Frozen Goods", 720.0, -20.0, -12.0, 0.3),
    ("Pharma (Vaccines)", 240.0, 2.0, 8.0, 1.0),
    ("Bakery", 48.0, 10.0, 20.0, 0.4),
]

# Vehicle type and temperature control quality, from 0 to 1.
VEHICLES = [
    ("Refrigerated Truck", 0.9),
    ("Insulated Non-Refrigerated", 0.5),
    ("Standard Truck", 0.2),
]

# Packaging type and insulation quality, from 0 to 1.
PACKAGING = [
    ("Premium (Insulated + Gel Packs)", 0.9),
    ("Standard", 0.6),
    ("Basic", 0.3),
]

# Month, normal temperature in degrees Celsius and normal humidity in percent, for a monsoon climate.
CLIMATE_NORMALS = [
    (1, 18.0, 55.0),
    (2, 21.0, 50.0),
    (3, 26.0, 45.0),
    (4, 32.0, 40.0),
    (5, 36.0, 35.0),
    (6, 33.0, 60.0),
    (7, 30.0, 75.0),
    (8, 29.0, 78.0),
    (9, 28.0, 70.0),
    (10, 26.0, 60.0),
    (11, 22.0, 55.0),
    (12, 18.0, 55.0),
]

STANDARD_MASTERS = {
    "products": PRODUCTS,
    "vehicles": VEHICLES,
    "packaging": PACKAGING,
    "climate_normals": CLIMATE_NORMALS,
}
