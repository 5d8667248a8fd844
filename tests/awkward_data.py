"""Generate a synthetic test dataset in which nearly every row is an edge case.

Values are sampled from small pools, so ties, duplicate keys and boundary values occur frequently.
"""

from __future__ import annotations

import random
from datetime import date, timedelta
from pathlib import Path

from frostline.schemas import SCORING_SCHEMA, SHIPMENT_SCHEMA, TABLE_SCHEMAS
from frostline.sources.standard_masters import CLIMATE_NORMALS
from tests.support import append_to_tables, utc

# The last two values sort differently by code point than by UTF-16 code unit.
PLACES = [
    "A",
    "A_B",
    "B_C",
    "C",
    "a",
    " A",
    "",
    'Port "X", North',
    "two\nlines",
    "\U0001f9ca",
    "\N{FULLWIDTH TILDE}",
]
PRODUCTS = [
    ("Milk", 48.0, 2.0, 8.0, 0.9),
    ("Pâté, `fine`.", 100.0, -2.0, 4.0, 0.0),
    ("\U0001f41f" * 40, 20.0, -20.0, -12.0, 1.0),
]
VEHICLES = [("Reefer", 1.0), ("Van", 0.5), ("Cart", 0.2), ("Barrow's", 0.2)]
PACKAGING = [("Foam", 1.0), ("Card", 0.5), ("None", 0.2)]
CATEGORY_VALUES = {
    "product_category": [row[0] for row in PRODUCTS] * 4
    + ["milk", "Milk ", "", "Pâté", "\N{FULLWIDTH TILDE}"],
    "vehicle_type": [row[0] for row in VEHICLES] * 4 + ["van", "back\\slash"],
    "packaging_quality": [row[0] for row in PACKAGING] * 4 + ["", "null"],
}
NUMERIC_VALUES = {
    "distance_km": [0.0, 0.99, 1.0, 100.0, 100.0, 450.5, 2000.0],
    "avg_speed_kmph": [-1.0, 0.0, 9.99, 10.0, 40.0, 45.05, 85.0, 90.0, 120.0],
    "transit_duration_hr": [0.0, 5.0, 12.125, 48.0, 90.0],
    "ambient_temp_c": [-30.25, -0.0, 4.0, 25.05, 45.0],
    "humidity_pct": [-1.0, 0.0, 64.9, 65.0, 85.0, 100.0, 130.0],
    "effective_transit_temp_c": [-15.0, 2.0, 5.0, 8.0, 8.05, 30.0],
    "safe_temp_min_c": [-0.0, 0.0, 2.0, 2.0, 9.0],
    "safe_temp_max_c": [4.0, 8.0, 8.0],
    "temp_excursion_hours": [0.0, 1e-7, 3.3, 25.0],
    "base_shelf_life_hr": [-10.0, 0.0, 20.0, 48.0, 48.0, 48.0, 100.0, 100.0],
    "remaining_shelf_life_hr": [
        -40.05,
        0.0,
        0.05,
        0.1,
        1.005,
        7.2,
        14.35,
        33.333333,
        123456789.25,
    ],
    "stop_overhead_hr": [None, -2.0, 0.0, 1.5],
    "sensor_offset_c": [None, -1.25, 3.0],
    "handling_factor": [None, -1.0, 0.55, 1.1, 9.0],
    "life_adjustment_hr": [None, -200.0, 0.05, 3.0, 15.0, 40.0],
}
LABELS = ["High", "Medium", "Low"] * 4 + ["high", "High ", ""]
DATES = [
    date(1969, 12, 31),
    date(2024, 2, 29),
    date(2024, 12, 31),
    date(2025, 1, 1),
    date(2025, 4, 1),
]
MONTH_STARTS = [utc(1970, 1, 1), utc(2025, 1, 1), utc(2025, 2, 1), utc(2025, 4, 1)]
COORDINATES = [-10.005, -0.004, 0.0, 1.005, 20.0]

VALID_BODY_TEMPLATE = (
    '{"daily": {"temperature_2m_mean": [%s], "relative_humidity_2m_mean": [%s]}}'
)
RESPONSE_BODIES = [
    *(
        VALID_BODY_TEMPLATE % values
        for values in [
            (21.5, 70),
            (-3, 99.95),
            ("1e1", "0"),
            ("30.05, null", '88, "x", {}'),
        ]
    ),
    *(
        VALID_BODY_TEMPLATE % values
        for values in [("null", 70), (20, '"70"'), ("", 70), ("true", 70), ("[20]", 70)]
    ),
    '\n {"x": [1], "daily": {"relative_humidity_2m_mean": [50], "y": 2, "temperature_2m_mean": [7.25]}} ',
    '{"daily": {"temperature_2m_mean": 20, "relative_humidity_2m_mean": 70}}',
    '{"daily": {"temperature_2m_mean": [20]}}',
    '{"Daily": {"temperature_2m_mean": [20], "relative_humidity_2m_mean": [70]}}',
    '{"daily": [{"temperature_2m_mean": [20], "relative_humidity_2m_mean": [70]}]}',
    (VALID_BODY_TEMPLATE % (20, 70))[:-1],
    (VALID_BODY_TEMPLATE % (20, 70)) + " and more",
    (VALID_BODY_TEMPLATE % (20, 70)) + "]",
    *(
        VALID_BODY_TEMPLATE % (20, 70) + suffix
        for suffix in ('],"x":[1', ',{"is_end":true}', ',{"is_end":true}]}', ',{"x":[1')
    ),
    (VALID_BODY_TEMPLATE % (20, 70)) * 2,
    (VALID_BODY_TEMPLATE % (20, 70)).replace('"', "'"),
    f"[{VALID_BODY_TEMPLATE % (20, 70)}]",
    "<html>503</html>",
    "null",
    "",
]

# Deliberately malformed CSV fields, plus some valid ones that only look malformed.
MALFORMED_FIELDS = [
    *(
        "n/a",
        "21,5",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "1_0",
        "--1",
        ".",
        "1 2",
        "\t7",
        "٣",
        " ",
        "",
    ),
    *(
        " 7 ",
        "+7",
        "-.5",
        "5.",
        "1E+2",
        "007",
        "9223372036854775807",
        "9223372036854775808",
        'say "hi"',
    ),
    *(
        "2025-02-30",
        "2025-1-01",
        " 2024-02-29 ",
        "2025-01-01T00:00",
        "0000-01-01",
        "mid\rline",
    ),
]

_SPLIT_THRESHOLDS = {
    **{
        name: values
        for name, values in NUMERIC_VALUES.items()
        if name in SCORING_SCHEMA.names and "safe" not in name
    },
    "transit_vs_shelf_life_ratio": [0.1, 0.25, 1.0],
    "humidity_deviation": [0.0, 20.0],
    "temp_out_of_band": [0.5],
    **{
        f"{column}_{name}": [0.5]
        for column, names in CATEGORY_VALUES.items()
        for name in (*names[:2], "", "unseen")
    },
}


class _RowGenerator(random.Random):
    """Random row generator for the input tables."""

    def pick(self, pool: list, null_rate: float = 0.04):
        return None if self.random() < null_rate else self.choice(pool)

    def instant(self):
        return self.choice(MONTH_STARTS) + timedelta(
            microseconds=self.choice([-1, 0, 1, 10**11])
        )

    def load(self) -> dict:
        pools = {
            "origin": PLACES,
            "destination": PLACES[:4],
            "date": DATES,
            "spoilage_risk": LABELS,
        }
        return {
            column: self.pick(pool)
            for column, pool in (pools | CATEGORY_VALUES | NUMERIC_VALUES).items()
        }

    def versions(self, key_column: str, ids: list[int]) -> list[dict]:
        version_keys = {(self.choice(ids), self.instant()) for _ in range(2 * len(ids))}
        rows = [
            self.load() | {key_column: record_id, "received_at": ts}
            for record_id, ts in sorted(version_keys)
        ]
        return self.shuffled(rows + self.choices(rows, k=20) + [rows[0]] * 100)

    def shuffled(self, items: list) -> list:
        return self.sample(items, len(items))

    def routes(self) -> list[dict]:
        coord_columns = ("origin_lat", "origin_lon", "dest_lat", "dest_lon")
        return [
            self.load()
            | {"origin": origin, "destination": dest}
            | {col: self.pick(COORDINATES) for col in coord_columns}
            for origin in PLACES[:-1]
            for dest in PLACES[:4]
        ]

    def responses(self, routes: list[dict]) -> list[dict]:
        def jitter_midpoint(route: dict, axis: str) -> float | None:
            endpoints = route[f"origin_{axis}"], route[f"dest_{axis}"]
            return (
                None
                if None in endpoints
                else sum(endpoints) / 2 + self.choice([0.0, 0.0, 0.001])
            )

        rows = [
            {
                "response_id": response_id,
                "lat": jitter_midpoint(route, "lat"),
                "lon": jitter_midpoint(route, "lon"),
                "date": self.pick(DATES),
                "fetched_at": self.instant(),
                "body": self.pick(RESPONSE_BODIES[:4] * 4 + RESPONSE_BODIES),
            }
            for response_id, route in enumerate(self.choices(routes, k=400))
        ]
        return self.shuffled(rows + rows[:30])

    def field(self, value: object, error_rate: float) -> str:
        text = (
            self.choice(MALFORMED_FIELDS)
            if self.random() < error_rate
            else "" if value is None else str(value)
        )
        must_quote = "," in text or '"' in text
        return (
            '"' + text.replace('"', '""') + '"'
            if must_quote or self.random() < 0.05
            else text
        )

    def csv_file(self, kind: str) -> str | None:
        required_columns = (
            SHIPMENT_SCHEMA if kind == "history" else SCORING_SCHEMA
        ).names
        extra_columns = self.sample(
            ["note", "origin", "Origin", "", "a,b=c|d"], self.choice([0, 0, 1, 3])
        )
        header = self.shuffled(required_columns + extra_columns)[
            self.choice([0] * 9 + [2]) :
        ]
        error_rate = self.choice([0.0, 0.0, 0.2])
        lines = [",".join(self.field(name, 0) for name in header)]
        for _ in range(self.choice([0, 1, 2, 12])):
            record = self.load() | {
                "shipment_id": self.randrange(40),
                "note": "see, below",
            }
            lines.append(
                ",".join(self.field(record.get(name), error_rate) for name in header)
            )
        corruptions = [
            lambda line: line + ",x",
            lambda line: line + '"',
            lambda line: line[:30],
            lambda line: " ",
        ]
        lines = [
            self.choice(corruptions)(line) if self.random() < error_rate else line
            for line in lines
        ]
        text = "".join(line + self.choice(["\n", "\r\n", "\n\r\n"]) for line in lines)
        return self.choice(
            [text] * 12
            + ["\N{BOM}" + text, text.rstrip(), "\n" + text, "", "\N{BOM}\r\n", None]
        )

    def tree(self, num_outputs: int, max_depth: int) -> list[dict]:
        nodes = []

        def build_subtree(depth: int) -> int:
            node_id = len(nodes)
            nodes.append({})
            if depth == 0 or (node_id and self.random() < 0.15):
                low, high = sorted(self.choices(range(5), k=2))
                probabilities = [low / 4, (high - low) / 4, 1 - high / 4]
                outputs = (
                    probabilities
                    if num_outputs == 3
                    else [self.randrange(-8_000, 20_000) / 1024]
                )
                nodes[node_id] = {
                    "cover": float(self.randint(1, 50)),
                    "outputs": outputs,
                }
            else:
                feature = self.choice(list(_SPLIT_THRESHOLDS))
                left = build_subtree(depth - 1)
                right = build_subtree(depth - 1)
                nodes[node_id] = {
                    "feature": feature,
                    "threshold": self.choice(_SPLIT_THRESHOLDS[feature]),
                    "left_node": left,
                    "right_node": right,
                    "cover": nodes[left]["cover"] + nodes[right]["cover"],
                }
            return node_id

        build_subtree(max_depth)
        return nodes


def write_edge_case_data(data_dir: Path, seed: int = 7) -> str:
    """Write all input tables to ``data_dir`` and return its path."""
    gen = _RowGenerator(seed)
    routes = gen.routes()
    kinds = gen.choices(["history", "scoring", "History"], [5, 5, 1], k=120)
    models = ("risk_forest", "risk_boosted", "life_forest", "life_boosted")
    tree_specs = [(model, depth) for model in models for depth in (0, 1, 4, 5, 6)]
    masters = {"products": PRODUCTS, "vehicles": VEHICLES, "packaging": PACKAGING}
    masters["climate_normals"] = CLIMATE_NORMALS
    return append_to_tables(
        data_dir,
        shipments=gen.versions("shipment_id", [-(2**63), 2**63 - 1, *range(300)]),
        trips=gen.versions("trip_id", list(range(1_000, 1_400))),
        routes=routes,
        weather_responses=gen.responses(routes),
        shipment_plans=[gen.load() | {"plan_id": plan_id} for plan_id in range(500)],
        batch_rows=[
            gen.load()
            | {gen.choice(list(NUMERIC_VALUES)): gen.choice([float("nan"), 5.0, 8.0])}
            | {
                "batch_id": gen.choice([1, 1, 1, 2, line_no]),
                "line_no": line_no,
                "uploaded_at": gen.instant(),
            }
            | {
                "consignment_ref": gen.pick(PLACES),
                "remarks": gen.pick(["", 'a "b"\r\nc', "fine"]),
            }
            for line_no in gen.shuffled(list(range(-5, 800, 3)))
        ],
        inbox_files=[
            {
                "file_id": file_id,
                "kind": kind,
                "file_name": "loads.csv",
                "received_at": gen.instant(),
            }
            | {"content": gen.csv_file(kind)}
            for file_id, kind in enumerate(kinds)
        ],
        model_trees=[
            {
                "tree_id": tree_id,
                "model": model,
                "nodes": gen.tree(3 if "risk" in model else 1, depth),
            }
            for tree_id, (model, depth) in enumerate(tree_specs)
        ],
        **{
            table: [dict(zip(TABLE_SCHEMAS[table].names, row)) for row in rows]
            for table, rows in masters.items()
        },
    )
