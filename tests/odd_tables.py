"""Small edge-case tables for tests. All data, including the corrupted text, is synthetic."""

from __future__ import annotations

import random
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from riskloom.columns import (
    CATEGORICAL_COLUMNS,
    FLAG_COLUMNS,
    ID_COLUMNS,
    NUMERIC_COLUMNS,
    PAYMENT_COLUMNS,
    UNLABELLED_COLUMNS,
)

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
SCORES = NUMERIC_COLUMNS[3:7]
COUNTS = NUMERIC_COLUMNS[7:]
PAYMENTS_SCHEMA = pa.schema(
    {"row_id": pa.int64(), "txn_timestamp": UTC_TIMESTAMP}
    | dict.fromkeys((*ID_COLUMNS, *CATEGORICAL_COLUMNS), pa.string())
    | dict.fromkeys(NUMERIC_COLUMNS[:7], pa.float64())
    | dict.fromkeys(COUNTS, pa.int64())
    | dict.fromkeys(FLAG_COLUMNS, pa.bool_())
    | {"is_fraud": pa.int32()}
)
EXPORT_SCHEMA = pa.schema(
    {"row_id": pa.int64()}
    | dict.fromkeys((*PAYMENT_COLUMNS, "source_system", "memo"), pa.string())
)
UPLOADS_SCHEMA = pa.schema(
    {
        "upload_id": pa.int64(),
        "file_name": pa.string(),
        "received_at": UTC_TIMESTAMP,
        "csv_text": pa.string(),
    }
)

# The date range spans the Unix epoch, where division and remainders change sign.
START = datetime(1969, 12, 1, tzinfo=UTC)

CATEGORY_VALUES = {
    "channel": [
        "web",
        " WEB\t",
        "weeb",
        "atm",
        "mobile app",
        "mobile-app",
        "mobile_app__2",
        "móvil",
        "n/a",
        None,
    ],
    "kyc_tier": [
        "low",
        "standrd",
        "Standard",
        "enhancd",
        "weeb",
        "low, pending review",
        None,
    ],
    "home_country": [
        "us",
        "UK\xa0",
        "it's",
        "${env:home}",
        "a`b.c",
        "back\\slash",
        None,
    ],
    "source_currency": ["usd", "usd", "EUR", "\uffe5", "\U0001f4b0", "", None],
    "dest_currency": ["inr", " INR", "unknown"],
}
NUMERIC_STRINGS = [" 2 ", "-2", ".5", "5.", "1E+03", "+7", "-0"]
NUMERIC_STRINGS += ["1,250.00", "$40", "1d", "inf", "1e999", "0x10", "\u0663", "NaN"]
FLAG_STRINGS = ["True", "false", "1", "0", "1.0", "-0", " TRUE", "2", "yes", "", None]
INVALID_TIMESTAMPS = [
    "now",
    "1970",
    "1970-02-30",
    "1970-01-01 24:00:00",
    "1970-01-01 10:00",
    "1899-12-31",
    "N/A",
    "",
    None,
]
INVALID_TIMESTAMPS += [
    "1970-01-01 10:00:00+18:01",
    "1970-01-01 10:00:00.1234567",
    "1970-01-01z",
    "1970-01-01 10:00:60",
]
MEMOS = [
    None,
    "plain",
    ' "quoted", padded ',
    "a\\",
    '\\"',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
]
MEMOS += ["NA", " NA", "#x", '"', 'long "one", ' * 1500, "\x00nul"]


def _random_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp, usually within a microsecond of midnight, to exercise ties and window boundaries."""
    offset_us = rng.choice([0, 0, 0, 1, -1, rng.randrange(86_400_000_000)])
    return START + timedelta(days=rng.randrange(100), microseconds=offset_us)


def _random_entity_ids(rng: random.Random) -> dict:
    return {
        "customer_id": rng.choice(
            ["busy"] * 4 + ["a", "b", "B", "é", f"c{rng.randrange(30)}", "", None]
        ),
        "device_id": rng.choice(
            ["d1", "D1", f"d{rng.randrange(40)}", "x" * 2100, "", None]
        ),
        "ip_address": rng.choice(["10.0.0.1", f"10.0.1.{rng.randrange(60)}", None]),
    } | {name: rng.choice(levels) for name, levels in CATEGORY_VALUES.items()}


def payments(n: int = 300) -> pa.Table:
    rng, rows = random.Random(1), []
    for row_id in rng.sample(range(1, 10 * n), n):
        row = {
            "row_id": row_id,
            "transaction_id": f"t{rng.randrange(n)}",
            "txn_timestamp": _random_timestamp(rng),
        }
        row |= _random_entity_ids(rng)
        row |= {name: round(rng.random(), 2) for name in SCORES}
        row |= {name: rng.randrange(4) for name in COUNTS} | {
            name: rng.random() < 0.3 for name in FLAG_COLUMNS
        }
        row["amount_usd"] = rng.choice(
            [round(rng.expovariate(0.01), 2)] * 20
            + [0.0, -0.0, -1.0, -1e-6, -50.0, 9e4]
        )
        row["fee"] = round(abs(row["amount_usd"]) * 0.02, 2)
        row["is_fraud"] = int(rng.random() < row["ip_risk_score"] ** 3)
        for name in rng.sample(
            [*NUMERIC_COLUMNS, *FLAG_COLUMNS, "is_fraud"], rng.choice([0, 1, 3])
        ):
            row[name] = (
                rng.choice([None, nan, inf, -inf])
                if isinstance(row.get(name), float)
                else None
            )
        rows.append(
            row
            | {
                "exchange_rate_src_to_dest": rng.choice([0.1, None]),
                "txn_velocity_1h": None,
            }
        )
    rows[0]["is_fraud"] = 7
    return pa.Table.from_pylist(rows, PAYMENTS_SCHEMA)


def _random_raw_payment(rng: random.Random, n_ids: int) -> dict:
    ts = _random_timestamp(rng)
    ts_strings = [
        f"{ts:%Y-%m-%d}",
        f"{ts:%Y-%m-%d %H:%M:%S}",
        f"\xa0{ts:%Y-%m-%dt%H:%M:%S.%fz}",
    ]
    ts_strings += [
        f"{ts:%Y-%m-%dT%H:%M:%S.%f}{offset}" for offset in ("Z", "+05:30", "-18:00")
    ]
    row = {
        "transaction_id": rng.choice(["t{}"] * 6 + [" T{} ", "null", None]),
        "txn_timestamp": rng.choice(
            ts_strings if rng.random() < 0.8 else INVALID_TIMESTAMPS
        ),
    }
    row["transaction_id"] = row["transaction_id"] and row["transaction_id"].format(
        rng.randrange(n_ids)
    )
    row |= {
        name: (
            f"{rng.random():.2f}" if rng.random() < 0.8 else rng.choice(NUMERIC_STRINGS)
        )
        for name in NUMERIC_COLUMNS
    }
    return (
        row
        | {name: rng.choice(FLAG_STRINGS) for name in (*FLAG_COLUMNS, "is_fraud")}
        | _random_entity_ids(rng)
    )


def export(n: int = 300) -> pa.Table:
    rng = random.Random(2)
    rows = [
        _random_raw_payment(rng, n)
        | {"source_system": "Core", "memo": rng.choice(MEMOS)}
        for _ in range(n)
    ]
    rows += rows[:20] + [rows[25]] * 100
    row_ids = rng.sample(range(1, 10 * len(rows)), len(rows))
    return pa.Table.from_pylist(
        [row | {"row_id": row_id} for row, row_id in zip(rows, row_ids)], EXPORT_SCHEMA
    )


def csv_line(fields, quote_all: bool = False) -> str:
    fields = ["" if field is None else str(field) for field in fields]
    return ",".join(
        '"' + f.replace('"', '""') + '"' if quote_all or '"' in f or "," in f else f
        for f in fields
    )


def uploads() -> pa.Table:
    rng = random.Random(3)
    columns = list(UNLABELLED_COLUMNS)

    def make_csv(header, n_records, line_ending="\n", quote_all=False, extra_lines=()):
        rows = [
            _random_raw_payment(rng, 600) | {"memo": rng.choice(MEMOS[:5] + MEMOS[7:])}
            for _ in range(n_records)
        ]
        lines = [
            csv_line([row.get(name, "x") for name in header], quote_all) for row in rows
        ] + list(extra_lines)
        rng.shuffle(lines)
        return line_ending.join([csv_line(header, quote_all), *lines])

    valid_line = csv_line(["t1", "a", "d1", "10.0.0.1", "1970-01-05"] + [""] * 18)
    invalid_lines = [
        "",
        " ",
        "too,short",
        valid_line + ",long",
        '"' + valid_line,
        'x"y' + valid_line,
        '"x"y' + valid_line,
        csv_line(columns),
    ]
    csv_texts = [
        make_csv(columns, 60, extra_lines=invalid_lines) + "\n",
        "\ufeff" + make_csv(columns[::-1], 25, "\r\n") + "\r\n\r\n",
        "\ufeff" + make_csv([*columns, "is_fraud", "memo"], 25, quote_all=True),
        make_csv(["memo", *columns, "fee", "", 'odd, "name"'], 25) + "\r",
        make_csv(columns, 0),
        make_csv(columns, 0, extra_lines=["only,broken"]),
        make_csv(columns[2:], 3),
        make_csv(
            [
                " fee" if name == "fee" else name.replace("channel", "Channel")
                for name in columns
            ],
            3,
        ),
        make_csv(columns, 3).replace(",", ";"),
        "\n" + make_csv(columns, 3),
        '"' + make_csv(columns, 3),
        "",
        None,
    ]
    csv_texts.append(csv_texts[1])
    rows = [
        dict(
            zip(
                UPLOADS_SCHEMA.names,
                (
                    upload_id,
                    f"f{upload_id % 4}.csv",
                    START + timedelta(hours=upload_id * 7 % 40),
                    text,
                ),
            )
        )
        for upload_id, text in enumerate(csv_texts, 1)
    ]
    return pa.Table.from_pylist(rows + [rows[0], rows[6], rows[0]], UPLOADS_SCHEMA)


def dictionary() -> pa.Table:
    column_names = [*(f" {name}\xa0" for name in PAYMENT_COLUMNS), "fee", "", " ", None]
    return pa.table(
        {
            "column_name": column_names,
            "meaning": pa.nulls(len(column_names), pa.string()),
        }
    )


def saved_models() -> pa.Table:
    rng = random.Random(4)
    feature_names = [
        "ip_risk_score",
        "fee_pct",
        "new_device",
        "txn_velocity_1h",
        "txn_hour",
        "txn_day",
        "is_weekend",
    ]
    feature_names += [
        "log_amount",
        "txn_count_24h",
        "avg_amount_7d",
        "distinct_devices_30d",
        "channel_web",
    ]
    feature_names += [
        "channel_mobile app",
        "home_country_it's",
        "dest_currency_chf",
        "email_age_days",
        "is_fraud",
        "row_id",
    ]

    def make_features(is_linear: bool) -> list[dict]:
        return [
            {"feature_name": name, "fill_value": rng.random()}
            | {
                param: rng.uniform(0.2, 1) * scale if is_linear else None
                for param, scale in make_param_scales(name).items()
            }
            for name in feature_names
        ]

    def make_param_scales(name: str) -> dict[str, float]:
        spread = {"fee_pct": 1e9, "avg_amount_7d": 1e4, "ip_risk_score": 50}.get(
            name, 5
        )
        return {"center": 1, "spread": spread, "weight": rng.choice([-0.3, 0.3])}

    def make_nodes(tree_numbers, min_leaf_value: float) -> list[dict]:
        return [
            {
                "tree_no": tree_no,
                "node_no": node_no,
                "feature_name": (
                    rng.choice(feature_names) if node_no < n_splits else None
                ),
                "threshold": (
                    rng.choice([0.0, 0.5, 1.0, 3.0]) + 1e-7
                    if node_no < n_splits
                    else None
                ),
                "left_no": 2 * node_no + 1 if node_no < n_splits else None,
                "right_no": 2 * node_no + 2 if node_no < n_splits else None,
                "leaf_value": (
                    None if node_no < n_splits else rng.uniform(min_leaf_value, 1)
                ),
            }
            for tree_no, n_splits in zip(tree_numbers, (7, 0, 3, 5))
            for node_no in reversed(range(2 * n_splits + 1))
        ]

    models = [
        ("deployed", "linear", -0.2, make_features(True), []),
        ("legacy", "linear", -3.0, [], []),
        ("forest's", "forest", 5.0, make_features(False), make_nodes([0, 1, 2], 0)),
        (
            "boosted_candidate",
            "boosted",
            -0.5,
            make_features(False),
            make_nodes([3, 0, 1, 2], -1),
        ),
    ]
    string = pa.string()
    float64 = pa.float64()
    int32 = pa.int32()
    feature_type = pa.struct(
        {"feature_name": string}
        | dict.fromkeys(["fill_value", "center", "spread", "weight"], float64)
    )
    node_type = pa.struct(
        zip(models[2][4][0], [int32, int32, string, float64, int32, int32, float64])
    )
    nested_fields = {"features": pa.list_(feature_type), "nodes": pa.list_(node_type)}
    schema = pa.schema(
        {"model_name": string, "model_family": string, "intercept": float64}
        | nested_fields
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, model)) for model in models], schema
    )


def all_tables() -> dict[str, pa.Table]:
    return {
        "payments": payments(),
        "payments_raw": export(),
        "uploads": uploads(),
        "data_dictionary": dictionary(),
        "saved_models": saved_models(),
    }


def write_data_dir(output_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    """Write each table as a Parquet file in ``output_dir`` and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)
