"""Generators for small edge-case tables. All names, addresses and malformed values are synthetic."""

import csv
import io
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loglens.operators.features import LOOKBACK_FEATURES
from loglens.schema import MODEL_FEATURES

NAN, INFINITY = float("nan"), float("inf")
GATEWAY_IP = "192.0.2.1"

EDGE_CASE_TIMESTAMPS = [
    *(None, "", "NA", "2025", "10:05", "2025-03-07"),
    *(" 2025-03-07 09:00:00", "2025-03-07 09:00:00\n"),
    *(
        "2025-02-30 08:15:00",
        "2025-03-07 24:00:00",
        "2025-03-07 23:59:60",
        "0000-00-00 00:00:00",
    ),
    *(
        "2025-03-07 09:00:00.1234567",
        "13/1/25 9:05",
        "2/29/25 9:05",
        "3/7/2025 9:05",
        "3/7/25 9:5",
    ),
    *("2/29/24 0:00", "12/31/99 23:59", "03/07/25 09:05", "2000-01-01 00:00:07"),
    *("٢٠٢٥-03-07 09:00:00", "1969-12-31 23:59:59.5"),
    *("2025-03-09 02:30:00", "2025-03-08T01:00:00+14:00"),
    *("0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"),
]
EVENTS = [
    *["sign_in", "file_read", "error", "admin"] * 5,
    *(
        "ERROR",
        "error ",
        "Admin",
        "admin_panel",
        "ｅｒｒｏｒ",
        "🔒lock",
        "NAN",
        "nan",
        "",
        " ",
        None,
    ),
    *(
        'said "no", twice',
        "two\nlines",
        "two\r\nlines",
        "C:\\logs\\",
        "#note",
        "x" * 5000,
    ),
]
USERS = [
    *["root", "ann", "ben"] * 4,
    "Root",
    "root ",
    "zoë",
    "zoe\u0308",
    "none",
    "null",
    None,
]
OTHER_IPS = [
    *["192.0.2.9", "192.0.2.10", "198.51.100.7"] * 3,
    *(
        f" {GATEWAY_IP}\t",
        f"\u00a0{GATEWAY_IP}\n",
        "07.0.2.1",
        "007.0.2.1",
        "192.0.2.256",
        "2001:db8::1",
    ),
    *("192.0.2.1:22", "host-a", " ", " nan ", "N/A", None),
]
NUMBER_COLUMNS = [
    ["1", "-20", "+3"],
    ["1", ".5", "1e-04", "2."],
    ["9" * 19],
    ["1,000"],
    ["NA"],
]
STATUSES = [*["ok", "warning", "error"] * 4, "Error", "error ", "WARNING", "NULL", None]


def _random_timestamp(rng):
    """Sample a timestamp from a coarse grid near midnight, making ties and exact ten-minute gaps common."""
    if rng.random() < 0.12:
        return rng.choice(EDGE_CASE_TIMESTAMPS)
    if rng.random() < 0.15:
        return "2025-03-08 00:00:00"
    ts = datetime(2025, 3, rng.choice([7, 8, 9, 10, 14])) + timedelta(
        minutes=5 * rng.randint(-12, 12),
        microseconds=rng.choice([0, 0, 0, 1, -1, 1_000_000]),
    )
    return rng.choice(
        [
            ts.isoformat(" "),
            ts.isoformat("T") + "Z",
            (ts + timedelta(hours=5, minutes=30)).isoformat("T") + "+05:30",
            (ts - timedelta(hours=8)).isoformat("T") + "-08:00",
            f"{ts.month}/{ts.day}/25 {ts.hour}:{ts.minute:02d}",
        ]
    )


def _random_log_entry(rng):
    return {
        "timestamp": _random_timestamp(rng),
        "event": rng.choice(EVENTS),
        "user": rng.choice(USERS),
        "ip": GATEWAY_IP if rng.random() < 0.4 else rng.choice(OTHER_IPS),
        "status": rng.choice(STATUSES),
        "is_attack": rng.choice([0, 0, 0, 0, 1, 1, None]),
    }


def _generate_log_rows(rng, n_rows):
    entries = [_random_log_entry(rng) for _ in range(n_rows)]
    entries += rng.choices(entries[:40], k=n_rows // 4)
    row_ids = rng.sample(range(-1000, 10**12), len(entries) - 2) + [-(2**63), 2**63 - 1]
    return [
        {**entry, "row_id": row_id, "load_date": date(2025, 3, rng.randint(7, 14))}
        for entry, row_id in zip(entries, row_ids)
    ]


def _random_file_content(rng):
    header = rng.choice(
        [
            ["timestamp", "event", "user", "ip"],
            ["ip", "status", "user", "event", "timestamp"],
            ["timestamp", "event", "user", "ip", "size", "flag", "a, b"],
            ["Timestamp", "event", "user ", "ip"],
            ["event"],
        ]
    )
    sizes = rng.choice(NUMBER_COLUMNS)
    flags = rng.choice([["true", "FALSE", ""], ["true", "1"]])
    line_ending = rng.choice(["\n", "\r\n"])
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
    writer.writerow(header)
    for _ in range(rng.choice([0, 1, 5, 12])):
        values = {
            **_random_log_entry(rng),
            "size": rng.choice(sizes),
            "flag": rng.choice(flags),
        }
        record = [values.get(name) for name in header]
        writer.writerow(
            rng.choice([record] * 6 + [record[:2], [*record, ""], header, [], [""]])
        )
    content = rng.choice(["", "\ufeff", line_ending]) + buffer.getvalue()
    return content.removesuffix(line_ending) if rng.random() < 0.3 else content


def _generate_deliveries(rng):
    contents = [_random_file_content(rng) for _ in range(70)] + [
        None,
        "",
        "\n\r\n",
        "\ufeff",
    ]
    return [
        {
            "file_id": file_id,
            "file_name": rng.choice(["a.csv", "A.csv", "b c.csv", *"defghijklmnopq"]),
            "delivered_at": datetime(2025, 3, rng.randint(7, 10), 12),
            "content": content,
        }
        for file_id, content in zip(rng.sample(range(1000), len(contents)), contents)
    ]


def _random_number(rng):
    if rng.random() < 0.1:
        return rng.choice([None, NAN, INFINITY, -INFINITY, 0.0, 1e6])
    return round(rng.gauss(0, 2), rng.choice([0, 3]))


def _generate_scores(rng, row_ids):
    def random_score():
        return rng.choice(
            [rng.random(), rng.randint(0, 10) / 10] * 6 + [None, NAN, INFINITY, -2.0]
        )

    def generate_run(
        run_id,
        n_rows,
        labels=(0, 0, 1, None),
        folds=(None, None, 0, 1, 4),
        score_fn=random_score,
    ):
        return [
            {
                "row_id": rng.choice([*row_ids[:300], 5]),
                "run_id": run_id,
                "fold": rng.choice(folds),
                "label": rng.choice(labels),
                "score": score_fn(),
            }
            for _ in range(n_rows)
        ]

    duplicated_run = generate_run("twin b", 60)
    return [
        *generate_run("main", 400),
        *duplicated_run,
        *[{**row, "run_id": "twin a"} for row in duplicated_run],
        *generate_run("no/attacks", 30, labels=[0]),
        *generate_run("", 20, labels=[1]),
        *generate_run("007", 30, folds=[2]),
        *generate_run("één=score", 30, folds=[None], score_fn=lambda: 0.25),
        *generate_run("unusable", 5, score_fn=lambda: NAN),
    ]


def _generate_models(rng):
    def generate_model(model_id, features, scale):
        terms = [
            {
                "feature": name,
                "mean": rng.random(),
                "scale": scale,
                "weight": rng.uniform(-1, 1),
            }
            for name in rng.sample(features, len(features))
        ]
        return {"model_id": model_id, "intercept": rng.uniform(-1, 1), "terms": terms}

    return [
        generate_model("baseline", MODEL_FEATURES, 300.0),
        generate_model("online", LOOKBACK_FEATURES, 100_000.0),
        generate_model("extreme", MODEL_FEATURES[:3], 1e-9),
    ]


def _generate_tables(seed):
    rng = random.Random(seed)
    string = pa.string()
    float64 = pa.float64()
    int32 = pa.int32()
    int64 = pa.int64()
    term_type = pa.struct(
        {"feature": string, "mean": float64, "scale": float64, "weight": float64}
    )
    raw_logs = _generate_log_rows(rng, 600)
    categories = ["A", "A", "A", "B", "a", "A ", "top", "50%", "NA", None]
    measurements = [
        {
            "row_id": index,
            "value": _random_number(rng),
            "category": rng.choice(categories),
        }
        for index in range(300)
    ]
    features = [f"f{index}" for index in range(5)]
    points = [
        {name: _random_number(rng) for name in features}
        | {"point_id": index, "f3": 0.1, "label": rng.choice([0, 1, 1, None])}
        for index in range(200)
    ]
    log_fields = {"timestamp": string, "event": string, "user": string, "ip": string}
    status_fields = {
        "timestamp": string,
        "user": string,
        "event": string,
        "status": string,
        "ip": string,
    }
    delivery_fields = {
        "file_name": string,
        "delivered_at": pa.timestamp("us"),
        "content": string,
    }
    score_fields = {"run_id": string, "fold": int32, "label": int32, "score": float64}
    return {
        "raw_logs": (
            raw_logs,
            {
                "row_id": int64,
                **log_fields,
                "is_attack": int32,
                "load_date": pa.date32(),
            },
        ),
        "status_logs": (
            _generate_log_rows(rng, 500),
            {"row_id": int64, **status_fields},
        ),
        "minimal_logs": (
            _generate_log_rows(rng, 300),
            {"timestamp": string, "event": string},
        ),
        "log_files": (_generate_deliveries(rng), {"file_id": int64, **delivery_fields}),
        "measurements": (
            [*measurements, {"row_id": 300, "value": None, "category": "offline"}],
            {"row_id": int64, "value": float64, "category": string},
        ),
        "labelled_points": (
            points,
            {"point_id": int64, **dict.fromkeys(features, float64), "label": int32},
        ),
        "detector_scores": (
            _generate_scores(rng, [row["row_id"] for row in raw_logs]),
            {"row_id": int64, **score_fields},
        ),
        "saved_models": (
            _generate_models(rng),
            {"model_id": string, "intercept": float64, "terms": pa.list_(term_type)},
        ),
    }


def write_edge_case_tables(folder, seed=1, empty=False):
    """Write each table as three Parquet part files. If `empty` is set, only `saved_models` has rows."""
    for name, (rows, fields) in _generate_tables(seed).items():
        output_rows = [] if empty and name != "saved_models" else rows
        path = Path(folder) / f"{name}.parquet"
        path.mkdir()
        for part in range(3):
            table = pa.Table.from_pylist(output_rows[part::3], pa.schema(fields))
            pq.write_table(table, path / f"part-{part}.parquet")
    return str(folder)
