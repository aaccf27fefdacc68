"""Small tables of edge-case rows. All of the data is synthetic."""

from datetime import datetime
from math import inf, nan

from tests.support import write_with_table_schema

HEADER = "listing_id,car_model,year,selling_price,km_driven,fuel,seller_type,transmission,owner"
JANUARY = datetime(2025, 1, 5, 23, 59)
MARCH = datetime(2025, 3, 1)

# The last two strings would sort in the opposite order in UTF-16.
EDGE_CASE_STRINGS = [
    "Petrol",
    "petrol",
    "Petrol ",
    "",
    None,
    "Électrique",
    "Ａ",
    "\U0001f697",
]

ACCEPTED_LINES = [
    '1,"Tour, 7 seats, 16"" rims",2015,300000,1000.5,Petrol,Dealer,Manual,First',
    '1,"Tour, 7 seats, 16"" rims",2015,300000,1000.5,Petrol,Dealer,Manual,First',
    '"2", padded ,"2016","",,"",\\,#,""""',
    "-3,,,,,,,,",
    '4,"ends with a quote""",0,2147483647,0,null,NaN,"a"",b",é',
]
# Deliberately malformed.
REJECTED_LINES = [
    HEADER,
    "   ",
    ",no id,2015,1,1,a,b,c,d",
    "5,few,2015",
    "6,many,2015,1,1,a,b,c,d,",
    '7,"unclosed,2015,1,1,a,b,c,d',
    '8,16" rims,2015,1,1,a,b,c,d',
    '9,"closed" early,2015,1,1,a,b,c,d',
    "10,word,2015,ask,1,a,b,c,d",
    "11,fraction,2015.0,1,1,a,b,c,d",
    "12,overflow,2015,2147483648,1,a,b,c,d",
    "13,not a number,2015,1,NaN,a,b,c,d",
    "14,exponent,2015,1,1e3,a,b,c,d",
    "15,padded, 2015,1,1,a,b,c,d",
    "9223372036854775808,huge id,2015,1,1,a,b,c,d",
]
CSV_FILES = {
    "a empty.csv": "",
    "b+50%.csv": "\n\r\n" + "\r\n".join([HEADER, *ACCEPTED_LINES]),
    "c.csv": HEADER + "\n",
    "d.csv": "\n\n".join([HEADER, *REJECTED_LINES, ACCEPTED_LINES[0]]) + "\n",
}


def _make_advert(index):
    return {
        "listing_id": index - 5,
        "car_model": EDGE_CASE_STRINGS[index % 5],
        "year": None if index % 13 == 0 else 2000 + index % 20,
        "selling_price": None if index % 17 == 0 else 1000 * index,
        "km_driven": [nan, inf, None, 0.0, 5e4, 1e5, 7.5][index % 7],
        "fuel": EDGE_CASE_STRINGS[index % 8],
        "seller_type": EDGE_CASE_STRINGS[index % 3],
        "transmission": "Manual",
        "owner": EDGE_CASE_STRINGS[index % 2],
        "listed_at": [None, JANUARY, MARCH][index % 3],
    }


def _make_sample(index):
    features = [float((index % 11 + dim) % 3) for dim in range(144)]
    invalid_features = {
        0: None,
        1: [],
        2: features[:36],
        3: [nan] + features[1:],
        4: features[1:] + [None],
        5: [-inf] * 144,
    }
    return {
        "sample_id": index - 9,
        "label": EDGE_CASE_STRINGS[index % 8],
        "features": invalid_features.get(index % 20, features),
    }


def _make_param_grid(*entries):
    return [entry and {"param": entry[0], "choices": entry[1]} for entry in entries]


def build_rows_by_table():
    arrivals = [
        {
            **_make_advert(index),
            "arrival_id": index,
            "listing_id": 35 + index % 13,
            "received_at": MARCH,
        }
        for index in range(25)
    ]
    estimates = [
        {
            "estimate_id": index,
            "model_tag": [None, "a", "A", "constant"][index % 4],
            "split_name": ["test", "test", "train", None, "Test"][index % 5],
            "selling_price": None if index % 11 == 0 else 50_000 * (index % 9 - 1),
            "estimate": (
                0.1
                if index % 4 == 3
                else [nan, -inf, None, -0.5, -1e5, 2e5, 1.5 * index][index % 7]
            ),
            "scored_at": [JANUARY, MARCH][index % 2],
        }
        for index in range(200)
    ]
    predictions = [
        {
            "verdict_id": index,
            "run_id": index % 3,
            "candidate_no": index % 4,
            "fold": index % 5,
            "label": "only" if index % 3 == 0 else EDGE_CASE_STRINGS[index % 7],
            "verdict": (
                "only"
                if index % 3 == 0 or index % 4 == 1
                else EDGE_CASE_STRINGS[index % 11 % 8]
            ),
            "scored_at": [JANUARY, MARCH][index % 2],
        }
        for index in range(300)
    ]
    grids = [
        _make_param_grid(
            ("b", ["1", None, "1"]),
            None,
            (None, []),
            ("Z", ["x", "y"]),
            ("b", ["3", "2"]),
        ),
        None,
        [],
        _make_param_grid(("a", ["1"]), ("b", None)),
        _make_param_grid(("a", [None])),
    ]
    paths = [
        "",
        "/",
        "a",
        "Training/a.png",
        "Training//b.png",
        "/Training/A b+%20/c.png/",
        "Training/x/é/_d",
    ]
    return {
        "car_csv_files": [
            {"file_name": name, "content": content}
            for name, content in CSV_FILES.items()
        ],
        "car_listings": [_make_advert(index) for index in range(48)],
        "car_arrivals": arrivals + arrivals[:6],
        "price_estimates": estimates + estimates[:50],
        "leaf_files": [
            {"file_path": path, "content": b"", "modified_at": MARCH} for path in paths
        ],
        "leaf_samples": [_make_sample(index) for index in range(70)],
        "leaf_verdicts": predictions + predictions[::4],
        "tuning_runs": [
            {"run_id": run_id, "grid": grid} for run_id, grid in enumerate(grids, 1)
        ],
    }


def write_edge_case_tables(reference_dir, output_dir, empty=False):
    for name, rows in build_rows_by_table().items():
        write_with_table_schema(
            reference_dir, name, [] if empty else rows, output_dir / f"{name}.parquet"
        )
    return str(output_dir)
