"""A synthetic, deliberately corrupted snapshot of the edge-case rows and files most likely to break a job."""

import json
import math
import random
import unicodedata
from datetime import UTC, datetime, timedelta

from shelflake.schema import DEFAULT_CHAIN, MEASURES

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"
START = datetime(2026, 2, 1, 23, 59, 59, tzinfo=UTC)

_CHAINS = (
    [DEFAULT_CHAIN] * 8
    + ["Б 24/7 'x' \\ ${y}=%41"] * 5
    + [unicodedata.normalize("NFD", DEFAULT_CHAIN), "", None]
)
_MONTHS = [
    (2024, 1),
    (2024, 2),
    (2024, 3),
    (2024, 6),
    (2024, 12),
    (2025, 1),
    (2025, 2),
    (2025, 6),
] * 6
_MONTHS += [(None, None), (2024, None), (2024, 13), (0, 5)]
_FILES = [
    f"2024/{month}/a"
    for month in ("january", "February", "march", "april", "ceptember", "june")
] * 3
_FILES += [
    "2024/july/a",
    "2025/may/b c+",
    "2024/09/b c+",
    "2023/2024/may/june/b c+",
    "loose",
    "2025/october/dated",
]
_FILES += ["2025/october/header only", "2025/october/unknown", *["2024/october/a"] * 9]
_WEIGHTS = [
    "70",
    "70.0",
    "70 г",
    "70гр",
    "0,07 кг",
    "2x35",
    "0,0705 кг",
    "70 ",
    " 70",
    "вес",
    "0",
    "2000 кг",
    "",
    None,
]

_CSV_WITH_PERIOD = (
    ',Период,Сеть,Бренд,Адрес,"Продажи, шт","Продажи, руб"\n'
    f'0,2024-01-01,{DEFAULT_CHAIN}, Альфа ,"ул. Мира, 1",10,1000.5\n'
    f'0,2024-01-01,{DEFAULT_CHAIN}, Альфа ,"ул. Мира, 1",10,1000.5\n'
    f'1,01.10.2025,{DEFAULT_CHAIN},Бета,,"1,5",1{NBSP}200\n'
    "2,2025-9-1,Б,,, 12.5 ,7e-05\n"
    '3,2025-02-30,Б,#1,"",н/д,"1 200,5"\n'
    "\n"
    "4,2025-10-31,,Альфа,,+3,.5\n"
    "5,2025-10-01,Б\n"
    "6,2025-10-01,Б,Альфа,,1,2,too,many\n"
    "7, 2025-10-01,Б,Альфа,,-,5.\n"
    "8,2025-10-01,Б,Альфа,,1_000,1\n"
    ',Период,Сеть,Бренд,Адрес,"Продажи, шт","Продажи, руб"\n'
    ",,,,,,\n"
    "Итого"
)
_CSV_WITHOUT_PERIOD = (
    f'{BOM}\r\n"Продажи, руб ",Сеть ,Вкусы\r\n300,{DEFAULT_CHAIN},Сыр\r\n\r\n-1,Б,\r\n'
)
_CSV_FILES = {
    "2025/october/dated": _CSV_WITH_PERIOD,
    "2025/november/dated": _CSV_WITHOUT_PERIOD,
    "2025/December/dated": _CSV_WITH_PERIOD,
    "2024/may/moved/2025/ceptember/x y+%41.csv": _CSV_WITHOUT_PERIOD,
    "2025/10/[glob]{a,b}*?#": _CSV_WITHOUT_PERIOD,
    "2025/may/_hidden": _CSV_WITH_PERIOD,
    "2025/.folder/june/a:b": _CSV_WITHOUT_PERIOD,
    "year=2025/Сеть": _CSV_WITHOUT_PERIOD,
    "top": "Brand\nАльфа\n",
    "2025/october/empty": "",
    "2025/october/also empty": "",
    "2025/october/blank": f"{BOM}\n\r\n",
    "2025/october/header only": "Period,Retail",
    "2025/october/unknown": "Период,Сеть,Город,,object_key\n2025-10-01,Б,Тула,x,y\n",
    "2025/october/doubled": "Сеть,Период,Сеть,Вкус,вкус\nБ,2025-10-01,В,Сыр,Лук\n",
    "2025/october/loose": " ПЕРИОД ,retail\n31.12.2025,Б\n31.02.2025,Б\n",
    "2025/october/semicolons": "Период;Сеть\n2025-10-01;Б\n",
    "2025/october/lower": "сеть,Период\nБ,2025-10-01\n",
}

_RECORD = {
    "_c0": 1,
    "Период": "2025-10-01",
    "Сеть": "Б",
    "Граммовка": 70.0,
    "Продажи, шт": 7e-05,
    "Бренд": 'a":1,',
}
_JSON_FILE_CONTENTS = {
    "2025/october/a.json": "\n".join(
        [
            json.dumps(_RECORD),
            json.dumps(_RECORD, ensure_ascii=False),
            "",
            '{"Сеть": "", "Продажи, шт": "1,5", "Бренд": null, "Вкус": " Сыр "}',
            '{"Сеть": "Б", "Скидка": 5, "Прод',
            '{"Сеть": "Б"} trailing',
            '{"Сеть": "Б"},{"Сеть": "В"}',
            '[{"Сеть": "Б"}]',
            "{'Сеть': 'Б'}",
            "null",
            "{}",
        ]
    ),
    "2025/ceptember/_b.json": f'{BOM}{{"Retail": "Б", "Sales RUB": -3}}\r\n',
    "2025/october/unknown.json": '{"Сеть": "Б"}\n{"Скидка": null}\n',
    "2025/october/doubled.json": '{"Вкус": "Сыр"}\n{"Вкусы": "Лук"}\n',
    "2025/october/keyless.json": "{}\n",
    "2025/october/empty.json": "",
}

# Upload ID, file name, days after START, content.
_DELIVERIES = [
    (1, "a_january_2026.csv", 5, _CSV_WITH_PERIOD),
    (2, "a_january_2026.csv", 0, _CSV_WITHOUT_PERIOD),
    (
        3,
        "a_january_2026.csv",
        5,
        _CSV_WITH_PERIOD + "\nИтого\n9,2026-01-01,Б,Альфа,,1,2\n",
    ),
    (4, "dated_october_2025.csv", 1, ""),
    (5, "dated_november_2025.csv", 1, _CSV_WITHOUT_PERIOD),
    (6, "b c+_February_2026.csv", 8, _CSV_WITHOUT_PERIOD),
    (7, "b c+_February_2026.csv", 30, _CSV_WITHOUT_PERIOD),
    (8, "c_march_2026.csv", 2, _CSV_WITHOUT_PERIOD),
    (9, "c_march_2026.csv", 3, "Сеть,Скидка\nБ,1\n"),
    (10, "too_many_parts_2026.csv", 0, _CSV_WITH_PERIOD),
    (11, "_may_2026.csv", 0, "Сеть\n"),
    (12, "_may_2026.csv", 1, ""),
    (13, "a_may_2026.CSV", 0, _CSV_WITH_PERIOD),
    (14, "a_may_2026.csv.bak", 0, _CSV_WITH_PERIOD),
    (15, ".csv", 0, ""),
    (-16, ".d_05_26.csv", 0, _CSV_WITHOUT_PERIOD),
    (17, "e_may_2026.csv", 0, "Sales RUB\nx\n" + "1\n" * 9),
    (18, "f_.._2026.csv", 0, _CSV_WITH_PERIOD),
]
_DELETED_FILES = [
    "2025/november/dated",
    "top",
    "top",
    "2025/may/_hidden",
    "2025/october/unknown",
    "2025/october/empty",
]
_DELETED_FILES += [None, "2025/october", "2025/october/*", "2025/december/dated"]


def _generate_sales(choice) -> list[dict]:
    rows = []
    for _ in range(1500):
        year, month = choice(_MONTHS)
        units = choice([1.0, 2.0, 2.5, 4.0, 8.0, 16.0] * 3 + [0.0, -1.0, None])
        product = choice(range(14))
        alternate_names = [f"товар {product // 2 * 2}", "я" * 3000 + str(product), None]
        rows.append(
            {
                "id": choice([str(number) for number in range(200)] + ["", None]),
                "period": choice(["2024-01-01", None]),
                "retail_chain": choice(_CHAINS),
                "category": choice(
                    [["Чипсы", "Орехи", "Попкорн"][product % 3]] * 8 + ["", None]
                ),
                "category_2": choice(["Рис", "N", "1:N", None]),
                "supplier": choice(["ООО  Ёж", "ооо еж ", "АО Б", "", " ", None]),
                "brand": choice(
                    [
                        "Альфа",
                        "АЛЬФА",
                        f"{NBSP}Альфа",
                        "Бета",
                        "\U0001f35f",
                        "Ａ",
                        "",
                        None,
                    ]
                ),
                "product_name": choice([f"товар {product}"] * 60 + alternate_names),
                "uni_product_name": choice(
                    [f"Товар {product} 70 г" if product else ""] * 9 + [None]
                ),
                "grammage": choice(_WEIGHTS),
                "flavor": None if product == 3 else choice(["Сыр", "сыр", None]),
                "sales_units": units,
                "sales_rub": choice(
                    [(units or 1) * price for price in [20, 24, 25, 32] * 5 + [1, 400]]
                    + [0.0, None]
                ),
                "sales_tons": choice([(units or 1) * 0.00007, 0.07, None]),
                "cost_rub": choice([(units or 1) * 12.5] * 3 + [0.0, -4.0, None]),
                "year": year,
                "month": month,
                "source_file": choice(_FILES),
                "branch": choice(["Центр", None]),
                "region": choice(["Север", "Север", "", None]),
                "city": choice(["Тула", "Тула", None]),
                "address": (
                    f"ул. Мира, {choice(range(400))}"
                    if choice([True, False, False])
                    else None
                ),
                "distribution_center": choice(["РЦ-1", None]),
                "trade_point": choice(
                    [f"T{number}" for number in range(12)] + ["", None]
                ),
            }
        )
    return [
        *rows,
        *rows[:60],
        *[rows[0]] * 200,
        {"source_file": ""},
        {"source_file": ""},
    ]


def extreme_sales() -> list[dict]:
    """Return edge-case rows with numeric boundary values. Results are unspecified, but jobs must not fail."""
    choice = random.Random(8).choice
    doubles = [math.nan, math.inf, -math.inf, 1e308, 5e-324, -0.0]
    integers = [2**31 - 1, -(2**31), -5, 10_000]
    boundary_values = {
        **dict.fromkeys(MEASURES, doubles),
        "year": integers,
        "month": integers,
    }
    boundary_values["grammage"] = ["9" * 400, "0x" + "9" * 400, "0." + "0" * 400 + "1"]
    return [
        {
            **row,
            **{
                column: choice(values)
                for column, values in boundary_values.items()
                if choice(range(12)) == 0
            },
        }
        for row in _generate_sales(choice)
    ]


def _objects(files: dict[str, str]) -> list[dict]:
    return [
        {
            "object_key": key,
            "modified_at": START + timedelta(days=len(key) % 2),
            "content": content,
        }
        for key, content in files.items()
    ]


def tables() -> dict[str, list[dict]]:
    """Return the rows of each snapshot table, keyed by table name."""
    choice = random.Random(7).choice
    product_names = [f"Товар {number} 70 г" for number in (1, 1, 2, 3, 4, 5, 99)] + [
        None,
        None,
    ]
    outlets = [(DEFAULT_CHAIN, code) for code in ("T1", "T1", "T2")] + [
        ("", "T3"),
        (None, "T1"),
        ("Я", None),
    ]
    return {
        "silver_sales": _generate_sales(choice),
        "bronze_objects": _objects(_CSV_FILES),
        "json_exports": _objects(_JSON_FILE_CONTENTS),
        "landing_files": [
            {
                "upload_id": upload_id,
                "file_name": name,
                "arrived_at": START + timedelta(days=days),
                "content": content,
            }
            for upload_id, name, days, content in _DELIVERIES
        ],
        "bronze_deletions": [
            {"deletion_id": i, "object_key": key, "deleted_at": START}
            for i, key in enumerate(_DELETED_FILES)
        ],
        "product_catalog": [
            {
                "product_id": 20 - 3 * i,
                "uni_product_name": name,
                "category": [f"К{i}", None][i % 2],
                "flavor": "Лук",
            }
            for i, name in enumerate(product_names)
        ],
        "store_directory": [
            {
                "store_id": 10**i - 5,
                "retail_chain": chain,
                "trade_point": code,
                "region": [None, "Юг "][i % 2],
                "address": "д" * 9000 * i,
            }
            for i, (chain, code) in enumerate(outlets)
        ],
    }
