"""Edge-case input rows for the jobs. All names, addresses and malformed text here are synthetic test data."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

PURCHASES_HEADER = "purchase_id,contact_id,store_code,amount,purchased_at,note"
POINTS_HEADER = "entry_id,contact_id,store_code,points"
NOON = datetime(2024, 11, 5, 12)
ONE_MICROSECOND = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
SEPTEMBER = date(2024, 9, 30)
OCTOBER = date(2024, 10, 31)
NOVEMBER = date(2024, 11, 30)
DECEMBER = date(2024, 12, 31)
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "\\N",
    '"',
    'a,"b"\\',
    "a\rb",
    "a\r\nb",
    "\n",
    "#x",
    "\tpadded ",
    "注文 🙂",
]


def _make_upload_rows() -> list[dict]:
    csv_texts = [
        "",
        "\ufeff\r\n\n",
        PURCHASES_HEADER,
        f"\ufeff\n\r\n{PURCHASES_HEADER}\r\n\r\n1,2,007,-0.5,2024-02-29 23:59:59,\r\n,,,,,",
        f'{PURCHASES_HEADER}\n"2","","","1.25",,"a\r\n\r\nb, ""c"""\n2,1,,,,later\n3,,,,,""""',
        f"{PURCHASES_HEADER}\n9223372036854775807,,,9999999999.99,, x \n-9223372036854775808,,,,,\\",
        f"{PURCHASES_HEADER}\n4,,,,,\n9223372036854775808,x,,,,\n5,,,10000000000,,\n6,,,1.234,,\n7,,,,2023-02-29 00:00:00,",
        f'{PURCHASES_HEADER}\n \n""\n8,,,,,,\n{PURCHASES_HEADER}\n8,,,,,ok',
        f"{PURCHASES_HEADER},extra\n1,,,,,,",
        f"{PURCHASES_HEADER.upper()}\n1,,,,,",
        f"{PURCHASES_HEADER}\n"
        + "".join(f'{100 + i},1,000,1.00,,"line\n{i}"\n' for i in range(4500))
        + "bad\n",
        f"{PURCHASES_HEADER}\n2,9,,,,tied in time",
    ]
    requests = [{"file_text": text} for text in csv_texts] + [
        {"default_space": [], "group_names": ["b", "a", "b"]},
        {"default_space": ["x", "y"], "user_name": "Not Used"},
        {"default_space": ["x"], "group_names": [None]},
        {"group_names": ["a__b"]},
        {"zone_name": "raw\n"},
        {"zone_name": ""},
        {"table_name": None, "file_name": "no_dot"},
        {"table_name": None, "file_name": "two.dots.csv"},
        {"table_name": None, "file_name": ".csv"},
        {"dataset_name": "..", "dry_run": True},
        {"dry_run": True, "file_text": f"{PURCHASES_HEADER}\n77,,,,,"},
    ]
    defaults = {
        "uploaded_at": NOON,
        "user_name": "kim",
        "dataset_name": "crm",
        "table_name": "t",
        "dry_run": False,
    }
    return [
        {
            **defaults,
            "file_name": "t.csv",
            "file_text": PURCHASES_HEADER,
            "upload_id": upload_id,
            **request,
        }
        for upload_id, request in enumerate(requests)
    ]


def _files() -> list[dict]:
    text_by_path = {
        "only_header.csv": "a,b.c,`d`\n",
        "Odd Name/x/ü.csv": f'"x,y",flag,zip,big,day,time\n1,TRUE,007,{10**18},2024-02-30,{NOON}',
        "Odd Name/more.csv": 'flag,"x,y",mixed,none\nfalse,-0.5,2024-01-01,\n,0,2024-01-01 10:00:00,""',
        "Odd Name/_hidden/x.csv": "secret\n1",
        "nothing/empty.csv": "",
        "upper.CSV": "a\n1",
        "survey_answers/deep/x.csv": '\ufeff\nother,comment,score\r\n1," a\n\nb ",-1\r\n\r\n,,\r\n',
        "loyalty_points/month=2023-12/a b.csv": f'\ufeff{POINTS_HEADER}\r\n1,,"",\r\n2,,007,-5\r\n',
        "loyalty_points/month=2023-11/empty.csv": "",
        "loyalty_points/month=2023-12/_old.csv": f"{POINTS_HEADER}\n1,1,1,1\n",
    }
    return [
        {"rel_path": path, "modified_at": NOON, "file_text": text}
        for path, text in text_by_path.items()
    ]


def _make_object_rows() -> list[dict]:
    mixed_case_prefix = "lake/a__b/my_CRM/raw/t"
    valid_prefix = "lake/a__b/crm/raw/t"
    days = ["01-01", "02-30", "2-01", "03-01", "09-30", "10-01"]
    keys = [
        *(
            "",
            "/",
            "_SUCCESS",
            f"{valid_prefix}/",
            f"{valid_prefix}//t.0.parquet",
            f"{valid_prefix}/t.0.parquet\n",
            f"{valid_prefix}/.t.1.parquet",
        ),
        *(
            f"{valid_prefix}/t.{file_number}.parquet"
            for file_number in (3, "03", 32767, 32768, 32770, 10**9 - 1, 10**9)
        ),
        *(
            f"{valid_prefix}/{name}"
            for name in (
                "tt.0.parquet",
                "t..parquet",
                "t.1.2.parquet",
                "x/y/t.1.parquet",
            )
        ),
        *(f"{mixed_case_prefix}/snapshot_date=2024-{day}/t.0.parquet" for day in days),
        *(
            f"{valid_prefix}/snapshot_date=2024-{day}/t.0.parquet"
            for day in ("02-29", "02-30")
        ),
        *(
            f"lake/{space}/crm/raw/t/t.0.parquet"
            for space in ("a___b", "a__", "a_b__c")
        ),
        "lake/a/c__d/raw/t/t.0.parquet",
    ]
    hashes = ["same", "same", None]
    sizes = [0, 8388608, 8388607, 8388608, -1]
    return [
        {
            "object_key": key,
            "size_bytes": sizes[i % 5],
            "modified_at": NOON,
            "content_hash": hashes[i % 3],
        }
        for i, key in enumerate(keys)
    ]


def _make_snapshot_rows() -> list[dict]:
    def make_row(
        contact_id: int, snapshot_date: date | None, revision: int = 1, **fields
    ) -> dict:
        return {
            "contact_id": contact_id,
            "snapshot_date": snapshot_date,
            "revision": revision,
            **fields,
        }

    names = [
        "Ann",
        " ANN ",
        "Anna",
        "nn",
        "Annn",
        "Änn",
        "änn",
        "🙂nn",
        "Nan",
        "a",
        "b",
        " ",
        None,
    ]
    return [
        make_row(1, None, email="only@undated.example", phone="12-34-567"),
        *(
            make_row(2, day, segment="s")
            for day in (SEPTEMBER, NOVEMBER, DECEMBER, DECEMBER)
        ),
        make_row(3, NOVEMBER, segment="old", tags=["a", None], address={}),
        make_row(3, DECEMBER, 2, segment="outdated"),
        make_row(3, DECEMBER, 3, tags=[None, "a"]),
        make_row(4, OCTOBER, 9, email=" ONLY@Undated.example "),
        make_row(4, NOVEMBER, 1, email=""),
        make_row(4, None),
        make_row(
            5,
            DECEMBER,
            phone="(123) 4567",
            email="É@x.example",
            opted_in=True,
            updated_at=NOON + ONE_MICROSECOND,
            tags=[],
        ),
        make_row(
            6,
            DECEMBER,
            phone="123456",
            email=" É@X.example",
            opted_in=True,
            full_name='"Q"\\',
            segment="",
        ),
        make_row(7, DECEMBER, phone="123456", email="é@x.example", opted_in=True),
        *(
            make_row(20 + i, DECEMBER, full_name=name, address={"postcode": "9"})
            for i, name in enumerate(names)
        ),
        *(
            make_row(40 + i, DECEMBER, full_name="Ann", address={"postcode": ""})
            for i in range(2)
        ),
        *(
            make_row(
                199 - i,
                OCTOBER,
                email=f"{i // 2}@chain.example",
                phone=f"555000{(i + 1) // 2}",
            )
            for i in range(60)
        ),
    ]


def _make_interaction_rows() -> list[dict]:
    json_payloads = [
        *(
            "",
            "null",
            "[]",
            '"x"',
            "{}",
            ' {"page":"a"} ',
            '{"page":"a"} x',
            '{"page":"a"}]',
            '{"a":1},{"b":2}',
        ),
        *(
            "{'page':'a'}",
            '{"page":5,"device":"x","load_ms":"7"}',
            '{"Page":"a","device":{"os":["x"]},"load_ms":-3}',
        ),
        '{"page":"\\u00e9\\n\\"","device":{"os":"5"},"load_ms":true}',
    ]
    cart = {"activity": "cart"}
    click = {"activity": "click", "campaign_code": "c"}
    events = [
        *({"properties": payload} for payload in json_payloads),
        *(
            {"contact_id": 2, "occurred_at": NOON + offset}
            for offset in (
                0 * HOUR,
                30 * MINUTE,
                HOUR + ONE_MICROSECOND,
                HOUR + ONE_MICROSECOND,
            )
        ),
        *(
            {
                "contact_id": 3,
                "occurred_at": NOON + step * 29 * MINUTE,
                "activity": "view",
            }
            for step in range(120)
        ),
        *(
            {"contact_id": 4, "activity": activity}
            for activity in ("view", "cart", "checkout")
        ),
        {"contact_id": 4, "activity": "cart", "occurred_at": NOON + ONE_MICROSECOND},
        {
            "contact_id": 4,
            "activity": "checkout",
            "occurred_at": NOON + ONE_MICROSECOND,
        },
        *(
            {"contact_id": 8, "occurred_at": NOON - offset, **click}
            for offset in (
                7 * DAY + ONE_MICROSECOND,
                7 * DAY,
                ONE_MICROSECOND * 0,
                -ONE_MICROSECOND,
            )
        ),
        {"contact_id": 8, **click, "campaign_code": "tied"},
        {"contact_id": 8, **click, "occurred_at": None},
        *(
            {"contact_id": 9, **cart, "occurred_at": NOON + offset}
            for offset in (DAY, -DAY, DAY + ONE_MICROSECOND, -DAY - ONE_MICROSECOND)
        ),
        *(
            {"contact_id": 8, **cart, "occurred_at": NOON - offset}
            for offset in (
                HOUR,
                HOUR + ONE_MICROSECOND,
                0 * ONE_MICROSECOND,
                -ONE_MICROSECOND,
            )
        ),
        *({"contact_id": contact_id, "activity": "cart"} for contact_id in (5, 6, 7)),
        {"contact_id": 7, "activity": "unsubscribe", "occurred_at": None},
        *(
            {"activity": "cart", "received_at": datetime(2024, *month_day)}
            for month_day in ((10, 15), (12, 1))
        ),
        {
            "contact_id": 9,
            **cart,
            "occurred_at": datetime(1970, 1, 1),
            "received_at": datetime(1970, 1, 1),
        },
        {"contact_id": 9, "occurred_at": datetime(1969, 12, 31, 23, 59, 59, 500000)},
    ]
    rows = [
        {"interaction_id": i, "occurred_at": NOON, "received_at": NOON, **event}
        for i, event in enumerate(events)
    ]
    return rows + rows[::3]


def _make_purchase_rows() -> list[dict]:
    max_amount = Decimal("9999999999.99")
    file_names = ["x", "p.02.parquet", "p.2.parquet", f"p.{10**18}.parquet"]
    purchases = [
        {},
        {"contact_id": 8, "purchased_at": NOON},
        {"contact_id": 8, "purchased_at": NOON + 8 * DAY},
        *(
            {"contact_id": 3, "purchased_at": datetime(2024, 12, 1) - offset}
            for offset in (0 * ONE_MICROSECOND, ONE_MICROSECOND)
        ),
        *(
            {
                "store_code": "007",
                "amount": max_amount,
                "purchased_at": datetime(2025, 1, 1) - i * ONE_MICROSECOND,
            }
            for i in range(3)
        ),
        {
            "contact_id": 2,
            "store_code": "7",
            "amount": Decimal("-1"),
            "purchased_at": datetime(2023, 10, 31),
        },
        *({"file_name": name, "row_in_file": 5} for name in file_names),
        *({"note": text} for text in EDGE_CASE_TEXTS),
        *(
            {
                "contact_id": 50 + buyer,
                "sku": f"S{item}",
                "amount": Decimal(1),
                "store_code": "new",
            }
            for buyer, basket_size in enumerate((200, 150, 3))
            for item in range(basket_size)
        ),
    ]
    defaults = {"file_name": "purchases.1.parquet", "row_in_file": 0}
    return [
        {"purchase_id": i, **defaults, **purchase}
        for i, purchase in enumerate(purchases)
    ]


def _make_account_rows() -> list[dict]:
    parents = {1: 1, 2: 1, 3: 4, 4: 5, 5: 3, 6: 5, 7: 999, 8: 7, 100: None}
    parents |= {account_id: account_id - 1 for account_id in range(101, 120)}
    return [
        {"account_id": account_id, "parent_account_id": parent_id}
        for account_id, parent_id in parents.items()
    ]


def _make_lead_rows() -> list[dict]:
    edge_cases = [
        {},
        {
            "budget": float("nan"),
            "weekly_minutes": [],
            "topics": [],
            "deal_value": float("nan"),
        },
        {
            "budget": float("inf"),
            "weekly_minutes": [None, float("nan")],
            "topics": [None],
            "deal_value": float("inf"),
        },
        {
            "lead_source": " Search",
            "employees": -5,
            "weekly_minutes": [1.0] * 6,
            "converted": True,
        },
        {"plan_tier": "team", "budget": 1.7e308, "converted": False},
    ]
    timestamps = [datetime(2024, 10, 1) - ONE_MICROSECOND, datetime(2024, 10, 1)]
    rows = [
        {"created_at": timestamp, **edge_case}
        for timestamp in timestamps
        for edge_case in edge_cases
    ]
    rows.append(
        {
            "created_at": NOON,
            "lead_source": "unseen",
            "budget": 1e300,
            "topics": ["unseen"],
        }
    )
    return [{"lead_id": i, **row} for i, row in enumerate(rows)]


def _make_ticket_rows() -> list[dict]:
    return [
        {
            "ticket_id": i,
            "opened_at": NOON + ONE_MICROSECOND,
            "subject": text,
            "body": text * 20_000,
            "queue_name": text,
        }
        for i, text in enumerate(EDGE_CASE_TEXTS)
    ]


EDGE_CASE_ROW_FACTORIES = {
    "csv_uploads": _make_upload_rows,
    "dataset_files": _files,
    "lake_objects": _make_object_rows,
    "contact_snapshots": _make_snapshot_rows,
    "crm_interactions": _make_interaction_rows,
    "crm_purchases": _make_purchase_rows,
    "crm_accounts": _make_account_rows,
    "crm_leads": _make_lead_rows,
    "support_tickets": _make_ticket_rows,
    "crm_stores": lambda: [{"store_code": "unused"}],
    "experiments": list,
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    """Copy the tables from `source_dir` to `target_dir`, appending the edge-case rows."""
    for name, make_rows in EDGE_CASE_ROW_FACTORIES.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        edge_case_table = pa.Table.from_pylist(make_rows(), table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), target_dir / f"{name}.parquet"
        )
