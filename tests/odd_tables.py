"""Small tables of edge-case rows: nulls, duplicates, ties, boundary values and malformed text.

All data is synthetic, including the posts and the deliberately corrupted lines.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import cycle, product
from pathlib import Path
from uuid import UUID

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1
LONG_MIN = -(2**63)
LONG_MAX = 2**63 - 1
COMPOSED = "caf\u00e9s"
DECOMPOSED = "cafe\u0301"
EMOJI = "\U0001f600"

_MONEY_COLUMNS = (
    "wholesale_cost list_price sales_price ext_discount_amt ext_sales_price ext_wholesale_cost ext_list_price "
    "ext_tax coupon_amt net_paid net_paid_inc_tax net_profit"
).split()
_WARNING_SCHEMA = "record_time int, geography string, warning_level string, trend string, recovery_month int"

SCHEMAS = {
    "store_sales": "ss_ticket_number bigint, ss_item_sk bigint, ss_sold_date_sk int, ss_sold_time_sk int, "
    "ss_customer_sk bigint, ss_cdemo_sk bigint, ss_hdemo_sk bigint, ss_addr_sk bigint, ss_store_sk bigint, "
    "ss_promo_sk bigint, ss_quantity int, "
    + ", ".join(f"ss_{name} decimal(7,2)" for name in _MONEY_COLUMNS),
    "census_lines": "line_id bigint, file_id bigint, line_no int, raw_line string",
    "post_lines": "line_id bigint, drop_no int, received_at timestamp_ntz, raw_line string",
    "case_reports": "report_id bigint, date_rep date, rep_day smallint, rep_month smallint, rep_year smallint, "
    "cases int, deaths int, countries_and_territories string, geo_id string, country_territory_code string, "
    "pop_data_2018 bigint, continent_exp string, load_date timestamp_ntz, iso_country string",
    "staged_scores": "deaths int, prediction int, cases int, rep_day int, rep_month int, rep_year int, "
    "country_ml_index int, country_name string, population bigint",
    "dim_country": "dim_country_pk bigint, country_name string, geo_id string, country_code string, "
    "continent string, population bigint, load_date timestamp_ntz",
    "entries": "entry_id bigint, entry_number int, entry_word string, remark string, year_text string, "
    "month_text string",
    "typed_rows": "row_id bigint, entry_id bigint, v_tiny tinyint, v_small smallint, v_int int, v_big bigint, "
    "v_real float, v_double double, v_price decimal(5,2), v_dec decimal(10,3), v_small_money decimal(10,4), "
    "v_money decimal(19,4), v_flag boolean, v_code string, v_text string, v_bytes binary, v_date date, "
    "v_local timestamp_ntz, v_instant timestamp, v_offset_text string, v_guid string, v_xml string, "
    "v_tags array<string>, v_origin struct<site: string, floor_no: int, codes: array<int>>",
    "geo_warnings": f"warning_id bigint, {_WARNING_SCHEMA}",
    "node_copies": f"warning_id bigint, dist_policy string, node_no int, {_WARNING_SCHEMA}",
    "catalog_columns": "table_id bigint, db_schema string, db_table string, dist_policy string, col_pos int, "
    "col_name string, sql_type string, num_precision int, num_scale int, is_nullable boolean, is_computed boolean",
    "load_requests": "load_id bigint, submitted_at timestamp_ntz, table_id bigint, dbtable string, save_mode string, "
    "case_sensitive boolean, option_pairs array<struct<opt_key: string, opt_value: string>>, "
    "frame_cols array<struct<col_name: string, spark_type: string, is_nullable: boolean>>",
    "documents": "doc_id bigint, text string",
    "pages": "page_id bigint, html string",
    "orders": "o_orderkey bigint, o_custkey bigint",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_partkey bigint",
}


def write_table(folder: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write rows to the Parquet file for table `name`. Missing trailing values are written as null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / f"{name}.parquet")


def store_sales() -> list[tuple]:
    date_keys = (
        None,
        INT_MIN,
        0,
        1721425,
        1721426,
        2459123,
        2459124,
        2459398,
        2459671,
        2459672,
        2459945,
        2459946,
    )
    date_keys += (2460000, 2460310, 2460311, 5373484, 5373485, INT_MAX)
    customers = cycle((7, None, 7, LONG_MAX, 7, -1, 8))
    stores = cycle((1, 2, None, 3, 2))
    amounts = cycle(("99999.99", "-99999.99", None, "0.00", "-0.01"))
    quantities = cycle((21, 20, None, INT_MAX))
    rows = []
    for item, (ticket, date_key) in enumerate(
        product((LONG_MIN, -13, 0, 4, 27), date_keys)
    ):
        amount = next(amounts)
        keys = (
            ticket,
            item,
            date_key,
            None,
            next(customers),
            None,
            1,
            1,
            next(stores),
            item % 3 or None,
        )
        rows.append(
            (
                *keys,
                next(quantities),
                *[amount and Decimal(amount)] * len(_MONEY_COLUMNS),
            )
        )
    return [*rows, *rows[::4], *[rows[12]] * 50, (1, 1), (1, 1)]


CENSUS_HEADER = (
    "age,workclass,fnlwgt,education,education-num,marital-status,occupation,relationship,race,sex,"
    "capital-gain,capital-loss,hours-per-week,native-country,income"
)


def make_census_line(**overrides: str) -> str:
    defaults = (
        "38,Guild,1200,School,9,Single,Smith,Alone,None,F,10,4,40,Avalor,low".split(",")
    )
    return ",".join(
        {
            **dict(zip(CENSUS_HEADER.replace("-", "_").split(","), defaults)),
            **overrides,
        }.values()
    )


def census_lines() -> list[tuple]:
    ages = (
        "",
        " ",
        "?",
        "+5",
        "-0",
        "007",
        " 38",
        "\t38\t",
        '"38"',
        "3.0",
        "1e2",
        "3 8",
        "0x1F",
        "\uff13",
        "-",
        "5L",
    )
    ages += (str(INT_MAX), str(INT_MAX + 1), str(INT_MIN), "0" * 30 + "1", "9" * 30)
    words = (
        "",
        '""',
        "?",
        '"a, b"',
        '",,"',
        "back\\slash",
        "#hash",
        "null",
        "it's",
        DECOMPOSED,
        EMOJI,
        "x" * 70_000,
    )
    records = [
        *(make_census_line(age=age) for age in ages),
        *(make_census_line(workclass=word, income=word) for word in words),
        make_census_line(capital_gain=str(INT_MAX), capital_loss=str(INT_MIN)),
        make_census_line(capital_gain="", hours_per_week="many", fnlwgt="1.5"),
        make_census_line().replace(",", ", "),
        make_census_line() + ",surplus",
        make_census_line() + ",",
        *("# not a comment", "41,short", "," * 14, ",", "", " \t ", CENSUS_HEADER),
        *[make_census_line()] * 20,
    ]
    files = (
        [CENSUS_HEADER, *records],
        [CENSUS_HEADER.replace(",", ", "), make_census_line()],
        [CENSUS_HEADER],
    )
    lines = [
        (file_id, *line)
        for file_id, file in enumerate(files)
        for line in enumerate(file, 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def post(
    post_id: object = 1,
    author: object = 5,
    at: object = "Sat Mar 13 08:05:09 +0100 2021",
    **fields,
) -> str:
    user = {"id": author, "screen_name": f"name_{post_id}", "followers_count": 10}
    return json.dumps(
        {
            "created_at": at,
            "id": post_id,
            "text": "hello",
            "lang": "en",
            "user": user,
            **fields,
        }
    )


def post_lines() -> list[tuple]:
    timestamps = (
        "Mon Mar 14 07:30:00 +0000 2021",
        "Sun Mar 14 02:30:00 -0530 2021",
        "Thu Jan 01 00:00:01 +1400 1970",
    )
    timestamps += (
        "Sat Feb 30 08:05:09 +0100 2021",
        "Sat Mar 13 25:05:09 +0100 2021",
        "2021-03-13",
        "",
        None,
        17,
    )
    lines = [
        *(
            post(post_id, at=created_at)
            for post_id, created_at in enumerate(timestamps, 100)
        ),
        *(
            post(post_id, lang=lang)
            for post_id, lang in enumerate(("EN", "en-gb", "en ", "", None), 200)
        ),
        *(
            post(post_id, author=post_id)
            for post_id in (LONG_MAX, -3, 2**53 + 1, "12", 1.5, None)
        ),
        post(
            300,
            text=f'line\nbreak "quoted" \\ \u2028 {EMOJI}',
            entities={"hashtags": [{"text": "a"}, None]},
        ),
        post(301, text="", entities={"hashtags": []}, delete=None),
        post(302, text="y" * 70_000, user=None),
        post(
            303,
            user={"id": 6},
            quoted_status={"id": 9, "lang": "de", "user": {"id": 77}},
        ),
        post(304, lang=None, quoted_status={"lang": "en"}),
        f"  {post(305)}\t",
        *[post(306)] * 15,
        json.dumps({"delete": {"status": {"id": LONG_MAX, "user_id": 5}}}),
        json.dumps({"limit": {"track": 3}, "lang": "en"}),
        *(
            "{}",
            "",
            " \t",
            "null",
            "17",
            '"text"',
            "plain words",
            "{'lang': 'en'}",
            f"[{post()}]",
        ),
        *(
            post()[:-1],
            post()[:60],
            post() + " trailing",
            post() + post(),
            f"{post()},{post()}",
            post() + "]",
        ),
    ]
    return [
        (line_id, line_id % 4, datetime(2021, 3, 14), line)
        for line_id, line in enumerate(lines)
    ]


COUNTRY_NAMES = (
    "Avalor",
    "avalor",
    "Avalor ",
    "",
    None,
    "Twice",
    COMPOSED,
    DECOMPOSED,
    EMOJI,
    "\uff21",
    "Avalor",
)
DATE_PARTS = (
    (1, 1, 2021),
    (31, 4, 2021),
    (29, 2, 2020),
    (0, 13, 2022),
    (10, 10, 1582),
    (1, 1, 0),
    (1, 1, 10000),
)
DATE_PARTS += (
    (31, 12, 9999),
    (None, 5, 2022),
    (5, 5, None),
    (1, 1, -1),
    (30, 6, 2022),
    (1, 1, 1),
)


def case_reports() -> list[tuple]:
    load_dates = (
        None,
        datetime(2021, 3, 14, 2, 30, 0, 1),
        datetime(2021, 7, 1),
        datetime(2021, 12, 31, 23, 59, 59, 999999),
    )
    load_dates += (
        datetime(2022, 1, 1),
        datetime(2022, 7, 1),
        datetime(2022, 9, 9, 9, 9, 9, 123456),
    )
    counts = (
        (5, 1),
        (None, 2),
        (5, None),
        (-4, 0),
        (INT_MAX, -1),
        (0, 0),
        (None, None),
        (5, 2),
    )
    combinations = zip(
        range(150),
        cycle(DATE_PARTS),
        cycle(counts),
        cycle(COUNTRY_NAMES),
        cycle(load_dates),
    )
    reports = [
        (
            i**2 % 61,
            date(2021, 1, 1) if i % 9 else None,
            *date_parts,
            *count,
            name,
            "",
            None,
            9,
        )
        + (("North", None, "", "East")[i % 4], load_date)
        for i, date_parts, count, name, load_date in combinations
    ]
    return [*reports, *reports[::10], *[reports[1]] * 80, (LONG_MAX,)]


def staged_scores() -> list[tuple]:
    outcomes = (
        (3, 5, 1),
        (INT_MIN, INT_MAX, INT_MAX),
        (INT_MAX, INT_MIN, INT_MAX),
        (None, 1, 2),
        (1, None, None),
    )
    combinations = zip(
        range(80),
        cycle(outcomes),
        cycle((*DATE_PARTS, (INT_MAX, INT_MIN, INT_MAX))),
        cycle(COUNTRY_NAMES),
    )
    scores = [
        (*outcome, *date_parts, i, name, 1000)
        for i, outcome, date_parts, name in combinations
    ]
    return [*scores, *scores[:9], (), ()]


def dim_country() -> list[tuple]:
    return [
        (-4, "Avalor", "AV", "AVA", "North", 500),
        (2, "Twice", "TW", "TW1", "East", 1),
        (3, "Twice", "TW", "TW2", "East", None),
        (90, None, "NO", "NON", "South", 7),
        (5, COMPOSED),
        (6, "Silent", "SI", "SIL", "West", 2),
    ]


def entries() -> list[tuple]:
    words = (
        "hello",
        "hello  ",
        " four",
        "four\t",
        "",
        "     ",
        None,
        COMPOSED,
        DECOMPOSED,
        EMOJI * 5,
        "HELLO",
    )
    remarks = (
        "{limit 12}",
        "{limit 12} ",
        "{LIMIT 12}",
        "it''s",
        "it's",
        "100%",
        "a_b",
        "a\\b",
        "'); -- x",
        " '); --",
    )
    remarks += ("", None, "line\nbreak!", "${x}[y]", "z" * 10_001 + "%")
    numbers = cycle((INT_MAX, INT_MIN, None, 100, 101, 101, 0))
    periods = cycle(
        (
            ("2023", "07"),
            ("2023 ", ""),
            (None, "7"),
            ("21", None),
            ("", "13"),
            ("2023", "1"),
        )
    )
    combinations = zip(
        (LONG_MIN, *range(-2, 55), LONG_MAX),
        numbers,
        cycle(words),
        cycle(remarks),
        periods,
    )
    return [(*values, *period) for *values, period in combinations]


def typed_rows() -> list[tuple]:
    def parse_decimals(*texts: str) -> tuple:
        return tuple(map(Decimal, texts))

    def make_temporal_values(*parts: int) -> tuple:
        return date(*parts[:3]), datetime(*parts), datetime(*parts, tzinfo=UTC)

    low_values = -128, -32768, INT_MIN, LONG_MIN, -3.4e38, -1.7e308
    low_values += parse_decimals(
        "-999.99", "-9999999.950", "-999999.9999", "-999999999999999.9999"
    )
    high_values = 127, 32767, INT_MAX, LONG_MAX, float("inf"), float("nan")
    high_values += parse_decimals(
        "999.99", "0.050", "999999.9999", "900719925474099.3001"
    )
    near_zero = (
        0,
        0,
        0,
        0,
        0.1,
        float("-inf"),
        *parse_decimals("0", "0.049", "0", "0.1"),
    )
    return [
        (
            1,
            3,
            *low_values,
            False,
            "",
            "",
            b"",
            *make_temporal_values(1905, 1, 1, 0, 0, 0, 1),
        )
        + (None, None, "", [], {"site": None, "floor_no": None, "codes": None}),
        (
            2,
            3,
            *high_values,
            True,
            EMOJI * 8,
            " a\r\n" * 9000,
            b"\x00\xff",
            *make_temporal_values(2021, 3, 14, 2, 30),
        )
        + (
            "2021-03-14 02:30:00 +01:00",
            str(UUID(int=255)),
            "<a/>",
            ['"', None, "null", EMOJI, '"'],
        )
        + ({"site": "\\\n", "floor_no": INT_MIN, "codes": [None, 1, 1]},),
        (
            3,
            999,
            *near_zero,
            None,
            "12345678 ",
            DECOMPOSED,
            b" ",
            *make_temporal_values(2199, 12, 31, 23, 59, 59, 999999),
        )
        + (None, None, None, [None], {"site": "", "codes": []}),
        (4, 4),
        (5,),
    ]


def geo_warnings() -> list[tuple]:
    timestamps = cycle((None, 1656633599, 1656633600, INT_MIN, INT_MAX))
    levels = cycle(("calm", "", None, " ", "Calm", None))
    combinations = zip(
        (-300, -1, *range(1, 30), 256, LONG_MAX),
        timestamps,
        cycle(COUNTRY_NAMES),
        levels,
        cycle(("up", None)),
    )
    return [(*values, values[0] % 4 or None) for values in combinations] + [
        (77,) + (None,) * 5
    ]


def node_copies() -> list[tuple]:
    replicas = []
    for i, (warning_id, *current) in enumerate(geo_warnings()):
        stale = [*current[:2], "outdated", *current[3:]]
        placements = (
            [(1, current)],
            [],
            [(3, current), (1, current), (3, current)],
            [(2, stale)],
            [(3, stale), (2, current)],
        )
        replicas += [
            (warning_id, "ROUND_ROBIN", node, *values)
            for node, values in placements[i % 5]
        ]
        for node, count in enumerate(
            ((1, 1, 1), (2, 2, 2), (0, 1, 1), (1, 3, 1))[i % 4], 1
        ):
            replicas += [
                (warning_id, "REPLICATED", node, *(stale if i == 4 * node else current))
            ] * count
    return [
        *replicas,
        *[(555, "ROUND_ROBIN", 3)] * 90,
        (1, "round_robin", 0),
        (1, "HASH", 0),
    ]


_CATALOG = {
    1: (
        None,
        [
            ("Id", "bigint", False, False),
            ("small", "tinyint", True, False),
            ("Total", "money", True, True),
        ],
    ),
    2: (
        "REPLICATED",
        [("a.b]", "xml", True, False), ("\u00c9", "geography", False, False)],
    ),
    3: (
        "ROUND_ROBIN",
        [
            ("twin", "decimal", True, False),
            ("TWIN", "numeric", True, False),
            ("n", "INT", True, False),
        ],
    ),
    4: (None, [("only", "int", True, True), ("ONLY", "datetime2", True, True)]),
}


def catalog_columns() -> list[tuple]:
    return [
        (
            table_id,
            "dbo",
            f"table {position}",
            policy if position == 2 else "HASH",
            position * 3,
            name,
            sql_type,
        )
        + (10, None if sql_type == "numeric" else 3, *flags)
        for table_id, (policy, columns) in _CATALOG.items()
        for position, (name, sql_type, *flags) in enumerate(columns, 2)
    ]


TABLE_NAMES = (
    "t",
    "s.t",
    "d.s.t",
    "d..t",
    "..t",
    "[a.b]",
    "[a]]b].[ c ]",
    "[[]",
    "[].t",
    " t\n",
    "[]]]",
    "a.b.c.d",
)
TABLE_NAMES += (
    "",
    None,
    "s.",
    "[]",
    "[t",
    "t]",
    "[a]b",
    "a[b]",
    "[a]]",
    "[a].[b].[c].[d]",
    "[x" + "]]" * 5000 + "]",
)

OPTION_LISTS = (
    None,
    [],
    [("TRUNCATE", "maybe"), ("truncate", "TRUE"), ("unknown", "x")],
    [
        ("truncate", "true "),
        ("reliabilityLevel", "no_duplicates"),
        ("isolationLevel", "NONE"),
        ("tableLock", ""),
    ],
    [
        ("numPartitions", "007"),
        ("batchsize", str(INT_MAX)),
        ("schemaCheckEnabled", "False"),
        ("keepNulls", "True"),
    ],
    [
        ("numPartitions", "0"),
        ("batchsize", str(INT_MAX + 1)),
        ("checkConstraints", "1"),
    ],
    [("numPartitions", "+4"), ("batchsize", "4\n"), ("isolationLevel", "SNAPSHOT")],
    [("dataPoolDataSource", "pool"), ("truncate", "true")],
    [
        ("datapooldatasource", "pool"),
        ("dataPoolDistPolicy", "REPLICATED"),
        ("reliabilityLevel", "NO_DUPLICATES"),
    ],
    [("dataPoolDataSource", " "), ("dataPoolDistPolicy", "replicated")],
    [
        ("dataPoolDataSource", "pool"),
        ("DATAPOOLDATASOURCE", ""),
        ("dataPoolDistPolicy", "HASH"),
    ],
)


def load_requests() -> list[tuple]:
    matching_schema = [("Id", "bigint", False), ("small", "tinyint", True)]
    source_schemas = (
        matching_schema,
        matching_schema,
        matching_schema[::-1],
        [],
        [
            ("ID", "int", True),
            ("id", "bigint", False),
            ("SMALL", "smallint", False),
            ("total", "string", True),
        ],
        [
            ("a.b]", "array<float>", True),
            ("\u00e9", "struct<a:int>", False),
            ("only", "timestamp_ntz", True),
        ],
        [
            ("twin", "decimal(10,3)", True),
            ("twin", "decimal(10, 3)", True),
            ("n ", "INT", True),
            ("", "void", True),
        ],
    )
    modes = (
        "append",
        "OverWrite",
        "ignore",
        "error",
        "ErrorIfExists",
        None,
        " append",
        "upsert",
    )
    param_grid = product((1, 2, 3, 4, 99, None), modes, (True, False), range(4))
    combinations = zip(
        param_grid, cycle(TABLE_NAMES), cycle(OPTION_LISTS), cycle(source_schemas)
    )
    return [
        (
            load_id,
            datetime(2023, 1, 1 + load_id // 5 % 3),
            table_id,
            name,
            mode,
            case_sensitive,
            options,
            schema,
        )
        for load_id, (
            (table_id, mode, case_sensitive, _),
            name,
            options,
            schema,
        ) in enumerate(combinations)
    ]


def documents() -> list[tuple]:
    return list(
        enumerate(
            (None, "", " same ", " same ", f"{EMOJI}\r\n{DECOMPOSED}\x00" * 20_000)
        )
    )


def pages() -> list[tuple]:
    return list(enumerate(('<p class="a">&amp;</p>', None)))


ROWS = {
    row_factory.__name__: row_factory
    for row_factory in (
        store_sales,
        census_lines,
        post_lines,
        case_reports,
        staged_scores,
        dim_country,
        entries,
        typed_rows,
        geo_warnings,
        node_copies,
        catalog_columns,
        load_requests,
        documents,
        pages,
    )
}
