"""Tests for ledger consolidation."""

from fleetwatt.plans.finance import cash, fixed_assets, ledgers, reporting, statements
from fleetwatt.sources.tables import literal_table
from tests.inputs import day
from tests.support import assert_rows

MARCH = day("2024-03-01")
SHEET_COLUMNS = "sheet string, account bigint, centre int, report_line string"
LINE_COLUMNS = (
    "ledger int, company int, account bigint, centre int, day date, amount double"
)


def test_account_tree_uses_level_names_from_first_ledger(spark):
    rows = [
        (1, 1, 11050501, " Till ", "Cash"),
        (1, 2, 13050501, "Due", "Assets"),
        *[(2, 2, 11100501, None, "A")] * 2,
    ]
    accounts_df = literal_table(
        spark,
        "ledger int, company int, account int, description string, heading string",
        rows,
    )
    expected = [
        ("Till", 111050501, "Assets", "Cash", "Cash", "Cash"),
        ("Due", 213050501, "Assets", "Assets", "Assets", "Assets"),
        (None, 411100501, "Assets", "Cash", None, None),
    ]
    assert_rows(
        ledgers.account_tree(spark, accounts_df).drop("company", "account"), expected
    )


def test_member_keys_do_not_collide_across_ledgers(spark):
    schema = "dimension string, company int, member int, code string, name string"
    member_df = literal_table(
        spark, schema, [("third party", 1, 25, " 9", "Acme  Ltd")] * 2
    )
    dimensions_df = ledgers.ledger_dimensions(
        spark, ledgers.union_ledgers(member_df, member_df)
    )
    assert_rows(
        dimensions_df.select("member_key", "code", "name"),
        [(125, "9", "Acme Ltd"), (325, "9", "Acme Ltd")],
    )


def test_report_mappings_expand_to_each_company_of_a_sheet(spark):
    rows = [
        ("operating", 5, 41, "Fuel"),
        ("operating", 5, None, "Fuel"),
        ("provisioning", 5, None, None),
    ]
    mappings_df = reporting.report_mappings(
        spark, literal_table(spark, SHEET_COLUMNS, rows * 2)
    )
    expected = [
        (1541, True),
        (3541, True),
        (15, True),
        (35, True),
        (25, False),
        (45, False),
    ]
    assert_rows(mappings_df.select("report_key", "by_centre"), expected)


def test_accounts_with_the_same_report_key_do_not_merge(spark):
    rows = [
        (1, 1, 5, 41, MARCH, 10.0),
        (1, 1, 541, 42, MARCH, 1.0),
        (1, 1, 541, 43, MARCH, 1.0),
    ]
    lines_df = literal_table(
        spark, LINE_COLUMNS, [*rows, *rows, (1, 1, 5, None, MARCH, 99.0)]
    )
    sheets_df = literal_table(spark, SHEET_COLUMNS, [("operating", 5, 41, "Fuel")])
    facts_df = reporting.ledger_facts(
        spark, lines_df.selectExpr("*", "centre = 43 AS is_credit"), lines_df, sheets_df
    )
    assert_rows(
        facts_df,
        [
            (1, 5, 41, MARCH, 1541, 20.0, 0.0, 10.0),
            (1, 541, None, MARCH, 1541, 2.0, 2.0, 2.0),
        ],
    )


def test_cash_budget_deduplicates_identical_lines(spark):
    rows = [(2, 1, "base", "CF 07", 202403, 5.0)] * 2 + [
        (2, 1, "base", "7-fares", 202403, 5.0)
    ]
    schema = "ledger int, company int, plan string, concept string, period int, amount double"
    assert_rows(
        cash.cash_budget(spark, literal_table(spark, schema, rows)),
        [(3, "base", 7, MARCH, 2, 10.0)],
    )


def test_asset_movements_join_within_same_ledger(spark):
    assets_df = spark.sql("SELECT 1 asset, 2 company, 'Owner #0042/7' owner, 100D cost")
    rows = [(1, 1, MARCH, 5.0), (1, 1, MARCH, 5.0), (1, 1, None, None)]
    movements_df = literal_table(
        spark, "ledger int, asset int, day date, amount double", rows
    )
    totals_df = fixed_assets.fixed_asset_consolidation(
        spark, ledgers.union_ledgers(assets_df, assets_df), movements_df
    )
    assert_rows(totals_df, [(1, 1, 2, 42, 100.0, 2, 5.0), (2, 1, 4, 42, 100.0, 0, 0.0)])


def test_each_posting_is_counted_once_per_statement(spark, warehouse):
    april = day("2024-04-01")
    postings = [(1, 5, 7, MARCH, 10.0, False)] * 2
    postings += [(1, 5, 8, day("2024-04-30"), 3.0, True), (1, 5, 7, None, 9.0, True)]
    schema = "company int, account int, concept int, day date, amount double, is_credit boolean"
    companies_df = spark.sql(
        "VALUES (1, 1, 'Uno'), (2, 2, 'Cuatro') t(ledger, company, name)"
    )
    statements_df = statements.financial_statements(
        spark,
        ledgers.union_ledgers(
            *(
                literal_table(spark, schema, p)
                for p in (postings, [(2, 5, 7, MARCH, 1.0, None)])
            )
        ),
        companies_df,
        spark.sql(
            "VALUES (1, 1, 7, 'Fares'), (1, 1, 8, 'Sundry') t(ledger, company, concept, name)"
        ),
        spark.sql(
            "VALUES ('operating', 5, 'Cash'), ('operating', 5, 'Till') t(sheet, account, report_line)"
        ),
        spark.sql(
            "VALUES ('operating', 7, 'In'), ('provisioning', 7, 'Rent') t(sheet, concept, report_line)"
        ),
        warehouse.root,
    )
    expected = [
        ("balance", 1, "Cash", MARCH, "Uno", 20.0, 0.0, 20.0),
        ("balance", 1, "Cash", april, "Uno", 0.0, 3.0, 17.0),
        ("balance", 4, None, MARCH, "Cuatro", 1.0, 0.0, 1.0),
        ("cash_flow", 1, "In", MARCH, "Uno", 20.0, 0.0, 20.0),
        ("cash_flow", 1, None, april, "Uno", 0.0, 3.0, -3.0),
        ("cash_flow", 4, "Rent", MARCH, "Cuatro", 1.0, 0.0, 1.0),
    ]
    assert_rows(statements_df, expected)
    assert_rows(warehouse.read("companies"), [(1, 1, "Uno"), (4, 2, "Cuatro")])
    assert_rows(warehouse.read("balance_mappings"), [(1, 5, "Cash"), (3, 5, "Cash")])
    concepts_df = warehouse.read("cash_flow_mappings").filter("company = 1")
    assert_rows(concepts_df, [(1, 7, "Fares", "In"), (1, 8, "Sundry", None)])
