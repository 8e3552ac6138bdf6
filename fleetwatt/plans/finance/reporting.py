"""Mapping of journal and budget entries to management report lines."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from fleetwatt.functions.numbers import exact_sum, concat_numeric_key
from fleetwatt.functions.rules import decode, is_true
from fleetwatt.functions.times import truncate_to_month
from fleetwatt.operators.reshape import union_by_name
from fleetwatt.plans.finance.ledgers import with_group_company
from fleetwatt.session import materialize
from fleetwatt.warehouse import TableSpec, Warehouse

# The accountants maintain one mapping sheet per company type. Maps each sheet to the companies that use it.
SHEET_COMPANIES = {"operating": (1, 3), "provisioning": (2, 4)}

ACCOUNT_KEY = ["company", "account"]
_LINE_KEY = [*ACCOUNT_KEY, "centre", "month"]
_LINE_COLUMNS = "company int, account bigint, centre int, month date, report_key bigint"

REPORT_MAPPINGS = TableSpec(
    "report_mappings",
    "company int, account bigint, centre int, report_line string, by_centre boolean, report_key bigint",
)
JOURNAL_LINES = TableSpec(
    "journal_lines",
    f"{_LINE_COLUMNS}, day date, debit double, credit double",
    day="day",
)
BUDGET_LINES = TableSpec("budget_lines", f"{_LINE_COLUMNS}, budget double", day="month")


def expand_by_company(
    sheets: DataFrame, sheet_companies: Mapping[str, Sequence[int]] = SHEET_COMPANIES
) -> DataFrame:
    """Explode each mapping row into one row per company that uses its sheet."""
    company_ids = decode(
        "sheet", {sheet: lit(list(ids)) for sheet, ids in sheet_companies.items()}
    )
    return sheets.withColumn("company", explode(company_ids)).drop("sheet")


def find_split_accounts(sheets: DataFrame) -> DataFrame:
    """Return the accounts that any mapping splits by cost centre, materialized so Spark knows the result is small."""
    split_accounts = (
        expand_by_company(sheets)
        .filter("centre IS NOT NULL")
        .select(*ACCOUNT_KEY)
        .distinct()
    )
    return materialize(split_accounts.withColumn("by_centre", lit(True)))


def _with_report_key(df: DataFrame, split_accounts: DataFrame) -> DataFrame:
    """Add ``report_key`` and ``by_centre``, which is true for accounts from :func:`find_split_accounts`."""
    return (
        df.join(split_accounts, ACCOUNT_KEY, "left")
        .withColumns(
            {
                "by_centre": is_true(col("by_centre")),
                "centre": when(col("by_centre"), col("centre")),
            }
        )
        .withColumn("report_key", concat_numeric_key(*ACCOUNT_KEY, "centre"))
    )


def build_company_mappings(sheets: DataFrame) -> DataFrame:
    """Return each company's distinct mappings, with ``by_centre`` and ``report_key``."""
    mappings = expand_by_company(sheets).select(*ACCOUNT_KEY, "centre", "report_line")
    return _with_report_key(mappings.distinct(), find_split_accounts(sheets))


def _get_complete_lines(lines: DataFrame) -> DataFrame:
    return (
        with_group_company(lines)
        .withColumn("month", truncate_to_month("day"))
        .dropna(subset=[*_LINE_KEY, "amount"])
    )


def build_journal_lines(journal: DataFrame, split_accounts: DataFrame) -> DataFrame:
    """Return journal lines with their report key. Identical lines are separate postings and are not deduplicated."""
    lines = _with_report_key(_get_complete_lines(journal), split_accounts)
    return lines.selectExpr(
        "*",
        "IF(is_credit, NULL, amount) AS debit",
        "IF(is_credit, amount, NULL) AS credit",
    )


def build_budget_lines(budget: DataFrame, split_accounts: DataFrame) -> DataFrame:
    """Return budget lines with their report key. Identical lines within a month are deduplicated."""
    lines = (
        _get_complete_lines(budget)
        .selectExpr(*_LINE_KEY, "amount AS budget")
        .distinct()
    )
    return _with_report_key(lines, split_accounts)


def compare_budget_to_actuals(journal: DataFrame, budget: DataFrame) -> DataFrame:
    """Sum debit, credit and budget per company, account, centre and month. Both inputs must have ``report_key``."""
    by_month = union_by_name([journal, budget]).groupBy(*_LINE_KEY, "report_key")
    return by_month.agg(
        *(exact_sum(name).alias(name) for name in ("debit", "credit", "budget"))
    )


def report_mappings(
    spark: SparkSession, sheets: DataFrame, warehouse_dir: str | None = None
) -> DataFrame:
    """Rebuild every company's mapping of accounts to report lines.

    ``sheets`` has columns ``sheet``, ``account``, ``report_line`` and ``centre`` (null means all cost centres).
    """
    with Warehouse(spark, warehouse_dir).load(REPORT_MAPPINGS) as table:
        table.replace(build_company_mappings(sheets))
    return table.read()


def ledger_facts(
    spark: SparkSession,
    journal: DataFrame,
    budget: DataFrame,
    sheets: DataFrame,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Rebuild the journal and budget tables with a shared report key, and return monthly budget versus actuals.

    ``journal`` and ``budget`` have columns ``ledger``, ``company``, ``account``, ``centre``, ``day`` and ``amount``;
    ``journal`` also has ``is_credit``. See ``report_mappings`` for the schema of ``sheets``.
    """
    warehouse = Warehouse(spark, warehouse_dir, "ledger_facts")
    with warehouse.logging_failure(JOURNAL_LINES.name, BUDGET_LINES.name):
        split_accounts = find_split_accounts(sheets)
    warehouse.replace_all(
        {
            JOURNAL_LINES: lambda: build_journal_lines(journal, split_accounts),
            BUDGET_LINES: lambda: build_budget_lines(budget, split_accounts),
        }
    )
    return compare_budget_to_actuals(
        warehouse.read(JOURNAL_LINES), warehouse.read(BUDGET_LINES)
    )
